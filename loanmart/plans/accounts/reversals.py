"""Match reversals to their original payments. The source marks them only by a negative amount."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from loanmart.operators.ledger import counted_payments
from loanmart.operators.running import CumulativeSpec, apply_cumulative_steps
from loanmart.operators.skew import HotKeys, skew_aware_join
from loanmart.sources.warehouse import Warehouse


def reversal_matches(spark: SparkSession, location: str) -> DataFrame:
    """Return each dated reversal with its original payment, or nulls if there is no match.

    The match is the loan's latest payment of the same amount, on or before the reversal date, that
    has not already been reversed. Ties within a day are broken by id.
    """
    paid = col("paid")
    is_reversal = col("is_reversal")
    transactions = (
        counted_payments(Warehouse(spark, location).payments)
        .filter(paid != 0)
        .withColumns({"amount": F.abs(paid), "is_reversal": paid < 0})
    )
    hot_keys = HotKeys.of(transactions, "loan_id", "amount")
    reversal_keys = transactions.filter(is_reversal).select(*hot_keys.key).distinct()

    # Match equal amounts LIFO: a payment pushes onto a stack and a reversal pops it. Payments and
    # reversals alternate at each stack height, so a reversal matches the previous row at its height.
    order_cols = ["day", "is_reversal", "payment_id"]
    with_stack_height = apply_cumulative_steps(
        skew_aware_join(
            transactions, reversal_keys, hot_keys, ["payment_id"], "left_semi"
        ),
        hot_keys,
        CumulativeSpec(order_cols, totals={"pile": when(is_reversal, -1).otherwise(1)}),
        lambda df: df.withColumn("height", col("pile") + is_reversal.cast("int")),
        CumulativeSpec(
            ["height", *order_cols],
            carried={"before": struct("height", "payment_id", "day")},
        ),
    )
    matched_payment = when(col("before.height") == col("height"), col("before"))
    return with_stack_height.filter(is_reversal).select(
        col("payment_id").alias("reversal_id"),
        "loan_id",
        "amount",
        col("day").alias("reversed_on"),
        matched_payment["payment_id"].alias("payment_id"),
        matched_payment["day"].alias("paid_on"),
    )
