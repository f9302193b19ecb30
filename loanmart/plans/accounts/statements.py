"""Line-item reports of each loan's instalments and payments.

See `loanmart.operators.ledger` for the definitions of instalments and valid payments.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    datediff,
    desc,
    last,
    lit,
    struct,
    when,
)

from loanmart.defaults import REPORT_DATE
from loanmart.functions.money import MONEY
from loanmart.operators.ledger import counted_payments, select_instalments
from loanmart.operators.running import CumulativeSpec, apply_cumulative_steps
from loanmart.operators.settlement import allocate_payments
from loanmart.operators.skew import HotKeys, skew_aware_join
from loanmart.operators.unions import union_all
from loanmart.sources.warehouse import Warehouse


def loan_statement(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build each loan's statement: numbered instalment and payment lines with a running balance.

    Within a day, instalments sort before payments. Payments and prepaid balances are negative.
    """
    warehouse = Warehouse(spark, location)
    entries = (
        union_all(
            [
                select_instalments(warehouse.schedule),
                counted_payments(warehouse.payments),
            ]
        )
        .filter(col("day") <= as_of)
        .select(
            "loan_id",
            col("day").alias("entry_date"),
            when(col("due").isNotNull(), "due")
            .otherwise("payment")
            .alias("entry_type"),
            coalesce("schedule_id", "payment_id").alias("entry_id"),
            coalesce("due", -col("paid")).alias("amount"),
        )
    )
    running_totals = CumulativeSpec(
        ["entry_date", "entry_type", "entry_id"],
        totals={"line_no": lit(1), "balance": col("amount")},
    )
    return apply_cumulative_steps(
        entries, HotKeys.of(entries, "loan_id"), running_totals
    ).select(
        "loan_id",
        "line_no",
        "entry_date",
        "entry_type",
        "entry_id",
        col("amount").cast(MONEY),
        col("balance").cast(MONEY),
    )


def payment_allocation(spark: SparkSession, location: str) -> DataFrame:
    """Allocate each positive payment to instalments, oldest first (FIFO).

    Any amount left after all instalments are settled gets a row with a null `schedule_id`.
    """
    warehouse = Warehouse(spark, location)
    return allocate_payments(warehouse.schedule, warehouse.payments).select(
        "payment_id",
        "schedule_id",
        "loan_id",
        "allocated",
        datediff("paid_on", "due_on").alias("days_late"),
    )


def next_payment(spark: SparkSession, location: str) -> DataFrame:
    """Match each schedule row to the first payment on or after its due date (forward as-of join).

    Amounts are ignored, and one payment may match several rows. Same-day ties go to the lowest id.
    """
    warehouse = Warehouse(spark, location)
    schedule = warehouse.schedule.withColumnRenamed("expected_payment_date", "day")
    payments = warehouse.payments.select(
        "loan_id",
        col("date_paid").alias("day"),
        struct("date_paid", "payment_id", "amount_paid").alias("payment"),
    )
    backfill_window = (
        Window.partitionBy("loan_id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Compute the next payment once per loan and due date, then join it back to the schedule rows.
    next_payments = (
        union_all([schedule.select("loan_id", "day"), payments])
        .dropna(subset=["loan_id", "day"])
        .groupBy("loan_id", "day")
        .agg(
            F.min("payment").alias("payment"),
            bool_or(col("payment").isNull()).alias("is_due"),
        )
        .withColumn("payment", last("payment", ignorenulls=True).over(backfill_window))
        .filter("is_due")
    )
    hot_keys = HotKeys.of(schedule, "loan_id", "day")
    return skew_aware_join(schedule, next_payments, hot_keys, ["schedule_id"]).select(
        "schedule_id",
        "loan_id",
        col("day").alias("expected_payment_date"),
        "payment.payment_id",
        "payment.date_paid",
        "payment.amount_paid",
        datediff("payment.date_paid", "day").alias("days_after"),
    )
