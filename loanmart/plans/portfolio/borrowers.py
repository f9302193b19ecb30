"""Borrower-level reports, aggregated across each borrower's loans.

Amounts owed are computed per loan and then summed, so overpaying one loan doesn't offset another.
`loanmart.operators.ledger` defines instalments, the amount at risk and balances.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    percentile,
    row_number,
    when,
    zeroifnull,
)

from loanmart.defaults import REPORT_DATE
from loanmart.functions.money import PRINCIPAL_TOTAL, zero_if_null, safe_divide, total
from loanmart.operators.ledger import build_ledger_entries, loan_totals_as_of
from loanmart.operators.running import CumulativeSpec, apply_cumulative_steps
from loanmart.operators.settlement import settle_instalments
from loanmart.sources.warehouse import Warehouse


def top_payers(spark: SparkSession, location: str, count: int = 20) -> DataFrame:
    """Return the top `count` borrowers by total paid, net of reversals. Ties go to the lower id."""
    warehouse = Warehouse(spark, location)
    rank_order = [desc("paid_total"), col("borrower_id")]
    top_borrowers = (
        warehouse.payments.filter(col("amount_paid").isNotNull())
        .groupBy("loan_id")
        .agg(F.sum("amount_paid").alias("paid"), F.count("*").alias("payments"))
        .join(warehouse.loans, "loan_id")
        .groupBy("borrower_id")
        .agg(
            total("paid").alias("paid_total"),
            F.sum("payments").alias("payment_count"),
            F.count("*").alias("paying_loans"),
        )
        .join(warehouse.borrowers, "borrower_id")
        .orderBy(*rank_order)
        .limit(count)
    )
    return top_borrowers.select(
        row_number().over(Window.orderBy(*rank_order)).alias("payer_rank"),
        "borrower_id",
        "state",
        "city",
        "paid_total",
        "payment_count",
        "paying_loans",
    )


def borrower_summary(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return one row per borrower with their borrowed, paid, overdue and outstanding amounts."""
    warehouse = Warehouse(spark, location)
    loan_totals = loan_totals_as_of(
        build_ledger_entries(warehouse.schedule, warehouse.payments), as_of
    )
    borrower_totals = (
        warehouse.loans.join(loan_totals, "loan_id", "left")
        .groupBy("borrower_id")
        .agg(
            F.count("*").alias("loan_count"),
            F.min("date_of_release").alias("first_release"),
            F.max("date_of_release").alias("last_release"),
            F.sum("loan_amount").alias("borrowed"),
            F.sum("paid_to_date").alias("paid"),
            F.sum("amount_at_risk").alias("overdue"),
            F.sum("balance").alias("balance"),
        )
    )
    return warehouse.borrowers.join(borrower_totals, "borrower_id", "left").select(
        "borrower_id",
        "state",
        zeroifnull("loan_count").alias("loan_count"),
        "first_release",
        "last_release",
        zero_if_null("borrowed", PRINCIPAL_TOTAL).alias("borrowed"),
        *(zero_if_null(name).alias(name) for name in ("paid", "overdue", "balance")),
    )


def borrower_payment_behaviour(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each borrower's payment timeliness for the instalments due by `as_of`.

    The mean, the exact median and the maximum delay include the instalments paid on time.
    """
    warehouse = Warehouse(spark, location)
    delay = col("delay")
    settled = col("settled")
    count = col("count")
    # Compute the median from counts per delay, so its state doesn't grow with the instalment count.
    return (
        settle_instalments(warehouse.schedule, warehouse.payments, as_of)
        .filter(col("day") <= as_of)
        .groupBy("loan_id", "delay")
        .agg(F.count("*").alias("count"), F.count("settled_on").alias("settled"))
        .join(warehouse.loans.filter(col("borrower_id").isNotNull()), "loan_id")
        .groupBy("borrower_id")
        .agg(
            F.sum(count).alias("due_count"),
            F.sum(when(delay == 0, settled).otherwise(0)).alias("on_time_count"),
            F.sum(when(delay > 0, settled).otherwise(0)).alias("late_count"),
            F.sum(count - settled).alias("open_count"),
            safe_divide(F.sum(delay * count), F.sum(count)).alias("mean_delay"),
            percentile(delay, 0.5, count).alias("median_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def exposure_concentration(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Rank borrowers by outstanding balance, with individual and cumulative portfolio shares."""
    warehouse = Warehouse(spark, location)
    exposures = (
        loan_totals_as_of(
            build_ledger_entries(warehouse.schedule, warehouse.payments), as_of
        )
        .filter(col("balance") > 0)
        .join(warehouse.loans.filter(col("borrower_id").isNotNull()), "loan_id")
        .groupBy("borrower_id")
        .agg(total("balance").alias("exposure"))
    )
    ranking_spec = CumulativeSpec(
        ["largest_first", "borrower_id"],
        totals={"exposure_rank": lit(1), "so_far": col("exposure")},
    )
    ranked_df = apply_cumulative_steps(
        exposures.withColumn("largest_first", -col("exposure")), None, ranking_spec
    )
    total_exposure = ranked_df.select(F.sum("exposure")).scalar()
    return ranked_df.select(
        "borrower_id",
        "exposure",
        "exposure_rank",
        safe_divide(col("exposure"), total_exposure).alias("book_share"),
        safe_divide(col("so_far"), total_exposure).alias("cumulative_share"),
    )
