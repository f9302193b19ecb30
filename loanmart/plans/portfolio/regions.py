"""Lending and collections by borrower region.

State and city names are not normalized. Null is treated as a separate region, which also includes
rows with no matching loan or borrower. Facts are pre-aggregated per loan and then per borrower
before each join, so large loans and borrowers don't skew the joins.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from loanmart.defaults import REPORT_DATE
from loanmart.functions.cells import folded
from loanmart.functions.dates import month_start
from loanmart.functions.money import PRINCIPAL_TOTAL, zero_if_null, safe_divide, total
from loanmart.operators.ledger import counted_payments, build_ledger_entries
from loanmart.operators.regions import sum_by_state
from loanmart.operators.unions import union_all
from loanmart.sources.warehouse import Warehouse

# 2 ** 14 HyperLogLog registers give a distinct count with a standard error below 1%.
_SKETCH_BITS = 14


def loans_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate loan count, borrower count and principal at each `level`: total, state and city."""
    warehouse = Warehouse(spark, location)
    city_totals = (
        warehouse.loans.groupBy("borrower_id")
        .agg(count("*").alias("loans"), F.sum("loan_amount").alias("amount"))
        .join(warehouse.borrowers, "borrower_id", "left")
        .groupBy("state", "city")
        .agg(
            F.sum("loans").alias("loans"),
            count("borrower_id").alias("borrowers"),
            F.sum("amount").alias("amount"),
        )
    )
    measures = [
        zeroifnull(F.sum("loans")).alias("loan_count"),
        zeroifnull(F.sum("borrowers")).alias("borrower_count"),
        total("amount", PRINCIPAL_TOTAL).alias("loan_amount_total"),
    ]
    grouping_sets = {"city": ["state", "city"], "state": ["state"], "total": []}
    total_loan_count = warehouse.loans.select(count("*")).scalar()
    return union_all(
        city_totals.groupBy(*keys).agg(*measures).select(lit(level).alias("level"), "*")
        for level, keys in grouping_sets.items()
    ).withColumn("loan_share", safe_divide(col("loan_count"), total_loan_count))


def payments_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate all payments, including undated ones, by the borrower's state and city."""
    warehouse = Warehouse(spark, location)
    rollup_measures = [
        F.sum("payment_count").alias("payment_count"),
        total("paid_total").alias("paid_total"),
        F.max("last_paid_on").alias("last_paid_on"),
    ]
    return (
        warehouse.payments.groupBy("loan_id")
        .agg(
            count("*").alias("payment_count"),
            F.sum("amount_paid").alias("paid_total"),
            F.max("date_paid").alias("last_paid_on"),
        )
        .join(warehouse.loans, "loan_id", "left")
        .groupBy("borrower_id")
        .agg(*rollup_measures, count("*").alias("paying_loans"))
        .join(warehouse.borrowers, "borrower_id", "left")
        .groupBy("state", "city")
        .agg(
            *rollup_measures,
            F.sum("paying_loans").alias("paying_loans"),
            count("borrower_id").alias("paying_borrowers"),
        )
        .select(
            "state",
            "city",
            "payment_count",
            "paying_loans",
            "paying_borrowers",
            "paid_total",
            "last_paid_on",
        )
    )


def origination_cube(spark: SparkSession, location: str) -> DataFrame:
    """Build a cube of lending volume and pricing by release year, state and payment frequency.

    `totalled` is the grouping id, a bitmask of the rolled-up dimensions: 4 for the year, 2 for the
    state and 1 for the frequency. `weighted_rate` is the principal-weighted average interest rate.
    """
    warehouse = Warehouse(spark, location)
    amount = col("loan_amount")
    rate = col("interest_rate")
    weight = when((amount > 0) & rate.isNotNull(), amount)
    return (
        warehouse.loans.groupBy(
            "borrower_id",
            year("date_of_release").alias("release_year"),
            folded(col("payment_frequency")).alias("frequency"),
        )
        .agg(
            count("*").alias("loans"),
            F.sum(amount).alias("amount"),
            F.sum("downpayment").alias("downpayment"),
            F.sum("term").alias("term_sum"),
            count("term").alias("term_count"),
            F.sum(weight * rate).alias("weighted_rates"),
            F.sum(weight).alias("weights"),
        )
        .join(warehouse.borrowers, "borrower_id", "left")
        .cube("release_year", "state", "frequency")
        .agg(
            grouping_id().cast("int").alias("totalled"),
            struct(
                F.sum("loans").alias("loan_count"),
                total("amount", PRINCIPAL_TOTAL).alias("loan_amount_total"),
                total("downpayment", PRINCIPAL_TOTAL).alias("downpayment_total"),
                safe_divide(F.sum("term_sum"), F.sum("term_count")).alias("mean_term"),
                safe_divide(F.sum("weighted_rates"), F.sum("weights")).alias(
                    "weighted_rate"
                ),
            ).alias("measures"),
        )
        .select("totalled", "release_year", "state", "frequency", "measures.*")
    )


def collection_rate(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the monthly and cumulative ratio of amount paid to amount due for each state."""
    warehouse = Warehouse(spark, location)
    entries = (
        build_ledger_entries(warehouse.schedule, warehouse.payments)
        .filter(col("day") <= as_of)
        .withColumn("month_start", month_start("day"))
    )
    cumulative_window = Window.partitionBy("state").orderBy("month_start")
    due = zero_if_null("due")
    paid = zero_if_null("paid")
    return sum_by_state(
        entries, warehouse.loans, warehouse.borrowers, "month_start", ["due", "paid"]
    ).select(
        "state",
        "month_start",
        due.alias("due_amount"),
        paid.alias("paid_amount"),
        safe_divide(paid, due).alias("collection_rate"),
        safe_divide(
            F.sum(paid).over(cumulative_window), F.sum(due).over(cumulative_window)
        ).alias("cumulative_rate"),
    )


def approx_active_payers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct paying borrowers by state and month, by state, by month, and overall.

    One HyperLogLog sketch is built per state and month. The other levels merge those sketches,
    avoiding another pass over the borrowers. `payment_count` is exact.
    """
    warehouse = Warehouse(spark, location)
    payment_count = F.sum("payment_count").alias("payment_count")
    level = lit(["state_month", "state", "month", "total"])[grouping_id().cast("int")]
    return (
        counted_payments(warehouse.payments)
        .filter(col("paid") > 0)
        .groupBy("loan_id", month_start("day").alias("paid_month"))
        .agg(count("*").alias("payment_count"))
        .join(warehouse.loans, "loan_id")
        .groupBy("borrower_id", "paid_month")
        .agg(payment_count)
        .join(warehouse.borrowers, "borrower_id")
        .groupBy("state", "paid_month")
        .agg(
            payment_count,
            hll_sketch_agg(xxhash64("borrower_id"), _SKETCH_BITS).alias("seen"),
        )
        .cube("state", "paid_month")
        .agg(
            level.alias("level"),
            payment_count,
            hll_sketch_estimate(hll_union_agg("seen")).alias("payers"),
        )
        .select("level", "state", "paid_month", "payment_count", "payers")
    )
