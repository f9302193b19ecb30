"""Pairwise portfolio-at-risk (PAR) report: each schedule row joined to its loan's later payments.

Amounts paid are ignored. A loan paid on time therefore still appears, since its second payment
comes after its first due date, while a loan with no payments does not. See `history` and
`standing` for arrears based on the amount actually owed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from loanmart.operators.late_pairs import late_pair_totals, list_late_pairs
from loanmart.operators.skew import HotKeys, SaltedPairJoin, skew_aware_join
from loanmart.sources.warehouse import Warehouse


def par_report(spark: SparkSession, location: str) -> DataFrame:
    """Return each late pair's PAR days and its loan's total amount at risk, sorted by loan and days.

    A loan with a late pair also gets a row with null days for each pair with an undated payment.
    The total counts a schedule row once for every later payment.
    """
    warehouse = Warehouse(spark, location)
    return list_late_pairs(warehouse.loans, warehouse.schedule, warehouse.payments)


def par_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Return the report's detail rows: each schedule row joined to each later or undated payment.

    For a loan with no payments, each schedule row appears once with null payment columns.
    """
    warehouse = Warehouse(spark, location)
    schedule = warehouse.schedule.drop("created_at").filter(col("loan_id").isNotNull())
    payments = warehouse.payments
    loans = warehouse.loans.select("loan_id", "loan_amount")
    enriched_schedule = skew_aware_join(
        schedule, loans, HotKeys.of(schedule, "loan_id"), ["schedule_id"], "inner"
    )
    paid_on = col("date_paid")
    due_on = col("expected_payment_date")
    return (
        SaltedPairJoin.of(schedule, payments, "loan_id")
        .join(enriched_schedule, payments, "schedule_id", "payment_id", "left")
        .filter(paid_on.isNull() | (paid_on > due_on))
        .select(
            "loan_id",
            "loan_amount",
            "schedule_id",
            "expected_payment_date",
            "expected_payment_amount",
            "payment_id",
            "date_paid",
            "amount_paid",
            datediff(paid_on, due_on).alias("par_days"),
        )
    )


def par_loan_totals(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate the report to one row per loan, for portfolios too large to list every pair."""
    warehouse = Warehouse(spark, location)
    return late_pair_totals(warehouse.loans, warehouse.schedule, warehouse.payments)
