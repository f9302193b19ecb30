"""Arrears as of the report date.

`loanmart.operators.ledger` defines instalments, the amount at risk, balances and days past due.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    least,
    lit,
    struct,
    when,
)

from loanmart.defaults import REPORT_DATE
from loanmart.functions.money import MONEY, zero_if_null, safe_divide, total
from loanmart.operators.ledger import (
    counted_payments,
    select_instalments,
    build_ledger_entries,
    loan_positions_as_of,
    loan_totals_as_of,
)
from loanmart.operators.regions import sum_by_state, with_address
from loanmart.operators.settlement import with_cumulative_due
from loanmart.operators.skew import HotKeys
from loanmart.operators.unions import union_all
from loanmart.sources.warehouse import Warehouse

# Inclusive upper bound of each aging bucket, in days. Older debt falls into `over_180`.
_AGE_BUCKETS = {"0_30": 30, "31_60": 60, "61_90": 90, "91_180": 180}


def overdue_loans(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """List overdue loans for collections, with amount, days past due, borrower and last payment.

    Loans with no payments are included.
    """
    warehouse = Warehouse(spark, location)
    entries = build_ledger_entries(warehouse.schedule, warehouse.payments).filter(
        col("day") <= as_of
    )
    overdue = loan_positions_as_of(entries, as_of).filter(col("amount_at_risk") > 0)
    return overdue.join(
        with_address(warehouse.loans, warehouse.borrowers), "loan_id"
    ).select(
        "loan_id",
        "borrower_id",
        "state",
        "city",
        col("amount_at_risk").alias("overdue_amount"),
        col("oldest_unpaid").alias("oldest_due_date"),
        "days_past_due",
        "last_paid_on",
    )


def portfolio_at_risk(
    spark: SparkSession,
    location: str,
    as_of: date = REPORT_DATE,
    thresholds: Sequence[int] = (0, 30, 60, 90),
) -> DataFrame:
    """Return the share of outstanding balance on loans whose days past due exceed each threshold."""
    warehouse = Warehouse(spark, location)
    positions = loan_positions_as_of(
        build_ledger_entries(warehouse.schedule, warehouse.payments), as_of
    )
    threshold_metrics = [
        struct(
            lit(days).alias("threshold_days"),
            count_if(col("days_past_due") > days).alias("loans_at_risk"),
            total(when(col("days_past_due") > days, col("balance"))).alias(
                "balance_at_risk"
            ),
            total("balance").alias("total_balance"),
        )
        for days in thresholds
    ]
    return (
        positions.filter(col("scheduled") > 0)
        .agg(array(*threshold_metrics).alias("lines"))
        .select(inline("lines"))
        .withColumn(
            "par_ratio", safe_divide(col("balance_at_risk"), col("total_balance"))
        )
    )


def payment_gap(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare each loan's expected and paid amounts to date. Prepayment gives a negative gap."""
    warehouse = Warehouse(spark, location)
    entries = build_ledger_entries(warehouse.schedule, warehouse.payments).filter(
        col("day") <= as_of
    )
    expected = zero_if_null("due_to_date")
    paid = zero_if_null("paid_to_date")
    return warehouse.loans.join(
        loan_totals_as_of(entries, as_of), "loan_id", "left"
    ).select(
        "loan_id",
        expected.alias("expected_to_date"),
        paid.alias("paid_to_date"),
        (expected - paid).cast(MONEY).alias("gap"),
        safe_divide(paid, expected).alias("paid_ratio"),
    )


def arrears_aging(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate the unpaid amounts of instalments due to date by borrower state and aging bucket."""
    warehouse = Warehouse(spark, location)
    instalments = select_instalments(warehouse.schedule).filter(col("day") <= as_of)
    # Represent each loan's total paid as one negative instalment whose null date sorts first.
    credits = (
        counted_payments(warehouse.payments)
        .filter(col("day") <= as_of)
        .groupBy("loan_id")
        .agg((-F.sum("paid")).alias("due"))
        .filter(col("due") < 0)
    )
    age = datediff(lit(as_of), "day")
    buckets = [when(age <= max_days, name) for name, max_days in _AGE_BUCKETS.items()]
    aging_by_loan = (
        with_cumulative_due(
            union_all([instalments, credits]), HotKeys.of(instalments, "loan_id")
        )
        .filter(col("due_so_far") > 0)
        .groupBy("loan_id", coalesce(*buckets, lit("over_180")).alias("bucket"))
        .agg(
            count("*").alias("instalment_count"),
            lit(1).alias("loan_count"),
            F.sum(least("due", "due_so_far").cast(MONEY)).alias("unpaid_amount"),
        )
    )
    measures = ["instalment_count", "loan_count", "unpaid_amount"]
    aging_by_state = sum_by_state(
        aging_by_loan, warehouse.loans, warehouse.borrowers, "bucket", measures
    )
    return aging_by_state.withColumn("unpaid_amount", col("unpaid_amount").cast(MONEY))
