"""Tables for BI tools, partitioned by month so that each partition can be refreshed independently.

Both jobs write to `target`, which defaults to a new path in the shared work directory, then read
back and return the full table. Only the requested month partitions are overwritten.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, date_format, lag, least, lit

from loanmart.defaults import FIRST_MONTH, REPORT_DATE
from loanmart.functions.dates import last_of_month, month_ends_between
from loanmart.functions.money import MONEY
from loanmart.operators.ledger import build_ledger_entries, month_end_positions
from loanmart.operators.regions import with_address
from loanmart.operators.skew import HotKeys, skew_aware_join
from loanmart.runtime import new_work_path
from loanmart.sources.monthly import publish_months
from loanmart.sources.warehouse import Warehouse

_UNKNOWN_MONTH = "unknown"


def payment_star_export(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Publish payments enriched with loan and borrower attributes, partitioned by `paid_month`.

    Months are formatted like `2024-07`. Payments with a null date go to the `unknown` partition.
    """
    warehouse = Warehouse(spark, location)
    payments = warehouse.payments.select(
        "payment_id",
        "loan_id",
        "amount_paid",
        "date_paid",
        coalesce(date_format("date_paid", "yyyy-MM"), lit(_UNKNOWN_MONTH)).alias(
            "paid_month"
        ),
    )
    if months is not None:
        payments = payments.filter(_payment_month_filter(months))
    loans = warehouse.loans.select(
        "loan_id", "borrower_id", "date_of_release", "loan_amount", "payment_frequency"
    )
    attributes = with_address(loans, warehouse.borrowers)
    facts = skew_aware_join(
        payments, attributes, HotKeys.of(payments, "loan_id"), ["payment_id"]
    ).select(*payments.columns, *attributes.drop("loan_id").columns)
    return publish_months(
        facts, target or new_work_path(spark, "payments"), "paid_month", months
    )


def loan_month_snapshot(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    since: date = FIRST_MONTH,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Publish a snapshot with one row per open loan and month end from `since` through `as_of`.

    A loan is in the snapshot from its first due date through the month in which it is paid off.
    """
    warehouse = Warehouse(spark, location)
    entries = build_ledger_entries(warehouse.schedule, warehouse.payments)
    loan_window = Window.partitionBy("loan_id").orderBy("month_end")
    snapshot = (
        month_end_positions(entries, last_of_month(since, -1), as_of)
        .withColumns(
            {
                "due_before": lag("due_to_date", default=0).over(loan_window),
                "paid_before": lag("paid_to_date", default=0).over(loan_window),
            }
        )
        .filter((col("month_end") >= since) & (col("due_to_date") > 0))
        .filter(col("scheduled") > least("paid_before", "paid_to_date"))
        .select(
            "loan_id",
            "month_end",
            (col("due_to_date") - col("due_before")).cast(MONEY).alias("due_in_month"),
            (col("paid_to_date") - col("paid_before"))
            .cast(MONEY)
            .alias("paid_in_month"),
            "amount_at_risk",
            "balance",
            "days_past_due",
        )
    )
    closed_months = [day.isoformat() for day in month_ends_between(since, as_of)]
    return publish_months(
        snapshot, target or new_work_path(spark, "snapshot"), "month_end", closed_months
    )


def _payment_month_filter(months: Sequence[str]) -> Column:
    """Build a month filter from `date_paid` ranges to allow Parquet predicate pushdown."""
    date_paid = col("date_paid")
    predicate = lit(False)
    for month in months:
        if month == _UNKNOWN_MONTH:
            predicate |= date_paid.isNull()
        else:
            first_day = date.fromisoformat(f"{month}-01")
            predicate |= date_paid.between(first_day, last_of_month(first_day))
    return predicate
