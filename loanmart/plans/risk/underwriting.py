"""Underwriting checks on borrowers at loan release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanmart.operators.borrower_arrears import get_borrower_arrears_at_release
from loanmart.operators.ledger import build_ledger_entries
from loanmart.sources.warehouse import Warehouse


def lending_while_overdue(spark: SparkSession, location: str) -> DataFrame:
    """Find loans whose borrower was overdue on at least one other loan the day before release."""
    warehouse = Warehouse(spark, location)
    arrears = get_borrower_arrears_at_release(
        warehouse.loans, build_ledger_entries(warehouse.schedule, warehouse.payments)
    )
    return arrears.filter(col("overdue_loans") > 0).drop("due_to_date")
