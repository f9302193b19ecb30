"""Join loans to their borrowers' regions and aggregate measures by region."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.operators.skew import HotKeys, skew_aware_join


def with_address(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Add the borrower's `state`, `city` and `zip_code` to each loan, or nulls if unmatched."""
    addresses = borrowers.select("borrower_id", "state", "city", "zip_code")
    return skew_aware_join(
        loans, addresses, HotKeys.of(loans, "borrower_id"), ["loan_id"]
    )


def sum_by_state(
    facts: DataFrame,
    loans: DataFrame,
    borrowers: DataFrame,
    period_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Sum the measures of a fact table with a `loan_id` column by `state` and period.

    The state is null if the loan or its borrower isn't found. Rows are pre-aggregated before each
    join to avoid skew, so even the largest loan or borrower contributes only one row per period.
    """
    sums = [F.sum(name).alias(name) for name in measures]
    return (
        facts.groupBy("loan_id", period_col)
        .agg(*sums)
        .join(loans.select("loan_id", "borrower_id"), "loan_id", "left")
        .groupBy("borrower_id", period_col)
        .agg(*sums)
        .join(borrowers.select("borrower_id", "state"), "borrower_id", "left")
        .groupBy("state", period_col)
        .agg(*sums)
    )
