"""Forecast collections from repayment schedules and the payment history of each arrears stage.

A loan's expected payment is a linear combination of the amount due that month and its current
arrears. The two coefficients are fitted by least squares for each stage and forecast horizon. Both
the fit and the forecast need only sums over loans, so they share a single pass over the data.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    greatest,
    inline,
    lead,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from loanmart.defaults import REPORT_DATE
from loanmart.functions.dates import first_of_month, last_of_month
from loanmart.functions.money import total
from loanmart.operators.ledger import (
    arrears_stage,
    build_ledger_entries,
    month_end_positions,
)
from loanmart.operators.regions import with_address
from loanmart.operators.unions import union_all
from loanmart.sources.warehouse import Warehouse

_CUTOFF = last_of_month(REPORT_DATE, -3)

# Shrinks fits with little or no history towards 1 for dues and 0 for arrears. In currency units.
_PRIOR_WEIGHT = 1.0

# The column pairs whose summed products form the normal equations.
_MOMENTS = (
    ("due", "due"),
    ("due", "arrears"),
    ("due", "paid"),
    ("arrears", "arrears"),
    ("arrears", "paid"),
)


def collections_forecast(
    spark: SparkSession,
    location: str,
    cutoff: date = _CUTOFF,
    months: int = 3,
    history_months: int = 15,
) -> DataFrame:
    """Return forecast and actual collections per state for the `months` after `cutoff`.

    Covers loans released by `cutoff`, a month end. Later payments don't affect the forecast.
    """
    if cutoff != last_of_month(cutoff):
        raise ValueError(f"the cutoff must be a month end, not {cutoff}")
    warehouse = Warehouse(spark, location)
    examples = _build_forecast_examples(
        warehouse, last_of_month(cutoff, -history_months), cutoff, months
    )

    total_owed = col("due") + col("arrears")
    is_training = (add_months("month_end", "ahead") <= cutoff) & (total_owed > 0)
    is_at_cutoff = col("month_end") == cutoff
    # Divide by the amount owed so a loan's influence is linear in that amount, not quadratic.
    sums = examples.groupBy("state", "stage", "ahead").agg(
        *(
            F.sum(when(is_training, col(a) * col(b) / total_owed)).alias(a + b)
            for a, b in _MOMENTS
        ),
        *(
            F.sum(when(is_at_cutoff, col(a))).alias(a)
            for a in ("due", "arrears", "paid")
        ),
    )
    due_coef, arrears_coef = _fit_coefficients()
    expected = col("due") * due_coef + col("arrears") * arrears_coef
    month_start = add_months(lit(first_of_month(cutoff)), "ahead")
    return (
        sums.withColumn("forecast", greatest(expected, lit(0)))
        .groupBy("state", month_start.alias("month_start"))
        .agg(
            total("paid").alias("actual_amount"),
            F.sum("forecast").alias("forecast_amount"),
        )
    )


def _build_forecast_examples(
    warehouse: Warehouse, start_date: date, end_date: date, months: int
) -> DataFrame:
    """Return each loan's month-end `stage` and `arrears`, with `due` and `paid` per month `ahead`."""
    loan_window = Window.partitionBy("loan_id").orderBy("month_end")

    def get_monthly_amount(cumulative_col: str, horizon: int) -> Column:
        start, end = (
            lead(cumulative_col, offset).over(loan_window)
            for offset in (horizon - 1, horizon)
        )
        return end - start

    future_months = [
        struct(
            lit(horizon).alias("ahead"),
            get_monthly_amount("due_to_date", horizon).cast("double").alias("due"),
            get_monthly_amount("paid_to_date", horizon).alias("paid"),
        )
        for horizon in range(1, months + 1)
    ]
    loans = warehouse.loans.filter(col("date_of_release") <= end_date)
    # Add an empty entry on the release date so each loan has a position before anything is due.
    releases = loans.select("loan_id", col("date_of_release").alias("day"))
    entries = union_all(
        [build_ledger_entries(warehouse.schedule, warehouse.payments), releases]
    )
    return (
        month_end_positions(entries, start_date, last_of_month(end_date, months))
        .withColumn("coming", array(*future_months))
        .join(with_address(loans, warehouse.borrowers), "loan_id")
        .filter(col("month_end").between(col("date_of_release"), end_date))
        .select(
            "state",
            "month_end",
            arrears_stage().alias("stage"),
            col("amount_at_risk").cast("double").alias("arrears"),
            inline("coming"),
        )
    )


def _fit_coefficients() -> tuple[Column, Column]:
    """Solve the two normal equations for each stage and horizon, pooled over all states."""
    stage_window = Window.partitionBy("stage", "ahead")
    due_due, due_arrears, due_paid, arrears_arrears, arrears_paid = (
        zeroifnull(F.sum(a + b).over(stage_window)) for a, b in _MOMENTS
    )
    due_due, due_paid, arrears_arrears = (
        m + _PRIOR_WEIGHT for m in (due_due, due_paid, arrears_arrears)
    )
    determinant = due_due * arrears_arrears - due_arrears * due_arrears
    due_coef = try_divide(
        due_paid * arrears_arrears - arrears_paid * due_arrears, determinant
    )
    arrears_coef = try_divide(
        arrears_paid * due_due - due_paid * due_arrears, determinant
    )
    return coalesce(due_coef, lit(1)), zeroifnull(arrears_coef)
