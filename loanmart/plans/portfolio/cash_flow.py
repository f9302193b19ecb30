"""Cash flow reports: historical collections, reporting lag and expected inflows."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    month,
    when,
    year,
)

from loanmart.defaults import REPORT_DATE
from loanmart.functions.dates import month_start, calendar_months_between, to_utc_date
from loanmart.functions.money import (
    MONEY,
    clip_at_zero,
    zero_if_null,
    safe_divide,
    total,
)
from loanmart.operators.ledger import build_ledger_entries, loan_totals_as_of
from loanmart.operators.sieve import prefilter_by_keys
from loanmart.sources.warehouse import Warehouse


def monthly_payments(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate payments by calendar month, with month-over-month change and year-to-date total."""
    monthly_totals = (
        Warehouse(spark, location)
        .payments.filter(col("date_paid").isNotNull())
        .groupBy(month_start("date_paid").alias("paid_month"))
        .agg(
            count("*").alias("payment_count"),
            count_distinct("loan_id").alias("paying_loans"),
            total("amount_paid").alias("paid_total"),
        )
    )
    # These windows process only one row per month.
    month_index = year("paid_month") * 12 + month("paid_month")
    prev_month_total = F.sum("paid_total").over(
        Window.orderBy(month_index).rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy(year("paid_month")).orderBy("paid_month")
    return monthly_totals.withColumns(
        {
            "monthly_change": (col("paid_total") - zero_if_null(prev_month_total)).cast(
                MONEY
            ),
            "year_to_date": F.sum("paid_total").over(ytd_window).cast(MONEY),
        }
    )


def late_payment_restatement(spark: SparkSession, location: str) -> DataFrame:
    """Report how late-arriving payment records restated each month's collections.

    `lag_months` is the calendar months from payment to load. `amount_known` is what a report would
    have shown for the month at that lag, and `share_known` is its share of the final total.
    """
    lag_months = greatest(
        calendar_months_between(to_utc_date("created_at"), "date_paid"), lit(0)
    )
    month_window = Window.partitionBy("paid_month")
    return (
        Warehouse(spark, location)
        .payments.filter(col("date_paid").isNotNull() & col("created_at").isNotNull())
        .groupBy(
            month_start("date_paid").alias("paid_month"), lag_months.alias("lag_months")
        )
        .agg(count("*").alias("payment_count"), total("amount_paid").alias("amount"))
        .withColumn(
            "amount_known",
            F.sum("amount").over(month_window.orderBy("lag_months")).cast(MONEY),
        )
        .withColumn(
            "share_known",
            safe_divide(col("amount_known"), F.sum("amount").over(month_window)),
        )
    )


def expected_cash_flow(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Project scheduled collections per month after `as_of`, net of prepayments.

    A loan's credit is applied to its next instalments, earliest first. Arrears are excluded.
    """
    warehouse = Warehouse(spark, location)
    is_future = col("day") > as_of
    cumulative_window = Window.partitionBy("loan_id").orderBy("due_month")
    # Past entries collapse into one row with a null month, which sorts first and seeds the running sum.
    shortfall = F.sum(col("due") - col("paid")).over(cumulative_window)
    return (
        build_ledger_entries(warehouse.schedule, warehouse.payments)
        .filter(~is_future | col("due").isNotNull())
        .groupBy("loan_id", when(is_future, month_start("day")).alias("due_month"))
        .agg(total("due").alias("due"), total("paid").alias("paid"))
        .withColumn("open", least("due", clip_at_zero(shortfall)))
        .filter(col("due_month").isNotNull())
        .groupBy("due_month")
        .agg(
            total("due").alias("scheduled_amount"),
            total(col("due") - col("open")).alias("prepaid_amount"),
            total("open").alias("expected_amount"),
            count_if(col("open") > 0).alias("open_loans"),
        )
    )


def maturing_loans(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE, within_days: int = 90
) -> DataFrame:
    """Return loans maturing from `as_of` to `within_days` later, with their outstanding balance."""
    warehouse = Warehouse(spark, location)
    end_date = as_of + timedelta(days=within_days)
    maturing_df = warehouse.loans.filter(col("maturity_date").between(as_of, end_date))
    entries = prefilter_by_keys(
        build_ledger_entries(warehouse.schedule, warehouse.payments),
        maturing_df,
        "loan_id",
    )
    return maturing_df.join(
        loan_totals_as_of(entries, as_of), "loan_id", "left"
    ).select(
        "loan_id",
        "borrower_id",
        "maturity_date",
        "loan_amount",
        datediff("maturity_date", lit(as_of)).alias("days_to_maturity"),
        zero_if_null("balance").alias("balance"),
    )
