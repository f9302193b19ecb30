"""Portfolio runoff and renewal: repayments, write-offs, prepayments and repeat lending.

`loanmart.operators.ledger` defines instalments, valid payments and balances.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    last,
    last_day,
    lead,
    least,
    lit,
    percentile,
    struct,
    when,
)

from loanmart.defaults import FIRST_MONTH, REPORT_DATE
from loanmart.functions.dates import month_ends, month_start
from loanmart.functions.money import clip_at_zero, safe_divide, total
from loanmart.operators.ledger import (
    build_daily_ledger,
    build_ledger_entries,
    validity_bounds,
)
from loanmart.operators.unions import union_all
from loanmart.sources.warehouse import Warehouse


def book_roll_forward(
    spark: SparkSession,
    location: str,
    since: date = FIRST_MONTH,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Reconcile the outstanding balance from each month end to the next.

    A loan is added in its release month with all its instalments, and removed at the first month end
    by which it is written off. So `opening` + `added` = `repaid` + `written_off` + `closing`.
    Payments received on a loan after its removal are reported as `recovered`.
    """
    warehouse = Warehouse(spark, location)
    write_offs = (
        warehouse.actions.filter(col("action_type") == "write_off")
        .groupBy("loan_id")
        .agg(F.min("action_date").alias("written_off_on"))
    )
    month_end = col("month_end")
    written_off_on = col("written_off_on")
    is_new = month_end == last_day("date_of_release")
    is_written_off = coalesce(written_off_on <= month_end, lit(False))
    is_prior_write_off = (
        is_written_off & ~is_new & (written_off_on < month_start(month_end))
    )
    scheduled = col("scheduled")
    balance = col("balance")
    start_balance = when(is_new, scheduled).otherwise(
        clip_at_zero(scheduled - col("paid_before"))
    )
    line_items = {
        "opening": when(~is_new & ~is_prior_write_off, start_balance),
        "added": when(is_new, start_balance),
        "repaid": when(~is_prior_write_off, start_balance - balance),
        "written_off": when(is_written_off & ~is_prior_write_off, balance),
        "closing": when(~is_written_off, balance),
        "recovered": when(is_prior_write_off, start_balance - balance),
    }
    monthly_ledger = _loan_months(
        warehouse.loans,
        build_ledger_entries(warehouse.schedule, warehouse.payments),
        since,
        as_of,
    )
    month_end_dates = explode(month_ends(lit(since), lit(as_of))).alias("month_end")
    date_spine = spark.range(1, numPartitions=1).select(month_end_dates)
    return (
        union_all(
            [
                monthly_ledger.join(write_offs, "loan_id", "left").withColumns(
                    line_items
                ),
                date_spine,
            ]
        )
        .groupBy("month_end")
        .agg(*(total(name).alias(name) for name in line_items))
    )


def prepayment_speed(
    spark: SparkSession,
    location: str,
    since: date = FIRST_MONTH,
    as_of: date = REPORT_DATE,
    near_days: int = 30,
) -> DataFrame:
    """Compute the monthly share of the prepayable balance repaid, and count loans that cleared it.

    A loan's prepayable balance is the unpaid portion of the instalments due more than `near_days`
    after month end. The pool consists of loans released in earlier months that start the month
    with a positive prepayable balance. `annual_rate` is the monthly rate compounded over a year.
    """
    warehouse = Warehouse(spark, location)
    day = col("day")
    # Shift due dates `near_days` earlier, so `due_to_date` also includes near-term instalments.
    shifted_day = when(col("due").isNull(), day).otherwise(date_sub(day, near_days))
    entries = build_ledger_entries(warehouse.schedule, warehouse.payments).withColumn(
        "day", shifted_day
    )

    def prepayable_balance(paid_column: str) -> Column:
        return clip_at_zero(col("scheduled") - greatest("due_to_date", paid_column))

    start_balance = prepayable_balance("paid_before")
    end_balance = prepayable_balance("paid_to_date")
    return (
        _loan_months(warehouse.loans, entries, since, as_of)
        .filter((col("month_end") > last_day("date_of_release")) & (start_balance > 0))
        .groupBy(month_start("month_end").alias("month_start"))
        .agg(
            count("*").alias("pool_loans"),
            total(start_balance).alias("open_balance"),
            total(clip_at_zero(start_balance - end_balance)).alias("prepaid_amount"),
            count_if(end_balance == 0).alias("closed_early"),
        )
        .withColumn(
            "monthly_rate", safe_divide(col("prepaid_amount"), col("open_balance"))
        )
        .withColumn("annual_rate", 1 - (1 - col("monthly_rate")) ** 12)
    )


def borrower_retention(
    spark: SparkSession,
    location: str,
    as_of: date = REPORT_DATE,
    within_days: int = 180,
) -> DataFrame:
    """Compute loan payoffs, borrower retention and median days to renewal for each month.

    A loan is paid off on the first day its payments cover all its instalments. It is renewed if
    another loan to the same borrower is released on that day or up to `within_days` later. Only
    months ending at least `within_days` before `as_of` are included.
    """
    warehouse = Warehouse(spark, location)
    loans = warehouse.loans.filter(col("borrower_id").isNotNull())
    day = col("day")
    release_date = col("date_of_release")
    payoffs = (
        build_daily_ledger(build_ledger_entries(warehouse.schedule, warehouse.payments))
        .filter((col("scheduled") > 0) & (col("balance") == 0))
        .groupBy("loan_id")
        .agg(F.min(day).alias("day"))
        .filter(datediff(lit(as_of), last_day(day)) >= within_days)
        .join(loans, "loan_id")
        .groupBy(
            "borrower_id",
            day,
            when(release_date >= day, release_date).alias("own_release"),
        )
        .agg(count("*").alias("paid_off"))
    )
    days_to_renewal = datediff("renewed_on", day)
    paid_off = col("paid_off")
    is_renewed = days_to_renewal <= within_days
    borrower_count = countDistinct("borrower_id")
    returning_count = countDistinct(when(is_renewed, col("borrower_id")))
    return (
        _with_renewal_date(payoffs, loans)
        .groupBy(month_start(day).alias("payoff_month"))
        .agg(
            F.sum(paid_off).alias("paid_off_loans"),
            borrower_count.alias("borrower_count"),
            F.sum(when(is_renewed, paid_off).otherwise(0)).alias("renewed_loans"),
            returning_count.alias("returning_borrowers"),
            safe_divide(returning_count, borrower_count).alias("retention_rate"),
            percentile(when(is_renewed, days_to_renewal), 0.5, paid_off).alias(
                "median_wait"
            ),
        )
    )


def _loan_months(
    loans: DataFrame, entries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each released loan's ledger at every `month_end` since release, with `paid_before`."""
    released_loans = loans.select("loan_id", "date_of_release").filter(
        col("date_of_release") <= end_date
    )
    events = union_all([entries, released_loans.toDF("loan_id", "day")])
    month_bucket = last_day(least("day", date_add(lit(end_date), 1)))
    paid_in_month = when(col("day") == col("month_end"), col("paid")).otherwise(0)
    return (
        build_daily_ledger(events.withColumn("day", month_bucket))
        .join(released_loans, "loan_id")
        .withColumn(
            "month_end", explode(month_ends(*validity_bounds(start_date, end_date)))
        )
        .filter(col("month_end") >= col("date_of_release"))
        .withColumn("paid_before", col("paid_to_date") - paid_in_month)
    )


def _with_renewal_date(payoffs: DataFrame, loans: DataFrame) -> DataFrame:
    """Add `renewed_on`: the earliest release of the borrower's other loans on or after the payoff.

    Both inputs are pre-aggregated by borrower and day, which keeps window partitions small even for
    the largest borrower.
    """
    borrower_window = Window.partitionBy("borrower_id").orderBy("day")
    other_release_date = when(col("count") > 1, col("day")).otherwise(
        lead("day").over(borrower_window)
    )
    releases = (
        loans.groupBy("borrower_id", col("date_of_release").alias("day"))
        .count()
        .select(
            "borrower_id",
            "day",
            struct("day", other_release_date.alias("other")).alias("release"),
        )
    )
    backward_fill_window = (
        Window.partitionBy("borrower_id")
        .orderBy(desc("day"), "paid_off")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_own_release = col("next.day") == col("own_release")
    return (
        union_all([payoffs, releases])
        .withColumn(
            "next", last("release", ignorenulls=True).over(backward_fill_window)
        )
        .filter(col("paid_off").isNotNull())
        .withColumn(
            "renewed_on",
            when(is_own_release, col("next.other")).otherwise(col("next.day")),
        )
    )
