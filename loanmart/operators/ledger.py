"""Track the amounts due and paid on each loan over time.

Terms used throughout the library:

- An *instalment* is a schedule row with a loan, a date and a positive amount.
- A payment is *valid* if it has a date and an amount. A negative amount is a reversal.
- The *amount at risk* on a day is the amount due to date minus the amount paid, floored at 0.
- The *balance* is calculated the same way, but includes future instalments.
- Payments cover the oldest debt first. *Days past due* count from the oldest unpaid due date.

Entries are aggregated by loan and day before any window function is applied, so window partition
size is bounded by the number of distinct dates, regardless of how many rows a loan has.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    last_day,
    lead,
    least,
    lit,
    struct,
    when,
)

from loanmart.functions.dates import month_ends
from loanmart.functions.money import MONEY, clip_at_zero, total
from loanmart.operators.sizes import repartition_for_windows
from loanmart.operators.unions import union_all

# Maximum days past due (inclusive) for each delinquency bucket before default.
DELINQUENCY_BUCKETS = {"current": 0, "1_30": 30, "31_60": 60, "61_90": 90}
DEFAULTED = "over_90"
PAID = "paid"


def select_instalments(schedule: DataFrame) -> DataFrame:
    """Return the instalments as `loan_id`, `schedule_id`, `day` and `due`."""
    return schedule.select(
        "loan_id",
        "schedule_id",
        col("expected_payment_date").alias("day"),
        col("expected_payment_amount").alias("due"),
    ).filter(col("loan_id").isNotNull() & col("day").isNotNull() & (col("due") > 0))


def counted_payments(payments: DataFrame) -> DataFrame:
    """Return the valid payments as `loan_id`, `payment_id`, `day` and `paid`."""
    return payments.select(
        "loan_id",
        "payment_id",
        col("date_paid").alias("day"),
        col("amount_paid").alias("paid"),
    ).filter(col("day").isNotNull() & col("paid").isNotNull())


def build_ledger_entries(schedule: DataFrame, payments: DataFrame) -> DataFrame:
    """Union instalments and valid payments as `loan_id`, `day`, and either `due` or `paid`."""
    entries = union_all([select_instalments(schedule), counted_payments(payments)])
    return entries.select("loan_id", "day", "due", "paid")


def sum_by_day(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum `due` and `paid` (0 if none) and compute any `extra_aggs` per loan and day."""
    return entries.groupBy("loan_id", "day").agg(
        total("due").alias("due"), total("paid").alias("paid"), *extra_aggs
    )


def loan_day_window() -> WindowSpec:
    """Return a per-loan window ordered by day. Rows must be unique per loan and day."""
    return Window.partitionBy("loan_id").orderBy("day")


def cumulative_loan_day_window() -> WindowSpec:
    """Return a per-loan window through the current day. Rows must be unique per loan and day."""
    return loan_day_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def days_overdue(day: Column | str) -> Column:
    """Return the days past due on `day`. Requires the `oldest_unpaid` column."""
    return greatest(datediff(day, "oldest_unpaid"), lit(0))


def arrears_stage() -> Column:
    """Return the arrears stage. Requires the `balance` and `days_past_due` columns."""
    buckets = [
        when(col("days_past_due") <= max_days, name)
        for name, max_days in DELINQUENCY_BUCKETS.items()
    ]
    return coalesce(when(col("balance") == 0, PAID), *buckets, lit(DEFAULTED))


def loan_totals_as_of(entries: DataFrame, as_of: date) -> DataFrame:
    """Return `due_to_date`, `paid_to_date`, `amount_at_risk` and `balance` per loan on `as_of`."""
    return _with_amounts_owed(
        entries.groupBy("loan_id").agg(*_cumulative_aggregates(lit(as_of)))
    )


def loan_positions_as_of(entries: DataFrame, as_of: date) -> DataFrame:
    """Return `loan_totals_as_of` plus `oldest_unpaid` (if due), `days_past_due`, `last_paid_on`."""
    day, report_day = col("day"), lit(as_of)
    # Only due dates through the report date need daily granularity.
    bucketed_day = (
        when(day > report_day, date_add(report_day, 1))
        .when(col("due").isNull(), report_day)
        .otherwise(day)
    )
    paid_to_date = F.sum(when(day <= report_day, col("paid"))).over(
        loan_day_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    is_unpaid = (col("due") > 0) & (
        F.sum("due").over(cumulative_loan_day_window()) > paid_to_date
    )
    paid_on = when((day <= report_day) & (col("paid") > 0), day)
    last_paid = F.max("last_paid_on").alias("last_paid_on")
    daily_totals = sum_by_day(
        entries.withColumns({"day": bucketed_day, "last_paid_on": paid_on}), last_paid
    )
    positions = (
        repartition_for_windows(daily_totals, "loan_id")
        .withColumn("unpaid_day", when(is_unpaid & (day <= report_day), day))
        .groupBy("loan_id")
        .agg(
            *_cumulative_aggregates(report_day),
            F.min("unpaid_day").alias("oldest_unpaid"),
            last_paid
        )
    )
    return _with_amounts_owed(positions).withColumn(
        "days_past_due", days_overdue(report_day)
    )


def build_daily_ledger(entries: DataFrame) -> DataFrame:
    """Return one row per loan and day with an entry, valid until `next_day` (null for the last).

    Each row has that day's `due` and `paid`, the loan's total `scheduled` amount, and the
    end-of-day `due_to_date`, `paid_to_date`, `amount_at_risk` and `balance`.
    """
    full_window = loan_day_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _with_amounts_owed(
        repartition_for_windows(sum_by_day(entries), "loan_id").withColumns(
            {
                "next_day": lead("day").over(loan_day_window()),
                "scheduled": F.sum("due").over(full_window).cast(MONEY),
                "due_to_date": F.sum("due")
                .over(cumulative_loan_day_window())
                .cast(MONEY),
                "paid_to_date": F.sum("paid")
                .over(cumulative_loan_day_window())
                .cast(MONEY),
            }
        )
    )


def with_oldest_unpaid(ledger: DataFrame, wanted: Column) -> DataFrame:
    """Filter a daily ledger by the `wanted` condition and add `oldest_unpaid`.

    This is the first due date, past or future, whose cumulative amount due exceeds the row's
    `paid_to_date`. Due dates and matching rows are sorted together by descending cumulative amount
    and processed in one window pass, which avoids a quadratic self-join.
    """
    due_marker = struct(col("due_to_date").alias("level"), lit(True).alias("is_due"))
    paid_marker = struct(col("paid_to_date").alias("level"), lit(False).alias("is_due"))
    markers = ledger.select("*", inline(array(due_marker, paid_marker))).filter(
        when(col("is_due"), col("due") > 0).otherwise(wanted)
    )
    amount_window = (
        Window.partitionBy("loan_id")
        .orderBy(desc("level"), "is_due")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        markers.withColumn(
            "oldest_unpaid", F.min(when(col("is_due"), col("day"))).over(amount_window)
        )
        .filter(~col("is_due"))
        .drop("level", "is_due")
    )


def validity_bounds(start_date: date | None, end_date: date) -> tuple[Column, Column]:
    """Return the inclusive validity range of a daily ledger row, clipped to the given dates."""
    return (
        greatest("day", lit(start_date).cast("date")),
        least(date_sub("next_day", 1), lit(end_date)),
    )


def month_end_positions(
    entries: DataFrame,
    start_date: date | None,
    end_date: date,
    only_behind: bool = False,
) -> DataFrame:
    """Return each loan's position at every `month_end` in the date range since its first entry.

    Includes `scheduled`, `due_to_date`, `paid_to_date`, `amount_at_risk`, `balance` and
    `days_past_due`. With `only_behind`, month ends with no amount at risk are filtered out early.
    """
    day = col("day")
    # Days past due need exact due dates, but payments only need monthly granularity.
    bucketed_day = least(
        when(col("due").isNull(), last_day(day)).otherwise(day),
        lit(end_date + timedelta(days=1)),
    )
    valid_from, valid_to = validity_bounds(start_date, end_date)
    ledger = build_daily_ledger(entries.withColumn("day", bucketed_day))
    condition = last_day(valid_from) <= valid_to
    if only_behind:
        condition &= col("amount_at_risk") > 0
    return (
        with_oldest_unpaid(ledger, condition)
        .withColumn("month_end", explode(month_ends(valid_from, valid_to)))
        .withColumn("days_past_due", days_overdue("month_end"))
        .drop("day", "next_day", "due", "paid", "oldest_unpaid")
    )


def _cumulative_aggregates(report_day: Column) -> list[Column]:
    is_past = col("day") <= report_day
    return [
        total("due").alias("scheduled"),
        total(when(is_past, col("due"))).alias("due_to_date"),
        total(when(is_past, col("paid"))).alias("paid_to_date"),
    ]


def _with_amounts_owed(df: DataFrame) -> DataFrame:
    paid = col("paid_to_date")
    return df.withColumns(
        {
            "amount_at_risk": clip_at_zero(col("due_to_date") - paid),
            "balance": clip_at_zero(col("scheduled") - paid),
        }
    )
