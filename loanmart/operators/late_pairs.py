"""Aggregate and list late pairs from daily counts per loan, avoiding a row-level join.

A *late pair* is a schedule row and any payment of the same loan that is dated after it. Rows are
pre-aggregated by loan and day, so a task's input per loan is bounded by its distinct dates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc_nulls_last,
    explode,
    explode_outer,
    flatten,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from loanmart.functions.money import CENTS
from loanmart.operators.unions import union_all
from loanmart.runtime import materialize, shuffle_partitions

# Loans with more pairs than this are run-length encoded and distributed across tasks.
_MAX_UNSPLIT_PAIRS = 10_000

# Runs are split in two stages to avoid large arrays. Final runs are about a typical loan's size.
_LONG_RUN = 2**22
_SHORT_RUN = 2**8


def late_pair_totals(
    loans: DataFrame, schedule: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the pair count, min/max days late and amount at risk for `loans` with late pairs.

    The pair count for a due date is its row count times the number of later payments, so a single
    pass over the loan's days in descending order is enough.
    """
    return (
        _aggregate_loan_days(schedule, payments)
        .filter(col("late_pairs") > 0)
        .groupBy("loan_id")
        .agg(
            F.sum("late_pairs").alias("late_pairs"),
            F.min(col("next_paid") - col("day")).alias("min_par_days"),
            F.max(col("last_paid") - col("day")).alias("max_par_days"),
            _total_at_risk(),
        )
        .join(loans.select("loan_id"), "loan_id")
    )


def list_late_pairs(
    loans: DataFrame, schedule: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each late pair's `par_days` with its loan's total at risk, sorted by loan and days.

    Only `loans` with a late pair are included. Each of their pairs with an undated payment yields
    a row with null `par_days`, sorted first. Pairs far outnumber the input rows, so they are never
    shuffled: Spark sorts compact chunks, which are then exploded within their partitions.
    """
    calendars = materialize(_build_loan_calendars(loans, schedule, payments))
    is_small = col("pairs") <= _MAX_UNSPLIT_PAIRS
    small_loans = calendars.filter(is_small).withColumnRenamed(
        "undated_pairs", "run_length"
    )
    chunks = union_all([small_loans, _runs(calendars.filter(~is_small))])

    day_diffs = flatten(
        transform("due", lambda due: transform("paid", lambda paid: paid - due))
    )
    expanded_run = array_repeat("run_days", col("run_length").cast("int"))
    sort_cols = ["loan_id", "run_days", "run_start"]
    # An explicit partition count stops AQE from coalescing based on the small pre-explode size.
    return (
        chunks.repartitionByRange(shuffle_partitions(loans.sparkSession), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                "due": _repeat_days_by_count("due_days"),
                "paid": _repeat_days_by_count("paid_days"),
            }
        )
        .withColumn(
            "listed", concat(expanded_run, coalesce(sort_array(day_diffs), array()))
        )
        .select(
            "loan_id", explode_outer("listed").alias("par_days"), "total_amount_at_risk"
        )
        .filter(col("par_days").isNull() | (col("par_days") > 0))
    )


def _aggregate_loan_days(schedule: DataFrame, payments: DataFrame) -> DataFrame:
    """Count `dues`, `payments` and `late_pairs` per loan and epoch `day` (null if undated)."""
    due_df = schedule.select(
        "loan_id",
        unix_date("expected_payment_date").alias("day"),
        col("expected_payment_amount").alias("amount"),
        lit(True).alias("is_due"),
    )
    paid_df = payments.select(
        "loan_id", unix_date("date_paid").alias("day"), lit(False).alias("is_due")
    )
    later_days_window = (
        Window.partitionBy("loan_id")
        .orderBy(desc_nulls_last("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day = col("day")
    later_payments = col("later_payments")
    paid_day = when(col("payments") > 0, day)
    return (
        union_all([due_df, paid_df])
        .groupBy("loan_id", "day")
        .agg(
            count_if("is_due").alias("dues"),
            F.sum("amount").alias("amount"),
            count_if(~col("is_due")).alias("payments"),
        )
        .withColumns(
            {
                "later_payments": F.sum("payments").over(later_days_window),
                "next_paid": F.min(paid_day).over(later_days_window),
                "last_paid": F.max(paid_day).over(later_days_window),
            }
        )
        .withColumn("late_pairs", when(day.isNotNull(), col("dues") * later_payments))
    )


def _total_at_risk() -> Column:
    daily_at_risk = when(col("late_pairs") > 0, col("amount") * col("later_payments"))
    return F.sum(daily_at_risk).cast(CENTS).alias("total_amount_at_risk")


def _build_loan_calendars(
    loans: DataFrame, schedule: DataFrame, payments: DataFrame
) -> DataFrame:
    """Collect daily row counts into `due_days` and `paid_days` for each loan with a late pair."""
    day = col("day")

    def collect_day_counts(row_count: Column) -> Column:
        entry = struct(day, row_count.alias("rows"))
        return collect_list(when(day.isNotNull() & (row_count > 0), entry))

    undated_count = F.sum(when(day.isNull(), col("payments")).otherwise(0))
    return (
        _aggregate_loan_days(schedule, payments)
        .groupBy("loan_id")
        .agg(
            _total_at_risk(),
            F.sum("late_pairs").alias("late_pairs"),
            (F.sum("dues") * undated_count).alias("undated_pairs"),
            (F.sum("dues").cast("double") * F.sum("payments")).alias("pairs"),
            collect_day_counts(col("dues")).alias("due_days"),
            collect_day_counts(col("payments")).alias("paid_days"),
        )
        .filter(col("late_pairs") > 0)
        .join(loans.select("loan_id"), "loan_id")
    )


def _repeat_days_by_count(days_col: str) -> Column:
    repeated = transform(
        days_col, lambda x: array_repeat(x["day"], x["rows"].cast("int"))
    )
    return flatten(repeated)


def _runs(calendars: DataFrame) -> DataFrame:
    """Run-length encode each loan's pairs as short runs of `run_length` rows sharing `run_days`."""
    loan_cols = ["loan_id", "total_amount_at_risk"]
    late_runs = (
        calendars.select(*loan_cols, "paid_days", explode("due_days").alias("due"))
        .select(*loan_cols, "due", explode("paid_days").alias("paid"))
        .groupBy(*loan_cols, (col("paid.day") - col("due.day")).alias("run_days"))
        .agg(F.sum(col("paid.rows") * col("due.rows")).alias("run_length"))
        .filter(col("run_days") > 0)
    )
    undated_runs = calendars.select(
        *loan_cols, col("undated_pairs").alias("run_length")
    )
    runs = union_all([late_runs, undated_runs.filter(col("run_length") > 0)])
    long_runs = _split_runs(runs.withColumn("run_start", lit(0)), _LONG_RUN)
    return _split_runs(
        long_runs.repartition("loan_id", "run_days", "run_start"), _SHORT_RUN
    )


def _split_runs(runs: DataFrame, max_length: int) -> DataFrame:
    start, end = col("run_start"), col("run_end")
    return (
        runs.withColumn("run_end", start + col("run_length"))
        .withColumn("run_start", explode(sequence(start, end - 1, lit(max_length))))
        .withColumn("run_length", least(end - start, lit(max_length)))
        .drop("run_end")
    )
