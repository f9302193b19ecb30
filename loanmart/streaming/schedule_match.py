"""Join streaming schedule rows to their loans, and flag those whose loan doesn't arrive in time.

The persisted arrivals table is the query's only state. Each micro-batch is joined to the arrivals
in its lookback window, so late rows are never dropped. Only hot loan keys are salted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    sequence,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from loanmart.functions.cells import is_missing
from loanmart.operators.skew import HotKeys, SaltedPairJoin, skew_aware_join
from loanmart.operators.unions import union_all
from loanmart.runtime import materialize
from loanmart.schema import LOANS, SCHEDULES
from loanmart.sources.key_index import PRIMARY_KEY_INDEXES
from loanmart.sources.landing import read_landed
from loanmart.sources.warehouse import Warehouse
from loanmart.streaming.feeds import start_warehouse_stream, read_feed
from loanmart.streaming.replay import DELIVERIES, Replay, run_replays

ARRIVALS = "new_loan_arrivals"
MATCHES = "schedule_loan_matches"

# Timestamps are microseconds since the Unix epoch.
_MATCH_WINDOW_MICROS = 168 * 3600 * 10**6
_MIN_TIMESTAMP_MICROS = -(2**62)


def start_schedule_loan_match(
    warehouse: Warehouse, schedule_feed: str, loan_feed: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that joins the schedule and loan feeds and writes matched and unmatched rows.

    Only rows whose loan isn't already stored on arrival are considered. A schedule row matches each
    row of its loan that lands within 168 hours of it. If the loan feed's watermark passes that
    window without a match, it is written with a null loan row. If a matching loan arrives late, the
    match is also written and supersedes the unmatched row in `matches_so_far`.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        df = materialize(batch_df)
        arrivals = warehouse.derived(ARRIVALS)
        stored_keys = warehouse.indexed(PRIMARY_KEY_INDEXES[LOANS]).entries_for(df)
        hot_keys = HotKeys.of(df, "loan_id")
        new_df = materialize(
            skew_aware_join(df, stored_keys, hot_keys, ["row_no"], "left_anti")
        )
        min_ts, max_loan_ts = df.selectExpr(
            "min(at)", "max(at) FILTER (WHERE is_loan)"
        ).first()
        prev_watermark = (arrivals.last_note() or {}).get(
            "loans_through", _MIN_TIMESTAMP_MICROS
        )
        watermark = (
            prev_watermark if max_loan_ts is None else max(prev_watermark, max_loan_ts)
        )
        if not warehouse.derived(MATCHES).has_tag(tag):
            cutoff = (
                prev_watermark if min_ts is None else min(prev_watermark, min_ts)
            ) - 2 * _MATCH_WINDOW_MICROS
            history_df = arrivals.read() if arrivals.exists() else new_df.limit(0)
            outcomes = _match_outcomes(
                new_df,
                history_df.filter(col("at") >= cutoff),
                prev_watermark,
                watermark,
            )
            warehouse.derived(MATCHES).append(outcomes, tag)
        staged = arrivals.stage(new_df, tag=tag)
        staged.note({"loans_through": watermark})
        staged.commit()

    events_df = union_all(
        read_feed(warehouse.spark, feed, table.landed_schema)
        .filter(~is_missing(col("loan_id")))
        .select("row_no", "loan_id", unix_micros("landed_at").alias("at"))
        .withColumn("is_loan", lit(table is LOANS))
        for feed, table in ((schedule_feed, SCHEDULES), (loan_feed, LOANS))
    )
    return start_warehouse_stream(
        events_df, warehouse, ARRIVALS, process_batch, every=every
    )


def matches_so_far(warehouse: Warehouse) -> DataFrame:
    """Return all matches written so far, plus unmatched schedule rows with a null loan row."""
    schedule_arrivals = warehouse.derived(ARRIVALS).read().filter("NOT is_loan")
    matches = warehouse.derived(MATCHES).read().filter(col("loan_row_no").isNotNull())
    schedules = schedule_arrivals.select(
        col("row_no").alias("schedule_row_no"), "loan_id"
    )
    matched_keys = matches.select(*schedules.columns).distinct()
    return union_all(
        [matches, schedules.join(matched_keys, schedules.columns, "left_anti")]
    )


def stream_schedule_loan_match(
    spark: SparkSession, source: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay landed schedules and loans on a scratch branch; return matched and unmatched rows."""
    warehouse = Warehouse(spark, source).branch()
    schedules, loans = (
        Replay(read_landed(spark, source, table), unix_micros("landed_at"), deliveries)
        for table in (SCHEDULES, LOANS)
    )
    run_replays(
        lambda: start_schedule_loan_match(warehouse, schedules.feed, loans.feed),
        schedules,
        loans,
    )
    return matches_so_far(warehouse)


def _match_outcomes(
    new_df: DataFrame, history_df: DataFrame, prev_watermark: int, watermark: int
) -> DataFrame:
    """Return matches involving a new row, and unmatched schedule rows that expire in this batch."""
    df = union_all([new_df.withColumn("is_new", lit(True)), history_df]).fillna(
        False, "is_new"
    )
    deadline = col("at") + _MATCH_WINDOW_MICROS
    is_new = col("is_new")
    is_expiring = (deadline < watermark) & (is_new | (deadline >= prev_watermark))
    affected_keys = (
        df.filter(is_new | (is_expiring & ~col("is_loan"))).select("loan_id").distinct()
    )
    hot_keys = HotKeys.of(df, "loan_id")
    df = materialize(
        skew_aware_join(df, affected_keys, hot_keys, ["row_no"], "left_semi")
    )

    # Adding the week bucket to the join key avoids pairing a loan's rows that are months apart.
    schedules = df.filter("NOT is_loan").withColumn("week", _week_bucket(col("at")))
    loans = df.filter("is_loan").select(
        "loan_id",
        *(col(name).alias(f"loan_{name}") for name in ("row_no", "at", "is_new")),
        explode(
            sequence(_week_bucket(col("at")) - 1, _week_bucket(col("at")) + 1)
        ).alias("week"),
    )
    salted_join = SaltedPairJoin.of(schedules, loans, "loan_id", "week")
    pairs = salted_join.join(schedules, loans, "row_no", "loan_row_no")
    pairs = pairs.filter(F.abs(col("loan_at") - col("at")) <= _MATCH_WINDOW_MICROS)
    matched_keys = pairs.select("row_no", "loan_id", "at").distinct()
    unmatched_df = schedules.filter(is_expiring).join(
        matched_keys, matched_keys.columns, "left_anti"
    )
    return union_all([pairs.filter(is_new | col("loan_is_new")), unmatched_df]).select(
        col("row_no").alias("schedule_row_no"),
        "loan_row_no",
        "loan_id",
        (col("loan_at") > col("at")).alias("loan_came_later"),
    )


def _week_bucket(timestamp_micros: Column) -> Column:
    return call_function(
        "div", timestamp_micros - _MIN_TIMESTAMP_MICROS, lit(_MATCH_WINDOW_MICROS)
    )
