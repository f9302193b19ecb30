"""Monitor the payment feed's data quality, and alert when the defect rate exceeds a threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from loanmart.operators.validate import DEFECTS, validate
from loanmart.schema import PAYMENTS
from loanmart.sources.landing import read_landed
from loanmart.sources.warehouse import Warehouse
from loanmart.streaming.feeds import start_warehouse_stream, read_feed
from loanmart.streaming.replay import DELIVERIES, Replay, run_replays

DEFECT_PERIODS = "payment_defect_periods"


def start_defect_monitor(
    warehouse: Warehouse,
    feed: str,
    every: str | None = None,
    min_rows: int = 10,
    max_percent: int = 20,
) -> StreamingQuery:
    """Start a query that counts defects in a feed of landed payments over 24-hour sliding windows.

    Windows start every 6 hours from midnight UTC. `alert` is set when a window has at least
    `min_rows` rows and more than `max_percent` of them are defective. A window is written on every
    update, so alerts don't wait for it to end. Read the result with `defect_periods`.

    There is no watermark, so late data is always counted. State grows by four rows per day.
    """
    row_count = count("*")
    defect_count = count("defect")
    windows = (
        validate(read_feed(warehouse.spark, feed, PAYMENTS.landed_schema), PAYMENTS)
        .select("landed_at", "defect")
        .groupBy(window("landed_at", "24 hours", "6 hours"))
        .agg(
            row_count.alias("row_count"),
            *(
                count_if(col("defect") == defect).alias(f"{defect}_rows")
                for defect in DEFECTS
            ),
            (
                (row_count >= min_rows) & (defect_count * 100 > row_count * max_percent)
            ).alias("alert"),
        )
        .select(col("window.start").alias("period_start"), "*")
        .drop("window")
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        warehouse.derived(DEFECT_PERIODS).update(batch_df, "period_start", tag)

    return start_warehouse_stream(
        windows, warehouse, DEFECT_PERIODS, write_batch, "update", every
    )


def defect_periods(warehouse: Warehouse) -> DataFrame:
    """Return the latest counts for each non-empty window."""
    return warehouse.derived(DEFECT_PERIODS).read_latest("period_start")


def stream_defect_monitor(
    spark: SparkSession, source: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the landed payments in order of arrival, and return the counts for all windows."""
    warehouse = Warehouse(spark, source).branch()
    replay = Replay(
        read_landed(spark, source, PAYMENTS), unix_micros("landed_at"), deliveries
    )
    run_replays(lambda: start_defect_monitor(warehouse, replay.feed), replay)
    return defect_periods(warehouse)
