"""Streaming daily collections per state, with late-arriving payments aggregated separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from loanmart.functions.dates import to_utc_date
from loanmart.functions.money import total
from loanmart.operators.regions import sum_by_state
from loanmart.runtime import materialize
from loanmart.schema import BORROWERS, LOANS, PAYMENTS
from loanmart.sources.key_index import PRIMARY_KEY_INDEXES
from loanmart.sources.warehouse import Warehouse
from loanmart.streaming.feeds import start_warehouse_stream, read_feed
from loanmart.streaming.replay import DELIVERIES, Replay, run_replays

DAILY_COLLECTIONS = "daily_collections"


def start_daily_collections(
    warehouse: Warehouse, feed: str, every: str | None = None, late_after_days: int = 7
) -> StreamingQuery:
    """Start a query that incrementally updates `daily_collections` from a feed of stored payments.

    A payment is late if it was loaded more than `late_after_days` after its date. Late payments
    still count, so there is no watermark. Each micro-batch is merged into the table, which stays
    small at one row per day and state. Loans and borrowers are looked up in the key indexes.
    """
    delay_days = datediff(to_utc_date("created_at"), "date_paid")
    is_late = coalesce(delay_days > late_after_days, lit(False))
    measures = {
        "timely_count": (~is_late).cast("long"),
        "timely_amount": when(~is_late, col("amount_paid")),
        "late_count": is_late.cast("long"),
        "late_amount": when(is_late, col("amount_paid")),
    }

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        table = warehouse.derived(DAILY_COLLECTIONS)
        loans = materialize(
            warehouse.indexed(PRIMARY_KEY_INDEXES[LOANS]).entries_for(batch_df)
        )
        borrowers = warehouse.indexed(PRIMARY_KEY_INDEXES[BORROWERS]).entries_for(loans)
        daily_sums = sum_by_state(batch_df, loans, borrowers, "date_paid", [*measures])
        if table.exists():
            daily_sums = daily_sums.unionByName(table.read())
        totals = daily_sums.groupBy("date_paid", "state").agg(
            F.sum("timely_count").alias("timely_count"),
            total("timely_amount").alias("timely_amount"),
            F.sum("late_count").alias("late_count"),
            total("late_amount").alias("late_amount"),
        )
        table.replace(totals, tag)

    payments = read_feed(warehouse.spark, feed, PAYMENTS.schema)
    dated_df = payments.filter(col("date_paid").isNotNull()).withColumns(measures)
    return start_warehouse_stream(
        dated_df, warehouse, DAILY_COLLECTIONS, write_batch, every=every
    )


def stream_daily_collections(
    spark: SparkSession, location: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the stored payments in load order on a dry-run branch, and return the daily totals."""
    warehouse = Warehouse(spark, location).branch()
    replay = Replay(warehouse.payments, unix_micros("created_at"), deliveries)
    run_replays(lambda: start_daily_collections(warehouse, replay.feed), replay)
    return warehouse.derived(DAILY_COLLECTIONS).read()
