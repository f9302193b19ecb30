"""Load payments as they land, using the same rules as the batch load."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from loanmart.operators.validate import validate
from loanmart.plans.loading.loader import load
from loanmart.schema import LOANS, PAYMENTS
from loanmart.sources.key_index import PRIMARY_KEY_INDEXES
from loanmart.sources.landing import read_landed
from loanmart.sources.warehouse import Warehouse
from loanmart.streaming.feeds import start_warehouse_stream, read_feed
from loanmart.streaming.replay import DELIVERIES, Replay, run_replays


def start_payment_load(
    warehouse: Warehouse, feed: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that loads a feed of landed payments arriving in `row_no` order.

    Payments are deduplicated against the payment table itself, so the stream is stateless and
    detects duplicates no matter how late they arrive. The keys are indexed first to avoid a full
    table scan in each micro-batch.
    """
    for table in (LOANS, PAYMENTS):
        warehouse.index(PRIMARY_KEY_INDEXES[table]).refresh()

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        load(
            warehouse,
            {PAYMENTS: validate(batch_df, PAYMENTS)},
            datetime.now(UTC),
            tag=tag,
        )

    landed = read_feed(warehouse.spark, feed, PAYMENTS.landed_schema)
    return start_warehouse_stream(
        landed, warehouse, PAYMENTS.name, write_batch, every=every
    )


def stream_payment_load(
    spark: SparkSession, source: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the landed payments into a dry-run branch, and return the inserted payments."""
    warehouse = Warehouse(spark, source).branch()
    replay = Replay(read_landed(spark, source, PAYMENTS), col("row_no"), deliveries)
    run_replays(lambda: start_payment_load(warehouse, replay.feed), replay)
    return warehouse.derived(PAYMENTS.name).read().drop("created_at", "source_file_no")
