"""Replay a static table as a feed, to test a streaming job against historical data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when
from pyspark.sql.streaming import StreamingQuery

from loanmart.operators.sizes import input_bytes
from loanmart.runtime import (
    PARTITIONS_SETTING,
    settings,
    shuffle_partitions,
    new_work_path,
)
from loanmart.sources.folders import Folder

DELIVERIES = 3

_MIN_PARTITION_BYTES = 2**20


class Replay:
    """All rows of a table, unchanged, range-partitioned into deliveries of similar size.

    Args:
        sort_key: a numeric column to order by. Nulls come first, and ties share a delivery.
    """

    def __init__(self, rows: DataFrame, sort_key: Column, deliveries: int) -> None:
        folder = Folder(rows.sparkSession, new_work_path(rows.sparkSession, "replay"))
        self.rows, self.deliveries = rows, deliveries
        self._held = folder / "held"
        self._feed = folder / "feed"

        sort_key = sort_key.cast("double")
        probabilities = [i / deliveries for i in range(1, deliveries)]
        bounds = rows.select(sort_key.alias("at")).approxQuantile(
            "at", probabilities, 0.01
        )
        delivery = sum(
            (when(sort_key > bound, 1).otherwise(0) for bound in bounds), lit(0)
        )
        rows.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
            self._held.path
        )
        # Seed the feed with an empty file, so that an empty table still triggers one micro-batch.
        rows.filter(lit(False)).write.parquet(self.feed)

    @property
    def feed(self) -> str:
        """The path of the streaming source folder that receives the deliveries."""
        return self._feed.path

    def deliver(self, delivery_no: int) -> None:
        """Move all files of one delivery into the feed with a single rename."""
        partition_dir = self._held / f"delivery={delivery_no}"
        if partition_dir.exists():
            partition_dir.rename_to(self._feed / f"delivery-{delivery_no}")


def run_replays(start_query: Callable[[], StreamingQuery], *replays: Replay) -> None:
    """Publish the deliveries in order. After each, restart the query and wait for it to finish."""
    spark = replays[0].rows.sparkSession
    # Stateful queries don't coalesce small partitions like batch jobs, and each has a state store.
    partitions_by_size = (
        sum(input_bytes(replay.rows) for replay in replays) // _MIN_PARTITION_BYTES
    )
    partitions = min(
        shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, partitions_by_size),
    )
    with settings(spark, {PARTITIONS_SETTING: str(partitions)}):
        for delivery_no in range(max(replay.deliveries for replay in replays)):
            for replay in replays:
                replay.deliver(delivery_no)
            start_query().awaitTermination()
