"""Read feeds (folders of incoming Parquet files) as streams, and write streams to the warehouse."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loanmart.runtime import TempTableScope, settings
from loanmart.sources.folders import Folder
from loanmart.sources.warehouse import Warehouse

# If set, a backlog is processed in micro-batches of roughly this many bytes, oldest files first.
BATCH_BYTES_SETTING = "spark.loanmart.maxBytesPerTrigger"

# By default Spark ignores files a week older than the newest. This effectively disables the limit.
_MAX_FILE_AGE = "36500d"

# State grows with the loan portfolio, so it is kept off-heap, in one RocksDB store per partition.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def read_feed(spark: SparkSession, feed: str, schema: StructType | str) -> DataFrame:
    """Read a feed folder recursively as a stream. Each file is processed once."""
    options = {"recursiveFileLookup": "true", "maxFileAge": _MAX_FILE_AGE}
    if max_bytes := spark.conf.get(BATCH_BYTES_SETTING, None):
        options["maxBytesPerTrigger"] = max_bytes
    return spark.readStream.schema(schema).options(**options).parquet(feed)


def start_warehouse_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to the warehouse exactly once.

    Spark reruns the last micro-batch after a crash. To keep writes idempotent, each batch is
    committed with a unique tag and skipped if that tag exists. The tag also identifies the
    checkpoint. If the checkpoint was lost or reset, the set of processed files is unknown and the
    query fails to start.

    Args:
        table: the last table that `write_batch` commits to. The checkpoint is named after it.
        write_batch: callback that takes a micro-batch and its commit tag. Its temp tables are
            dropped when it returns.
        every: the trigger interval, such as "1 minute". If omitted, the query processes all
            available data and stops, and the next run resumes from the checkpoint.
    """
    checkpoint = warehouse.folder / f"_checkpoints/{table}"
    prefix = _tag_prefix(checkpoint)
    if not all(
        tag.startswith(prefix) for tag in warehouse.derived(table).tags("stream-*")
    ):
        raise RuntimeError(
            f"{table} was written by a stream whose checkpoint is no longer at {checkpoint.path}; "
            "restore the checkpoint, or go on in a branch of the warehouse"
        )

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"{_tag_prefix(checkpoint)}{batch_id}"
        if warehouse.derived(table).has_tag(tag):
            # Stateful operators commit their state only once their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with TempTableScope():
                write_batch(batch_df, tag)

    writer = (
        stream.writeStream.foreachBatch(write_once)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    # A query copies the session's settings when it starts.
    with settings(warehouse.spark, _query_settings(warehouse.spark, output_mode)):
        return writer.start()


def _tag_prefix(checkpoint: Folder) -> str:
    """Build the tag prefix from the query ID that Spark stores when it creates the checkpoint."""
    return f"stream-{json.loads(checkpoint.read_note('metadata') or '{}').get('id')}-"


def _query_settings(spark: SparkSession, output_mode: str) -> dict[str, str]:
    has_custom_state_store = any(spark.conf.get(name, None) for name in _STATE_SETTINGS)
    overrides = {} if has_custom_state_store else dict(_STATE_SETTINGS)
    if output_mode == "update":
        # Without new rows there is nothing to update, even if the watermark has advanced.
        overrides["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    return overrides
