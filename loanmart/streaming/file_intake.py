"""Ingest uploads as they arrive, and stage their valid records for the next load."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from loanmart.defaults import LOAD_TIME
from loanmart.functions.dates import to_utc_date
from loanmart.operators.unions import union_all
from loanmart.operators.validate import validate
from loanmart.plans.loading.loader import load
from loanmart.runtime import run_concurrently, materialize
from loanmart.schema import TABLES, Table
from loanmart.sources import uploads
from loanmart.sources.batches import BatchTable
from loanmart.sources.warehouse import Warehouse
from loanmart.streaming.feeds import start_warehouse_stream, read_feed
from loanmart.streaming.replay import DELIVERIES, Replay, run_replays

INTAKE_FILES = "intake_files"


def staging_table(warehouse: Warehouse, table: Table) -> BatchTable:
    """Return the staging table that holds a target table's typed records and rejected records."""
    return warehouse.derived(f"staging/{table.name}")


def start_file_intake(
    warehouse: Warehouse, feed: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that stages a feed of uploads, which may arrive in any order.

    Primary and foreign key checks are deferred to the load. Each file is logged in `intake_files`
    with its status after its records are staged.
    """

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        exploded = materialize(uploads.explode_records(batch_df), "load_order")
        pending = [
            table
            for table in TABLES
            if not staging_table(warehouse, table).has_tag(tag)
        ]
        run_concurrently(
            warehouse.spark,
            lambda t: _stage_records(warehouse, t, exploded, tag),
            pending,
        )
        warehouse.derived(INTAKE_FILES).append(uploads.file_statuses(exploded), tag)

    files = read_feed(warehouse.spark, feed, uploads.UPLOADS_SCHEMA)
    return start_warehouse_stream(
        files, warehouse, INTAKE_FILES, write_batch, every=every
    )


def load_staged(warehouse: Warehouse, load_time: datetime = LOAD_TIME) -> None:
    """Load the staged records into the four tables, skipping those already loaded."""
    defect_cols = {
        "defect": lit(None).cast("string"),
        "faulty_cell": lit(None).cast("string"),
    }
    records = {
        table: staging_table(warehouse, table)
        .read()
        .withColumns(defect_cols | {"row_no": col("record_no").cast("long")})
        .withColumn("cells", _to_cells_struct(table))
        .drop("record_no")
        for table in TABLES
    }
    load(warehouse, records, load_time, order=("file_no", "row_no"))


def intake_summary(warehouse: Warehouse) -> DataFrame:
    """Count ingested files and records by UTC arrival date and the upload's stated target table."""
    files = warehouse.derived(INTAKE_FILES).read()
    dfs = [files.select("landed_at", "target_table", "verdict")]
    for table in TABLES:
        staged = staging_table(warehouse, table)
        target = lit(table.name).alias("target_table")
        for is_staged, df in ((True, staged.read()), (False, staged.read_refused())):
            dfs.append(
                df.select("landed_at", target, lit(is_staged).alias("is_staged"))
            )
    return (
        union_all(dfs)
        .groupBy(to_utc_date("landed_at").alias("landed_day"), "target_table")
        .agg(
            count("verdict").alias("file_count"),
            count_if(col("verdict") != uploads.USABLE).alias("skipped_files"),
            count_if("is_staged").alias("staged_records"),
            count_if(~col("is_staged")).alias("refused_records"),
        )
    )


def stream_file_intake(
    spark: SparkSession, source: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the uploads into a dry-run branch, and return the intake summary."""
    warehouse = Warehouse(spark, source).branch()
    replay = Replay(uploads.read_uploads(spark, source), col("file_no"), deliveries)
    run_replays(lambda: start_file_intake(warehouse, replay.feed), replay)
    return intake_summary(warehouse)


def _to_cells_struct(table: Table) -> Column:
    return struct(
        *(col(cell.column).cast("string").alias(cell.name) for cell in table.cells)
    )


def _stage_records(
    warehouse: Warehouse, table: Table, exploded: DataFrame, tag: str
) -> None:
    records = validate(uploads.records_for(exploded, table), table)
    lineage_cols = [
        "file_no",
        col("row_no").cast("int").alias("record_no"),
        "landed_at",
    ]
    is_valid = col("defect").isNull()
    valid_df = records.filter(is_valid).select(
        *lineage_cols, *(cell.column for cell in table.cells)
    )
    rejected_df = records.filter(~is_valid).select(
        *lineage_cols, "cells", "defect", "faulty_cell"
    )
    staging_table(warehouse, table).stage(
        valid_df, tag=tag, refused=rejected_df
    ).commit()
