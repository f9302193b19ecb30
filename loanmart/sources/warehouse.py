"""Warehouse storage for the four star schema tables and the tables derived from them.

    <location>/<table>.parquet               optional baseline rows; read-only
    <location>/<table>/batch=<n>/            rows inserted by one load
    <location>/<table>/batch=<n>/_refused/   rows rejected by that load, with the reason
    <location>/_indexes/                     bucketed copies of the keys; see `key_index.py`

A plain folder of Parquet tables is therefore already a valid warehouse.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from loanmart.runtime import run_concurrently, new_work_path
from loanmart.schema import (
    ACTIONS_NAME,
    ACTIONS_SCHEMA,
    BORROWERS,
    LOANS,
    PAYMENTS,
    SCHEDULES,
    TABLES,
    Table,
)
from loanmart.sources.batches import BatchTable, latest_by_batch
from loanmart.sources.folders import Folder
from loanmart.sources.key_index import PRIMARY_KEY_INDEXES, IndexSpec, KeyIndex

# The statuses of source rows that need no correction.
ACCEPTED_STATUSES = ("insert", "exists")

_BASELINE_METADATA_FILE = "_opening.json"
_LINEAGE_FIELDS = (
    StructField("source_file_no", LongType()),
    StructField("source_row_no", LongType()),
)


class Warehouse:
    """A warehouse at a storage location. Each read sees the data committed at that time."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self.folder = Folder(spark, location)
        self._inherited = json.loads(
            self.folder.read_note(_BASELINE_METADATA_FILE) or "{}"
        )

    @classmethod
    def create(cls, spark: SparkSession, location: str) -> Warehouse:
        """Create any missing star schema tables as empty tables with their declared schemas."""
        warehouse = cls(spark, location)

        def create_table(table: Table) -> None:
            fields = (*table.schema, *_LINEAGE_FIELDS)
            columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in fields
            ]
            warehouse.table(table).append(spark.range(0).select(*columns))

        missing_tables = [
            table for table in TABLES if not warehouse.table(table).exists()
        ]
        run_concurrently(spark, create_table, missing_tables)
        return warehouse

    @classmethod
    def for_writing(
        cls, spark: SparkSession, source: str, location: str | None
    ) -> Warehouse:
        """Return the target warehouse for a job.

        Without a location the job is a dry run: it writes to a new branch of the tables stored
        in `source`, leaving the originals unchanged.
        """
        return cls(spark, location) if location else cls(spark, source).branch()

    def branch(self, location: str | None = None) -> Warehouse:
        """Create a zero-copy branch that uses this warehouse's current rows as its baseline.

        The location defaults to a new path in the shared work folder.
        """
        location = location or new_work_path(self.spark, "warehouse")
        baseline = {table.name: self.table(table).paths() for table in TABLES}
        for name in (ACTIONS_NAME, *map(_archived_keys_name, TABLES)):
            baseline[name] = self._with_opening(name).paths()
        Folder(self.spark, location).write_note(
            _BASELINE_METADATA_FILE, json.dumps(baseline, indent=2)
        )
        return Warehouse(self.spark, location)

    def table(self, table: Table) -> BatchTable:
        """Return a star schema table with its declared columns plus the lineage columns."""
        return self._with_opening(
            table.name, StructType([*table.schema, *_LINEAGE_FIELDS])
        )

    def archived_keys(self, table: Table) -> BatchTable:
        """Return the keys of the rows archived from a star schema table."""
        return self._with_opening(_archived_keys_name(table))

    def index(self, spec: IndexSpec, snapshot: BatchTable | None = None) -> KeyIndex:
        """Return an index, possibly unbuilt, over the current table or an earlier `snapshot`."""
        folder = self.folder / f"_indexes/{spec.table.name}_by_{spec.key}"
        return KeyIndex(folder, snapshot or self.table(spec.table), spec)

    def indexed(self, spec: IndexSpec) -> KeyIndex:
        """Return an index, built or refreshed as needed so it doesn't lag far behind its table."""
        self.index(spec).refresh()
        return self.index(spec)

    def derived(self, name: str) -> BatchTable:
        """Return a derived table that a job maintains alongside the star schema."""
        return BatchTable(self.folder / name)

    def read(self, table: Table) -> DataFrame:
        """Read a star schema table without its lineage columns."""
        return self.table(table).read().drop(*(field.name for field in _LINEAGE_FIELDS))

    def refused(self, table: Table) -> DataFrame:
        """Return currently rejected source rows, deduplicated, with cells and the latest reason."""
        latest = latest_by_batch(self.table(table).read_refused(), "source_id")
        return latest.filter(~col("status").isin(*ACCEPTED_STATUSES))

    @property
    def borrowers(self) -> DataFrame:
        """The borrower dimension."""
        return self.read(BORROWERS)

    @property
    def loans(self) -> DataFrame:
        """The loan dimension."""
        return self.read(LOANS)

    @property
    def schedule(self) -> DataFrame:
        """The repayment schedules."""
        return self.read(SCHEDULES)

    @property
    def payments(self) -> DataFrame:
        """The payment facts."""
        return self.read(PAYMENTS)

    @property
    def actions(self) -> DataFrame:
        """The write-offs and restructurings; empty if the warehouse has no such table."""
        paths = self._with_opening(ACTIONS_NAME).paths()
        return self.spark.read.schema(ACTIONS_SCHEMA).parquet(*paths)

    def _with_opening(self, name: str, schema: StructType | None = None) -> BatchTable:
        baseline_paths = self._inherited.get(name)
        if baseline_paths is None:
            parquet_table = self.folder / f"{name}.parquet"
            baseline_paths = [parquet_table.path] if parquet_table.exists() else []
        return BatchTable(self.folder / name, schema, baseline_paths)


def create_warehouse(spark: SparkSession, location: str) -> None:
    """Create the four tables at a location, empty and indexed. Existing tables are unchanged."""
    index_warehouse(Warehouse.create(spark, location))


def index_warehouse(warehouse: Warehouse) -> None:
    """Index each table's primary key so loads avoid a shuffle. Loads then maintain the indexes."""
    run_concurrently(
        warehouse.spark,
        lambda spec: warehouse.index(spec).refresh(1),
        PRIMARY_KEY_INDEXES.values(),
    )


def compact_warehouse(
    warehouse: Warehouse, min_batches: int = 50, small_bytes: int = 128 * 2**20
) -> None:
    """Compact a star schema table's batches under `small_bytes`, once it has `min_batches` of them.

    Streaming jobs append many small batches. Compaction preserves both data and rejected rows.
    The compacted batch is sorted by date, which enables data skipping for date range queries.
    """
    for table in TABLES:
        order_cols = (table.date_column, table.key)
        warehouse.table(table).merge_small_batches(order_cols, min_batches, small_bytes)


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run an ad hoc Spark SQL query, with the four tables registered by name as temp views."""
    for table in TABLES:
        warehouse.read(table).createOrReplaceTempView(table.name)
    return warehouse.spark.sql(statement)


def _archived_keys_name(table: Table) -> str:
    return f"archived_keys/{table.name}"
