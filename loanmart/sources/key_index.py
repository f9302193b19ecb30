"""Key indexes: narrow projections of star schema tables for fast lookups of incoming keys.

An index is bucketed by its key, so a lookup shuffles only the incoming keys, regardless of the size
of either side. Each bucket is sorted by a finer-grained hash slot, so a small lookup reads only the
row groups that contain its slots.

An index may lag behind its table. Unindexed batches are read directly from the table, so lookups
stay correct after later loads and a failed job needs no recovery.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from loanmart.operators.sieve import prefilter_by_keys
from loanmart.operators.unions import union_all
from loanmart.runtime import shuffle_partitions
from loanmart.schema import BORROWERS, LOANS, PAYMENTS, SCHEDULES, Table
from loanmart.sources.batches import BatchTable
from loanmart.sources.folders import Folder

_HASH_SLOTS = 2**20
_ROW_GROUP_BYTES = 2**20

# Above this many slots, the slot filter would prune few row groups, so it is skipped.
_MAX_FILTER_SLOTS = 10_000

# Thresholds for an incremental refresh (unindexed batches) and a full rebuild (index runs).
_BATCHES_PER_RUN = 20
_MAX_RUNS = 100


@dataclass(frozen=True)
class IndexSpec:
    """The definition of an index on a table.

    Attributes:
        key, carried: the lookup key and the additional columns to include.
        summed: an amount column whose positive values are summed by key and included columns. This
            pre-aggregation prevents a hot key from skewing one bucket.
    """

    table: Table
    key: str
    carried: tuple[str, ...] = ()
    summed: str | None = None

    def entries(self, df: DataFrame) -> DataFrame:
        """Build the index entries for the given table rows."""
        if self.summed is None:
            return df.select(self.key, *self.carried)
        grouped = df.filter(col(self.summed) > 0).groupBy(self.key, *self.carried)
        return grouped.agg(F.sum(self.summed).alias(self.summed))


PRIMARY_KEY_INDEXES = {
    BORROWERS: IndexSpec(BORROWERS, "borrower_id", ("state",)),
    LOANS: IndexSpec(LOANS, "loan_id", ("borrower_id",)),
    SCHEDULES: IndexSpec(SCHEDULES, "schedule_id"),
    PAYMENTS: IndexSpec(PAYMENTS, "payment_id"),
}
DUES_BY_LOAN_INDEX = IndexSpec(
    SCHEDULES, "loan_id", (SCHEDULES.date_column,), SCHEDULES.amount_column
)


class KeyIndex:
    """An index over a table snapshot, stored in `folder`. Lookups work even before it is built."""

    def __init__(self, folder: Folder, table: BatchTable, spec: IndexSpec) -> None:
        self._folder = folder
        self._table = table
        self._spec = spec
        self._runs = BatchTable(folder)
        self._facts = self._runs.last_note()
        self._unindexed = (
            table.added_since(self._facts["covers"]) if self._facts else None
        )

    def exists(self) -> bool:
        """Return whether the index has been built."""
        return self._runs.exists()

    def entries_for(self, incoming_df: DataFrame) -> DataFrame:
        """Return the entries for all keys in `incoming_df`, possibly with false positives.

        This re-evaluates the incoming keys, so pass a plain scan or something equally cheap.
        """
        key = self._spec.key
        if self._unindexed is None:
            return self._spec.entries(
                prefilter_by_keys(self._table.read(), incoming_df, key)
            )
        index_df = self._read()
        slots = (
            incoming_df.select(_hash_slot(key))
            .distinct()
            .limit(_MAX_FILTER_SLOTS + 1)
            .collect()
        )
        if len(slots) <= _MAX_FILTER_SLOTS:
            slots_sql = ",".join(str(slot) for (slot,) in slots) or "NULL"
            index_df = index_df.filter(f"slot IN ({slots_sql})")
        keys_df = incoming_df.select(key).distinct().hint("shuffle_hash")
        entry_dfs = [index_df.drop("slot").join(keys_df, key, "left_semi")]
        if self._unindexed:
            entry_dfs.append(
                self._spec.entries(
                    prefilter_by_keys(
                        self._table.read(self._unindexed), incoming_df, key
                    )
                )
            )
        return union_all(entry_dfs)

    def refresh(self, min_batches: int = _BATCHES_PER_RUN) -> None:
        """Build the index if needed, or update it once it lags by at least `min_batches`."""
        if self._unindexed is not None and len(self._unindexed) < min_batches:
            return
        rebuild = self._unindexed is None or len(self._runs.paths()) >= _MAX_RUNS
        spark, key = self._folder.spark, self._spec.key
        buckets = shuffle_partitions(spark) if rebuild else self._facts["buckets"]
        entries_df = self._spec.entries(
            self._table.read(None if rebuild else self._unindexed)
        )
        entries_df = entries_df.withColumn("slot", _hash_slot(key))

        run = self._runs.begin(replace=rebuild)
        with _temp_table_name(spark) as table_name:
            writer = (
                entries_df.repartition(buckets, key)
                .write.bucketBy(buckets, key)
                .sortBy("slot")
            )
            writer.option("parquet.block.size", _ROW_GROUP_BYTES).saveAsTable(
                table_name, "parquet", path=(run.folder / "buckets").qualified_path
            )
        run.note(
            {
                "covers": self._table.version,
                "buckets": buckets,
                "columns": entries_df.dtypes,
            }
        )
        # A commit conflict is safe to ignore: a concurrent job has already refreshed the index.
        with suppress(FileExistsError):
            run.commit()

    def _read(self) -> DataFrame:
        spark = self._folder.spark
        columns_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in self._facts["columns"]
        )
        run_names = ",".join(path.rpartition("/")[2] for path in self._runs.paths())
        path = f"{self._folder.qualified_path}/{{{run_names}}}/buckets".replace(
            "'", r"\'"
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet OPTIONS (path '{path}') "
                f"CLUSTERED BY ({self._spec.key}) INTO {self._facts['buckets']} BUCKETS"
            )
            return spark.table(table_name)


def _hash_slot(key: str) -> Column:
    """Hash a key to a slot. Spark buckets by the same hash, so each bucket file holds few slots."""
    return pmod(F.hash(key), lit(_HASH_SLOTS))


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table (but not its files) on exit.

    Spark only gets bucketing metadata from the catalog, so the files must be registered as a table.
    """
    table_name = f"loanmart_index_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
