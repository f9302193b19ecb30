"""Spark session helpers and intermediate table storage in the shared checkpoint directory."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Self, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps each table in the innermost `TempTableScope` to its path.
_active_scope: ContextVar[dict[DataFrame, str] | None] = ContextVar(
    "open_block", default=None
)


def build_session(
    app_name: str, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to `config` or spark-submit."""
    options = {**_SESSION_SETTINGS, **(config or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(PARTITIONS_SETTING))


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on storage that all executors share and that survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanmart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class TempTableScope:
    """Context manager that tracks the tables written by `materialize` and deletes them on exit.

    Scopes can be nested and propagate to actions started by `run_concurrently`. Only tables written
    to a new path while the scope is active are tracked, so no other data is ever deleted.
    """

    def __enter__(self) -> Self:
        self._folders: dict[DataFrame, str] = {}
        self._outer = _active_scope.get()
        _active_scope.set(self._folders)
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude a table from this scope's cleanup and move it to the enclosing scope, if any."""
        path = self._folders.pop(df)
        if self._outer is not None:
            self._outer[df] = path
        return df

    def release(self, df: DataFrame) -> None:
        """Delete a table immediately. No-op if this scope doesn't track the DataFrame."""
        if path := self._folders.pop(df, None):
            spark = df.sparkSession
            hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )

    def __exit__(self, *exc_info: object) -> None:
        _active_scope.set(self._outer)
        for df in list(self._folders):
            self.release(df)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write `df` to the checkpoint directory and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss. The table is stored as Parquet,
    so later reads benefit from column pruning. It is deleted when its `TempTableScope` exits, or
    retained indefinitely if no scope is active.
    """
    spark = df.sparkSession
    path = new_work_path(spark, "rows")
    df.write.partitionBy(*partition_by).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    if (scope := _active_scope.get()) is not None:
        scope[materialized_df] = path
    return materialized_df


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors needn't install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
