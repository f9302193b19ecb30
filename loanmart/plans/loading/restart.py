"""Recovery drill that uses real data to show that an interrupted load can be restarted."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, explode, lag, lit

from loanmart.defaults import LOAD_TIME
from loanmart.operators.unions import union_all
from loanmart.plans.loading.landed import validate_landed
from loanmart.plans.loading.loader import load, stage_load
from loanmart.schema import BORROWERS, LOANS, SCHEDULES, TABLES
from loanmart.sources.warehouse import Warehouse


def load_restart(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Run the load three times, interrupting the first, and return row counts per run and table.

    Run 1 stops with the schedules staged but not committed. Run 2 completes the load using only
    the state persisted in the warehouse. Run 3 repeats the full load and must insert nothing.
    """
    target = Warehouse.for_writing(spark, source, warehouse)
    snapshots = [_read_committed_rows(target, run_no=0)]

    partial_input = validate_landed(spark, source, (BORROWERS, LOANS, SCHEDULES))
    staged = stage_load(target, partial_input, load_time)
    for table in (BORROWERS, LOANS):
        staged.batches[table].commit()
    snapshots.append(_read_committed_rows(target, run_no=1))

    for run_no in (2, 3):
        load(
            Warehouse(spark, target.location), validate_landed(spark, source), load_time
        )
        snapshots.append(_read_committed_rows(target, run_no))

    rows_before = lag("rows_after").over(
        Window.partitionBy("target_table").orderBy("run_no")
    )
    return (
        union_all(snapshots)
        .groupBy("run_no", "target_table")
        .agg(count("is_row").alias("rows_after"))
        .withColumn("rows_inserted", col("rows_after") - rows_before)
        .filter(col("run_no") > 0)
        .select("run_no", "target_table", "rows_inserted", "rows_after")
    )


def _read_committed_rows(warehouse: Warehouse, run_no: int) -> DataFrame:
    """Snapshot the currently committed rows, so later commits don't affect the lazy count."""
    table_dfs = [
        warehouse.read(table)
        .select(lit(table.name), lit(True))
        .toDF("target_table", "is_row")
        for table in TABLES
    ]
    table_names = explode(lit([table.name for table in TABLES])).alias("target_table")
    placeholder_rows = warehouse.spark.range(1, numPartitions=1).select(table_names)
    return union_all([*table_dfs, placeholder_rows]).withColumn("run_no", lit(run_no))
