"""Daily load that retries orphan rows until their late-arriving parent is loaded."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, greatest, lit

from loanmart.defaults import LOAD_TIME
from loanmart.functions.dates import to_utc_date
from loanmart.operators.skew import HotKeys, skew_aware_join
from loanmart.operators.unions import union_all
from loanmart.operators.validate import validate
from loanmart.plans.loading.loader import filter_inserted, load
from loanmart.runtime import run_concurrently, materialize
from loanmart.schema import LOAD_TIERS, Table
from loanmart.sources.batches import BatchTable
from loanmart.sources.landing import read_landed
from loanmart.sources.warehouse import Warehouse

# Sort key across runs: the run that delivered a row, then its row number within that run.
_POSITION_COLUMNS = ("delivery_no", "row_no")


def pending_rows_table(warehouse: Warehouse, table: Table) -> BatchTable:
    """Return the table of landed rows whose parent has not been loaded yet."""
    return warehouse.derived(f"waiting/{table.landed_name}")


def daily_load_with_retry(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Emulate end-of-day (UTC) loads, and return inserted rows with their load date and days waited.

    Days are not processed individually. A row is eligible on the later of its landing date and its
    parent's load date, and the earliest eligible row per key is kept, so one pass per table can
    backfill any number of days. Pending rows are persisted and retried in the next run, ahead of
    that run's rows regardless of row number. Redelivered pending rows are deduplicated.
    """
    target = Warehouse.for_writing(spark, source, warehouse)
    inserted: dict[Table, DataFrame] = {}

    def load_table(table: Table) -> DataFrame:
        validated_df = validate(
            _with_pending_rows(read_landed(spark, source, table), target, table), table
        )
        dated_df = _with_load_day(validated_df, table, inserted.get(table.parent))
        outcome_df = load(
            target, {table: dated_df}, load_time, ("loaded_on", *_POSITION_COLUMNS)
        )[table]
        # Overwrite pending rows only after the commit, so they are retried if the run fails earlier.
        if table.parent:
            orphans = outcome_df.filter(col("status") == "orphan")
            pending_rows_table(target, table).replace(
                orphans.select(*_POSITION_COLUMNS, "cells.*", "landed_at")
            )
        return filter_inserted(outcome_df)

    for tier in LOAD_TIERS:
        inserted |= run_concurrently(spark, load_table, tier)
    return union_all(
        df.select(
            lit(table.name).alias("target_table"),
            col(table.key).alias("row_key"),
            "row_no",
            "loaded_on",
            datediff("loaded_on", to_utc_date("landed_at")).alias("days_waited"),
        )
        for table, df in inserted.items()
    )


def _with_pending_rows(
    landed_df: DataFrame, warehouse: Warehouse, table: Table
) -> DataFrame:
    pending_table = pending_rows_table(warehouse, table)
    landed_df = landed_df.withColumn("delivery_no", lit(pending_table.version))
    if not pending_table.exists():
        return landed_df
    pending_df = pending_table.read()
    cell_conditions = [
        landed_df[cell.name].eqNullSafe(pending_df[cell.name]) for cell in table.cells
    ]
    join_conditions = [landed_df["row_no"] == pending_df["row_no"], *cell_conditions]
    return materialize(
        union_all(
            [pending_df, landed_df.join(pending_df, join_conditions, "left_anti")]
        )
    )


def _with_load_day(
    df: DataFrame, table: Table, new_parents: DataFrame | None
) -> DataFrame:
    if new_parents is None:
        return df.withColumn("loaded_on", to_utc_date("landed_at"))
    join_key = table.parent.key
    joined_df = skew_aware_join(
        df,
        new_parents.select(join_key, "loaded_on"),
        HotKeys.of(df, join_key),
        ["row_no"],
    )
    return joined_df.withColumn(
        "loaded_on", greatest("loaded_on", to_utc_date("landed_at"))
    )
