"""Move closed, inactive loans and their child rows from the warehouse to an archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, when

from loanmart.defaults import ARCHIVE_BEFORE
from loanmart.functions.money import total
from loanmart.operators.sieve import prefilter_by_keys
from loanmart.operators.skew import HotKeys, skew_aware_join
from loanmart.operators.unions import union_all
from loanmart.runtime import run_concurrently, materialize
from loanmart.schema import LOANS, PAYMENTS, SCHEDULES, Table
from loanmart.sources.batches import BatchTable, StagedBatch
from loanmart.sources.warehouse import Warehouse

# Table of the loans selected by the latest run. Its batch note records whether the run completed.
LOANS_TO_ARCHIVE = "archiving"

_TABLES = (LOANS, SCHEDULES, PAYMENTS)


def archive_closed_loans(
    spark: SparkSession,
    location: str,
    archive: str | None = None,
    before: date = ARCHIVE_BEFORE,
) -> DataFrame:
    """Archive closed loans with no activity since `before`, and return a manifest of moved rows.

    A loan is closed if its total due is positive and fully paid, and no child row has a null date
    or amount. The archive is itself a warehouse. Rows are copied before they are deleted, and child
    rows are deleted before their loans. The selected loans are persisted first, so the next run can
    resume an interrupted one. The warehouse keeps the archived keys as tombstones, which loads skip.

    Without an `archive` this is a dry run on a branch, and the warehouse is left unchanged.
    """
    warehouse = (
        Warehouse(spark, location) if archive else Warehouse(spark, location).branch()
    )
    archive_warehouse = Warehouse.create(
        spark, archive or f"{warehouse.location}/archive"
    )
    if warehouse.derived(LOANS_TO_ARCHIVE).last_note() != {"is_done": False}:
        plan = warehouse.derived(LOANS_TO_ARCHIVE).stage(
            _find_closed_loans(warehouse, before), replace=True
        )
        plan.note({"is_done": False})
        plan.commit()
    loans = warehouse.derived(LOANS_TO_ARCHIVE).read()

    staged = run_concurrently(
        spark,
        lambda table: _stage_archive_batches(
            warehouse, archive_warehouse, table, loans
        ),
        _TABLES,
    )
    copies, tombstones, deletes = zip(*staged.values())
    completion_marker = warehouse.derived(LOANS_TO_ARCHIVE).stage(loans.limit(0))
    completion_marker.note({"is_done": True})
    for batch in (*copies, *tombstones, *reversed(deletes), completion_marker):
        batch.commit()
    return union_all(
        _build_archive_manifest(archive_warehouse.read(table), table, loans)
        for table in _TABLES
    )


def _find_closed_loans(warehouse: Warehouse, before: date) -> DataFrame:
    entries = union_all(
        warehouse.read(table).select(
            "loan_id",
            lit(table is SCHEDULES).alias("is_due"),
            col(table.date_column).alias("day"),
            col(table.amount_column).alias("amount"),
        )
        for table in (SCHEDULES, PAYMENTS)
    )
    is_due, amount = col("is_due"), col("amount")
    due = total(when(is_due & (amount > 0), amount))
    paid = total(when(~is_due, amount))
    is_complete = every(col("day").isNotNull() & amount.isNotNull())
    is_closed = is_complete & (due > 0) & (paid >= due)
    return (
        entries.groupBy("loan_id")
        .agg(when(is_closed, F.max("day")).alias("last_activity"))
        .filter(col("last_activity") < before)
        .join(warehouse.loans, "loan_id", "left_semi")
    )


def _stage_archive_batches(
    warehouse: Warehouse, archive_warehouse: Warehouse, table: Table, loans: DataFrame
) -> tuple[StagedBatch, StagedBatch, StagedBatch]:
    """Stage the copy, tombstone and delete batches for the given loans' rows in `table`."""
    source_table = warehouse.table(table)
    df = source_table.read()
    hot_keys = HotKeys.of(df, "loan_id")
    to_archive = materialize(
        skew_aware_join(df, loans, hot_keys, [table.key], "left_semi").select(
            *df.columns
        )
    )
    to_retain = skew_aware_join(df, loans, hot_keys, [table.key], "left_anti").select(
        *df.columns
    )
    return (
        _stage_new(archive_warehouse.table(table), to_archive, table.key),
        _stage_new(
            warehouse.archived_keys(table), to_archive.select(table.key), table.key
        ),
        source_table.stage(to_retain, replace=True),
    )


def _stage_new(target: BatchTable, df: DataFrame, key: str) -> StagedBatch:
    if target.exists():
        df = df.join(prefilter_by_keys(target.read(), df, key), key, "left_anti")
    return target.stage(df)


def _build_archive_manifest(
    archived: DataFrame, table: Table, loans: DataFrame
) -> DataFrame:
    return skew_aware_join(
        archived, loans, HotKeys.of(archived, "loan_id"), [table.key], "inner"
    ).select(
        lit(table.name).alias("source_table"),
        col(table.key).alias("row_key"),
        "loan_id",
        col(table.amount_column).cast("decimal(27,4)").alias("amount"),
        "last_activity",
    )
