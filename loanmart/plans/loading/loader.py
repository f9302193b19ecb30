"""Insert-only load logic shared by all loading jobs.

Existing rows are never updated. A row is inserted if it is valid, its parent exists or is inserted
by the same load, its key is new, and it is the first such row with that key. Loads are therefore
idempotent: reloading the same rows inserts nothing, and an interrupted load can simply be rerun.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, md5, struct, to_json, unhex

from loanmart.operators.insert_ignore import classify, classify_caseless
from loanmart.operators.sieve import prefilter_by_keys
from loanmart.operators.unions import union_all
from loanmart.rules import STRICT_RULES, ParsingRules
from loanmart.runtime import run_concurrently
from loanmart.schema import TABLES, Table
from loanmart.sources.batches import BatchTable, StagedBatch
from loanmart.sources.key_index import PRIMARY_KEY_INDEXES
from loanmart.sources.warehouse import ACCEPTED_STATUSES, Warehouse


@dataclass(frozen=True)
class StagedLoad:
    """A load that is fully written but not yet committed.

    Attributes:
        outcomes: per table, every source row with its `status`.
        batches: per table, parents first, the staged inserts and their rejection log entries.
    """

    outcomes: Mapping[Table, DataFrame]
    batches: Mapping[Table, StagedBatch]


def load(
    warehouse: Warehouse,
    validated: Mapping[Table, DataFrame],
    load_time: datetime,
    order: Sequence[str] = ("row_no",),
    tag: str | None = None,
    rules: ParsingRules = STRICT_RULES,
) -> Mapping[Table, DataFrame]:
    """Load validated rows into some or all tables, and return every row with its `status`.

    Each table is committed atomically, parents first, so readers never see a child without its
    parent.

    Args:
        load_time: the default `created_at` for sources without one; treated as UTC if naive.
        order: the sort columns for deduplication; the first row per key is kept.
        tag: a label to record with each table's batch.
        rules: parsing rules that determine whether ids are compared case-insensitively.
    """
    staged = stage_load(warehouse, validated, load_time, order, tag, rules)
    for batch in staged.batches.values():
        batch.commit()
    for index in (warehouse.index(PRIMARY_KEY_INDEXES[table]) for table in validated):
        if index.exists():
            index.refresh()
    return staged.outcomes


def stage_load(
    warehouse: Warehouse,
    validated: Mapping[Table, DataFrame],
    load_time: datetime,
    order: Sequence[str] = ("row_no",),
    tag: str | None = None,
    rules: ParsingRules = STRICT_RULES,
) -> StagedLoad:
    """Classify rows and write batches as `load` does, without committing them."""
    outcomes: dict[Table, DataFrame] = {}
    batches: dict[Table, StagedBatch] = {}

    def read_stored_keys(
        table: Table, batch_table: BatchTable, df: DataFrame
    ) -> DataFrame:
        index = warehouse.index(PRIMARY_KEY_INDEXES[table], batch_table)
        return (
            batch_table.read() if rules.caseless_ids else index.entries_for(df)
        ).select(table.key)

    def read_used_keys(table: Table, target: BatchTable, df: DataFrame) -> DataFrame:
        stored_keys = read_stored_keys(table, target, df)
        archive = warehouse.archived_keys(table)
        if not archive.exists():
            return stored_keys
        archived_keys = (
            archive.read()
            if rules.caseless_ids
            else prefilter_by_keys(archive.read(), df, table.key)
        )
        return union_all([stored_keys, archived_keys]).distinct()

    def read_parent_keys(parent: Table, df: DataFrame) -> DataFrame:
        key_dfs = [read_stored_keys(parent, warehouse.table(parent), df)]
        if parent in outcomes:
            key_dfs.append(filter_inserted(outcomes[parent]).select(parent.key))
        return union_all(key_dfs)

    def stage_batch(table: Table, target: BatchTable) -> None:
        new_rows = to_stored_rows(filter_inserted(outcomes[table]), table, load_time)
        log_dfs = [refused(outcomes[table], table)]
        if "source_id" in outcomes[table].columns:
            log_dfs.append(_resolved_log_entries(outcomes[table], table, target))
        log_df = union_all(log_dfs).withColumn(
            "load_time", _utc_timestamp_literal(load_time).cast("timestamp")
        )
        batches[table] = target.stage(new_rows, tag=tag, refused=log_df)

    def classify_and_stage(table: Table) -> None:
        target = warehouse.table(table)
        df = validated[table]
        if target.has_refused():
            df = with_source_id(df)
        parent_keys = read_parent_keys(table.parent, df) if table.parent else None
        classify_fn = classify_caseless if rules.caseless_ids else classify
        outcomes[table] = classify_fn(
            df, table, read_used_keys(table, target, df), parent_keys, order
        )
        # Child tables depend on the parent's classification but can run concurrently with its write.
        child_tasks = [
            partial(classify_and_stage, child)
            for child in validated
            if child.parent is table
        ]
        run_concurrently(
            warehouse.spark, call, [*child_tasks, partial(stage_batch, table, target)]
        )

    root_tables = [table for table in validated if table.parent not in validated]
    run_concurrently(warehouse.spark, classify_and_stage, root_tables)
    tables = [table for table in TABLES if table in validated]
    return StagedLoad({t: outcomes[t] for t in tables}, {t: batches[t] for t in tables})


def filter_inserted(outcome_df: DataFrame) -> DataFrame:
    """Return the rows classified as inserts."""
    return outcome_df.filter(col("status") == "insert")


def refused(outcome_df: DataFrame, table: Table) -> DataFrame:
    """Return the rejected rows with their raw cell values.

    Rows whose key already exists are excluded because they need no correction.
    """
    return _to_log_entries(
        outcome_df.filter(~col("status").isin(*ACCEPTED_STATUSES)), table
    )


def with_source_id(df: DataFrame) -> DataFrame:
    """Add `source_id`, a hash of each row's source position and cells, to identify redelivered rows.

    `row_no` alone is not unique, since numbering may restart at 1 in every delivery.
    """
    if "source_id" in df.columns:
        return df
    hash_input = to_json(struct(_file_no(df).alias("file_no"), "row_no", "cells"))
    return df.withColumn("source_id", unhex(md5(hash_input)))


def to_stored_rows(df: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    """Project typed rows onto the warehouse table's schema."""
    if "created_at" not in df.columns:
        df = df.withColumn(
            "created_at",
            _utc_timestamp_literal(load_time).cast(table.columns["created_at"]),
        )
    return df.select(
        *table.columns,
        _file_no(df).alias("source_file_no"),
        col("row_no").alias("source_row_no"),
    )


def _to_log_entries(outcome_df: DataFrame, table: Table) -> DataFrame:
    typed_columns = [cell.column for cell in table.cells]
    log_df = with_source_id(outcome_df).withColumn("file_no", _file_no(outcome_df))
    return log_df.drop(*typed_columns, "dates_nulled")


def _resolved_log_entries(
    outcome_df: DataFrame, table: Table, target: BatchTable
) -> DataFrame:
    """Return log entries for accepted rows that were previously rejected as invalid or orphaned."""
    accepted_df = outcome_df.filter(col("status").isin(*ACCEPTED_STATUSES))
    log_df = target.read_refused("source_id binary, status string")
    retryable_df = log_df.filter(~col("status").isin(*ACCEPTED_STATUSES, "duplicate"))
    candidates_df = prefilter_by_keys(retryable_df, accepted_df, "source_id")
    return _to_log_entries(
        accepted_df.join(candidates_df, "source_id", "left_semi"), table
    )


def _file_no(df: DataFrame) -> Column:
    return (col("file_no") if "file_no" in df.columns else lit(None)).cast("long")


def _utc_timestamp_literal(timestamp: datetime) -> Column:
    """Return a UTC string literal that casts to TIMESTAMP or TIMESTAMP_NTZ the same in any session."""
    utc_timestamp = (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
    return lit(utc_timestamp.isoformat())
