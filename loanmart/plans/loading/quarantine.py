"""Reprocess quarantined upload records with more lenient parsing rules."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from loanmart.defaults import LOAD_TIME
from loanmart.operators.unions import union_all
from loanmart.operators.validate import validate
from loanmart.plans.loading.files import FILE_ORDER, parent_and_date, validate_uploads
from loanmart.plans.loading.loader import load, with_source_id
from loanmart.rules import LENIENT_RULES, ParsingRules
from loanmart.runtime import run_concurrently, materialize
from loanmart.schema import TABLES, Table
from loanmart.sources import uploads
from loanmart.sources.formats import WORKBOOK
from loanmart.sources.warehouse import Warehouse


def quarantine_replay(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load the uploads with strict rules, then replay the rejected records with lenient rules.

    Returns the result of `replay_quarantine`. Previously quarantined records skip the strict pass,
    so the job is idempotent. If `warehouse` is omitted, this is a dry run on a branch of the
    stored tables in `source`.
    """
    target = Warehouse.for_writing(spark, source, warehouse)
    validated = validate_uploads(target, source)
    for table, df in validated.items():
        if target.table(table).has_refused():
            rejection_log = target.table(table).read_refused()
            validated[table] = with_source_id(df).join(
                rejection_log, "source_id", "left_anti"
            )
    load(target, validated, load_time, FILE_ORDER)
    return replay_quarantine(target, source, load_time)


def replay_quarantine(
    warehouse: Warehouse,
    source: str,
    load_time: datetime = LOAD_TIME,
    date_forms: Sequence[str] = LENIENT_RULES.date_forms,
    caseless_ids: bool = True,
    all_workbook_dates: bool = True,
) -> DataFrame:
    """Reload upload records rejected as invalid or orphaned, using more lenient rules.

    Returns each record with its `old_status` and `new_status`, plus its parent and date if it was
    inserted. Records are read from `Warehouse.refused` and no longer appear there once accepted.
    Only workbooks are re-read from `source`, because their date formats aren't stored.
    """
    spark = warehouse.spark
    rules = ParsingRules(tuple(date_forms), caseless_ids, all_workbook_dates)

    def read_quarantined(table: Table) -> DataFrame:
        rejected_df = warehouse.refused(table).filter(
            "file_no IS NOT NULL AND status != 'duplicate'"
        )
        old_status = col("status").alias("old_status")
        record_columns = [*FILE_ORDER, "landed_at", "source_id", "cells"]
        return materialize(rejected_df.select(*record_columns, old_status))

    quarantined = run_concurrently(spark, read_quarantined, TABLES)
    affected_files = union_all(
        df.select("file_no") for df in quarantined.values()
    ).distinct()
    workbooks = uploads.read_uploads(spark, source).filter(
        col("mime_type") == WORKBOOK.mime_type
    )
    affected_workbooks = workbooks.join(affected_files, "file_no", "left_semi")
    reparsed_df = materialize(uploads.explode_records(affected_workbooks, rules))
    validated = {
        table: validate(
            _reparse_quarantined(quarantined[table], reparsed_df, table), table, rules
        )
        for table in TABLES
    }
    outcomes = load(warehouse, validated, load_time, FILE_ORDER, rules=rules)
    return union_all(_summarize_outcomes(df, table) for table, df in outcomes.items())


def _reparse_quarantined(
    quarantined_df: DataFrame, reparsed_df: DataFrame, table: Table
) -> DataFrame:
    """Convert quarantined records to landed rows, using reparsed workbook cells where available."""
    join_keys = [*FILE_ORDER, "landed_at"]
    new_cells = struct(*(cell.name for cell in table.cells)).alias("new_cells")
    joined_df = quarantined_df.join(
        uploads.records_for(reparsed_df, table).select(*join_keys, new_cells),
        join_keys,
        "left",
    )
    is_ragged = (col("old_status") == "ragged").alias("ragged")
    updated_df = joined_df.withColumn("cells", coalesce("new_cells", "cells"))
    return updated_df.select(
        *join_keys, "source_id", "old_status", "cells.*", is_ragged
    )


def _summarize_outcomes(outcome_df: DataFrame, table: Table) -> DataFrame:
    is_inserted = col("status") == "insert"
    return outcome_df.select(
        "file_no",
        col("row_no").cast("int").alias("record_no"),
        lit(table.name).alias("target_table"),
        "old_status",
        col("status").alias("new_status"),
        *(
            when(is_inserted, value).alias(name)
            for name, value in parent_and_date(table).items()
        ),
    )
