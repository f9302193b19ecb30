"""Extract and load uploaded files: CSV files, fetched online sheets and XLSX workbooks.

See `loanmart.sources.uploads` for file decoding and classification, and `loader` for row loading.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    lit,
    nullif,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import DecimalType

from loanmart.defaults import LOAD_TIME
from loanmart.functions.cells import null_if_missing
from loanmart.operators.unions import union_all
from loanmart.operators.validate import validate
from loanmart.plans.loading.loader import filter_inserted, load
from loanmart.rules import STRICT_RULES, ParsingRules
from loanmart.runtime import materialize, new_work_path
from loanmart.schema import TABLES, Table
from loanmart.sources import uploads
from loanmart.sources.batches import BatchTable
from loanmart.sources.folders import Folder
from loanmart.sources.formats import CSV, SHEET, WORKBOOK, Format
from loanmart.sources.warehouse import Warehouse

SKIPPED_FILES = "skipped_files"
FILE_ORDER = ("file_no", "row_no")

_log = logging.getLogger(__name__)


def elt_from_files(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    load_time: datetime = LOAD_TIME,
    date_forms: Sequence[str] = STRICT_RULES.date_forms,
    caseless_ids: bool = False,
    all_workbook_dates: bool = False,
) -> DataFrame:
    """Decode every upload, load its records into the four tables, and return the inserted rows.

    Records are deduplicated by key, keeping the first uploaded. Invalid files and records do not
    fail the run: they are written, with the reason, to `skipped_files` and `Warehouse.refused`.
    Without a `warehouse` this is a dry run on a branch of the existing tables in `source`.

    Args:
        date_forms: date formats to try, in order.
        caseless_ids: whether to ignore ASCII case when comparing ids.
        all_workbook_dates: whether to parse workbook numbers in any date format as dates, rather
            than only those in format 14.
    """
    target = Warehouse.for_writing(spark, source, warehouse)
    rules = ParsingRules(tuple(date_forms), caseless_ids, all_workbook_dates)
    records = validate_uploads(target, source, rules)
    load_results = load(target, records, load_time, FILE_ORDER, rules=rules)
    return union_all(
        _summarize_records(filter_inserted(df), table)
        for table, df in load_results.items()
    )


def validate_uploads(
    warehouse: Warehouse, source: str, rules: ParsingRules = STRICT_RULES
) -> dict[Table, DataFrame]:
    """Parse and validate uploaded records by table, recording unusable files in `skipped_files`."""
    files = uploads.read_uploads(warehouse.spark, source)
    exploded = materialize(uploads.explode_records(files, rules), "load_order")
    skipped = uploads.file_statuses(exploded).filter(col("verdict") != uploads.USABLE)
    _report_skipped(skipped, warehouse.folder / SKIPPED_FILES)
    return {
        table: validate(uploads.records_for(exploded, table), table, rules)
        for table in TABLES
    }


def parent_and_date(table: Table) -> dict[str, Column]:
    """Return the `parent_id` and `row_date` expressions for the typed rows of `table`."""
    parent_id = col(table.parent.key) if table.parent else lit(None)
    row_date = col(table.date_column).cast("date")
    return {"parent_id": parent_id.cast("string"), "row_date": row_date}


def route_files(spark: SparkSession, source: str) -> DataFrame:
    """Return each upload's reader and load order, or its skip reason, without loading it."""
    has_records = col("verdict").isin("bad_header", uploads.USABLE)
    file_stats = {
        "header_width": size("header"),
        "record_count": size("records").cast("long"),
        "ragged_count": size(F.filter("records", uploads.is_ragged)).cast("long"),
    }
    return uploads.classify_files(
        uploads.decode(uploads.read_uploads(spark, source))
    ).select(
        "file_no",
        "reader",
        "load_order",
        "verdict",
        *(when(has_records, stat).alias(name) for name, stat in file_stats.items()),
    )


def scan_csv_files(
    spark: SparkSession, source: str, report: str | None = None
) -> DataFrame:
    """Return the cells of all uploaded CSV files as text. Skipped files are listed at `report`."""
    return _scan_uploads(spark, source, CSV, report)


def scan_sheets(
    spark: SparkSession, source: str, report: str | None = None
) -> DataFrame:
    """Return the cells of all fetched sheets as text. Skipped sheets are listed at `report`."""
    return _scan_uploads(spark, source, SHEET, report)


def scan_workbooks(
    spark: SparkSession, source: str, report: str | None = None
) -> DataFrame:
    """Return each workbook's first-sheet cells as text. Skipped files are listed at `report`."""
    return _scan_uploads(spark, source, WORKBOOK, report)


def _scan_uploads(
    spark: SparkSession, source: str, file_format: Format, report: str | None
) -> DataFrame:
    """Return one row per data record and column position, up to the header's width."""
    files = uploads.read_uploads(spark, source).filter(
        col("mime_type") == file_format.mime_type
    )
    decoded = materialize(uploads.decode(files, [file_format]))
    skipped = decoded.select("file_no", "file_name", col("fault").alias("verdict"))
    folder = Folder(spark, report or new_work_path(spark, SKIPPED_FILES))
    _report_skipped(skipped.filter(col("verdict").isNotNull()), folder)

    # Zip headers with cells before exploding to avoid copying the whole record into each row.
    cells = F.slice(arrays_zip("header", "record"), 1, size("header"))
    return (
        decoded.select(
            "file_no", "header", posexplode("records").alias("index", "record")
        )
        .select(
            "file_no",
            (col("index") + 1).alias("record_no"),
            uploads.is_ragged(col("record")).alias("ragged"),
            posexplode(cells).alias("position", "pair"),
        )
        .select(
            "file_no",
            "record_no",
            (col("position") + 1).alias("column_no"),
            nullif("pair.header", lit("")).alias("header"),
            null_if_missing(col("pair.record")).alias("cell"),
            "ragged",
        )
    )


def _report_skipped(skipped: DataFrame, folder: Folder) -> None:
    report = BatchTable(folder)
    observation = Observation()
    if report.exists():
        skipped = skipped.subtract(report.read())
    report.append(skipped.observe(observation, count(lit(1)).alias("files")))
    if observation.get["files"]:
        _log.warning(
            "skipped %d files; they are listed in %s",
            observation.get["files"],
            folder.path,
        )


def _summarize_records(df: DataFrame, table: Table) -> DataFrame:
    amount = col(table.amount_column) if table.amount_column else lit(None)
    return df.select(
        lit(table.name).alias("target_table"),
        col(table.key).alias("row_key"),
        "file_no",
        col("row_no").cast("int").alias("record_no"),
        *(value.alias(name) for name, value in parent_and_date(table).items()),
        amount.cast(DecimalType(27, 4)).alias("amount"),
    )
