"""Decode and validate uploaded files, and map their records to the landing schema.

A record's *width* runs to its last non-empty cell, and blank records are skipped. The first
record is the header, and the *data records* after it are numbered from 1. Each file is decoded
as a whole, since an error near its end invalidates the entire file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    element_at,
    get,
    lit,
    lower,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    timestamp_millis,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from loanmart.operators.numbering import with_row_number
from loanmart.operators.sizes import repartition_small_input
from loanmart.operators.unions import union_all
from loanmart.rules import STRICT_RULES, ParsingRules
from loanmart.schema import TABLES, Table
from loanmart.sources.folders import Folder
from loanmart.sources.formats import (
    FORMATS,
    FORMATS_WITH_ALL_DATES,
    Format,
    cut_to_width,
)

UPLOADS_SCHEMA = (
    StructType()
    .add("file_no", "long")
    .add("file_name", "string")
    .add("target_table", "string")
    .add("mime_type", "string")
    .add("content", "binary")
    .add("landed_at", "timestamp")
)
USABLE = "usable"


def read_uploads(spark: SparkSession, source: str) -> DataFrame:
    """Read the uploaded files, one per row.

    Reads the table `<source>/source_files.parquet`, falling back to files under `<source>/uploads`.
    """
    table, folder = (
        Folder(spark, source) / name for name in ("source_files.parquet", "uploads")
    )
    if not table.exists() and folder.exists():
        return read_upload_folder(spark, folder.path)
    return spark.read.schema(UPLOADS_SCHEMA).parquet(table.path)


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of raw files as uploads, numbered in order of modification time.

    The MIME type is inferred from the file extension, and the target table from the parent folder.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    # Spark lists zero-byte files but returns no rows for them. They still need a status.
    if len(files.inputFiles()) > files.count():
        empty = spark.createDataFrame(
            Folder(spark, folder).empty_files(), "path string, at long"
        )
        modified_at = timestamp_millis("at").alias("modificationTime")
        files = union_all(
            [files, empty.select("path", modified_at, lit(b"").alias("content"))]
        )
    order_cols = ["modificationTime", "path"]
    file_numbers = with_row_number(files.select(*order_cols), order_cols, "file_no")
    path_parts = split("path", "/")
    name = element_at(path_parts, -1)
    mime_types = [
        when(lower(name).endswith(fmt.extension), fmt.mime_type) for fmt in FORMATS
    ]
    return files.join(file_numbers, order_cols).select(
        "file_no",
        name.alias("file_name"),
        element_at(path_parts, -2).alias("target_table"),
        coalesce(*mime_types).alias("mime_type"),
        "content",
        col("modificationTime").alias("landed_at"),
    )


def decode(files: DataFrame, formats: Sequence[Format] = FORMATS) -> DataFrame:
    """Decode each file by its exact MIME type, in a single pass over the contents.

    Replaces `content` with `reader` (null for unsupported types), `header`, the data `records`,
    and `fault`: `broken` if decoding fails, `empty` if there are no data records, otherwise null.
    """
    matches = {fmt: col("mime_type") == fmt.mime_type for fmt in formats}
    decoded = coalesce(
        *(fmt.decode(when(matches[fmt], col("content"))) for fmt in formats)
    )
    rows = col("rows")
    return (
        repartition_small_input(files, "file_no")
        .withColumns(
            {
                "reader": coalesce(
                    *(when(matches[fmt], fmt.reader) for fmt in formats)
                ),
                "rows": array_compact(transform(decoded, cut_to_width)),
            }
        )
        .withColumns(
            {
                "header": get(rows, 0),
                "records": when(rows.isNotNull(), F.slice(rows, 2, size(rows))),
                "fault": when(rows.isNull(), "broken").when(size(rows) < 2, "empty"),
            }
        )
        .drop("content", "rows")
    )


def classify_files(decoded: DataFrame) -> DataFrame:
    """Add the target table's 1-based `load_order` and a status (`verdict`) to each decoded file.

    The status is the first of `unsupported_type`, `unknown_target`, `broken`, `empty` and
    `bad_header` that applies, otherwise `usable`.
    """
    load_order = _value_for_target(
        {table: lit(i) for i, table in enumerate(TABLES, start=1)}
    )
    has_valid_header = _value_for_target(
        {table: _header_matches(table) for table in TABLES}
    )
    status = (
        when(col("reader").isNull(), "unsupported_type")
        .when(load_order.isNull(), "unknown_target")
        .when(col("fault").isNotNull(), col("fault"))
        .when(has_valid_header, USABLE)
        .otherwise("bad_header")
    )
    return decoded.withColumns({"load_order": load_order, "verdict": status}).drop(
        "fault"
    )


def is_ragged(record: Column) -> Column:
    """Check whether a data record of a decoded file is wider than its header."""
    return size(record) > size("header")


def explode_records(files: DataFrame, rules: ParsingRules = STRICT_RULES) -> DataFrame:
    """Explode usable files into one row per data record.

    Each skipped file yields one row with a null `record_no`. A record's `cells` follow the column
    order of its target's landing schema. Decoding is the expensive part of a load, so materialize
    the result once and pass it to `records_for` and `file_statuses`.
    """
    positions = _value_for_target({table: _cell_positions(table) for table in TABLES})

    def align_to_schema(record: Column) -> Column:
        cells = transform(
            "positions", lambda position: try_element_at(record, position)
        )
        return struct(cells.alias("cells"), is_ragged(record).alias("ragged"))

    metadata_cols = [
        "file_no",
        "file_name",
        "target_table",
        "mime_type",
        "landed_at",
        "load_order",
    ]
    records = when(col("verdict") == USABLE, transform("records", align_to_schema))
    return (
        classify_files(
            decode(
                files, FORMATS_WITH_ALL_DATES if rules.all_workbook_dates else FORMATS
            )
        )
        .withColumn("positions", positions)
        .select(
            *metadata_cols,
            "verdict",
            posexplode_outer(records).alias("index", "record"),
        )
        .select(
            *metadata_cols, "verdict", (col("index") + 1).alias("record_no"), "record.*"
        )
    )


def records_for(exploded: DataFrame, table: Table) -> DataFrame:
    """Return one table's records in its landing schema, plus `file_no` and `ragged`."""
    return exploded.filter(
        (col("load_order") == TABLES.index(table) + 1) & (col("verdict") == USABLE)
    ).select(
        "file_no",
        col("record_no").cast("long").alias("row_no"),
        *(
            col("cells")[index].alias(cell.name)
            for index, cell in enumerate(table.cells)
        ),
        "landed_at",
        "ragged",
    )


def file_statuses(exploded: DataFrame) -> DataFrame:
    """Return one row per file, with its upload metadata and status."""
    return exploded.filter(coalesce("record_no", lit(1)) == 1).select(
        "file_no", "file_name", "target_table", "mime_type", "landed_at", "verdict"
    )


def _value_for_target(values: dict[Table, Column]) -> Column:
    target = col("target_table")
    return coalesce(
        *(when(target == table.name, value) for table, value in values.items())
    )


def _header_matches(table: Table) -> Column:
    header = col("header")
    if table.by_header:
        expected = sorted(cell.header for cell in table.cells)
        return sort_array(F.filter(header, lambda name: name.isin(expected))) == lit(
            expected
        )
    matches = size(header) == len(table.cells)
    for index, cell in enumerate(table.cells):
        if cell.header:
            matches &= get(header, index) == cell.header
    return matches


def _cell_positions(table: Table) -> Column:
    """Return the 1-based position of each of the table's cells within a record."""
    if table.by_header:
        return array(
            *(array_position("header", c.header).cast("int") for c in table.cells)
        )
    return sequence(lit(1), lit(len(table.cells)))
