"""Readers for landing tables: raw source rows as strings, before validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, size

from loanmart.operators.numbering import with_input_row_number
from loanmart.schema import Table
from loanmart.sources.folders import Folder
from loanmart.sources.formats import CSV, cut_to_width, is_complete_record


def read_landed(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    """Read a table's landing data.

    Reads `<source_dir>/<landed_name>.parquet`, falling back to a bulk export at
    `<source_dir>/<landed_name>.csv`. Either may be a single file or a directory.
    """
    path = f"{source_dir}/{table.landed_name}"
    if (
        not Folder(spark, f"{path}.parquet").exists()
        and Folder(spark, f"{path}.csv").exists()
    ):
        return read_csv_export(spark, f"{path}.csv", table)
    return spark.read.schema(table.landed_schema).parquet(f"{path}.parquet")


def read_csv_export(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV files of any size that share a header as a landing table with a `ragged` flag.

    `row_no` is ordered by file name and then record position, and `landed_at` is the file's
    modification time. Raises ValueError if the header doesn't match the table's source columns.

    Unlike uploads, these files are split across tasks once a scan confirms that every line is a
    complete record. If any quoted cell contains a line break, each file is streamed by one task.
    """
    multi_line = (
        not spark.read.text(path).filter(~is_complete_record(F.col("value"))).isEmpty()
    )
    csv_options = {"header": True, "escape": '"', "multiLine": multi_line}
    header_schema = spark.read.csv(path, **csv_options).schema
    positions = _column_positions(header_schema.names, table, path)
    positional_cols = [f"cell_{index}" for index in range(len(header_schema))]
    raw_df = (
        spark.read.schema(header_schema.add("_uneven", "string"))
        .csv(
            path,
            enforceSchema=False,
            columnNameOfCorruptRecord="_uneven",
            **csv_options,
        )
        .select("*", "_metadata")
        .toDF(*positional_cols, "uneven", "file")
    )
    width = size(cut_to_width(get(CSV.decode(F.col("uneven")), 0)))
    mapped_df = raw_df.select(
        *(
            F.col(positional_cols[position]).alias(source_col.name)
            for position, source_col in zip(positions, table.cells, strict=True)
        ),
        F.col("file.file_modification_time").alias("landed_at"),
        coalesce(width > len(positional_cols), lit(False)).alias("ragged"),
        "file.file_path",
        "file.file_block_start",
    )
    numbered_df = with_input_row_number(
        mapped_df, ["file_path", "file_block_start"], "row_no"
    )
    return numbered_df.select(*table.landed_schema.names, "ragged")


def _column_positions(header: list[str], table: Table, path: str) -> list[int]:
    if table.by_header:
        if all(col.header in header for col in table.cells):
            return [header.index(col.header) for col in table.cells]
    elif len(header) == len(table.cells) and all(
        col.header in (None, name)
        for col, name in zip(table.cells, header, strict=True)
    ):
        return list(range(len(header)))
    raise ValueError(f"the header {header} of {path} doesn't fit {table.name}")
