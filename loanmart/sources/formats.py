"""Supported upload formats and their decoders.

Each decoder parses a column of file contents into arrays of records, each an array of strings, and
returns null if any part of a file is malformed. Decoders never infer types or truncate files.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    coalesce,
    concat,
    from_json,
    length,
    lit,
    regexp_extract_all,
    split,
    substr,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from loanmart.sources.workbook import read_first_worksheet

# Possessive quantifiers prevent backtracking: linear time and constant stack on any input.
_CSV_CELL = r'(?>"(?:[^"]++|"")*+"|[^",\r\n][^,\r\n]*+|)'
_CSV_RECORD = rf"{_CSV_CELL}(?:,{_CSV_CELL})*+"

# Matches one record, or else the rest of the file, so only the last chunk can be malformed.
_CSV_CHUNK = rf"\G({_CSV_RECORD}(?![^\r\n])|(?s:.++))[\r\n]*+"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Decoded workbooks are flushed to Spark once this many records are buffered.
_MAX_BUFFERED_RECORDS = 10_000

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


@dataclass(frozen=True)
class Format:
    """A file format's short name, MIME type, file extension and decoder."""

    reader: str
    mime_type: str
    extension: str
    decode: Callable[[Column], Column]


def cut_to_width(record: Column) -> Column:
    """Drop a record's trailing empty cells. Return null if all cells are empty."""
    width = array_max(
        transform(record, lambda cell, index: when(cell != "", index + 1))
    )
    return when(try_element_at(record, lit(-1)) != "", record).otherwise(
        F.slice(record, 1, width)
    )


def is_complete_record(line: Column) -> Column:
    """Return whether a CSV line is a complete record with no unclosed quotes."""
    return ~line.contains('"') | line.rlike(rf"\A{_CSV_RECORD}\z")


def _decode_utf8(content: Column) -> Column:
    return try_validate_utf8(content.cast("string"))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), func)[0]


def _decode_csv(content: Column) -> Column:
    def unquote(cell: Column) -> Column:
        inner = substr(cell, lit(2), length(cell) - 2)
        unescaped = F.replace(inner, lit('""'), lit('"'))
        return when(cell.startswith('"'), unescaped).otherwise(cell)

    def split_cells(record: Column) -> Column:
        cells = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_CSV_CELL}),"))
        return when(record.contains('"'), transform(cells, unquote)).otherwise(
            split(record, ",")
        )

    def split_chunks(text: Column) -> Column:
        start = when(text.startswith(_BYTE_ORDER_MARK), 2).otherwise(1)
        return regexp_extract_all(substr(text, start), lit(_CSV_CHUNK))

    def parse_records(chunks: Column) -> Column:
        # Skip the final match, which is the empty string at the end of the input.
        last_chunk = coalesce(try_element_at(chunks, lit(-2)), lit(""))
        return when(is_complete_record(last_chunk), transform(chunks, split_cells))

    return _bind_once(_bind_once(_decode_utf8(content), split_chunks), parse_records)


def _decode_sheet(content: Column) -> Column:
    # The parser stops after the first JSON value, so wrap the input to detect trailing content.
    wrapped = concat(lit('{"sheet":'), _decode_utf8(content), lit(',"whole":true}'))
    schema = (
        "sheet struct<values: array<array<string>>>, whole boolean, unparsed string"
    )

    def extract_records(parsed: Column) -> Column:
        is_valid = (
            parsed["whole"] & parsed["sheet"].isNotNull() & parsed["unparsed"].isNull()
        )
        return when(is_valid, coalesce(parsed["sheet"]["values"], array()))

    return _bind_once(from_json(wrapped, schema, _STRICT_JSON), extract_records)


def _decode_workbook(content: Column, all_dates: bool = False) -> Column:
    @arrow_udf(ArrayType(ArrayType(StringType())))
    def parse_first_worksheets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            worksheets, record_count = [], 0
            for position, content in enumerate(batch, start=1):
                worksheets.append(read_first_worksheet(content.as_py(), all_dates))
                record_count += len(worksheets[-1] or ())
                if record_count >= _MAX_BUFFERED_RECORDS or position == len(batch):
                    yield pa.array(worksheets, pa.list_(pa.list_(pa.string())))
                    worksheets, record_count = [], 0

    # Mark as nondeterministic so the optimizer can't copy it into filters and decode files twice.
    return parse_first_worksheets.asNondeterministic()(content)


CSV = Format("csv", "text/csv", ".csv", _decode_csv)
SHEET = Format(
    "sheet", "application/vnd.google-apps.spreadsheet", ".json", _decode_sheet
)
WORKBOOK = Format(
    "workbook",
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    ".xlsx",
    _decode_workbook,
)
FORMATS = (CSV, SHEET, WORKBOOK)
FORMATS_WITH_ALL_DATES = (
    CSV,
    SHEET,
    replace(WORKBOOK, decode=partial(_decode_workbook, all_dates=True)),
)
