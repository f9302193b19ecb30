"""Parse string cells into typed values.

Parsing is strict: a value that is invalid for the target type yields null instead of an error.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    to_timestamp_ntz,
    translate,
    trim,
    try_to_date,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    TimestampNTZType,
    VarcharType,
)

# Strings that represent missing values in the source data.
MISSING_MARKERS = ("", "NA", "NULL", "NaN")

# Source date formats, tried in order: month-first takes precedence over day-first.
MONTH_FIRST = "M/d/yyyy"
DAY_FIRST = "d/M/yyyy"
DATE_FORMATS = (
    "yyyy-MM-dd",
    MONTH_FIRST,
    DAY_FIRST,
    "d-MMM-yyyy",
    "yyyyMMdd",
    "yyyy-MM-dd HH:mm:ss",
)

# These formats can be parsed with a cast, which is much faster than pattern-based parsing.
_ISO_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")

# Regex for each supported date format field.
_DATE_FIELD_PATTERNS = {
    "yyyy": "[1-9][0-9]{3}",
    "yy": "[0-9]{2}",
    "MMM": "[A-Za-z]{3}",
    "MM": "(?:0[1-9]|1[0-2])",
    "M": "(?:0?[1-9]|1[0-2])",
    "dd": "[0-3][0-9]",
    "d": "[0-3]?[0-9]",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}
_NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"


def is_missing(cell: Column) -> Column:
    """Return whether the cell is null or a missing-value marker."""
    return cell.isNull() | cell.isin(*MISSING_MARKERS)


def null_if_missing(cell: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~cell.isin(*MISSING_MARKERS), cell)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def folded(text: Column) -> Column:
    """Trim surrounding spaces and apply `ascii_lower`."""
    return ascii_lower(trim(text))


def read_text(cell: Column, max_length: int) -> Column:
    """Return the cell unchanged, or null if it is missing or exceeds `max_length` code points."""
    return when(length(cell) <= max_length, null_if_missing(cell))


def parse_number(cell: Column, data_type: DecimalType) -> Column:
    """Parse a plain decimal, rounding half away from zero to the type's scale; null on overflow."""
    text = trim(cell)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))


def parse_date_with_format(cell: Column, fmt: str) -> Column:
    """Parse a date that matches the given format exactly.

    The value is validated with a regex first: Spark's parser accepts more than the format specifies,
    such as signed years, and throws on a mismatch, which is far more expensive than the regex.
    """
    text = trim(cell)
    pattern = "".join(
        map(_format_token_to_regex, re.findall(r"y+|M+|d+|H+|m+|s+|'[^']+'|.", fmt))
    )
    parsed_date = (
        text.try_cast("date") if fmt in _ISO_FORMATS else try_to_date(text, fmt)
    )
    return when(text.rlike(rf"\A{pattern}\z"), parsed_date)


def parse_date(cell: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse the cell using the first format that yields a valid date."""
    return coalesce(*(parse_date_with_format(cell, fmt) for fmt in formats))


def parse_timestamp(cell: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse like `parse_date`, but return a `timestamp_ntz`. The time defaults to midnight."""

    def parse_with_format(fmt: str) -> Column:
        parsed_date = parse_date_with_format(cell, fmt)
        if "H" not in fmt:
            return parsed_date.cast("timestamp_ntz")
        return when(parsed_date.isNotNull(), to_timestamp_ntz(trim(cell), lit(fmt)))

    return coalesce(*map(parse_with_format, formats))


def parse_cell(
    cell: Column, data_type: DataType, date_formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Parse the cell as `data_type`, returning null if it is missing or invalid."""
    match data_type:
        case VarcharType():
            return read_text(cell, data_type.length)
        case DecimalType():
            return parse_number(cell, data_type)
        case IntegerType():
            return parse_number(cell, DecimalType(10, 0)).try_cast(data_type)
        case DateType():
            return parse_date(cell, date_formats)
        case TimestampNTZType():
            return parse_timestamp(cell, date_formats)
    raise TypeError(f"cells can't be read as {data_type.simpleString()}")


def _format_token_to_regex(part: str) -> str:
    """Convert a date format token (field, quoted literal or separator) to a regex."""
    if not part.isalpha():
        return re.escape(part.strip("'"))
    if part not in _DATE_FIELD_PATTERNS:
        raise ValueError(
            f"{part} is none of the date fields {', '.join(_DATE_FIELD_PATTERNS)}"
        )
    return _DATE_FIELD_PATTERNS[part]
