"""Pure-Python reference implementation of the cell, file and load rules, to verify Spark output."""

import csv
import io
import json
import re
import zipfile
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from xml.dom import minidom

from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, VarcharType

from loanmart.schema import TABLES, Table
from loanmart.sources.formats import FORMATS

READERS = {file_format.mime_type: file_format.reader for file_format in FORMATS}
TARGETS = {table.name: table for table in TABLES}
MISSING = (None, "", "NA", "NULL", "NaN")

_DATE_FORMS = [
    (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    (r"\d\d?-[A-Za-z]{3}-\d{4}", "%d-%b-%Y"),
    (r"\d{8}", "%Y%m%d"),
    (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
]
LENIENT_DATE_FORMS = [
    *_DATE_FORMS,
    (r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", "%Y-%m-%dT%H:%M:%S"),
    (r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"),
    (r"\d\d?/\d\d?/\d\d", "%m/%d/%y"),
]


def read_cell(
    cell: str | None, data_type: DataType, date_formats: list = _DATE_FORMS
) -> object:
    if cell in MISSING:
        return None
    if isinstance(data_type, VarcharType):
        return cell if len(cell) <= data_type.length else None
    text = cell.strip(" ")
    if isinstance(data_type, DecimalType | IntegerType):
        return _read_number(text, data_type)
    for pattern, date_format in date_formats:
        try:
            parsed = datetime.strptime(text, date_format)
        except ValueError:
            continue
        if date_format.endswith("%y"):
            parsed = parsed.replace(year=2000 + parsed.year % 100)
        if re.fullmatch(pattern, text, re.ASCII) and parsed.year >= 1000:
            return parsed.date() if isinstance(data_type, DateType) else parsed
    return None


def read_row(
    cells: list[str | None], table: Table, date_formats: list = _DATE_FORMS
) -> dict | None:
    """Parse the cells into a typed row, or return None if the row is invalid."""
    row = {}
    for cell, text in zip(table.cells, cells, strict=True):
        row[cell.column] = read_cell(text, table.columns[cell.column], date_formats)
        if row[cell.column] is None and (
            cell.required if text in MISSING else not cell.lenient
        ):
            return None
    return row


def decode(file: dict) -> list[list[str]] | None:
    """Return a file's non-empty records without trailing empty cells, or None if it is corrupt."""
    readers = {
        "csv": _csv_records,
        "sheet": _sheet_records,
        "workbook": _workbook_records,
    }
    if file["content"] is None:
        return None
    try:
        records = readers[READERS[file["mime_type"]]](file["content"])
    except (ValueError, KeyError, csv.Error, zipfile.BadZipFile):
        return None
    for record in records:
        while record and not record[-1]:
            record.pop()
    return [record for record in records if record]


def classify_file(file: dict) -> str:
    if file["mime_type"] not in READERS:
        return "unsupported_type"
    if file["target_table"] not in TARGETS:
        return "unknown_target"
    records = decode(file)
    if records is None:
        return "broken"
    if len(records) < 2:
        return "empty"
    return (
        "usable"
        if _column_positions(records[0], TARGETS[file["target_table"]])
        else "bad_header"
    )


def typed_records(
    file: dict, date_formats: list = _DATE_FORMS
) -> Iterator[tuple[int, dict | None]]:
    """Yield (record number, typed row) for a usable file's data records; invalid rows are None."""
    if classify_file(file) != "usable":
        return
    table = TARGETS[file["target_table"]]
    header, *records = decode(file)
    for record_no, record in enumerate(records, start=1):
        cells = [
            record[i] if i < len(record) else None
            for i in _column_positions(header, table)
        ]
        yield record_no, (
            None if len(record) > len(header) else read_row(cells, table, date_formats)
        )


def try_insert(keys: dict[Table, set], table: Table, row: dict | None) -> bool:
    """Insert the row's key; return False if the row is invalid or violates a key constraint."""
    if row is None or row[table.key] in keys[table]:
        return False
    parent_id = row[table.parent.key] if table.parent else None
    if parent_id is not None and parent_id not in keys[table.parent]:
        return False
    keys[table].add(row[table.key])
    return True


def _read_number(
    text: str, data_type: DecimalType | IntegerType
) -> Decimal | int | None:
    if not re.fullmatch(r"[+-]?\d+(\.\d+)?", text, re.ASCII):
        return None
    unit = Decimal(1).scaleb(-getattr(data_type, "scale", 0))
    number = Decimal(text).quantize(unit, ROUND_HALF_UP, Context(prec=len(text) + 10))
    if isinstance(data_type, IntegerType):
        return int(number) if -(2**31) <= number < 2**31 else None
    return (
        number if abs(number) < 10 ** (data_type.precision - data_type.scale) else None
    )


def _column_positions(header: list[str], table: Table) -> list[int] | None:
    names = [cell.header for cell in table.cells]
    if table.by_header:
        is_valid = all(header.count(name) == 1 for name in names)
        return [header.index(name) for name in names] if is_valid else None
    is_valid = len(header) == len(names) and all(
        n in (None, header[i]) for i, n in enumerate(names)
    )
    return list(range(len(names))) if is_valid else None


def _csv_records(content: bytes) -> list[list[str]]:
    return list(
        csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True)
    )


def _sheet_records(content: bytes) -> list[list[str]]:
    return json.loads(content.decode()).get("values", [])


def _workbook_records(content: bytes) -> list[list[str]]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node: minidom.Element, tag: str) -> str:
        return "".join(
            c.data for elem in node.getElementsByTagName(tag) for c in elem.childNodes
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    styles = find_elements("styles.xml", "cellXfs")[0].childNodes
    format_ids = [style.getAttribute("numFmtId") for style in styles]
    records = []
    for row in find_elements(
        targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "row"
    ):
        records.append([""] * 26)
        for cell in row.getElementsByTagName("c"):
            value = get_text(cell, "v") or get_text(cell, "t")
            if cell.getAttribute("t") == "s":
                value = shared_strings[int(value)]
            elif format_ids[int(cell.getAttribute("s") or 0)] == "14":
                value = str(date(1899, 12, 30) + timedelta(days=int(value)))
            records[-1][ord(cell.getAttribute("r")[0]) - ord("A")] = value
    return records
