"""Read the first worksheet of an XLSX workbook. Spark has no reader for this format."""

import io
import math
import posixpath
import re
import string
import zipfile
from collections.abc import Iterator
from datetime import date, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from loanmart.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Built-in number format IDs: the short date, and all date formats including East Asian ones.
_SHORT_DATE_FORMATS = {14}
_DATE_FORMATS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 55), 57, 58}

# Matches literal text and colour or locale specifiers in a format code.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]|am/pm')

_EPOCH_1900 = date(1899, 12, 30)
_EPOCH_1904 = date(1904, 1, 1)
_MAX_COLUMNS = 2**14


def read_first_worksheet(
    content: bytes | None, all_dates: bool = False
) -> list[list[str]] | None:
    """Return the first worksheet's rows as text, or None if `content` is not a valid workbook.

    Args:
        all_dates: parse numbers in any date format as dates, not just the short date format.
    """
    if content is None:
        return None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return list(_iter_rows(archive, all_dates))
    except MemoryError:
        raise
    except Exception:
        # Corrupt input can raise almost any exception from the zip, compression and XML modules.
        return None


def _iter_rows(archive: zipfile.ZipFile, all_dates: bool) -> Iterator[list[str]]:
    workbook_part = _links(archive, "")["officeDocument"]
    workbook = _parse_xml_part(archive, workbook_part)
    rels = _links(archive, workbook_part)

    # All parts share the workbook's namespace. Qualified tags match much faster than wildcards.
    ns = workbook.tag.removesuffix("workbook")

    def extract_text(item: Element) -> str:
        runs = [item, *item.findall(f"{ns}r")]
        return "".join([run.findtext(f"{ns}t", "") for run in runs])

    shared_strings = []
    if "sharedStrings" in rels:
        shared_strings = [
            extract_text(item)
            for item in _iter_elements(archive, rels["sharedStrings"], f"{ns}si")
        ]
    date_styles = set()
    if "styles" in rels:
        date_styles = _date_styles(_parse_xml_part(archive, rels["styles"]), all_dates)
    uses_1904 = any(
        p.get("date1904") in ("1", "true") for p in workbook.findall("{*}workbookPr")
    )

    def parse_cell(cell: Element) -> str:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{ns}v", "")
        if cell_type == "inlineStr":
            return "".join(map(extract_text, cell.findall(f"{ns}is")))
        if raw_value and cell_type == "s":
            return shared_strings[int(raw_value)]
        if raw_value and cell_type == "n" and int(cell.get("s", "0")) in date_styles:
            return _serial_to_iso_date(
                raw_value, _EPOCH_1904 if uses_1904 else _EPOCH_1900
            )
        return raw_value

    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    (rel_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    for row in _iter_elements(archive, rels[rel_id], f"{ns}row"):
        cells, column = {}, -1
        for cell in row.findall(f"{ns}c"):
            column = _column_index(cell.get("r")) if cell.get("r") else column + 1
            cells[column] = parse_cell(cell)
        yield [cells.get(index, "") for index in range(max(cells, default=-1) + 1)]


def _date_styles(styles: Element, all_dates: bool) -> set[int]:
    """Return the indexes of the cell styles whose numeric values are parsed as dates."""
    is_date = dict.fromkeys(
        map(str, _DATE_FORMATS if all_dates else _SHORT_DATE_FORMATS), True
    )
    if all_dates:
        for custom_fmt in styles.findall("{*}numFmts/{*}numFmt"):
            is_date[custom_fmt.get("numFmtId")] = _is_date_format(
                custom_fmt.get("formatCode", "")
            )
    cell_styles = styles.findall("{*}cellXfs/{*}xf")
    return {
        index for index, xf in enumerate(cell_styles) if is_date.get(xf.get("numFmtId"))
    }


def _is_date_format(code: str) -> bool:
    """Check for a day, month or year in a format code. With hours or seconds, `m` means minutes."""
    fields = set(_FORMAT_LITERALS.sub("", code.lower()))
    return bool(fields & set("dy")) or ("m" in fields and not fields & set("hs:"))


def _links(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels = {}
    for rel in _parse_xml_part(
        archive, posixpath.join(folder, "_rels", f"{name}.rels")
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _parse_xml_part(archive: zipfile.ZipFile, part: str) -> Element:
    return ElementTree.fromstring(archive.read(part))


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Yield `tag` elements, clearing each after use so a large part is never fully in memory."""
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag == tag:
                yield element
                element.clear()


def _serial_to_iso_date(serial: str, epoch: date) -> str:
    try:
        return (epoch + timedelta(days=math.floor(float(serial)))).isoformat()
    except (ValueError, OverflowError):
        return serial


def _column_index(address: str) -> int:
    number = 0
    for letter in address.rstrip(string.digits):
        number = number * 26 + string.ascii_uppercase.index(letter) + 1
    if not 0 < number <= _MAX_COLUMNS:
        raise ValueError(f"{address} is no cell address")
    return number - 1
