"""Build upload files for tests. All content, including any corruption, is synthetic."""

import csv
import io
import json
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape

from loanmart.sources.formats import CSV, SHEET, WORKBOOK

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

Records = Sequence[Sequence[str | None]]


def csv_file(records: Records) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return buffer.getvalue().encode()


def sheet_file(records: Records) -> bytes:
    return json.dumps(
        {"values": [[cell or "" for cell in record] for record in records]}
    ).encode()


def workbook_file(records: Records) -> bytes:
    """Serialize records as an XLSX workbook of inline strings, omitting empty cells."""
    rows = (
        "".join(
            f'<c r="{chr(ord("A") + col_index)}{row_no}" t="inlineStr">'
            f"<is><t>{escape(cell)}</t></is></c>"
            for col_index, cell in enumerate(record)
            if cell
        )
        for row_no, record in enumerate(records, start=1)
    )
    return build_workbook("".join(f"<row>{cells}</row>" for cells in rows))


def build_workbook(
    rows_xml: str, shared_strings_xml: str = "", properties: str = ""
) -> bytes:
    """Build an XLSX workbook whose first sheet, stored as sheet2.xml, has the given XML rows.

    Style 1 is a short date, 2 a number with two decimals, 3 and 4 other dates, and 5 a duration.
    """
    parts = {
        "_rels/.rels": _links(("officeDocument", "/xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": _links(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": _xml_part(
            "workbook",
            f'{properties}<sheets><sheet r:id="id1"/><sheet r:id="id0"/></sheets>',
        ),
        "xl/styles.xml": _xml_part(
            "styleSheet",
            '<numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/>'
            '<numFmt numFmtId="165" formatCode="[Red]h:mm &quot;a day&quot;"/></numFmts>'
            '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="2"/>'
            '<xf numFmtId="15"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>',
        ),
        "xl/sharedStrings.xml": _xml_part("sst", shared_strings_xml),
        "xl/worksheets/sheet1.xml": _xml_part(
            "worksheet", '<sheetData><row><c r="A1"><v>999</v></c></row></sheetData>'
        ),
        "xl/worksheets/sheet2.xml": _xml_part(
            "worksheet", f"<sheetData>{rows_xml}</sheetData>"
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


WRITERS = {CSV: csv_file, SHEET: sheet_file, WORKBOOK: workbook_file}


def _xml_part(tag: str, body: str) -> str:
    return f'<{tag} xmlns="{_MAIN_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">{body}</{tag}>'


def _links(*targets: tuple[str, str]) -> str:
    relationships = "".join(
        f'<Relationship Id="id{index}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{relationships}</Relationships>'
