"""Tests for decoding CSV files, sheets and workbooks. All corrupt files are synthetic."""

from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_compact, col, transform

from loanmart.sources.formats import CSV, SHEET, WORKBOOK, cut_to_width
from tests import by_hand
from tests.files import WRITERS, workbook_file, build_workbook
from tests.tables import collect_tuples


def decode(spark, file_format, *contents):
    files_df = spark.createDataFrame(
        pa.table({"content": pa.array(contents, pa.binary())})
    )
    records = array_compact(transform(file_format.decode(col("content")), cut_to_width))
    return [
        decoded
        for (decoded,) in collect_tuples(files_df.select(records.alias("records")))
    ]


@pytest.mark.parametrize("kind", WRITERS, ids=lambda kind: kind.reader)
def test_records_round_trip(spark, kind):
    records = [
        ["00123", " padded ", 'say "hi"', "a,b", "two\nlines", "", "Zé😀<&>\\"],
        ['"' * 200_000, "x," * 200_000],
        *([str(index), "NA"] for index in range(3000)),
    ]
    assert decode(spark, kind, WRITERS[kind](records), None) == [records, None]


def test_csv_decoding_matches_stdlib_for_all_short_inputs(spark):
    texts = [
        "".join(text).encode()
        for n in range(7)
        for text in product('a,"\r\n', repeat=n)
    ]
    expected = [
        by_hand.decode({"mime_type": CSV.mime_type, "content": text}) for text in texts
    ]
    assert decode(spark, CSV, *texts) == expected


def test_csv_decoding_strips_bom_and_requires_utf8(spark):
    with_bom = '"a",b\r\n'.encode("utf-8-sig")
    latin1 = "a\né".encode("latin-1")
    assert decode(spark, CSV, with_bom, latin1) == [[["a", "b"]], None]


def test_sheet_without_values_is_empty_and_malformed_sheet_is_null(spark):
    empty = [b"{}", b'{"majorDimension": "ROWS"}', b' {"values": [[], [""]]} \n']
    malformed = [
        *(
            b"",
            b"null",
            b"[]",
            b'"text"',
            b'{"values": [["a"], ["b"',
            b'{"values": [["a"]]',
        ),
        *(b'{"values": [["a"]]} x', b'{"values": [["a"]]}}', b"{'values': [['a']]}"),
        *(b'{"values": "a"}', b'{"values": ["a"]}', b'{"values": [["\xff"]]}'),
    ]
    assert decode(spark, SHEET, *empty, *malformed) == [[]] * len(empty) + [None] * len(
        malformed
    )


def test_decodes_all_workbook_cell_types(spark):
    shared_strings = (
        "<si><t>plain</t></si>"
        "<si><r><rPr><b/></rPr><t>in </t></r><r><t>runs</t></r><rPh><t>hint</t></rPh></si>"
    )
    rows = (
        '<row><c r="A1" t="s"><v>0</v></c><c r="B1" t="s" s="1"><v>1</v></c>'
        '<c r="D1" t="inlineStr"><is><t>inline</t></is></c></row>'
        '<row><c r="A5" s="1"><v>44607.75</v></c><c s="2"><v>1.50</v></c>'
        '<c t="str"><f>A1</f><v>computed</v></c><c t="e" s="1"><v>#REF!</v></c><c s="1"/></row>'
        '<row><c r="AB6"><v>7</v></c></row>'
    )
    (records,) = decode(spark, WORKBOOK, build_workbook(rows, shared_strings))
    assert records == [
        ["plain", "in runs", "", "inline"],
        ["2022-02-15", "1.50", "computed", "#REF!"],
        [""] * 27 + ["7"],
    ]


def test_workbook_supports_1904_date_system(spark):
    rows = '<row><c s="1"><v>1</v></c></row>'
    content = build_workbook(rows, properties='<workbookPr date1904="1"/>')
    assert decode(spark, WORKBOOK, content) == [[["1904-01-02"]]]


def test_corrupt_workbooks_decode_to_null(spark):
    valid = workbook_file([["a"], ["b"]])
    corrupt = [
        b"",
        b"a,b\n",
        valid[: len(valid) // 2],
        build_workbook("<row><c><v>1</v></c></row><row>"),
        build_workbook('<row><c t="s"><v>5</v></c></row>'),
    ]
    assert decode(spark, WORKBOOK, *corrupt) == [None] * len(corrupt)
