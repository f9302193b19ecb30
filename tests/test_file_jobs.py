"""Tests for the file ingestion jobs against plain Python reference implementations."""

import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from loanmart.plans.loading.files import (
    SKIPPED_FILES,
    elt_from_files,
    route_files,
    scan_csv_files,
    scan_sheets,
    scan_workbooks,
)
from loanmart.schema import BORROWERS, PAYMENTS, TABLES
from loanmart.sources.warehouse import Warehouse
from loanmart.streaming.file_intake import stream_file_intake
from tests import by_hand
from tests.files import csv_file, sheet_file, workbook_file
from tests.tables import assert_same_rows, read_rows, stored_keys

SCANS = {"csv": scan_csv_files, "sheet": scan_sheets, "workbook": scan_workbooks}


def test_route_files(spark, any_book):
    expected = []
    for file in read_rows(any_book, "source_files"):
        status = by_hand.classify_file(file)
        counts = (None, None, None)
        if status in ("bad_header", "usable"):
            header, *records = by_hand.decode(file)
            counts = (
                len(header),
                len(records),
                sum(len(r) > len(header) for r in records),
            )
        table = by_hand.TARGETS.get(file["target_table"])
        load_order = TABLES.index(table) + 1 if table else None
        reader = by_hand.READERS.get(file["mime_type"])
        expected.append((file["file_no"], reader, load_order, status, *counts))
    assert_same_rows(route_files(spark, any_book), expected)


@pytest.mark.parametrize("reader", SCANS)
def test_scans_return_all_cells_and_report_skipped_files(
    spark, any_book, reader, tmp_path
):
    cells, skipped = [], []
    for file in read_rows(any_book, "source_files"):
        if by_hand.READERS.get(file["mime_type"]) != reader:
            continue
        records = by_hand.decode(file)
        if records is None or len(records) < 2:
            status = "broken" if records is None else "empty"
            skipped.append((file["file_no"], file["file_name"], status))
            continue
        for record_no, record in enumerate(records[1:], start=1):
            ragged = len(record) > len(records[0])
            for index, header in enumerate(records[0]):
                cell = record[index] if index < len(record) else None
                cell = None if cell in by_hand.MISSING else cell
                cells.append(
                    (
                        file["file_no"],
                        record_no,
                        index + 1,
                        header or None,
                        cell,
                        ragged,
                    )
                )
    assert_same_rows(SCANS[reader](spark, any_book, report=str(tmp_path)), cells)
    assert_same_rows(spark.read.parquet(str(tmp_path)).drop("batch"), skipped)


def test_elt_from_files_matches_row_by_row_inserts(strained, any_book):
    files = sorted(
        read_rows(any_book, "source_files"), key=lambda file: file["file_no"]
    )
    keys, expected = stored_keys(any_book), []
    for table in TABLES:
        for file in (file for file in files if file["target_table"] == table.name):
            for record_no, row in by_hand.typed_records(file):
                if by_hand.try_insert(keys, table, row):
                    day = row[table.date_column]
                    expected.append(
                        (table.name, row[table.key], file["file_no"], record_no)
                        + (row[table.parent.key] if table.parent else None,)
                        + (day.date() if isinstance(day, datetime) else day,)
                        + (row.get(table.amount_column),)
                    )
    assert_same_rows(elt_from_files(strained, any_book), expected)


def test_stream_file_intake_counts_every_file_and_record_once(spark, any_book):
    counts = defaultdict(Counter)
    for file in read_rows(any_book, "source_files"):
        counter = counts[file["landed_at"].date(), file["target_table"]]
        counter.update(files=1, skipped=int(by_hand.classify_file(file) != "usable"))
        counter.update(
            "staged" if row else "refused" for _, row in by_hand.typed_records(file)
        )
    expected = [
        (
            *key,
            counter["files"],
            counter["skipped"],
            counter["staged"],
            counter["refused"],
        )
        for key, counter in counts.items()
    ]
    assert_same_rows(stream_file_intake(spark, any_book, deliveries=2), expected)


def test_directory_load_is_idempotent_and_records_rejections(spark, tmp_path):
    borrower_header = ["id", "state", "city", "zip", "since"]
    loan_header = [
        "b",
        "l",
        "Date_of_release",
        "t",
        "r",
        "a",
        "d",
        "f",
        "Maturity_date",
    ]
    payment_header = [
        "Date_paid",
        "note",
        "payment_id(pk)",
        "Amount_paid",
        "loan_id(fk)",
    ]
    files = {
        "borrower_table/z first.CSV": csv_file(
            [borrower_header, ["007", "North", "", "00123"]]
        ),
        "borrower_table/a second.csv": csv_file(
            [borrower_header, ["007", "South"], list("123456")]
        ),
        "loan_table/loans.json": sheet_file([loan_header, ["007", "L1", "never"]]),
        "loan_payment/till.xlsx": workbook_file(
            [payment_header, ["12.5", "", "P1", "2/15/2022", "L1"]]
        ),
        "loan_payment/scan.pdf": b"%PDF",
        "loan_payment/no bytes.csv": b"",
    }
    for mtime, (name, content) in enumerate(files.items()):
        path = tmp_path / "uploads" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (mtime, mtime))
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))

    loaded_df = elt_from_files(spark, str(tmp_path), warehouse.location)

    assert_same_rows(
        loaded_df.select("row_key", "file_no"), [("007", 1), ("L1", 3), ("P1", 4)]
    )
    assert_same_rows(warehouse.borrowers, [("007", "North", None, "00123", None)])
    assert_same_rows(
        warehouse.refused(BORROWERS).select(
            "file_no", "row_no", "status", "kept_file_no"
        ),
        [(2, 1, "duplicate", 1), (2, 2, "ragged", None)],
    )
    assert elt_from_files(spark, str(tmp_path), warehouse.location).isEmpty()
    assert warehouse.read(PAYMENTS).count() == 1
    assert warehouse.refused(BORROWERS).count() == 2
    skipped_df = warehouse.derived(SKIPPED_FILES).read().select("file_name", "verdict")
    assert_same_rows(
        skipped_df, [("scan.pdf", "unsupported_type"), ("no bytes.csv", "empty")]
    )
