"""Tests for reading bulk CSV exports as landed tables."""

from datetime import datetime

import pytest

from loanmart.plans.loading.landed import load_borrowers
from loanmart.runtime import settings
from loanmart.schema import BORROWERS, LOANS, PAYMENTS
from loanmart.sources.landing import read_csv_export
from loanmart.sources.warehouse import Warehouse
from tests.files import csv_file
from tests.tables import assert_same_rows, read_rows


def test_preserves_row_order_across_files_and_splits(spark, tmp_path):
    header = ["Date_paid", "payment_id(pk)", "note", "loan_id(fk)", "Amount_paid"]
    records = [
        ["1.50", f"P{index}", 'a "b", c', "007", "2022-02-15"] for index in range(3000)
    ]
    (tmp_path / "1.csv").write_bytes(csv_file([header, *records[:500]]))
    (tmp_path / "2.csv").write_bytes(csv_file([header, *records[500:]]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = read_csv_export(spark, str(tmp_path), PAYMENTS).drop("landed_at")
    expected = [
        (n + 1, "007", f"P{n}", "2022-02-15", "1.50", False) for n in range(3000)
    ]
    assert_same_rows(df, expected)


def test_edge_case_values_round_trip(spark, awkward_book, tmp_path):
    columns = [cell.name for cell in LOANS.cells]
    landed = read_rows(awkward_book, "landed_loans")
    records = [[row[column] or None for column in columns] for row in landed]
    header = [cell.header or cell.name for cell in LOANS.cells]
    (tmp_path / "loans.csv").write_bytes(csv_file([header, *records]))
    df = read_csv_export(spark, str(tmp_path), LOANS)
    expected = [(row_no, *record) for row_no, record in enumerate(records, start=1)]
    assert_same_rows(df.select("row_no", *columns), expected)


def test_load_accepts_missing_fields_and_rejects_extra_values(
    spark, empty_book, tmp_path
):
    text = "id,state,city,zip,since\n1,NA,Aldby,00123\n2,,,,,,\n3,,,,,,spill\n"
    (tmp_path / "landed_borrowers.csv").write_text(text)
    warehouse = Warehouse(spark, empty_book).branch()
    assert_same_rows(
        load_borrowers(spark, str(tmp_path), warehouse.location),
        [("1", None, "Aldby", "00123", None, 1), ("2", None, None, None, None, 2)],
    )
    assert_same_rows(
        warehouse.refused(BORROWERS).select("row_no", "status"), [(3, "ragged")]
    )


def test_load_preserves_newline_in_quoted_field(spark, empty_book, tmp_path):
    text = 'id,state,city,zip,since\nB1,Lagos,"Ikeja\nNorth",00123,2024-01-01\n'
    (tmp_path / "landed_borrowers.csv").write_text(text)
    loaded_df = load_borrowers(
        spark, str(tmp_path), Warehouse(spark, empty_book).branch().location
    )
    assert_same_rows(
        loaded_df, [("B1", "Lagos", "Ikeja\nNorth", "00123", datetime(2024, 1, 1), 1)]
    )


@pytest.mark.parametrize(
    "table", [BORROWERS, LOANS, PAYMENTS], ids=lambda table: table.name
)
def test_header_schema_mismatch_raises(spark, tmp_path, table):
    (tmp_path / "export.csv").write_text("a,b,c,d,e,f,g,h,i\n1,2,3,4,5,6,7,8,9\n")
    with pytest.raises(ValueError, match="doesn't fit"):
        read_csv_export(spark, str(tmp_path), table)
