"""Tests for payment reversals and repairs against row-by-row reference implementations."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

from loanmart.plans.accounts.reversals import reversal_matches
from loanmart.plans.loading.landed import load_payments
from loanmart.plans.quality.repairs import payment_repairs
from loanmart.schema import PAYMENTS
from loanmart.sources.warehouse import Warehouse
from tests import by_hand
from tests.tables import assert_same_rows, read_rows, collect_tuples, write_tables


def test_reversal_matches_latest_unreversed_payment_of_same_amount(strained, any_book):
    transactions = [
        (row["date_paid"], row["amount_paid"] < 0, row["payment_id"], row)
        for row in read_rows(any_book, "loan_payment")
        if row["date_paid"] and row["amount_paid"]
    ]
    stacks, expected = defaultdict(list), []
    for day, is_reversal, payment_id, row in sorted(transactions):
        match_key = (row["loan_id"], abs(row["amount_paid"]))
        if is_reversal:
            reversed_payment = (
                stacks[match_key].pop() if stacks[match_key] else (None, None)
            )
            expected.append((payment_id, *match_key, day, *reversed_payment))
        else:
            stacks[match_key].append((payment_id, day))
    assert_same_rows(reversal_matches(strained, any_book), expected)


def test_unambiguous_entry_errors_are_repaired_and_loaded(spark, tmp_path):
    # Synthetic data entry errors. The first five rows are repairable; the rest are valid or unrepairable.
    source = write_tables(
        tmp_path / "source",
        loan_table=[("L1",), ("twin",), ("TWIN",), ("na",)],
        landed_payments=[
            (1, "L1", "P1", "12.50", "2022-02-15"),
            (2, "L1", "P2", "2022-02-15", "1,250.00"),
            (3, " l1", "P3", "2022-02-15", "7"),
            (4, "l1 ", "P4", "-1,000,000", "15/02/2022"),
            (5, "L1", "P5", "NA", "2022-02-15"),
            (6, "L1", "P6", "2022-02-15", "10"),
            (7, "L1", "P7", "20220215", "20220216"),
            (8, "L1", "P8", "2022-02-15", "12,50"),
            (9, "Twin", "P9", "2022-02-15", "10"),
            (10, "NA", "P10", "2022-02-15", "10"),
            (11, "l1", None, "2022-02-15", "10"),
            (12, "L1", "P12", "2022-02-15", "2022-02-16"),
        ],
    )
    repairs_df = payment_repairs(spark, source)
    assert dict(collect_tuples(repairs_df.select("row_no", "repairs"))) == {
        1: "columns",
        2: "separators",
        3: "loan_id",
        4: "columns, separators, loan_id",
        5: "columns",
    }

    repairs_df.write.parquet(str(tmp_path / "approved" / "landed_payments.parquet"))
    warehouse = Warehouse(spark, source).branch()
    loaded_df = load_payments(spark, str(tmp_path / "approved"), warehouse.location)
    amounts = {
        "P1": Decimal("12.50"),
        "P2": 1250,
        "P3": 7,
        "P4": -1_000_000,
        "P5": None,
    }
    assert_same_rows(
        loaded_df.drop("created_at", "source_row_no"),
        [
            (payment_id, "L1", amount, date(2022, 2, 15))
            for payment_id, amount in amounts.items()
        ],
    )


def test_repairs_match_loans_in_same_delivery_and_exclude_unloadable_rows(
    spark, tmp_path
):
    source = write_tables(
        tmp_path,
        landed_loans=[(1, None, "NEW")],
        landed_payments=[
            (1, "new", "P1", "2022-02-15", "1"),
            (2, "nowhere", "P2", "2022-02-15", "1,000"),
            (3, "NEW", "P3", "2022-02-15", "1,000"),
            (4, "NEW", "P3", "2022-02-15", "1000"),
            (5, "New", "P1", "2022-02-15", "1"),
        ],
    )
    assert_same_rows(
        payment_repairs(spark, source).select("row_no", "loan_id_fk"), [(1, "NEW")]
    )


def test_only_rejected_rows_are_repaired(strained, any_book):
    loan_ids = {row["loan_id"] for row in read_rows(any_book, "loan_table")}
    landed = {row["row_no"]: row for row in read_rows(any_book, "landed_payments")}
    repaired = collect_tuples(payment_repairs(strained, any_book))
    assert bool(repaired) == bool(landed)
    for row_no, *cells, _, _ in repaired:
        row = landed.pop(row_no)
        original = by_hand.read_row(
            [row[cell.name] for cell in PAYMENTS.cells], PAYMENTS
        )
        assert original is None or original["loan_id"] not in loan_ids
        assert by_hand.read_row(cells, PAYMENTS)["payment_id"] == row["payment_id_pk"]
