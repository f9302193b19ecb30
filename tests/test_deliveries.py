"""Tests for incremental loads where row numbers restart at 1 and one delivery is sent twice."""

from datetime import UTC, date, datetime

import pytest

from loanmart.plans.loading.addresses import borrower_address_history
from loanmart.plans.loading.landed import validate_landed
from loanmart.plans.loading.loader import load
from loanmart.plans.loading.retry import daily_load_with_retry, pending_rows_table
from loanmart.schema import PAYMENTS
from loanmart.sources.key_index import PRIMARY_KEY_INDEXES
from loanmart.sources.warehouse import Warehouse, compact_warehouse, index_warehouse
from tests.tables import assert_same_rows, write_tables


@pytest.fixture
def deliveries(tmp_path):
    first = write_tables(
        tmp_path / "first",
        landed_borrowers=[(1, "B", "North", None, None, None, "2025-01-01")],
        landed_payments=[
            (1, "L1", "P1", "2025-01-01", "10"),
            (2, "L9", "P9", "2025-01-01", "10"),
            (3, "L1", "P3", "soon", "10"),
        ],
    )
    second = write_tables(
        tmp_path / "second",
        landed_borrowers=[(1, "B", "South", None, None, None, "2025-01-02")],
        landed_loans=[(1, None, "L1")],
        landed_payments=[
            (1, "L1", "P2", "2025-01-02", "20"),
            (2, "L1", "P1", "2025-01-02", "30"),
        ],
    )
    return first, first, second


def test_retry_keeps_pending_rows_and_records_each_rejection_once(spark, deliveries):
    warehouse = Warehouse(spark, deliveries[0]).branch()
    for source in deliveries:
        daily_load_with_retry(spark, source, warehouse.location)

    assert_same_rows(
        warehouse.payments.select("payment_id", "amount_paid"), [("P1", 10), ("P2", 20)]
    )
    assert_same_rows(
        pending_rows_table(warehouse, PAYMENTS).read().select("payment_id_pk"),
        [("P9",)],
    )
    assert_same_rows(
        warehouse.refused(PAYMENTS).select("cells.payment_id_pk", "status"),
        [("P9", "orphan"), ("P3", "bad_date"), ("P1", "duplicate")],
    )


def test_address_history_keeps_every_version(spark, deliveries, empty_book):
    warehouse = Warehouse(spark, empty_book).branch()
    for source in (*deliveries, deliveries[0], empty_book):
        history_df = borrower_address_history(spark, source, warehouse.location)
    created_at = datetime(2025, 1, 1, tzinfo=UTC)
    updated_at = datetime(2025, 1, 2, tzinfo=UTC)
    assert_same_rows(
        history_df.select("version_no", "state", "valid_from", "valid_to"),
        [(1, "North", created_at, updated_at), (2, "South", updated_at, None)],
    )


def test_index_finds_old_and_new_keys_without_shuffling_them(
    strained, tmp_path, capsys
):
    def load_and_get_statuses(*keys):
        rows = [(row_no, "L", key, "2025-01-01") for row_no, key in enumerate(keys)]
        source = write_tables(tmp_path / "-".join(keys), landed_payments=rows)
        result = load(
            warehouse, validate_landed(strained, source, [PAYMENTS]), datetime.now(UTC)
        )
        return [row.status for row in result[PAYMENTS].orderBy("row_no").collect()]

    stored = [(f"P{index}", "L", 1, date(2024, 1, 1)) for index in range(1000)]
    warehouse_path = write_tables(
        tmp_path / "a book", loan_table=[("L",)], loan_payment=stored
    )
    warehouse = Warehouse(strained, warehouse_path)
    index_warehouse(warehouse)
    assert load_and_get_statuses("P7", "X") == ["exists", "insert"]
    compact_warehouse(warehouse, min_batches=2)
    assert load_and_get_statuses("X", "Y") == ["exists", "insert"]
    index_warehouse(warehouse)

    incoming_df = strained.createDataFrame(
        [("P999",), ("Y",), ("Z",)], "payment_id string"
    )
    matched_df = warehouse.index(PRIMARY_KEY_INDEXES[PAYMENTS]).entries_for(incoming_df)
    matched_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == 1 and "Bucketed: true" in plan and "In(slot" in plan
    )
    assert_same_rows(matched_df, [("P999",), ("Y",)])
    assert not [
        table for table in strained.catalog.listTables() if not table.isTemporary
    ]
