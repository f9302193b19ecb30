"""Tests for load guarantees: idempotency, retention of rejected rows and atomic commits."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from loanmart.defaults import LOAD_TIME
from loanmart.operators.sieve import prefilter_by_keys
from loanmart.plans.loading.addresses import borrower_upsert
from loanmart.plans.loading.landed import (
    elt_from_landing,
    load_payments,
    validate_landed,
)
from loanmart.plans.loading.loader import load, stage_load
from loanmart.plans.loading.retry import daily_load_with_retry, pending_rows_table
from loanmart.schema import BORROWERS, LOANS, PAYMENTS, TABLES
from loanmart.sources.warehouse import Warehouse, compact_warehouse
from tests import by_hand
from tests.tables import (
    assert_same_rows,
    read_rows,
    collect_tuples,
    stored_keys,
    write_tables,
)


@pytest.fixture
def small_source(tmp_path):
    return write_tables(
        tmp_path / "source",
        loan_table=[("a",), ("b",)],
        loan_payment=[("a", "a", 1, "2020-01-01")],
        landed_payments=[
            (1, "a", "a", "2022-02-15", "10"),
            (2, "b", "b", "soon", "20"),
            (3, "b", "b", "2022-02-15", "30"),
            (4, "b", "b", "2022-02-15", "40"),
            (5, "zz", "c", "2022-02-15", "50"),
            (6, "a", None, "2022-02-15", "60"),
            (7, "a", "d", "70", "2022-02-15"),
        ],
    )


def test_inserts_first_valid_row_per_new_key_and_records_rejects(spark, small_source):
    warehouse = Warehouse(spark, small_source).branch()
    assert_same_rows(
        load_payments(spark, small_source, warehouse.location),
        [
            ("a", "a", 1, date(2020, 1, 1), None, None),
            ("b", "b", 30, date(2022, 2, 15), LOAD_TIME, 3),
        ],
    )
    assert_same_rows(
        warehouse.refused(PAYMENTS).select(
            "row_no", "status", "cells.date_paid", "kept_row_no"
        ),
        [
            (2, "bad_date", "20", None),
            (4, "duplicate", "40", 3),
            (5, "orphan", "50", None),
            (6, "null_key", "60", None),
            (7, "bad_value", "2022-02-15", None),
        ],
    )
    assert_same_rows(
        warehouse.refused(PAYMENTS).select("load_time").distinct(), [(LOAD_TIME,)]
    )


def test_dry_run_does_not_modify_source(spark, small_source, tmp_path):
    paths_before = sorted(tmp_path.rglob("*"))
    load_payments(spark, small_source)
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_only_one_of_two_concurrent_loads_commits(spark, small_source):
    warehouse = Warehouse(spark, small_source).branch()
    landed = validate_landed(spark, small_source, [PAYMENTS])
    first, second = (
        stage_load(warehouse, landed, LOAD_TIME).batches[PAYMENTS] for _ in range(2)
    )
    assert warehouse.payments.count() == 1
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()
    assert warehouse.payments.count() == 2


def test_tables_grow_by_reported_inserts_and_rerun_inserts_nothing(spark, awkward_book):
    baseline = Warehouse(spark, awkward_book)
    warehouse = baseline.branch()
    first_run, second_run = (
        {
            row[:2]: row[2]
            for row in collect_tuples(
                elt_from_landing(spark, awkward_book, warehouse.location)
            )
        }
        for _ in range(2)
    )
    for table in TABLES:
        landed_count = len(read_rows(awkward_book, table.landed_name))
        assert (
            sum(count for (name, _), count in first_run.items() if name == table.name)
            == landed_count
        )
        assert first_run[table.name, "insert"] > 0 == second_run[table.name, "insert"]
        rows, baseline_rows = collect_tuples(warehouse.read(table)), collect_tuples(
            baseline.read(table)
        )
        assert set(baseline_rows) <= set(rows)
        assert len({row[0] for row in rows}) == len(rows)
        assert len(rows) == len(baseline_rows) + first_run[table.name, "insert"]


def test_new_warehouse_is_plain_typed_parquet_with_utc_timestamps(strained, tmp_path):
    source = write_tables(
        tmp_path / "source",
        landed_loans=[(1, None, "L1")],
        landed_payments=[(1, "L1", "P1", "2022-02-15", "1.23456")],
    )
    warehouse = Warehouse.create(strained, str(tmp_path / "warehouse"))
    noon_utc_plus_3 = datetime(2025, 6, 1, 12, tzinfo=timezone(timedelta(hours=3)))
    elt_from_landing(strained, source, warehouse.location, noon_utc_plus_3)

    for table in TABLES:
        parquet_df = strained.read.parquet(f"{warehouse.location}/{table.name}")
        assert parquet_df.select(*table.columns).schema == table.schema
    assert_same_rows(warehouse.loans.select("created_at"), [(datetime(2025, 6, 1, 9),)])
    assert_same_rows(
        warehouse.payments.select("amount_paid", "created_at"),
        [(Decimal("1.2346"), datetime(2025, 6, 1, 9, tzinfo=UTC))],
    )


def test_incremental_loads_with_compaction_match_single_load(spark, awkward_book):
    warehouse = Warehouse(spark, awkward_book).branch()
    landed_df = validate_landed(spark, awkward_book, [PAYMENTS])[PAYMENTS].repartition(
        5
    )
    for batch_filter in (col("row_no") < 700, col("row_no") >= 700):
        load(warehouse, {PAYMENTS: landed_df.filter(batch_filter)}, LOAD_TIME)
    rejected_count = warehouse.refused(PAYMENTS).count()
    compact_warehouse(warehouse, min_batches=3)

    assert len(warehouse.table(PAYMENTS).paths()) == 1
    assert warehouse.refused(PAYMENTS).count() == rejected_count
    single_load_rows = collect_tuples(load_payments(spark, awkward_book))
    assert_same_rows(
        warehouse.table(PAYMENTS).read().drop("source_file_no"), single_load_rows
    )


def test_prefilter_prunes_existing_keys_for_small_batch(strained, tmp_path):
    source = write_tables(
        tmp_path,
        loan_table=[("L",)],
        loan_payment=[(f"P{number}", "L") for number in range(50_000)],
        landed_payments=[
            (n, "L", f"P{n * 1000}" if n else None, "1/1/2022") for n in range(60)
        ],
    )
    warehouse = Warehouse(strained, source).branch()
    landed = validate_landed(strained, source, [PAYMENTS])
    assert (
        49
        <= prefilter_by_keys(warehouse.payments, landed[PAYMENTS], "payment_id").count()
        < 100
    )

    result_df = load(warehouse, landed, LOAD_TIME)[PAYMENTS]
    expected = [("null_key", 1), ("exists", 49), ("insert", 10)]
    assert_same_rows(result_df.groupBy("status").count(), expected)


def test_daily_load_matches_day_by_day_reference(spark, awkward_book):
    landed = {table: read_rows(awkward_book, table.landed_name) for table in TABLES}
    keys, expected = stored_keys(awkward_book), []
    for day in sorted(
        {row["landed_at"].date() for rows in landed.values() for row in rows}
    ):
        for table in TABLES:
            for row in sorted(landed[table], key=lambda row: row["row_no"]):
                days_pending = (day - row["landed_at"].date()).days
                parsed_row = by_hand.read_row(
                    [row[field.name] for field in table.cells], table
                )
                if days_pending >= 0 and by_hand.try_insert(keys, table, parsed_row):
                    expected.append(
                        (
                            table.name,
                            parsed_row[table.key],
                            row["row_no"],
                            day,
                            days_pending,
                        )
                    )
    assert any(days_pending for *_, days_pending in expected)
    assert_same_rows(daily_load_with_retry(spark, awkward_book), expected)


def test_pending_rows_are_retried_in_next_daily_run(spark, tmp_path):
    payments = [
        (1, "L1", "P1", "2025-01-01", "10", "2025-01-01 23:00"),
        (2, "L2", "P2", "2025-01-01", "10", "2025-01-01 23:00"),
    ]
    first_source = write_tables(tmp_path / "first", landed_payments=payments)
    loan = (1, None, "L1", *[None] * 7, "2025-01-04 01:00")
    second_source = write_tables(
        tmp_path / "second", landed_loans=[loan], landed_payments=payments[1:]
    )
    warehouse = Warehouse(spark, first_source).branch()

    assert daily_load_with_retry(spark, first_source, warehouse.location).isEmpty()
    assert_same_rows(
        daily_load_with_retry(spark, second_source, warehouse.location),
        [
            (LOANS.name, "L1", 1, date(2025, 1, 4), 0),
            (PAYMENTS.name, "P1", 1, date(2025, 1, 4), 3),
        ],
    )
    assert_same_rows(
        pending_rows_table(warehouse, PAYMENTS).read().select("payment_id_pk"),
        [("P2",)],
    )


def test_upsert_is_persisted_and_idempotent(spark, awkward_book):
    warehouse = Warehouse(spark, awkward_book).branch()
    merged = collect_tuples(borrower_upsert(spark, awkward_book, warehouse.location))
    assert {row[-1] for row in merged} == {"inserted", "updated", "unchanged"}
    assert not warehouse.refused(BORROWERS).isEmpty()

    rerun_df = borrower_upsert(spark, awkward_book, warehouse.location)
    assert_same_rows(rerun_df, [(*row[:-1], "unchanged") for row in merged])
    assert_same_rows(warehouse.borrowers, [row[:-1] for row in merged])


def test_reading_missing_warehouse_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="loan_table"):
        Warehouse(spark, str(tmp_path / "mistyped")).read(LOANS)
