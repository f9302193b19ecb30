"""Tests for refreshing derived tables."""

from datetime import date

import pytest

from loanmart.plans.arrears.pairs import par_loan_totals
from loanmart.plans.loading.landed import (
    elt_from_landing,
    load_payments,
    load_schedules,
)
from loanmart.plans.publishing.monthly import loan_month_snapshot, payment_star_export
from loanmart.plans.publishing.par_totals import (
    PAR_TOTALS,
    par_totals_refresh,
    refresh_par_totals,
)
from loanmart.sources.folders import Folder
from loanmart.sources.monthly import publish_months
from loanmart.sources.warehouse import Warehouse
from tests.tables import (
    assert_same_rows,
    run_reference_sql,
    collect_tuples,
    write_tables,
)


def test_reexport_overwrites_only_requested_month_partitions(spark, tmp_path):
    initial_payments = [
        ("1", "L", 10, "2024-01-05"),
        ("2", "L", 20, "2024-02-05"),
        ("3", "L", 30, None),
    ]
    updated_payments = [
        ("1", "L", 11, "2024-01-05"),
        ("2", "L", 21, "2024-02-29"),
        ("4", "L", 41, "2024-03-01"),
    ]
    target = tmp_path / "export"
    payment_star_export(
        spark,
        write_tables(tmp_path / "first", loan_payment=initial_payments),
        str(target),
    )
    source = write_tables(tmp_path / "second", loan_payment=updated_payments)

    export_df = payment_star_export(
        spark, source, str(target), months=["2024-02", "unknown"]
    )

    assert_same_rows(
        export_df.select("payment_id", "amount_paid"), [("1", 10), ("2", 21)]
    )
    partitions = sorted(path.name for path in target.glob("paid_month=*"))
    assert partitions == ["paid_month=2024-01", "paid_month=2024-02"]
    assert len(list(target.glob("_superseded/*/paid_month=*"))) == 2


def test_incremental_monthly_snapshots_match_full_rebuild(
    spark, awkward_book, tmp_path
):
    def publish_snapshot(since, as_of):
        return loan_month_snapshot(
            spark, awkward_book, str(tmp_path), since=since, as_of=as_of
        )

    publish_snapshot(date(2024, 10, 1), date(2024, 11, 30))
    october_files = sorted(tmp_path.glob("month_end=2024-10-31/*"))
    snapshot_df = publish_snapshot(date(2024, 11, 1), date(2025, 1, 15))

    expected = collect_tuples(run_reference_sql(awkward_book, "loan_month_snapshot"))
    assert_same_rows(
        snapshot_df, [row for row in expected if row[1] >= date(2024, 10, 1)]
    )
    assert (
        october_files
        and sorted(tmp_path.glob("month_end=2024-10-31/*")) == october_files
    )


def test_par_totals_refresh_is_idempotent(spark, awkward_book):
    warehouse = Warehouse(spark, awkward_book).branch()
    first_run = collect_tuples(
        par_totals_refresh(spark, awkward_book, warehouse.location)
    )
    assert_same_rows(
        par_totals_refresh(spark, awkward_book, warehouse.location),
        [
            (loan, pairs, total, pairs, total, "unchanged")
            for loan, _, _, pairs, total, _ in first_run
        ],
    )


def test_refresh_includes_rows_loaded_by_other_jobs(spark, awkward_book):
    warehouse = Warehouse(spark, awkward_book).branch()
    saved_totals = collect_tuples(refresh_par_totals(warehouse))
    for load_job in (load_payments, load_schedules):
        load_job(spark, awkward_book, warehouse.location)
        recomputed_totals = collect_tuples(
            par_loan_totals(spark, warehouse.location).drop(
                "min_par_days", "max_par_days"
            )
        )
        assert set(recomputed_totals) != set(saved_totals)
        assert_same_rows(refresh_par_totals(warehouse), recomputed_totals)
        saved_totals = recomputed_totals


def test_refresh_after_full_load_writes_only_affected_loans(spark, tmp_path):
    source = write_tables(
        tmp_path,
        loan_table=[("A",), ("B",), ("C",)],
        payment_schedule=[(loan, loan, "2024-01-01", 100) for loan in "ABC"],
        loan_payment=[(loan, loan, 1, "2024-02-01") for loan in "ABC"],
        landed_schedules=[(1, "B", "B2", "2024-01-15", "50")],
        landed_payments=[
            (1, "A", "A2", "2024-03-01", "1"),
            (2, "B", "B2", "2024-01-10", "1"),
        ],
    )
    warehouse = Warehouse(spark, source).branch()
    refresh_par_totals(warehouse)
    elt_from_landing(spark, source, warehouse.location)

    updated_totals = [("A", 2, 200), ("B", 3, 250)]
    assert_same_rows(refresh_par_totals(warehouse), [*updated_totals, ("C", 1, 100)])
    totals_table = warehouse.derived(PAR_TOTALS)
    assert_same_rows(totals_table.read(totals_table.paths()[-1:]), updated_totals)


def test_publish_recovers_from_crash_between_renames(spark, tmp_path, monkeypatch):
    def publish(month, value):
        df = spark.createDataFrame([(value, month)], "value int, month string")
        return publish_months(df, str(tmp_path), "month", [month])

    def rename_then_fail(folder, target):
        monkeypatch.undo()
        folder.rename_to(target)
        raise OSError("made-up crash")

    publish("jan", 1)
    monkeypatch.setattr(Folder, "rename_to", rename_then_fail)
    with pytest.raises(OSError, match="made-up crash"):
        publish("jan", 2)
    assert_same_rows(publish("feb", 3), [(2, "jan"), (3, "feb")])
