"""Tests that larger inputs are sorted in more partitions rather than larger ones."""

import pytest
from pyspark.sql.functions import spark_partition_id

from loanmart.defaults import REPORT_DATE
from loanmart.operators.ledger import (
    build_ledger_entries,
    month_end_positions,
    loan_positions_as_of,
)
from loanmart.operators.settlement import allocate_payments
from loanmart.operators.sizes import repartition_for_windows, input_bytes
from loanmart.sources.warehouse import Warehouse
from tests.tables import write_tables


@pytest.fixture
def books(spark, tmp_path, monkeypatch):
    """Return a warehouse sized to fill one partition per core, and one with six times the loans."""

    def build_warehouse(num_loans):
        rows = [
            (f"{n}-{m}", f"L{n}", f"2024-0{m}-05")
            for n in range(num_loans)
            for m in (1, 2, 3)
        ]
        schedule = [(f"S{key}", loan, day, 100) for key, loan, day in rows]
        payments = [(f"P{key}", loan, 70, day) for key, loan, day in rows]
        tables = {"payment_schedule": schedule, "loan_payment": payments}
        return Warehouse(spark, write_tables(tmp_path / str(num_loans), **tables))

    small = build_warehouse(1000)
    large = build_warehouse(6000)
    total_bytes = input_bytes(small.schedule) + input_bytes(small.payments)
    bytes_per_partition = total_bytes // spark.sparkContext.defaultParallelism
    monkeypatch.setattr("loanmart.operators.sizes._WINDOW_BYTES", bytes_per_partition)
    return small, large


def assert_tasks_stay_small(small_df, large_df):
    partition_stats = [
        df.groupBy(spark_partition_id()).count().collect()
        for df in (small_df, large_df)
    ]
    small_counts, large_counts = (
        [row["count"] for row in stats] for stats in partition_stats
    )
    assert sum(large_counts) == 6 * sum(small_counts) > 0
    assert max(large_counts) < 2 * max(small_counts)


@pytest.mark.parametrize(
    "positions",
    [
        lambda entries: month_end_positions(entries, None, REPORT_DATE),
        lambda entries: loan_positions_as_of(entries, REPORT_DATE).filter(
            "days_past_due > 0"
        ),
    ],
    ids=["month_ends", "one_day"],
)
def test_ledger_partition_size_stays_bounded_as_input_grows(books, positions):
    entries = (build_ledger_entries(book.schedule, book.payments) for book in books)
    assert_tasks_stay_small(*map(positions, entries))


def test_allocation_partition_size_stays_bounded_as_input_grows(books):
    assert_tasks_stay_small(
        *(allocate_payments(book.schedule, book.payments) for book in books)
    )


def test_skips_repartition_when_input_size_is_unknown(spark):
    df = spark.createDataFrame(
        spark.sparkContext.parallelize([("L1",)]), "loan_id string"
    )
    assert repartition_for_windows(df, "loan_id") is df
