"""Tests for streaming jobs: incremental writes and exactly-once output across restarts."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from loanmart.defaults import REPORT_DATE
from loanmart.plans.loading.files import elt_from_files
from loanmart.plans.loading.landed import elt_from_landing
from loanmart.schema import LOANS, PAYMENTS, SCHEDULES, TABLES
from loanmart.sources.batches import StagedBatch
from loanmart.sources.landing import read_landed
from loanmart.sources.uploads import read_uploads
from loanmart.sources.warehouse import Warehouse
from loanmart.streaming.daily_collections import (
    DAILY_COLLECTIONS,
    start_daily_collections,
)
from loanmart.streaming.defect_monitor import defect_periods, start_defect_monitor
from loanmart.streaming.file_intake import load_staged, staging_table, start_file_intake
from loanmart.streaming.loan_arrears import loan_positions, start_loan_arrears
from loanmart.streaming.payment_load import start_payment_load
from loanmart.streaming.replay import Replay
from loanmart.streaming.schedule_match import (
    ARRIVALS,
    MATCHES,
    matches_so_far,
    start_schedule_loan_match,
)
from tests.tables import (
    arrow_table,
    assert_same_rows,
    run_reference_sql,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def book(spark, awkward_book):
    return Warehouse(spark, awkward_book).branch()


def replay_with_crash(start_query, *replays, after_commit=True, table=""):
    """Replay two batches, inject a crash at a commit of the second, then restart the query."""
    original_commit = StagedBatch.commit

    def commit_with_crash(batch):
        should_fail = f"{table}/batch=" in batch.target.path
        if after_commit or not should_fail:
            original_commit(batch)
        if should_fail:
            raise OSError("made-up crash")

    for replay in replays:
        replay.deliver(0)
    start_query().awaitTermination()
    for replay in replays:
        replay.deliver(1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StagedBatch, "commit", commit_with_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            start_query().awaitTermination()
    start_query().awaitTermination()


def screen_and_match(warehouse, schedule_feed, loan_feed):
    return start_schedule_loan_match(warehouse, str(schedule_feed), str(loan_feed))


def append_to_feed(feed, table, rows):
    feed.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(table, rows), feed / f"{len(list(feed.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_payment_load_recovers_from_crash(spark, awkward_book, book, after_commit):
    replay = Replay(read_landed(spark, awkward_book, PAYMENTS), col("row_no"), 2)
    replay_with_crash(
        lambda: start_payment_load(book, replay.feed), replay, after_commit=after_commit
    )

    loaded_df = book.table(PAYMENTS).read().drop("source_file_no", "created_at")
    assert_same_rows(
        loaded_df, run_reference_sql(awkward_book, "load_payments").drop("created_at")
    )
    rejected_df = book.refused(PAYMENTS).select("row_no")
    assert 0 < rejected_df.count() == rejected_df.distinct().count()


def test_daily_collections_recover_from_crash(awkward_book, book):
    replay = Replay(book.payments, F.hash("payment_id"), 2)
    replay_with_crash(lambda: start_daily_collections(book, replay.feed), replay)
    expected = run_reference_sql(awkward_book, "stream_daily_collections")
    assert_same_rows(book.derived(DAILY_COLLECTIONS).read(), expected)


def test_loan_arrears_recover_from_crash(awkward_book, book):
    replay = Replay(book.payments, F.hash("payment_id"), 2)
    replay_with_crash(
        lambda: start_loan_arrears(book, replay.feed, as_of=REPORT_DATE), replay
    )
    expected = run_reference_sql(awkward_book, "stream_loan_arrears")
    assert_same_rows(loan_positions(book, REPORT_DATE), expected)


def test_defect_monitor_recovers_from_crash(spark, awkward_book, book):
    replay = Replay(
        read_landed(spark, awkward_book, PAYMENTS), unix_micros("landed_at"), 2
    )
    replay_with_crash(lambda: start_defect_monitor(book, replay.feed), replay)
    assert_same_rows(
        defect_periods(book), run_reference_sql(awkward_book, "stream_defect_monitor")
    )


@pytest.mark.parametrize("table", [ARRIVALS, MATCHES])
def test_schedule_match_recovers_from_crash(spark, awkward_book, book, table):
    schedules, loans = (
        Replay(read_landed(spark, awkward_book, table), unix_micros("landed_at"), 2)
        for table in (SCHEDULES, LOANS)
    )
    replay_with_crash(
        lambda: screen_and_match(book, schedules.feed, loans.feed),
        schedules,
        loans,
        table=table,
    )
    expected = run_reference_sql(awkward_book, "stream_schedule_loan_match")
    assert_same_rows(matches_so_far(book), expected)


def test_file_intake_matches_batch_load_after_crash(spark, awkward_book, book):
    replay = Replay(read_uploads(spark, awkward_book), F.hash("file_no"), 2)
    replay_with_crash(lambda: start_file_intake(book, replay.feed), replay)
    load_staged(book)

    batch_warehouse = Warehouse(spark, awkward_book).branch()
    elt_from_files(spark, awkward_book, batch_warehouse.location)
    for table in TABLES:
        record_keys = collect_tuples(
            staging_table(book, table).read().select("file_no", "record_no")
        )
        assert 0 < len(record_keys) == len(set(record_keys))
        assert_same_rows(
            book.table(table).read(),
            collect_tuples(batch_warehouse.table(table).read()),
        )


def test_micro_batch_writes_only_affected_loans(spark, tmp_path):
    schedule = [("1", "A", "2024-03-01", 100), ("2", "B", "2024-03-21", 100)]
    warehouse = Warehouse(
        spark, write_tables(tmp_path / "book", payment_schedule=schedule)
    )
    feed, as_of = tmp_path / "feed", date(2024, 3, 31)
    append_to_feed(
        feed,
        "loan_payment",
        [("1", "A", 100, "2024-03-30"), ("2", "A", 5, "2024-04-01")],
    )

    start_loan_arrears(warehouse, str(feed), as_of=as_of).awaitTermination()

    assert_same_rows(
        loan_positions(warehouse, as_of), [("A", 1, 100, 0, 0), ("B", 0, 0, 100, 10)]
    )
    written_df = warehouse.derived("loan_positions_20240331").read().drop("received")
    assert_same_rows(written_df, [("A", 1, 100, 0, 0)])


def test_live_arrears_include_recent_payments_and_late_arriving_loans(spark, tmp_path):
    today = datetime.now(UTC).date()
    late_arrivals = {
        "landed_loans": [(1, None, "B")],
        "landed_schedules": [(1, "B", "2", str(today), "70")],
    }
    schedule = [("1", "A", "2024-03-01", 100)]
    source = write_tables(tmp_path / "in", payment_schedule=schedule, **late_arrivals)
    warehouse = Warehouse(spark, source).branch()
    feed = tmp_path / "feed"
    payments = [
        ("1", "A", 100, "2025-01-05"),
        ("2", "B", 20, today),
        ("3", "B", 5, "2999-01-01"),
    ]
    append_to_feed(feed, "loan_payment", payments)

    start_loan_arrears(warehouse, str(feed)).awaitTermination()
    elt_from_landing(spark, source, warehouse.location)

    positions_df = loan_positions(warehouse).drop("days_past_due")
    assert_same_rows(positions_df, [("A", 1, 100, 0), ("B", 1, 20, 50)])


def test_restart_with_missing_checkpoint_raises(book, tmp_path):
    append_to_feed(
        tmp_path / "feed", "landed_payments", [(1, "fleet", "new", "2025-01-01", "1")]
    )
    start_defect_monitor(book, str(tmp_path / "feed")).awaitTermination()
    (book.folder / "_checkpoints").rename_to(book.folder / "_mislaid")
    with pytest.raises(RuntimeError, match="restore the checkpoint"):
        start_defect_monitor(book, str(tmp_path / "feed"))


def test_defect_monitor_counts_row_arriving_a_week_late(book, tmp_path):
    for day in (10, 11, 3):
        row = (day, "L", "P", None, "1", f"2025-01-{day:02}")
        append_to_feed(tmp_path / "feed", "landed_payments", [row])
        start_defect_monitor(book, str(tmp_path / "feed")).awaitTermination()
    assert defect_periods(book).groupBy().sum("row_count").first()[0] == 12


def test_schedule_row_is_flagged_unmatched_after_one_week_join_window(
    spark, book, tmp_path
):
    schedule_feed = tmp_path / "schedules"
    loan_feed = tmp_path / "loans"

    def append_pair(row_no, loan_id, schedule_at, loan_at):
        append_to_feed(
            schedule_feed,
            "landed_schedules",
            [(row_no, loan_id, None, None, None, schedule_at)],
        )
        append_to_feed(
            loan_feed, "landed_loans", [(row_no, None, loan_id, *[None] * 7, loan_at)]
        )

    def process_available():
        screen_and_match(book, schedule_feed, loan_feed).awaitTermination()
        return book.derived(MATCHES).read()

    append_pair(1, "just in time", "2025-01-01 00:00", "2025-01-08 00:00")
    append_pair(2, "too early", "2025-01-01 00:00", "2024-12-24 23:59:59.999999")
    matched = (1, 1, "just in time", True)
    unmatched = (3, None, "too late", None)
    assert_same_rows(process_available(), [matched])

    append_pair(3, "too late", "2025-01-01 00:00", "2025-01-08 00:00:00.000001")
    assert_same_rows(
        process_available(), [matched, (2, None, "too early", None), unmatched]
    )

    append_pair(4, "too early", "2024-12-26 00:00", "2024-12-25 00:00")
    process_available()
    late_matches = [(*pair, "too early", False) for pair in ((2, 4), (4, 2), (4, 4))]
    assert_same_rows(matches_so_far(book), [matched, unmatched, *late_matches])


def test_running_monitor_alerts_before_window_closes(book, tmp_path):
    valid_rows = [
        (n, "L", "P", "2025-01-01", "1", "2025-01-02 05:59") for n in range(8)
    ]
    append_to_feed(tmp_path / "feed", "landed_payments", valid_rows)
    query = start_defect_monitor(book, str(tmp_path / "feed"), every="100 milliseconds")
    try:
        for count, expected_alert in ((2, False), (1, True)):
            undated_rows = [(9, "L", "P", None, "1", "2025-01-02 00:00")] * count
            append_to_feed(tmp_path / "held", "landed_payments", undated_rows)
            (tmp_path / "held").rename(tmp_path / "feed" / f"delivery-{count}")
            query.processAllAvailable()
            alert_by_period = dict(
                collect_tuples(defect_periods(book).select("period_start", "alert"))
            )
            assert list(alert_by_period.values()) == [expected_alert] * 4
            assert max(alert_by_period) == datetime(2025, 1, 2, tzinfo=UTC)
    finally:
        query.stop()
