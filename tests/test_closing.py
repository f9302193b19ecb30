"""Tests for the quarter close, quarantine replay and loan archiving."""

from collections import Counter
from datetime import date

import pytest

from loanmart.cli import main
from loanmart.plans.loading.archive import archive_closed_loans
from loanmart.plans.loading.files import SKIPPED_FILES
from loanmart.plans.loading.landed import elt_from_landing
from loanmart.plans.loading.quarantine import quarantine_replay
from loanmart.plans.loading.quarter import quarter_close
from loanmart.schema import LOANS, PAYMENTS, SCHEDULES, TABLES
from loanmart.sources.batches import StagedBatch
from loanmart.sources.formats import CSV, WORKBOOK
from loanmart.sources.warehouse import Warehouse
from tests import by_hand
from tests.files import csv_file, build_workbook
from tests.tables import (
    assert_same_rows,
    read_rows,
    collect_tuples,
    stored_keys,
    write_tables,
)


def expected_closing(folder):
    files = sorted(read_rows(folder, "source_files"), key=lambda file: file["file_no"])
    keys, sums = stored_keys(folder), Counter()
    for table in TABLES:
        landed = sorted(
            read_rows(folder, table.landed_name), key=lambda row: row["row_no"]
        )
        rows = [
            by_hand.read_row([row[cell.name] for cell in table.cells], table)
            for row in landed
        ]
        for file in (file for file in files if file["target_table"] == table.name):
            rows += [row for _, row in by_hand.typed_records(file)]
        inserted = [row for row in rows if by_hand.try_insert(keys, table, row)]
        stored = read_rows(folder, table.name)
        for index, row in enumerate(
            stored + inserted if table in (SCHEDULES, PAYMENTS) else []
        ):
            day = row[table.date_column]
            amount = row[table.amount_column] or 0
            balance_delta = max(amount, 0) if table is SCHEDULES else -amount
            if day and day < date(2025, 1, 1):
                sums[row["loan_id"], "reported"] += balance_delta * (
                    index < len(stored)
                )
                sums[row["loan_id"], "restated"] += balance_delta
            elif day and day < date(2025, 4, 1):
                sums[row["loan_id"], table] += balance_delta
    for loan in keys[LOANS]:
        restated = sums[loan, "restated"]
        due = sums[loan, SCHEDULES]
        paid = -sums[loan, PAYMENTS]
        yield loan, sums[loan, "reported"], restated, due, paid, max(
            restated + due - paid, 0
        )


def expected_replay_inserts(folder):
    """Yield the file number, record number and resolved parent key of each replay insert."""
    files = sorted(read_rows(folder, "source_files"), key=lambda file: file["file_no"])
    keys, quarantined = stored_keys(folder), []

    def find_keys_ignore_case(table, key):
        return [
            known
            for known in keys[table]
            if known.encode().lower() == key.encode().lower()
        ]

    for table in TABLES:
        for file in (file for file in files if file["target_table"] == table.name):
            lenient_rows = dict(by_hand.typed_records(file, by_hand.LENIENT_DATE_FORMS))
            for record_no, row in by_hand.typed_records(file):
                parent_id = row and table.parent and row[table.parent.key]
                if row is None or (parent_id and parent_id not in keys[table.parent]):
                    quarantined.append(
                        (table, file["file_no"], record_no, lenient_rows[record_no])
                    )
                by_hand.try_insert(keys, table, row)
    for table, file_no, record_no, row in quarantined:
        parent_id = row and table.parent and row[table.parent.key]
        matches = (
            find_keys_ignore_case(table.parent, parent_id) if parent_id else [None]
        )
        if row and matches and not find_keys_ignore_case(table, row[table.key]):
            keys[table].add(row[table.key])
            yield file_no, record_no, (
                parent_id if parent_id in matches else min(matches)
            )


def schedule_workbook(*due_cells):
    """Build a test workbook with one schedule row for loan L1 per due date cell."""

    def text_cell(value):
        return f'<c t="inlineStr"><is><t>{value}</t></is></c>'

    rows = ["".join(map(text_cell, ["loan", "id", "due", "amount"]))]
    for index, due in enumerate(due_cells):
        cell = (
            text_cell(due) if isinstance(due, str) else f'<c s="{due}"><v>45662</v></c>'
        )
        rows.append(text_cell("L1") + text_cell(f"W{index}") + cell)
    return build_workbook("".join(f"<row>{row}</row>" for row in rows))


def test_quarter_close_matches_row_by_row_load(strained, odd_book):
    assert_same_rows(quarter_close(strained, odd_book), expected_closing(odd_book))


def test_quarter_close_is_idempotent(spark, sample_book):
    warehouse = Warehouse(spark, sample_book).branch()
    counts = []
    expected = list(expected_closing(sample_book))
    for _ in range(2):
        assert_same_rows(
            quarter_close(spark, sample_book, warehouse=warehouse.location), expected
        )
        dfs = (
            warehouse.payments,
            warehouse.refused(PAYMENTS),
            warehouse.derived(SKIPPED_FILES).read(),
        )
        counts.append([df.count() for df in dfs])
    assert counts[0] == counts[1]


def test_lenient_rules_recover_quarantined_records_once(spark, tmp_path):
    day = date(2025, 1, 5)
    cases = [
        (["L1", "S1", "2025-01-05"], None),
        (["l1", "S2", "2025-01-05"], ("orphan", "insert", "L1", day)),
        (["twin", "S3", "2025/1/5"], ("bad_date", "insert", "twin", day)),
        (["Twin", "S4", "1/5/25"], ("bad_date", "insert", "TWIN", day)),
        (["", "S5", "2025-01-05T10:00:00"], ("bad_date", "insert", None, day)),
        (["l1", "s1", "2025-01-05"], ("orphan", "exists", None, None)),
        (["l1", "s2", "2025-01-05"], ("orphan", "duplicate", None, None)),
        (["l1 ", "S8", "2025/1/5"], ("bad_date", "orphan", None, None)),
        (["L1", "S9", "2/30/25"], ("bad_date", "bad_date", None, None)),
        (["L1", "S10", "1/5/25", "1", "spill"], ("ragged", "ragged", None, None)),
        (["L1", "S1", "2025-01-06"], None),
    ]
    csv_content = csv_file([list("abcd"), *(record for record, _ in cases)])
    source = write_tables(
        tmp_path,
        loan_table=[("L1",), ("twin",), ("TWIN",)],
        source_files=[
            (1, "a", SCHEDULES.name, CSV.mime_type, csv_content),
            (2, "b", SCHEDULES.name, WORKBOOK.mime_type, schedule_workbook(3, 4, 5)),
        ],
    )
    warehouse = Warehouse(spark, source).branch()

    expected = [
        (1, record_no, *result)
        for record_no, (_, result) in enumerate(cases, 1)
        if result
    ]
    expected += [
        (2, record_no, "bad_date", "insert", "L1", day) for record_no in (1, 2)
    ]
    expected += [(2, 3, "bad_date", "bad_date", None, None)]
    assert_same_rows(
        quarantine_replay(spark, source, warehouse.location).drop("target_table"),
        expected,
    )

    quarantine_replay(spark, source, warehouse.location)
    loaded_ids = sorted(
        key for (key,) in collect_tuples(warehouse.schedule.select("schedule_id"))
    )
    assert loaded_ids == ["S1", "S2", "S3", "S4", "S5", "W0", "W1"]
    still_rejected = [(1, 7), (1, 8), (1, 9), (1, 10), (1, 11), (2, 3)]
    assert_same_rows(
        warehouse.refused(SCHEDULES).select("file_no", "row_no"), still_rejected
    )


def test_quarantine_replay_matches_two_pass_reference(strained, odd_book):
    recovered_df = quarantine_replay(strained, odd_book).filter("new_status = 'insert'")
    assert_same_rows(
        recovered_df.select("file_no", "record_no", "parent_id"),
        expected_replay_inserts(odd_book),
    )


def test_cli_options_enable_lenient_rules(spark, tmp_path):
    content = schedule_workbook(4, "2025-01-06T10:00:00")
    upload = (1, "a", SCHEDULES.name, WORKBOOK.mime_type, content)
    source = write_tables(
        tmp_path / "source", loan_table=[("l1",)], source_files=[upload]
    )
    options = [
        "--caseless-ids",
        "--all-workbook-dates",
        "--output",
        str(tmp_path / "loaded"),
    ]
    date_format_args = ["--date-forms", "yyyy-MM-dd", "yyyy-MM-dd'T'HH:mm:ss"]
    main(["elt_from_files", source, *options, *date_format_args])
    loaded_df = spark.read.parquet(str(tmp_path / "loaded")).select(
        "parent_id", "row_date"
    )
    assert_same_rows(loaded_df, [("l1", date(2025, 1, 5)), ("l1", date(2025, 1, 6))])


@pytest.mark.parametrize("commits_before_crash", [2, 8])
def test_archiving_recovers_from_crash_and_keeps_keys_reserved(
    spark, tmp_path, commits_before_crash
):
    paid = {
        "old": (100, "2022-12-31"),
        "recent": (100, "2023-01-01"),
        "short": (99, "2022-02-01"),
    }
    source = write_tables(
        tmp_path / "source",
        loan_table=[(loan,) for loan in paid],
        payment_schedule=[(loan, loan, "2022-01-01", 100) for loan in paid],
        loan_payment=[(loan, loan, *payment) for loan, payment in paid.items()],
        landed_loans=[(1, None, "old")],
        landed_payments=[(1, "recent", "old", "2025-01-01", "1")],
    )
    warehouse = Warehouse(spark, source).branch()
    archive = Warehouse.create(spark, str(tmp_path / "shelf"))
    original_commit = StagedBatch.commit
    allowed_commits = iter(range(commits_before_crash))

    def commit_or_raise(batch):
        if next(allowed_commits, None) is None:
            raise OSError("made-up crash")
        original_commit(batch)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made-up crash"
    ):
        patch.setattr(StagedBatch, "commit", commit_or_raise)
        archive_closed_loans(spark, warehouse.location, archive.location)
    assert (
        archive_closed_loans(spark, warehouse.location, archive.location).count() == 3
    )
    assert archive_closed_loans(spark, warehouse.location, archive.location).isEmpty()

    elt_from_landing(spark, source, warehouse.location)
    for table in (LOANS, SCHEDULES, PAYMENTS):
        original_rows = collect_tuples(Warehouse(spark, source).read(table))
        assert_same_rows(archive.read(table), original_rows[:1])
        assert_same_rows(warehouse.read(table), original_rows[1:])
