"""Boundary-case tests for each job, with hand-calculated expected results."""

from datetime import date

import pytest

from loanmart.jobs import JOBS
from tests.tables import assert_same_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def test_allocation_pays_oldest_instalments_first_and_leaves_surplus_unallocated(run):
    result_df = run(
        "payment_allocation",
        payment_schedule=[("b", "L", "2024-01-10", 50), ("a", "L", "2024-01-10", 100)],
        loan_payment=[
            ("1", "L", 100, "2024-01-08"),
            ("2", "L", -100, "2024-01-09"),
            ("3", "L", 70, "2024-01-15"),
        ],
    )
    expected = [
        ("1", "a", "L", 100, -2),
        ("3", "b", "L", 50, 5),
        ("3", None, "L", 20, None),
    ]
    assert_same_rows(result_df, expected)


def test_next_payment_includes_due_date_and_ignores_amount(run):
    result_df = run(
        "next_payment",
        payment_schedule=[(str(day), "L", f"2024-01-{day}") for day in (10, 11, 12)]
        + [("x", "L")],
        loan_payment=[
            ("b", "L", 5, "2024-01-11"),
            ("a", "L", None, "2024-01-11"),
            ("c", "L", 5),
        ],
    )
    expected = [("10", "a", 1), ("11", "a", 0), ("12", None, None), ("x", None, None)]
    assert_same_rows(
        result_df.select("schedule_id", "payment_id", "days_after"), expected
    )


def test_unpaid_instalments_change_bucket_after_30_and_180_days(run):
    due_dates = (
        "2024-07-03",
        "2024-07-04",
        "2024-11-30",
        "2024-12-01",
        "2024-12-31",
        "2025-01-01",
    )
    result_df = run(
        "arrears_aging",
        payment_schedule=[(day, "L", day, 100) for day in due_dates],
        loan_payment=[("1", "L", 60, "2024-12-31"), ("2", "L", 500, "2025-01-01")],
    )
    expected = [
        ("over_180", 1, 40),
        ("91_180", 1, 100),
        ("31_60", 1, 100),
        ("0_30", 2, 200),
    ]
    assert_same_rows(
        result_df,
        [(None, bucket, count, 1, unpaid) for bucket, count, unpaid in expected],
    )


def test_roll_rates_track_transitions_to_later_bucket_or_paid(run):
    result_df = run(
        "roll_rates",
        payment_schedule=[("1", "A", "2024-10-31", 100), ("2", "B", "2024-10-31", 100)],
        loan_payment=[("1", "B", 100, "2024-12-31")],
    )
    october = date(2024, 10, 31)
    november = date(2024, 11, 30)
    expected = [(november, "1_30", stage, 1, 0.5) for stage in ("61_90", "paid")]
    assert_same_rows(result_df, [(october, "current", "1_30", 2, 1.0), *expected])


def test_vintage_curves_count_loans_ever_31_days_past_due(run):
    result_df = run(
        "vintage_curves",
        loan_table=[(loan, None, "2024-10-01") for loan in "ABCD"],
        payment_schedule=[("1", "A", "2024-10-30", 100), ("2", "B", "2024-10-31", 100)],
        loan_payment=[("1", "A", 100, "2024-12-01")],
    )
    expected = [(0, 4, 0, 0, 0.0), (1, 4, 1, 1, 0.25), (2, 4, 1, 2, 0.5)]
    assert_same_rows(result_df, [(date(2024, 10, 1), *row) for row in expected])


def test_survival_counts_default_on_day_91_and_censors_paid_loans(run):
    due_dates = {
        "91": "2024-10-01",
        "90": "2024-10-02",
        "paid": "2024-10-01",
        "new": "2024-12-31",
    }
    result_df = run(
        "time_to_default",
        payment_schedule=[(loan, loan, day, 100) for loan, day in due_dates.items()],
        loan_payment=[("1", "paid", 100, "2024-11-30")],
    )
    assert_same_rows(result_df, [(0, 4, 0, 1.0), (1, 3, 0, 1.0), (2, 2, 1, 0.5)])


def test_recoveries_are_measured_against_balance_at_default(run):
    result_df = run(
        "recovery_curves",
        payment_schedule=[("1", "A", "2024-07-15", 100), ("2", "B", "2024-09-15", 120)],
        loan_payment=[
            ("1", "A", 20, "2024-10-31"),
            ("2", "A", 20, "2024-11-01"),
            ("3", "A", 90, "2024-12-31"),
        ],
    )
    expected = [(0, 2, 0, 200, 0, 0.0), (1, 1, 0, 80, 20, 0.25), (2, 1, 1, 80, 80, 1.0)]
    assert_same_rows(result_df, expected)


def test_lending_while_overdue_checks_other_loans_on_day_before_release(run):
    release_dates = {
        "old": "2023-01-01",
        "due day": "2024-03-01",
        "pay day": "2024-03-05",
    }
    result_df = run(
        "lending_while_overdue",
        loan_table=[(loan, "B", day) for loan, day in release_dates.items()],
        payment_schedule=[
            ("1", "old", "2024-03-01", 100),
            ("2", "pay day", "2024-03-02", 7),
        ],
        loan_payment=[("1", "old", 30, "2024-03-04"), ("2", "old", 70, "2024-03-05")],
    )
    assert_same_rows(result_df, [("pay day", "B", date(2024, 3, 5), 1, 70)])


def test_missing_parents_are_classified_as_refused_or_unknown_with_near_matches(run):
    referenced_ids = ["new", " NEW", " NEW", "orphaned"]
    result_df = run(
        "missing_parents",
        landed_loans=[(1, None, "new"), (2, "nobody", "orphaned")],
        landed_payments=[
            (n, loan, "P", "2025-01-01") for n, loan in enumerate(referenced_ids)
        ]
        + [(9, "ignored", "P", "no date")],
    )
    expected = [
        ("landed_loans", "nobody", 1, 2, "unknown", None),
        ("landed_payments", " NEW", 2, 1, "unknown", "new"),
        ("landed_payments", "orphaned", 1, 3, "refused", None),
    ]
    assert_same_rows(result_df, expected)


def test_par_pairs_include_only_late_undated_or_missing_payments(run):
    payment_dates = {"on time": "2024-02-10", "late": "2024-02-11", "undated": None}
    result_df = run(
        "par_pairs",
        loan_table=[(loan,) for loan in (*payment_dates, "never")],
        payment_schedule=[
            (loan, loan, "2024-02-10") for loan in (*payment_dates, "never", "no loan")
        ],
        loan_payment=[
            (f"P {loan}", loan, None, day) for loan, day in payment_dates.items()
        ],
    )
    expected = [
        ("late", "P late", 1),
        ("undated", "P undated", None),
        ("never", None, None),
    ]
    assert_same_rows(result_df.select("loan_id", "payment_id", "par_days"), expected)


def test_detects_leading_middle_trailing_and_whole_schedule_gaps(run):
    terms = (None, "2024-01-15", 7, None, None, None, "monthly", "2024-08-15")
    march, may = date(2024, 3, 15), date(2024, 5, 15)
    result_df = run(
        "schedule_gaps",
        loan_table=[("A", *terms), ("B", *terms)],
        payment_schedule=[("1", "A", march, 1), ("2", "A", may, 1)],
    )
    gaps = [(None, march, 1), (march, may, 1), (may, None, 3)]
    expected = [*(("A", *gap) for gap in gaps), ("B", None, None, 7)]
    assert_same_rows(result_df, expected)


def test_book_roll_forward_handles_write_off_and_recovery(run):
    result_df = run(
        "book_roll_forward",
        loan_table=[("L", None, "2024-10-31")],
        payment_schedule=[("1", "L", "2026-01-01", 100)],
        loan_payment=[
            (str(month), "L", month, f"2024-{month:02}-01") for month in (9, 11, 12)
        ],
        loan_actions=[
            (1, "L", "restructuring", "2024-10-31"),
            (2, "L", "write_off", "2024-11-30"),
        ],
    )
    expected = [(0, 100, 9, 0, 91, 0), (91, 0, 11, 80, 0, 0), (0, 0, 0, 0, 0, 12)]
    assert_same_rows(result_df.drop("month_end"), [(0,) * 6] * 45 + expected)


def test_prepayment_counts_only_amounts_due_in_over_30_days(run):
    result_df = run(
        "prepayment_speed",
        loan_table=[("L", None, "2024-11-30")],
        payment_schedule=[("1", "L", "2025-01-30", 100), ("2", "L", "2025-01-31", 100)],
        loan_payment=[("1", "L", 150, "2024-12-31")],
    )
    assert_same_rows(result_df, [(date(2024, 12, 1), 1, 100, 50, 0, 0.5, 1 - 0.5**12)])


def test_renewal_requires_another_loan_within_180_days(run):
    initial_loans = [(borrower, borrower, "2024-01-01") for borrower in "ABCD"]
    repeat_loans = [
        ("A2", "A", "2024-01-01"),
        ("B2", "B", "2024-06-29"),
        ("C2", "C", "2024-06-30"),
    ]
    result_df = run(
        "borrower_retention",
        loan_table=initial_loans + repeat_loans,
        payment_schedule=[(loan, loan, "2024-05-01", 100) for loan in "ABCD"],
        loan_payment=[(loan, loan, 100, "2024-01-01") for loan in "ABCD"],
    )
    assert_same_rows(result_df, [(date(2024, 1, 1), 4, 4, 2, 2, 0.5, 90.0)])
