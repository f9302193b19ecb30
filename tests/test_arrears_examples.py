"""Worked examples of how the arrears metrics differ, small enough to verify manually."""

from datetime import date

import pytest

from loanmart.plans.arrears.history import (
    amount_at_risk_asof,
    amount_at_risk_daily,
    days_past_due,
)
from loanmart.plans.arrears.pairs import par_report
from loanmart.plans.arrears.standing import overdue_loans, portfolio_at_risk
from tests.tables import (
    assert_same_rows,
    run_reference_sql,
    collect_tuples,
    write_tables,
)

JAN_10 = date(2022, 1, 10)
FEB_10 = date(2022, 2, 10)
FEB_11 = date(2022, 2, 11)
FEB_15 = date(2022, 2, 15)
FEB_20 = date(2022, 2, 20)

# Each loan's instalments and payments, as (date, amount) tuples.
LOANS = {
    "late once": ([(FEB_10, 100)], [(FEB_15, 100)]),
    "never paid": ([(FEB_10, 100)], []),
    "on time": ([(JAN_10, 5000), (FEB_10, 10000)], [(JAN_10, 5000), (FEB_10, 10000)]),
    "overpaid": ([(JAN_10, 100), (FEB_10, 100)], [(JAN_10, 150), (FEB_11, 50)]),
    "two months": ([(JAN_10, 5000), (FEB_10, 10000)], [(FEB_15, 15000)]),
    "two parts": ([(FEB_10, 100)], [(FEB_15, 40), (FEB_20, 60)]),
    "undated": ([(FEB_10, 100)], [(FEB_15, 100), (None, 5)]),
}


@pytest.fixture(scope="module")
def examples(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("examples"),
        loan_table=[(loan_id,) for loan_id in LOANS],
        payment_schedule=[
            (f"{loan_id} {due_date}", loan_id, due_date, amount)
            for loan_id, (instalments, _) in LOANS.items()
            for due_date, amount in instalments
        ],
        loan_payment=[
            (f"{loan_id} {payment_date}", loan_id, amount, payment_date)
            for loan_id, (_, payments) in LOANS.items()
            for payment_date, amount in payments
        ],
    )


def group_by_loan(df, order_col, value_col):
    values_by_loan = {}
    for loan_id, _, value in sorted(
        collect_tuples(df.select("loan_id", order_col, value_col))
    ):
        values_by_loan.setdefault(loan_id, []).append(value)
    return values_by_loan


def test_par_report_counts_instalment_payment_pairs_not_balances(spark, examples):
    assert collect_tuples(par_report(spark, examples)) == [
        ("late once", 5, 100),
        ("on time", 31, 5000),
        ("overpaid", 1, 200),
        ("overpaid", 32, 200),
        ("two months", 5, 15000),
        ("two months", 36, 15000),
        ("two parts", 5, 200),
        ("two parts", 10, 200),
        ("undated", None, 100),
        ("undated", 5, 100),
    ]


def test_par_report_stays_sorted_when_loan_spans_partitions(strained, awkward_book):
    expected = collect_tuples(run_reference_sql(awkward_book, "par_report"))
    expected_sorted = sorted(expected, key=lambda row: (row[0], row[1] or 0))
    assert collect_tuples(par_report(strained, awkward_book)) == expected_sorted


def test_days_past_due_accrue_until_instalment_is_fully_paid(spark, examples):
    past_due_df = days_past_due(spark, examples, as_of=date(2022, 3, 1))
    assert group_by_loan(past_due_df, "expected_payment_date", "days_past_due") == {
        "late once": [5],
        "never paid": [19],
        "on time": [0, 0],
        "overpaid": [0, 1],
        "two months": [36, 5],
        "two parts": [10],
        "undated": [5],
    }


def test_amount_at_risk_is_total_owed_as_of_each_date(spark, examples):
    assert group_by_loan(
        amount_at_risk_asof(spark, examples), "valid_from", "amount_at_risk"
    ) == {
        "late once": [100, 0],
        "never paid": [100],
        "on time": [0, 0],
        "overpaid": [0, 50, 0],
        "two months": [5000, 15000, 0],
        "two parts": [100, 60, 0],
        "undated": [100, 0],
    }


def test_daily_amount_at_risk_includes_days_without_activity(spark, examples):
    daily_df = amount_at_risk_daily(
        spark, examples, since=date(2022, 2, 19), as_of=FEB_20
    )
    assert group_by_loan(daily_df, "risk_date", "days_past_due") == {
        "never paid": [9, 10],
        "two parts": [9],
    }


def test_reports_ignore_activity_after_as_of_date(spark, examples):
    overdue_df = overdue_loans(spark, examples, as_of=FEB_15)
    assert_same_rows(
        overdue_df.select("loan_id", "overdue_amount", "days_past_due", "last_paid_on"),
        [("never paid", 100, 5, None), ("two parts", 60, 5, FEB_15)],
    )
    assert_same_rows(
        portfolio_at_risk(spark, examples, as_of=FEB_11, thresholds=[31, 32]),
        [(31, 1, 15000, 15400, 15000 / 15400), (32, 0, 0, 15400, 0.0)],
    )
