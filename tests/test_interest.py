"""Tests for the interest reports against per-loan reference calculations in exact fractions."""

import calendar
import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from loanmart.defaults import REPORT_DATE
from loanmart.plans.accounts.interest import (
    accrued_balance,
    amortization_table,
    effective_interest_rate,
)
from tests.tables import assert_same_rows, read_rows, write_tables


def round_half_up(amount, places):
    return Fraction(math.floor(amount * 10**places + Fraction(1, 2)), 10**places)


def funded_loans(folder, priced):
    for loan in read_rows(folder, "loan_table"):
        rate = loan["interest_rate"]
        is_funded = loan["date_of_release"] and (loan["loan_amount"] or 0) > 0
        if is_funded and (not priced or (rate is not None and rate >= 0)):
            yield loan


def group_by_loan(folder, table):
    rows_by_loan = defaultdict(list)
    for row in read_rows(folder, table):
        rows_by_loan[row["loan_id"]].append(row)
    return rows_by_loan


def add_months(start_date, months):
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(
        year, month + 1, min(start_date.day, calendar.monthrange(year, month + 1)[1])
    )


def test_amortization_table(spark, any_book):
    expected = []
    for loan in funded_loans(any_book, priced=True):
        term = loan["term"] or 0
        frequency = loan["payment_frequency"] or ""
        if frequency.strip(" ").lower() != "monthly" or not 1 <= term <= 600:
            continue
        balance = Fraction(loan["loan_amount"])
        rate = Fraction(loan["interest_rate"]) / 1200
        payment = round_half_up(
            balance * rate / (1 - (1 + rate) ** -term) if rate else balance / term, 2
        )
        for month in range(1, term + 1):
            interest = round_half_up(balance * rate, 2)
            principal = balance if month == term else min(payment - interest, balance)
            balance -= principal
            due_date = add_months(loan["date_of_release"], month)
            expected.append(
                (loan["loan_id"], month, due_date, interest, principal, balance)
            )
    assert_same_rows(amortization_table(spark, any_book), expected)


def test_half_a_cent_is_rounded_up(spark, tmp_path):
    # The level payment is exactly 51.005, and the two months' interest exactly 1.005 and 0.505.
    loan = ("L", None, "2024-01-31", 2, "12", "100.50", None, "monthly")
    schedule_df = amortization_table(spark, write_tables(tmp_path, loan_table=[loan]))
    assert_same_rows(
        schedule_df.drop("loan_id"),
        [
            (1, date(2024, 2, 29), Decimal("1.01"), 50, Decimal("50.50")),
            (2, date(2024, 3, 31), Decimal("0.51"), Decimal("50.50"), 0),
        ],
    )


def test_accrued_balance(spark, any_book):
    payments = group_by_loan(any_book, "loan_payment")
    expected = []
    for loan in funded_loans(any_book, priced=True):
        prev_date = loan["date_of_release"]
        if prev_date > REPORT_DATE:
            continue
        daily_net = Counter()
        for row in payments[loan["loan_id"]]:
            if None not in (row["date_paid"], row["amount_paid"]):
                daily_net[row["date_paid"]] += Fraction(row["amount_paid"])
        cash_flows = sorted(
            flow for flow in daily_net.items() if prev_date <= flow[0] <= REPORT_DATE
        )
        principal = Fraction(loan["loan_amount"])
        rate = Fraction(loan["interest_rate"])
        unpaid = paid = 0
        for day, net in [*cash_flows, (REPORT_DATE, 0)]:
            unpaid += round_half_up(
                max(principal, 0) * rate * (day - prev_date).days / 36500, 4
            )
            interest_portion = min(max(net, 0), unpaid)
            unpaid, paid, prev_date = (
                unpaid - interest_portion,
                paid + interest_portion,
                day,
            )
            principal -= net - interest_portion
        expected.append((loan["loan_id"], principal, unpaid, paid))
    assert_same_rows(accrued_balance(spark, any_book), expected)


def test_interest_is_rounded_once(spark, tmp_path):
    # One day's interest is 0.000049863..., which would round up if first rounded to six decimals.
    loan = ("L", None, "2024-12-30", 1, "1.82", "1")
    balance_df = accrued_balance(spark, write_tables(tmp_path, loan_table=[loan]))
    assert_same_rows(balance_df, [("L", 1, 0, 0)])


def bisect_factor(cash_flows, principal):
    def is_too_low(factor):
        logs = (
            math.log(amount) - math.log(factor) * days / 365
            for days, amount in cash_flows
        )
        return sum(math.exp(min(log, 600)) for log in logs) > principal

    low, high = 0.01, 100.0
    if not is_too_low(low) or is_too_low(high):
        return None
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if is_too_low(mid) else (low, mid)
    return low


def test_effective_interest_rate(spark, any_book):
    schedule = group_by_loan(any_book, "payment_schedule")
    expected = []
    for loan in funded_loans(any_book, priced=False):
        instalments = [
            ((row["expected_payment_date"] - loan["date_of_release"]).days, amount)
            for row in schedule[loan["loan_id"]]
            if row["expected_payment_date"]
            and (amount := row["expected_payment_amount"])
        ]
        if cash_flows := [
            (days, amount) for days, amount in instalments if days > 0 and amount > 0
        ]:
            factor = bisect_factor(cash_flows, float(loan["loan_amount"]))
            expected.append(
                (loan["loan_id"], loan["interest_rate"], len(cash_flows), factor)
            )
    assert_same_rows(effective_interest_rate(spark, any_book), expected)


def test_yearly_factor_bounds_are_inclusive(spark, tmp_path):
    factors = {"0.99": None, "1": 0.01, "100": 1.0, "10000": 100.0, "10000.01": None}
    source = write_tables(
        tmp_path,
        loan_table=[(repaid, None, "2023-01-01", 12, None, 100) for repaid in factors],
        payment_schedule=[(repaid, repaid, "2024-01-01", repaid) for repaid in factors],
    )
    actual_df = effective_interest_rate(spark, source).select(
        "loan_id", "yearly_factor"
    )
    assert dict(actual_df.collect()) == pytest.approx(factors)
