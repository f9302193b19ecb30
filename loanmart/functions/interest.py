"""Interest calculations over one loan per row.

Each step depends on the previous step's rounded result, which window functions cannot express, so
these run as Arrow UDFs. Amounts are represented as unscaled integers, which are exact at any
magnitude. Per-loan array sizes are bounded by the loan term or the date range.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    StructField,
    StructType,
)

from loanmart.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Divisors that convert an annual rate in basis points to a monthly or daily rate.
_MONTHLY_RATE_DIVISOR = 1200 * 100
_DAILY_RATE_DIVISOR = 36500 * 100

_PERIOD_SCHEMA = StructType(
    [
        StructField(name, DecimalType(25, 2))
        for name in ("interest", "principal", "balance")
    ]
)
_BALANCE_SCHEMA = StructType(
    [
        StructField(n, DecimalType(30, 4))
        for n in ("principal", "unpaid_interest", "interest_paid")
    ]
)

# A batch of long-term loans has millions of periods, so cap the rows held as Python objects.
_BATCH_ROWS = 50_000

_MAX_NEWTON_ITERATIONS = 100
_NEWTON_TOLERANCE = 1e-13


def amortization_schedule(principal: Column, rate: Column, term: Column) -> Column:
    """Return the monthly schedule as an ordered array of `interest`, `principal` and `balance`.

    The level payment and monthly interest are rounded half up to cents. `balance` is the principal
    remaining after each payment, and the final payment clears it.
    """

    @arrow_udf(ArrayType(_PERIOD_SCHEMA))
    def build_schedules(
        principals: pa.Array, rates: pa.Array, terms: pa.Array
    ) -> pa.Array:
        loans = zip(
            _to_unscaled_ints(principals),
            _to_unscaled_ints(rates),
            terms.to_pylist(),
            strict=True,
        )
        periods = (period for loan in loans for period in _amortize(*loan))
        offsets = np.concatenate([[0], np.cumsum(terms)]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, _from_unscaled_ints(periods, _PERIOD_SCHEMA)
        )

    return build_schedules(
        principal.cast(DecimalType(25, 2)), rate.cast(DecimalType(5, 2)), term
    )


def replay_payments(principal: Column, rate: Column, payments: Column) -> Column:
    """Return a struct of `principal`, `unpaid_interest` and `interest_paid` after all payments.

    Simple interest accrues on positive principal between payments, rounded half up to four decimal
    places. Payments are applied to interest first, and reversals are added back to the principal.

    Args:
        payments: an ordered array of loan `age` in days and `net` amount paid (scale 4).
    """

    @arrow_udf(_BALANCE_SCHEMA)
    def compute_balances(
        principals: pa.Array, rates: pa.Array, histories: pa.Array
    ) -> pa.Array:
        ages, net_amounts = histories.flatten().flatten()
        payment_iter = zip(
            ages.to_pylist(), _to_unscaled_ints(net_amounts), strict=True
        )
        counts = histories.value_lengths().to_pylist()
        loans = zip(
            _to_unscaled_ints(principals), _to_unscaled_ints(rates), counts, strict=True
        )
        balances = (
            _replay_loan_payments(amount, rate_bps, islice(payment_iter, count))
            for amount, rate_bps, count in loans
        )
        return _from_unscaled_ints(balances, _BALANCE_SCHEMA)

    return compute_balances(
        principal.cast(DecimalType(30, 4)), rate.cast(DecimalType(5, 2)), payments
    )


def log_yield(cash_flows: Column) -> Column:
    """Solve for the log(1 + annual yield) at which the cash flows have a present value of 1.

    The log present value is convex and decreasing in the log yield, so Newton's method converges
    to the unique root from any initial guess.

    Args:
        cash_flows: a non-empty array of positive `years` and positive `amount`, sorted by years.
    """

    @arrow_udf(DoubleType())
    def solve_log_yields(loans: pa.Array) -> pa.Array:
        years, amounts = (field.to_numpy() for field in loans.flatten().flatten())
        counts = loans.value_lengths().to_numpy()
        loan_idx = np.repeat(np.arange(len(loans)), counts)
        ends = np.cumsum(counts)
        guess = np.zeros(len(loans))
        active = np.ones(len(loans), dtype=bool)
        for _ in range(_MAX_NEWTON_ITERATIONS):
            # Pivot on the cash flow with the largest discount factor to keep all exponents <= 0.
            pivot = years[np.where(guess < 0, ends - 1, ends - counts)]
            discounted = amounts * np.exp(guess[loan_idx] * (pivot[loan_idx] - years))
            pv = np.bincount(loan_idx, discounted)
            time_weighted_pv = np.bincount(loan_idx, discounted * years)
            step = active * (np.log(pv) - guess * pivot) * pv / time_weighted_pv
            guess, active = guess + step, np.abs(step) >= _NEWTON_TOLERANCE * (
                1 + np.abs(guess)
            )
            if not active.any():
                break
        return pa.array(guess)

    return solve_log_yields(cash_flows)


def _amortize(balance: int, rate_bps: int, term: int) -> Iterator[tuple[int, int, int]]:
    monthly_rate = Fraction(rate_bps, _MONTHLY_RATE_DIVISOR)
    payment_factor = (
        monthly_rate / (1 - (1 + monthly_rate) ** -term)
        if rate_bps
        else Fraction(1, term)
    )
    level_payment = _divide_half_up(
        balance * payment_factor.numerator, payment_factor.denominator
    )
    for month in range(1, term + 1):
        interest = _divide_half_up(balance * rate_bps, _MONTHLY_RATE_DIVISOR)
        principal_paid = (
            balance if month == term else min(level_payment - interest, balance)
        )
        balance -= principal_paid
        yield interest, principal_paid, balance


def _replay_loan_payments(
    principal: int, rate_bps: int, payments: Iterator[tuple[int, int]]
) -> tuple[int, int, int]:
    unpaid_interest = interest_paid = prev_age = 0
    for age, net_amount in payments:
        unpaid_interest += _divide_half_up(
            max(principal, 0) * rate_bps * (age - prev_age), _DAILY_RATE_DIVISOR
        )
        interest_portion = min(max(net_amount, 0), unpaid_interest)
        principal -= net_amount - interest_portion
        unpaid_interest = unpaid_interest - interest_portion
        interest_paid = interest_paid + interest_portion
        prev_age = age
    return principal, unpaid_interest, interest_paid


def _divide_half_up(dividend: int, divisor: int) -> int:
    return (2 * dividend + divisor) // (2 * divisor)


def _to_unscaled_ints(amounts: pa.Array) -> list[int]:
    """Convert decimals to their unscaled integer values."""
    return list(map(int, amounts.view(pa.decimal128(38)).cast(pa.string()).to_pylist()))


def _from_unscaled_ints(
    rows: Iterator[tuple[int, ...]], schema: StructType
) -> pa.StructArray:
    """Convert tuples of unscaled integers to structs of decimals."""

    def to_decimal_array(values: tuple[int, ...], field: StructField) -> pa.Array:
        unscaled = pa.array(map(str, values)).cast(
            pa.decimal128(field.dataType.precision)
        )
        return unscaled.view(
            pa.decimal128(field.dataType.precision, field.dataType.scale)
        )

    chunks = []
    while batch := list(islice(rows, _BATCH_ROWS)):
        columns = map(to_decimal_array, zip(*batch, strict=True), schema)
        chunks.append(pa.StructArray.from_arrays(list(columns), schema.names))
    return pa.concat_arrays(chunks)
