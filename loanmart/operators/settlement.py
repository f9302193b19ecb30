"""Match payments to individual instalments, oldest debt first (FIFO).

No join key links a payment to an instalment. However, each covers an interval of its loan's running
total, so they can be matched in one pass ordered by cumulative amount, without a join.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    struct,
    when,
)

from loanmart.functions.money import MONEY, zero_if_null
from loanmart.operators.ledger import counted_payments, select_instalments
from loanmart.operators.running import CumulativeSpec, apply_cumulative_steps
from loanmart.operators.skew import HotKeys
from loanmart.operators.unions import union_all


def with_cumulative_due(instalments: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add `due_so_far`, the running total of each loan's instalments ordered by date and ID."""
    return apply_cumulative_steps(
        instalments,
        hot_keys,
        CumulativeSpec(["day", "schedule_id"], totals={"due_so_far": col("due")}),
    )


def settle_instalments(
    schedule: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Return each instalment with its `settled_on` date and `delay` in days.

    An instalment is settled on the first day, up to and including `as_of`, that ends with it and
    all earlier instalments paid. A later reversal doesn't reopen it. The delay runs from its due
    `day` to settlement, or to `as_of` if unsettled, and is floored at 0.
    """
    instalments = select_instalments(schedule)
    daily_payments = (
        counted_payments(payments)
        .filter(col("day") <= as_of)
        .groupBy("loan_id", "day")
        .agg(F.sum("paid").alias("paid"))
    )
    is_due = col("schedule_id").isNotNull()

    def with_amount_sort_key(entries: DataFrame) -> DataFrame:
        running_total = (
            when(is_due, col("due_so_far")).otherwise(col("paid_so_far")).cast(MONEY)
        )
        return entries.select(
            "loan_id", "schedule_id", "day", (-running_total).alias("depth")
        )

    # Sorted by descending running total, every preceding payment day covers the instalment, so take
    # the earliest. On a tie, the payment day sorts first because its `schedule_id` is null.
    settlements = apply_cumulative_steps(
        union_all([instalments, daily_payments]),
        HotKeys.of(instalments, "loan_id"),
        _due_and_paid_spec("day", "schedule_id"),
        with_amount_sort_key,
        CumulativeSpec(
            ["depth", "schedule_id"], lowest={"settled_on": when(~is_due, col("day"))}
        ),
    )
    delay = greatest(datediff(coalesce("settled_on", lit(as_of)), "day"), lit(0))
    return settlements.filter(is_due).select(
        "schedule_id", "loan_id", "day", "settled_on", delay.alias("delay")
    )


def allocate_payments(schedule: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate positive payments to instalments.

    Returns `loan_id`, `payment_id`, `paid_on`, `schedule_id`, `due_on` and `allocated`.
    Overpayments beyond a loan's last instalment have null `schedule_id` and `due_on`.
    """
    positive_payments = counted_payments(payments).filter(col("paid") > 0)
    entries = union_all([select_instalments(schedule), positive_payments])
    # An open-ended interval after each loan's schedule captures any overpayment.
    surplus = positive_payments.groupBy("loan_id").agg(lit(True).alias("is_surplus"))

    # Each overlap begins where a payment interval starts inside the latest instalment interval, or
    # vice versa.
    interval = struct("id", "day", "end")
    is_payment = col("is_payment")
    fill_cols = {
        "last_payment": when(is_payment, interval),
        "last_due": when(~is_payment, interval),
    }
    overlaps = apply_cumulative_steps(
        union_all([entries, surplus]),
        HotKeys.of(entries, "loan_id"),
        _due_and_paid_spec("is_surplus", "day", "schedule_id", "payment_id"),
        _cumulative_intervals,
        CumulativeSpec(["start", "is_payment"], carried=fill_cols),
    ).select(
        "loan_id",
        "start",
        when(is_payment, interval).otherwise(col("last_payment")).alias("payment"),
        when(is_payment, col("last_due")).otherwise(interval).alias("instalment"),
    )
    return overlaps.select(
        "loan_id",
        col("payment.id").alias("payment_id"),
        col("payment.day").alias("paid_on"),
        col("instalment.id").alias("schedule_id"),
        col("instalment.day").alias("due_on"),
        (least("payment.end", "instalment.end") - col("start"))
        .cast(MONEY)
        .alias("allocated"),
    ).filter(col("payment_id").isNotNull() & (col("allocated") > 0))


def _due_and_paid_spec(*order_by: str) -> CumulativeSpec:
    return CumulativeSpec(
        order_by, totals={"due_so_far": col("due"), "paid_so_far": col("paid")}
    )


def _cumulative_intervals(entries: DataFrame) -> DataFrame:
    """Return each entry's `start` and `end` on its running total; surplus rows have null `end`."""
    is_payment = col("payment_id").isNotNull()
    amount = coalesce("paid", "due")
    running_total = zero_if_null(
        when(is_payment, col("paid_so_far")).otherwise(col("due_so_far"))
    )
    return entries.select(
        "loan_id",
        is_payment.alias("is_payment"),
        coalesce("payment_id", "schedule_id").alias("id"),
        "day",
        (running_total - zero_if_null(amount)).cast(MONEY).alias("start"),
        when(amount.isNotNull(), running_total).alias("end"),
    )
