"""Update each loan's amount at risk and days past due as payments arrive, in any order."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    current_timestamp,
    least,
    lit,
    size,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from loanmart.defaults import REPORT_DATE
from loanmart.functions.dates import to_utc_date
from loanmart.functions.money import MONEY, clip_at_zero, zero_if_null, total
from loanmart.operators.ledger import (
    counted_payments,
    days_overdue,
    select_instalments,
    cumulative_loan_day_window,
)
from loanmart.runtime import materialize
from loanmart.schema import PAYMENTS
from loanmart.sources.key_index import DUES_BY_LOAN_INDEX
from loanmart.sources.warehouse import Warehouse
from loanmart.streaming.feeds import start_warehouse_stream, read_feed
from loanmart.streaming.replay import DELIVERIES, Replay, run_replays


def start_loan_arrears(
    warehouse: Warehouse, feed: str, every: str | None = None, as_of: date | None = None
) -> StreamingQuery:
    """Start a query over a feed of stored payments to update loan positions for today or `as_of`.

    The per-loan state is `received`: a payment count and sum, plus any future-dated payments, which
    count once their date is reached. Each micro-batch upserts the state and position of only the
    affected loans, using the schedules available at that time. Read the result with
    `loan_positions`.
    """
    table = _positions_table(as_of)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        updates = materialize(batch_df)
        dues = warehouse.indexed(DUES_BY_LOAN_INDEX).entries_for(updates)
        dues = dues.toDF("loan_id", "day", "due").dropna()
        positions = updates.join(
            _compute_positions(dues, updates, _report_date(as_of)), "loan_id", "left"
        )
        warehouse.derived(table).update(positions, "loan_id", tag)

    payments = read_feed(warehouse.spark, feed, PAYMENTS.schema)
    return start_warehouse_stream(
        _sum_received(payments, as_of), warehouse, table, write_batch, "update", every
    )


def loan_positions(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Return the position of every loan with an instalment, based on the payments streamed so far.

    Positions are recomputed on read to reflect the days elapsed and the schedules loaded since a
    loan's last payment.
    """
    positions_table = warehouse.derived(_positions_table(as_of))
    if positions_table.exists():
        received = positions_table.read_latest("loan_id").select("loan_id", "received")
    else:
        received = _sum_received(warehouse.payments.limit(0), as_of)
    return _compute_positions(
        select_instalments(warehouse.schedule), received, _report_date(as_of)
    )


def stream_loan_arrears(
    spark: SparkSession,
    location: str,
    deliveries: int = DELIVERIES,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Replay the stored payments on a dry-run branch, and return the final positions."""
    warehouse = Warehouse(spark, location).branch()
    replay = Replay(warehouse.payments, unix_micros("created_at"), deliveries)
    run_replays(lambda: start_loan_arrears(warehouse, replay.feed, as_of=as_of), replay)
    return loan_positions(warehouse, as_of)


def _positions_table(as_of: date | None) -> str:
    return f"loan_positions_{as_of:%Y%m%d}" if as_of else "loan_positions"


def _report_date(as_of: date | None) -> Column:
    return lit(as_of) if as_of else to_utc_date(current_timestamp())


def _sum_received(payments: DataFrame, as_of: date | None) -> DataFrame:
    valid_df = counted_payments(payments).withColumn(
        "is_past", col("day") <= _report_date(as_of)
    )
    is_past = col("is_past")
    received = struct(
        count_if(is_past).alias("count"),
        total(when(is_past, col("paid"))).alias("sum"),
        collect_list(when(~is_past, struct("day", "paid"))).alias("dated_ahead"),
    )
    # With a fixed `as_of` date, later payments can never count, so filter them out.
    eligible_df = valid_df.filter(is_past) if as_of else valid_df
    return eligible_df.groupBy("loan_id").agg(received.alias("received"))


def _compute_positions(
    dues: DataFrame, received: DataFrame, report_date: Column
) -> DataFrame:
    effective = F.filter(
        "received.dated_ahead", lambda payment: payment["day"] <= report_date
    )
    paid_total = aggregate(
        effective["paid"], "received.sum", lambda acc, x: (acc + x).cast(MONEY)
    )
    totals = {
        "payment_count": zeroifnull(col("received.count") + size(effective)),
        "paid_total": zero_if_null(paid_total),
    }
    due = col("due_to_date")
    paid = col("paid_total")
    return (
        _cumulative_dues(dues, report_date)
        .join(received, "loan_id", "left")
        .withColumns(totals)
        .groupBy("loan_id", *totals)
        .agg(
            clip_at_zero(F.max(due) - paid).alias("amount_at_risk"),
            F.min(when((due > paid) & (due > 0), col("day"))).alias("oldest_unpaid"),
        )
        .withColumn("days_past_due", days_overdue(report_date))
        .drop("oldest_unpaid")
    )


def _cumulative_dues(dues: DataFrame, report_date: Column) -> DataFrame:
    """Compute the running total `due_to_date` per loan and due date.

    Future instalments are grouped under `report_date` and add nothing to the total.
    """
    return (
        dues.select(
            "loan_id",
            least("day", report_date).alias("day"),
            when(col("day") <= report_date, col("due")).alias("due"),
        )
        .groupBy("loan_id", "day")
        .agg(total("due").alias("due"))
        .select(
            "loan_id",
            "day",
            F.sum("due").over(cumulative_loan_day_window()).alias("due_to_date"),
        )
    )
