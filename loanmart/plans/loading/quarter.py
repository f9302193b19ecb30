"""Quarter-end close: load landed and uploaded data, and reconcile each loan's position."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from loanmart.defaults import CLOSING_QUARTER, LOAD_TIME
from loanmart.functions.dates import first_of_month, last_of_month
from loanmart.functions.money import MONEY, clip_at_zero, zero_if_null, total
from loanmart.operators.ledger import build_ledger_entries
from loanmart.operators.unions import union_all
from loanmart.plans.loading.files import FILE_ORDER, validate_uploads
from loanmart.plans.loading.landed import validate_landed
from loanmart.plans.loading.loader import load
from loanmart.schema import TABLES
from loanmart.sources.warehouse import Warehouse

_AMOUNT_COLUMNS = ("reported", "restated", "due_in_quarter", "paid_in_quarter")


def quarter_close(
    spark: SparkSession,
    source: str,
    uploads: str | None = None,
    warehouse: str | None = None,
    quarter: date = CLOSING_QUARTER,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load the landed rows and the uploads as one delivery, and write the quarter's closing report.

    A position is the amount due minus the amount paid. For each loan, `reported` is its position at
    the previous quarter end before this load, and `restated` also includes this delivery's backdated
    rows. Applying the quarter's own dues and payments then gives its `amount_at_risk`.

    Parent keys are resolved across both sources, and landed rows take precedence over uploaded
    duplicates. The reported positions are snapshotted before loading, so rerunning a completed or
    interrupted close gives the same report. If `warehouse` is omitted, this is a dry run on a
    branch of the stored tables in `source`.

    Args:
        uploads: the location of the uploads; defaults to `source`.
        quarter: any date in the quarter.
    """
    target = Warehouse.for_writing(spark, source, warehouse)
    quarter_start = first_of_month(quarter, -((quarter.month - 1) % 3))
    snapshot_name, report_name = (
        f"quarter_close/{quarter_start}/{name}" for name in ("reported", "report")
    )
    if not target.derived(snapshot_name).exists():
        reported_df = _quarter_positions(target, quarter_start).select(
            "loan_id", col("restated").alias("reported")
        )
        target.derived(snapshot_name).append(reported_df)

    landed = validate_landed(spark, source)
    uploaded = validate_uploads(target, uploads or source)
    # Landed rows have a null `file_no`, so they sort first.
    load(
        target,
        {t: union_all([landed[t], uploaded[t]]) for t in TABLES},
        load_time,
        FILE_ORDER,
    )

    closing_position = col("restated") + col("due_in_quarter") - col("paid_in_quarter")
    target.derived(report_name).replace(
        target.loans.join(target.derived(snapshot_name).read(), "loan_id", "left")
        .join(_quarter_positions(target, quarter_start), "loan_id", "left")
        .select(
            "loan_id", *(zero_if_null(name).alias(name) for name in _AMOUNT_COLUMNS)
        )
        .withColumn("amount_at_risk", clip_at_zero(closing_position))
    )
    return target.derived(report_name).read()


def _quarter_positions(warehouse: Warehouse, quarter_start: date) -> DataFrame:
    entries = build_ledger_entries(warehouse.schedule, warehouse.payments)
    is_before_quarter = col("day") < quarter_start
    due = col("due")
    paid = col("paid")
    opening_position = total(when(is_before_quarter, due)) - total(
        when(is_before_quarter, paid)
    )
    return (
        entries.filter(col("day") <= last_of_month(quarter_start, 2))
        .groupBy("loan_id")
        .agg(
            opening_position.cast(MONEY).alias("restated"),
            total(when(~is_before_quarter, due)).alias("due_in_quarter"),
            total(when(~is_before_quarter, paid)).alias("paid_in_quarter"),
        )
    )
