"""Rank payments by how anomalous their amounts and dates are.

Each payment has four features, binned on a log2 scale:

- `amount_for_history`: the ratio of its amount to the loan's typical payment;
- `amount_for_schedule`: how far it exceeds the loan's typical instalment;
- `date_for_term`: the days before the release date, or after the last due date;
- `date_for_load`: the days from the payment date until it was loaded into the warehouse.

The model is a histogram of each feature over all payments. A bin's surprisal is -log10 of the
fraction of payments in bins no more frequent than it, so the most frequent bin scores 0 and a
one-in-a-thousand bin scores 3.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    datediff,
    desc,
    floor,
    greatest,
    least,
    lit,
    log10,
    log2,
    signum,
    struct,
    when,
)

from loanmart.functions.dates import to_utc_date
from loanmart.operators.ledger import build_ledger_entries
from loanmart.operators.numbering import with_row_number
from loanmart.operators.skew import HotKeys, skew_aware_join
from loanmart.runtime import materialize
from loanmart.sources.warehouse import Warehouse

_PAYMENT_COLUMNS = ("payment_id", "loan_id", "amount_paid", "date_paid")

# Each feature has bins for log2 values up to this magnitude, plus three bins for special cases.
_MAX_LOG2_BIN = 64
_MISSING, _REVERSAL, _ZERO, _BIN_COUNT = (
    2 * _MAX_LOG2_BIN + offset for offset in (1, 2, 3, 4)
)


def payment_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Return every payment with its `anomaly_score`, 1-based `review_rank` and main `reason`.

    The score is the sum of the four surprisals, and the reason is the feature with the largest.
    """
    binned = materialize(_build_payment_features(Warehouse(spark, location)))
    feature_names = binned.drop(*_PAYMENT_COLUMNS).columns
    # Safe to collect: one row per feature and bin, regardless of the number of payments.
    model = _compute_bin_surprisal(
        binned.unpivot([], feature_names, "trait", "bin")
    ).collect()
    surprisals = {(row.trait, row.bin): row.surprise for row in model}

    def lookup_surprisal(feature: str) -> Column:
        by_bin = np.array(
            [surprisals.get((feature, index), 0.0) for index in range(_BIN_COUNT)]
        )
        return coalesce(lit(by_bin)[col(feature)], lit(0.0))

    top_feature = greatest(
        *(struct(col(c).alias("size"), lit(c).alias("trait")) for c in feature_names)
    )
    scored = binned.withColumns(
        {name: lookup_surprisal(name) for name in feature_names}
    ).select(
        *_PAYMENT_COLUMNS,
        sum(map(col, feature_names), lit(0.0)).alias("anomaly_score"),
        when(top_feature["size"] > 0, top_feature["trait"]).alias("reason"),
    )
    return with_row_number(scored, [desc("anomaly_score"), "payment_id"], "review_rank")


def _build_payment_features(warehouse: Warehouse) -> DataFrame:
    loan_baselines = (
        build_ledger_entries(warehouse.schedule, warehouse.payments)
        .groupBy("loan_id")
        .agg(
            _mean_log2_amount("paid").alias("payment_size"),
            _mean_log2_amount("due").alias("instalment_size"),
            F.max(when(col("due").isNotNull(), col("day"))).alias("last_due"),
        )
        .join(
            warehouse.loans.select("loan_id", "date_of_release", "maturity_date"),
            "loan_id",
            "left",
        )
    )
    amount = col("amount_paid")
    date_paid = col("date_paid")
    days_early = least(datediff(date_paid, "date_of_release"), lit(0))
    days_overdue = greatest(
        datediff(date_paid, greatest("last_due", "maturity_date")), lit(0)
    )
    measures = {
        "size": log2(amount),
        "days_outside": when(days_early < 0, days_early).otherwise(days_overdue),
        "days_to_load": datediff(to_utc_date("created_at"), date_paid),
    }
    log_amount = col("size")
    features = {
        "amount_for_history": when(amount.isNull(), _MISSING)
        .when(amount < 0, _REVERSAL)
        .when(amount == 0, _ZERO)
        .otherwise(_log2_bin(log_amount - col("payment_size"))),
        "amount_for_schedule": _log2_bin(
            greatest(log_amount - col("instalment_size"), lit(0))
        ),
        "date_for_term": when(date_paid.isNull(), _MISSING).otherwise(
            _days_bin("days_outside")
        ),
        "date_for_load": _days_bin("days_to_load"),
    }
    payments = warehouse.payments
    return (
        skew_aware_join(
            payments, loan_baselines, HotKeys.of(payments, "loan_id"), ["payment_id"]
        )
        .withColumns(measures)
        .select(
            *_PAYMENT_COLUMNS, *(expr.alias(name) for name, expr in features.items())
        )
    )


def _mean_log2_amount(amount_col: str) -> Column:
    """Return the mean log2 of positive amounts. Integer thousandths keep the sum order-independent."""
    return avg(floor(log2(amount_col) * 1000)) / 1000


def _log2_bin(log2_value: Column) -> Column:
    """Map a log2 value to its bin index. The bins cover any gap between stored amounts or dates."""
    return (floor(log2_value + 0.5) + _MAX_LOG2_BIN).cast("int")


def _days_bin(days_col: str) -> Column:
    return _log2_bin(signum(days_col) * ceil(log2(F.abs(days_col) + 1)))


def _compute_bin_surprisal(bins: DataFrame) -> DataFrame:
    window = Window.partitionBy("trait")
    cumulative_count = F.sum("count").over(window.orderBy("count"))
    return (
        bins.filter(col("bin").isNotNull())
        .groupBy("trait", "bin")
        .count()
        .select(
            "trait",
            "bin",
            log10(F.sum("count").over(window) / cumulative_count).alias("surprise"),
        )
    )
