"""Cluster borrowers by amount due and payment behaviour, for collection strategies."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    least,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from loanmart.defaults import REPORT_DATE
from loanmart.functions.money import safe_divide
from loanmart.operators.ledger import build_ledger_entries, loan_positions_as_of
from loanmart.runtime import run_concurrently, materialize
from loanmart.sources.warehouse import Warehouse

_FEATURE_COLUMNS = ("log_due", "paid_ratio", "log_days")


def borrower_segments(
    spark: SparkSession,
    location: str,
    as_of: date = REPORT_DATE,
    segments: int = 5,
    attempts: int = 3,
) -> DataFrame:
    """Return three features and a k-means `segment` per borrower who has had an instalment due.

    The features are the log of the total due to date, the paid-to-due ratio (clipped to [0, 2]),
    and log1p of the maximum days past due. K-means can converge to a poor local optimum, so the
    best of `attempts` runs is kept. Segments are numbered from 0, least to most delinquent.
    """
    warehouse = Warehouse(spark, location)
    due = F.sum("due_to_date")
    paid = F.sum("paid_to_date")
    borrowers = materialize(
        loan_positions_as_of(
            build_ledger_entries(warehouse.schedule, warehouse.payments), as_of
        )
        .join(warehouse.loans.filter(col("borrower_id").isNotNull()), "loan_id")
        .groupBy("borrower_id")
        .agg(
            log(due).alias("log_due"),
            greatest(least(safe_divide(paid, due), lit(2)), lit(0)).alias("paid_ratio"),
            log1p(F.max("days_past_due")).alias("log_days"),
        )
        .filter(col("log_due").isNotNull())
    )
    stats = borrowers.agg(
        *(struct(avg(name), stddev_pop(name)) for name in _FEATURE_COLUMNS)
    ).first()
    if not any(stddev for _, stddev in stats):
        return borrowers.withColumn("segment", lit(0))

    standardized = [
        (col(name) - mean) / (stddev or 1)
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, stats, strict=True)
    ]
    assembled = borrowers.withColumn("features", array_to_vector(array(*standardized)))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=segments, seed=seed, maxIter=100, tol=1e-2).fit(assembled)

    models = run_concurrently(spark, fit_kmeans, range(attempts))
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    sort_keys = [
        (log_days, -ratio, log_due)
        for log_due, ratio, log_days in best_model.clusterCenters()
    ]
    segment_ids = [sorted(sort_keys).index(key) for key in sort_keys]
    segment = lit(segment_ids)[col("prediction")].alias("segment")
    return best_model.transform(assembled).select(
        "borrower_id", *_FEATURE_COLUMNS, segment
    )
