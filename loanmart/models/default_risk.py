"""Predict which new loans will be over 90 days past due a year after their release."""

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    least,
    lit,
    when,
    year,
    zeroifnull,
)

from loanmart.defaults import REPORT_DATE
from loanmart.functions.money import safe_divide, total
from loanmart.models.scoring import fit_scorer, build_loan_term_features
from loanmart.operators.borrower_arrears import get_borrower_arrears_at_release
from loanmart.operators.ledger import build_ledger_entries, sum_by_day
from loanmart.runtime import materialize, new_work_path
from loanmart.sources.warehouse import Warehouse

_HORIZON_DAYS = 365
_DEFAULT_AFTER_DAYS = 90


def default_risk_model(
    spark: SparkSession,
    location: str,
    model_path: str | None = None,
    test_year: int = REPORT_DATE.year - 1,
) -> DataFrame:
    """Train on the loans released before `test_year`, and return that year's labels and scores.

    The model is saved to `model_path`, which must not exist; by default in the shared work folder.
    """
    warehouse = Warehouse(spark, location)
    features = _build_features(warehouse)
    examples = materialize(
        _build_labels(warehouse, test_year).join(features, "loan_id")
    )
    release_year = year("date_of_release")
    model = fit_scorer(
        examples.filter(release_year < test_year), features.columns[1:], caution=200
    )
    model.save(model_path or new_work_path(spark, "default-risk-model"))
    return model.transform(examples.filter(release_year == test_year)).select(
        "loan_id", "label", "score"
    )


def score_loans(spark: SparkSession, location: str, model_path: str) -> DataFrame:
    """Score each loan's probability of default with a saved model, using features as of release."""
    features = _build_features(Warehouse(spark, location))
    return (
        SQLTransformer.load(model_path).transform(features).select("loan_id", "score")
    )


def _build_features(warehouse: Warehouse) -> DataFrame:
    """Build features from loan terms and the borrower's other loans on the day before release."""
    arrears = get_borrower_arrears_at_release(
        warehouse.loans, build_ledger_entries(warehouse.schedule, warehouse.payments)
    )
    due = zeroifnull("due_to_date")
    features = build_loan_term_features() | {
        "has_history": (due > 0).cast("double"),
        "was_overdue": (zeroifnull("overdue_loans") > 0).cast("double"),
        "overdue_share": least(
            zeroifnull(safe_divide(col("overdue_amount"), due)), lit(1)
        ),
    }
    return warehouse.loans.join(arrears, "loan_id", "left").select(
        "loan_id", *(expr.alias(name) for name, expr in features.items())
    )


def _build_labels(warehouse: Warehouse, max_year: int) -> DataFrame:
    """Label each loan that has an instalment: 1 if it is in default at the horizon date."""
    horizon_date = date_add("date_of_release", _HORIZON_DAYS)
    age_days = datediff(horizon_date, "day")
    aged_due = total(when(age_days > _DEFAULT_AFTER_DAYS, col("due")))
    paid = total(when(age_days >= 0, col("paid")))
    return (
        sum_by_day(build_ledger_entries(warehouse.schedule, warehouse.payments))
        .join(warehouse.loans.filter(year("date_of_release") <= max_year), "loan_id")
        .groupBy("loan_id", "date_of_release")
        .agg(
            ((aged_due > 0) & (aged_due > paid)).cast("int").alias("label"),
            (F.sum("due") > 0).alias("has_instalment"),
        )
        .filter("has_instalment")
    )
