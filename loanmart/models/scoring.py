"""Logistic regression that scores every row, including rows with missing features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    log,
    stddev_pop,
    struct,
)

from loanmart.functions.money import safe_divide

# Features are clipped to this many standard deviations, so one outlier can't dominate a score.
_MAX_Z_SCORE = 4

# Each iteration is a full pass over the training data, and later ones barely change the scores.
_SOLVER_PARAMS = {"maxIter": 30, "tol": 1e-4}


def build_loan_term_features() -> dict[str, Column]:
    """Return the risk feature expressions derived from the loan table."""
    downpayment = col("downpayment")
    return {
        "rate": col("interest_rate").cast("double"),
        "log_term": log("term"),
        "log_principal": log("loan_amount"),
        "downpayment_share": safe_divide(downpayment, downpayment + col("loan_amount")),
    }


def fit_scorer(
    examples: DataFrame, feature_names: Sequence[str], caution: float
) -> SQLTransformer:
    """Fit a model that adds the probability that `label` is 1 as a `score` column.

    Features are standardized, and missing values are imputed with the mean. Unless the examples
    contain both classes, every row gets their smoothed positive rate. The model is a single SQL
    expression, so it is human-readable when saved and scoring costs only a scan.

    Args:
        examples: the training data. It is read more than once, so materialize it first.
        caution: the ridge (L2) penalty, in examples. Its effect shrinks as the training set grows.
    """
    stats = examples.agg(
        count("*").alias("rows"),
        count_if(col("label") == 1).alias("ones"),
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in feature_names),
    ).first()
    non_constant = [name for name in feature_names if stats[name][1]]
    if not non_constant or stats.ones in (0, stats.rows):
        return _build_scorer(f"double({(stats.ones + 1) / (stats.rows + 2)})")

    z_scores = {name: _build_z_score_sql(name, *stats[name]) for name in non_constant}
    scaled = examples.select(
        "label", *(expr(sql).alias(name) for name, sql in z_scores.items())
    )
    assembled = VectorAssembler(inputCols=non_constant, outputCol="features").transform(
        scaled
    )
    model = LogisticRegression(regParam=caution / stats.rows, **_SOLVER_PARAMS).fit(
        assembled
    )
    terms = (
        f"double({w}) * {x}"
        for w, x in zip(model.coefficients, z_scores.values(), strict=True)
    )
    return _build_scorer(
        f"1 / (1 + exp(-(double({model.intercept}) + {' + '.join(terms)})))"
    )


def _build_z_score_sql(name: str, mean: float, stddev: float) -> str:
    z_score = f"coalesce(({name} - double({mean})) / double({stddev}), 0)"
    return f"greatest(-{_MAX_Z_SCORE}, least({_MAX_Z_SCORE}, {z_score}))"


def _build_scorer(score_sql: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {score_sql} AS score FROM __THIS__")
