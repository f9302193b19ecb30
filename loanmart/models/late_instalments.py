"""Predict, two weeks ahead, which instalments won't be paid in full on time."""

from datetime import date, timedelta

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    last,
    lit,
    log,
    log1p,
    unix_date,
    when,
)

from loanmart.defaults import REPORT_DATE
from loanmart.functions.dates import first_of_month
from loanmart.functions.money import zero_if_null, safe_divide
from loanmart.models.scoring import fit_scorer, build_loan_term_features
from loanmart.operators.ledger import (
    build_daily_ledger,
    select_instalments,
    build_ledger_entries,
)
from loanmart.operators.settlement import with_cumulative_due
from loanmart.operators.skew import HotKeys, skew_aware_join
from loanmart.runtime import materialize, new_work_path
from loanmart.sources.warehouse import Warehouse

NOTICE_DAYS = 14

_EXAMPLE_COLUMNS = ("schedule_id", "loan_id", "day", "label")


def late_instalment_model(
    spark: SparkSession,
    location: str,
    model_path: str | None = None,
    as_of: date = REPORT_DATE,
    test_months: int = 6,
) -> DataFrame:
    """Return the labels and scores of the instalments due in the last `test_months` months.

    To avoid leakage, the model trains only on outcomes known when the first test instalment had to
    be scored. It is saved to `model_path`, which must not exist; by default in the shared work
    folder.
    """
    test_start = first_of_month(as_of, 1 - test_months)
    examples = materialize(_build_examples(Warehouse(spark, location), as_of))
    training_set = examples.filter(
        col("day") < test_start - timedelta(days=NOTICE_DAYS)
    )
    model = fit_scorer(
        training_set, examples.drop(*_EXAMPLE_COLUMNS).columns, caution=20
    )
    model.save(model_path or new_work_path(spark, "late-instalment-model"))
    scored = model.transform(examples.filter(col("day") >= test_start))
    return scored.select("schedule_id", "loan_id", "label", "score")


def score_coming_instalments(
    spark: SparkSession, location: str, model_path: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score the instalments due in the next two weeks with a saved model, for payment reminders."""
    examples = _build_examples(
        Warehouse(spark, location), as_of + timedelta(days=NOTICE_DAYS)
    )
    scored = SQLTransformer.load(model_path).transform(
        examples.filter(col("day") > as_of)
    )
    return scored.select(
        "schedule_id", "loan_id", col("day").alias("due_date"), "score"
    )


def _build_examples(warehouse: Warehouse, end_date: date) -> DataFrame:
    """Return each instalment due by `end_date`, with its label and features as of two weeks prior."""
    instalments = select_instalments(warehouse.schedule).filter(col("day") <= end_date)
    entries = build_ledger_entries(warehouse.schedule, warehouse.payments).filter(
        col("day") <= end_date
    )
    history = _get_history_as_of_notice(build_daily_ledger(entries)).join(
        warehouse.loans, "loan_id", "left"
    )
    cumulative = with_cumulative_due(instalments, HotKeys.of(instalments, "loan_id"))
    joined = skew_aware_join(
        cumulative,
        history,
        HotKeys.of(instalments, "loan_id", "day"),
        ["schedule_id"],
        "inner",
    )

    def to_log_instalments(amount: Column) -> Column:
        return log1p(greatest(safe_divide(amount, col("due")), lit(0)))

    arrears = col("due_known") - col("paid_known")
    outstanding = col("due_so_far") - col("paid_known")
    n_late = col("late_days_known")
    n_on_time = col("due_days_known") - col("late_days_known")
    features = build_loan_term_features() | {
        "is_behind": arrears > 0,
        "arrears": to_log_instalments(arrears),
        "is_covered": outstanding <= 0,
        "to_pay": to_log_instalments(outstanding),
        "late_odds": log((n_late + 0.5) / (n_on_time + 1)),
        "is_first": col("due_days_known") == 0,
        "last_was_late": col("last_was_late"),
        "quiet_days": log(datediff("day", "last_paid_known")),
    }
    label = (col("paid_to_date") < col("due_so_far")).cast("int")
    return joined.withColumn("label", label).select(
        *_EXAMPLE_COLUMNS,
        *(expr.cast("double").alias(name) for name, expr in features.items())
    )


def _get_history_as_of_notice(ledger: DataFrame) -> DataFrame:
    """Return each due date in the ledger, with the loan's payment history as of two weeks prior."""
    history_window = (
        Window.partitionBy("loan_id")
        .orderBy(unix_date("day"))
        .rangeBetween(Window.unboundedPreceding, -NOTICE_DAYS)
    )
    was_late = when(col("due") > 0, col("amount_at_risk") > 0)
    return ledger.select(
        "loan_id",
        "day",
        "paid_to_date",
        (col("due") > 0).alias("is_due_day"),
        zero_if_null(last("due_to_date").over(history_window)).alias("due_known"),
        zero_if_null(last("paid_to_date").over(history_window)).alias("paid_known"),
        count(was_late).over(history_window).alias("due_days_known"),
        count_if(was_late).over(history_window).alias("late_days_known"),
        last(was_late, ignorenulls=True).over(history_window).alias("last_was_late"),
        F.max(when(col("paid") > 0, col("day")))
        .over(history_window)
        .alias("last_paid_known"),
    ).filter("is_due_day")
