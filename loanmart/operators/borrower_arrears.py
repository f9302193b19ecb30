"""Compute each borrower's arrears on their other loans when a new loan was released."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lag, lit, struct, zeroifnull

from loanmart.functions.money import MONEY, clip_at_zero, total
from loanmart.operators.ledger import build_daily_ledger, loan_day_window, sum_by_day
from loanmart.operators.skew import HotKeys, skew_aware_join
from loanmart.operators.unions import union_all


def get_borrower_arrears_at_release(loans: DataFrame, entries: DataFrame) -> DataFrame:
    """Summarize the borrower's other loans as of the day before each loan's release.

    For each loan with a borrower and a release date, returns `loan_id`, `borrower_id` and
    `date_of_release`, plus `overdue_loans`, `overdue_amount` and `due_to_date` summed over the
    other loans.

    To avoid a self-join on loans, each loan's deltas are accumulated into one daily timeline per
    borrower. The running totals are looked up on the day before each release, and the loan's own
    contribution is subtracted.
    """
    metrics = {
        "overdue_loans": (col("amount_at_risk") > 0).cast("long"),
        "overdue_amount": col("amount_at_risk"),
        "due_to_date": col("due_to_date"),
    }
    borrower_loans = loans.filter(col("borrower_id").isNotNull()).select(
        "loan_id", "borrower_id", "date_of_release"
    )
    deltas = (
        build_daily_ledger(entries)
        .select(
            "loan_id",
            "day",
            *(
                _delta_from_previous(metric).alias(name)
                for name, metric in metrics.items()
            ),
        )
        .join(borrower_loans, "loan_id")
    )
    as_of_dates = borrower_loans.withColumn(
        "day", date_sub("date_of_release", 1)
    ).dropna(subset="day")

    running_window = Window.partitionBy("borrower_id").orderBy("day")
    timeline = (
        union_all([deltas, as_of_dates.withColumn("is_eve", lit(True))])
        .groupBy("borrower_id", "day")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.max("is_eve").alias("is_eve"),
        )
        .withColumn(
            "all",
            struct(*(F.sum(name).over(running_window).alias(name) for name in metrics)),
        )
        .filter("is_eve")
        .select("borrower_id", "day", "all")
    )
    loan_totals = (
        sum_by_day(entries)
        .join(borrower_loans, "loan_id")
        .filter(col("day") < col("date_of_release"))
        .groupBy("loan_id")
        .agg(
            total("due").alias("due_to_date"),
            clip_at_zero(F.sum("due") - F.sum("paid")).alias("amount_at_risk"),
        )
        .select(
            "loan_id",
            struct(*(v.alias(name) for name, v in metrics.items())).alias("own"),
        )
    )
    hot_keys = HotKeys.of(as_of_dates, "borrower_id", "day")
    other_totals = {
        name: zeroifnull(f"all.{name}") - zeroifnull(f"own.{name}") for name in metrics
    }
    return skew_aware_join(
        as_of_dates.join(loan_totals, "loan_id", "left"),
        timeline,
        hot_keys,
        ["loan_id"],
        "inner",
    ).select(
        "loan_id",
        "borrower_id",
        "date_of_release",
        other_totals["overdue_loans"].alias("overdue_loans"),
        other_totals["overdue_amount"].cast(MONEY).alias("overdue_amount"),
        other_totals["due_to_date"].cast(MONEY).alias("due_to_date"),
    )


def _delta_from_previous(metric: Column) -> Column:
    return metric - lag(metric, default=0).over(loan_day_window())
