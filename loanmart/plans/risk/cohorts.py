"""Cohort analysis of delinquency and default, by release month and loan age.

`loanmart.operators.ledger` defines instalments and days past due.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    lag,
    least,
    lit,
    product,
    sequence,
    when,
    zeroifnull,
)

from loanmart.defaults import FIRST_MONTH, REPORT_DATE
from loanmart.functions.dates import (
    first_of_month,
    month_ends,
    month_start,
    calendar_months_between,
)
from loanmart.functions.money import PRINCIPAL_TOTAL, zero_if_null, safe_divide, total
from loanmart.operators.ledger import build_ledger_entries, month_end_positions
from loanmart.sources.warehouse import Warehouse


def vintage_curves(
    spark: SparkSession,
    location: str,
    since: date = FIRST_MONTH,
    as_of: date = REPORT_DATE,
    late_after_days: int = 30,
) -> DataFrame:
    """Count currently delinquent and ever-delinquent loans by release month and months on book."""
    warehouse = Warehouse(spark, location)
    release_date = col("date_of_release")
    loans = warehouse.loans.filter(
        release_date.between(first_of_month(since), as_of)
    ).select("loan_id", month_start(release_date).alias("release_month"))
    entries = build_ledger_entries(warehouse.schedule, warehouse.payments).filter(
        col("day") <= as_of
    )
    delinquent_counts = (
        month_end_positions(entries, since, as_of, only_behind=True)
        .filter(col("days_past_due") > late_after_days)
        .join(loans, "loan_id")
        .filter(col("month_end") >= col("release_month"))
        .withColumn(
            "first_late", F.min("month_end").over(Window.partitionBy("loan_id"))
        )
        .groupBy("release_month", "month_end")
        .agg(
            count("*").alias("late"),
            count_if(col("month_end") == col("first_late")).alias("newly_late"),
        )
    )
    cumulative_window = Window.partitionBy("release_month").orderBy("month_end")
    return (
        loans.groupBy("release_month")
        .agg(count("*").alias("cohort_loans"))
        .withColumn("month_end", explode(month_ends(col("release_month"), lit(as_of))))
        .join(delinquent_counts, ["release_month", "month_end"], "left")
        .select(
            "release_month",
            calendar_months_between("month_end", "release_month").alias(
                "months_on_book"
            ),
            "cohort_loans",
            zeroifnull("late").alias("late_loans"),
            F.sum(zeroifnull("newly_late"))
            .over(cumulative_window)
            .alias("ever_late_loans"),
        )
        .withColumn(
            "ever_late_rate", safe_divide(col("ever_late_loans"), col("cohort_loans"))
        )
    )


def first_payment_default(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE, grace_days: int = 30
) -> DataFrame:
    """Count, per release month, loans whose first amount due wasn't fully paid within `grace_days`.

    Only loans whose grace period has ended by `as_of` are evaluated. This includes loans that never
    made a payment, which the late-pair report misses.
    """
    warehouse = Warehouse(spark, location)
    day, first_due = col("day"), col("first_due")
    deadline = date_add(first_due, grace_days)
    eligible_loans = (
        build_ledger_entries(warehouse.schedule, warehouse.payments)
        .filter(day <= as_of)
        .groupBy("loan_id", "day")
        .agg(
            F.sum("due").alias("due"),
            F.sum("paid").alias("paid"),
            F.max("paid").alias("largest"),
        )
        .withColumn(
            "first_due",
            F.min(when(col("due") > 0, day)).over(Window.partitionBy("loan_id")),
        )
        .filter(deadline <= as_of)
        .groupBy("loan_id")
        .agg(
            total(when(day == first_due, col("due"))).alias("owed"),
            total(when(day <= deadline, col("paid"))).alias("paid_in_time"),
            (zero_if_null(F.max("largest")) > 0).alias("ever_paid"),
        )
    )
    is_defaulted = col("paid_in_time") < col("owed")
    return (
        eligible_loans.join(
            warehouse.loans.filter(col("date_of_release").isNotNull()), "loan_id"
        )
        .groupBy(month_start("date_of_release").alias("release_month"))
        .agg(
            count("*").alias("loan_count"),
            count_if(is_defaulted).alias("failed_loans"),
            count_if(is_defaulted & ~col("ever_paid")).alias("never_paid_loans"),
            total(when(is_defaulted, col("loan_amount")), PRINCIPAL_TOTAL).alias(
                "failed_principal"
            ),
        )
        .withColumn("failure_rate", safe_divide(col("failed_loans"), col("loan_count")))
    )


def time_to_default(
    spark: SparkSession,
    location: str,
    as_of: date = REPORT_DATE,
    default_after_days: int = 90,
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for default, by months since the first due date.

    A loan is observed at month ends until it defaults, is paid off, or reaches `as_of`.
    """
    warehouse = Warehouse(spark, location)
    month_end = col("month_end")
    default_date = F.min(when(col("days_past_due") > default_after_days, month_end))
    payoff_date = F.min(when(col("balance") == 0, month_end))
    exit_date = least(default_date, payoff_date, F.max(month_end))
    exit_counts = (
        month_end_positions(
            build_ledger_entries(warehouse.schedule, warehouse.payments), None, as_of
        )
        .filter(col("due_to_date") > 0)
        .groupBy("loan_id")
        .agg(
            calendar_months_between(exit_date, F.min(month_end)).alias("last_month_no"),
            exit_date.eqNullSafe(default_date).alias("defaulted"),
        )
        .groupBy("last_month_no")
        .agg(count("*").alias("leaving"), count_if("defaulted").alias("defaulting"))
    )
    # Unpartitioned windows are safe here because there is at most one row per month.
    age_window = Window.orderBy("last_month_no")
    hazard = safe_divide(col("defaulting"), col("observed_loans"))
    return (
        exit_counts.withColumn(
            "observed_loans",
            F.sum("leaving").over(Window.orderBy(desc("last_month_no"))),
        )
        .withColumn("survival", product(1 - hazard).over(age_window))
        .withColumns(
            {
                "first_month_no": lag("last_month_no", default=-1).over(age_window) + 1,
                "survival_before": lag("survival", default=1.0).over(age_window),
            }
        )
        .withColumn("month_no", explode(sequence("first_month_no", "last_month_no")))
        .withColumn("is_exit", col("month_no") == col("last_month_no"))
        .select(
            "month_no",
            "observed_loans",
            when(col("is_exit"), col("defaulting")).otherwise(0).alias("defaults"),
            when(col("is_exit"), col("survival"))
            .otherwise(col("survival_before"))
            .alias("survival"),
        )
    )
