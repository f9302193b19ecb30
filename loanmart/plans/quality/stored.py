"""Checks for warehouse data quality issues that key and type validation can't catch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    count_if,
    datediff,
    desc,
    first,
    floor,
    lead,
    lit,
    struct,
    trim,
    when,
)

from loanmart.functions.cells import folded
from loanmart.functions.dates import calendar_months_between
from loanmart.operators.ledger import select_instalments, loan_day_window
from loanmart.operators.skew import HotKeys, skew_aware_join, with_group_aggregates
from loanmart.operators.unions import union_all
from loanmart.sources.warehouse import Warehouse


def double_payments(spark: SparkSession, location: str) -> DataFrame:
    """Find likely duplicate payments: same loan, date and positive amount, but a different id.

    The earliest loaded payment is the original. Each duplicate gets a row that references it.
    """
    dedup_keys = ("loan_id", "date_paid", "amount_paid")
    payments = Warehouse(spark, location).payments.filter(
        col("date_paid").isNotNull() & (col("amount_paid") > 0)
    )
    earliest = F.min(struct(col("created_at").isNull(), "created_at", "payment_id"))
    hot_keys = HotKeys.of(payments, *dedup_keys)
    return (
        with_group_aggregates(
            payments, hot_keys, {"original": earliest, "group_size": count("*")}
        )
        .withColumn("original_id", col("original.payment_id"))
        .filter(col("payment_id") != col("original_id"))
        .select("payment_id", "original_id", *dedup_keys, "group_size")
    )


def loan_integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find loans whose terms, borrower, schedule and payments are inconsistent.

    There is one row per loan and finding. `row_count` is the number of offending schedule or
    payment rows, or 1 for a loan-level finding.
    """
    warehouse = Warehouse(spark, location)
    loans = warehouse.loans
    known_borrowers = warehouse.borrowers.select(
        "borrower_id", lit(True).alias("has_borrower")
    )
    loan_columns = (
        "date_of_release",
        "maturity_date",
        "term",
        "loan_amount",
        "has_borrower",
    )
    is_due = col("is_due")
    day = col("day")
    row_count = col("rows")
    checks = {
        "no_borrower": col("has_borrower").isNull(),
        "no_schedule": count_if(is_due) == 0,
        "term_mismatch": calendar_months_between("maturity_date", "date_of_release")
        != col("term"),
        "schedule_below_principal": F.sum(when(is_due, col("amount")))
        < col("loan_amount"),
        "due_after_maturity": F.sum(
            when(is_due & (day > col("maturity_date")), row_count)
        ),
        "paid_before_release": F.sum(
            when(~is_due & (day < col("date_of_release")), row_count)
        ),
        "incomplete_schedule": F.sum(when(is_due, col("incomplete"))),
        "incomplete_payment": F.sum(when(~is_due, col("incomplete"))),
    }
    return (
        skew_aware_join(
            loans, known_borrowers, HotKeys.of(loans, "borrower_id"), ["loan_id"]
        )
        .join(_rows_per_day(warehouse.schedule, warehouse.payments), "loan_id", "left")
        .groupBy("loan_id", *loan_columns)
        .agg(*(check.cast("long").alias(name) for name, check in checks.items()))
        .unpivot("loan_id", list(checks), "finding", "row_count")
        .filter(col("row_count") > 0)
    )


def schedule_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find schedule gaps where the loan's payment frequency implies missing instalments.

    Unscheduled instalments are never overdue, so gaps hide arrears. A gap lies between two due
    dates. With a null `last_due` it starts at the loan's release, and with a null `next_due` it
    ends at the loan's maturity. A loan without instalments has one gap with both null.
    """
    warehouse = Warehouse(spark, location)
    end = coalesce("next_due", "maturity_date")
    frequency = folded(col("payment_frequency"))
    start = coalesce("day", "date_of_release")
    days = datediff(end, start)
    months = calendar_months_between(end, start)
    period_counts = {
        "weekly": days / 7,
        "biweekly": days / 14,
        "monthly": months,
        "quarterly": months / 3,
    }
    periods = floor(
        coalesce(*(when(frequency == name, n) for name, n in period_counts.items()))
    )
    missing_count = (periods - col("next_due").isNotNull().cast("int")).cast("int")
    return (
        union_all(
            [select_instalments(warehouse.schedule), warehouse.loans.select("loan_id")]
        )
        .select("loan_id", "day")
        .distinct()
        .withColumn("next_due", lead("day").over(loan_day_window()))
        .join(warehouse.loans, "loan_id")
        .withColumn("missing_instalments", missing_count)
        .filter(col("missing_instalments") > 0)
        .select(
            "loan_id", col("day").alias("last_due"), "next_due", "missing_instalments"
        )
    )


def region_spellings(spark: SparkSession, location: str) -> DataFrame:
    """Map state and city name variants that split a region in reports to their `usual_spelling`.

    Names match if they differ only in case, surrounding spaces or Unicode normalization form. The
    most frequent spelling among borrowers is canonical, with ties broken by code point order.
    """
    name_window = Window.partitionBy(
        "column_name", collate(trim("spelling"), "UNICODE_CI")
    )
    canonical_spelling = first("spelling").over(
        name_window.orderBy(desc("borrowers"), "spelling")
    )
    return (
        Warehouse(spark, location)
        .borrowers.unpivot([], ["state", "city"], "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("borrowers"))
        .withColumn("usual_spelling", canonical_spelling)
        .filter(col("spelling") != col("usual_spelling"))
    )


def _rows_per_day(schedule: DataFrame, payments: DataFrame) -> DataFrame:
    instalments = schedule.select(
        "loan_id",
        lit(True).alias("is_due"),
        col("expected_payment_date").alias("day"),
        col("expected_payment_amount").alias("amount"),
    )
    return (
        instalments.union(
            payments.select("loan_id", lit(False), "date_paid", "amount_paid")
        )
        .groupBy("loan_id", "is_due", "day")
        .agg(
            count("*").alias("rows"),
            count_if(col("day").isNull() | col("amount").isNull()).alias("incomplete"),
            F.sum("amount").alias("amount"),
        )
    )
