"""Arrears history by instalment, day, delinquency spell and month.

`loanmart.operators.ledger` defines instalments, the amount at risk and days past due.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    greatest,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from loanmart.defaults import FIRST_MONTH, REPORT_DATE
from loanmart.functions.dates import last_of_month, month_ends
from loanmart.functions.money import zero_if_null
from loanmart.operators.ledger import (
    build_daily_ledger,
    days_overdue,
    build_ledger_entries,
    loan_day_window,
    cumulative_loan_day_window,
    validity_bounds,
    with_oldest_unpaid,
)
from loanmart.operators.settlement import settle_instalments
from loanmart.sources.warehouse import Warehouse


def days_past_due(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the date each instalment was paid in full and its days past due.

    Due on 10 February and paid on 15 February gives 5. Open instalments are aged up to `as_of`.
    """
    warehouse = Warehouse(spark, location)
    return settle_instalments(
        warehouse.schedule, warehouse.payments, as_of
    ).withColumnsRenamed({"day": "expected_payment_date", "delay": "days_past_due"})


def amount_at_risk_asof(spark: SparkSession, location: str) -> DataFrame:
    """Return each loan's amount at risk as validity intervals for point-in-time queries.

    An interval starts on every day with an instalment or a payment; `valid_to` is exclusive.
    Amounts are cumulative: unpaid instalments of 5000 and 10000 give 15000 from the second due date.
    """
    warehouse = Warehouse(spark, location)
    return build_daily_ledger(
        build_ledger_entries(warehouse.schedule, warehouse.payments)
    ).select(
        "loan_id",
        col("day").alias("valid_from"),
        col("next_day").alias("valid_to"),
        "due_to_date",
        "paid_to_date",
        "amount_at_risk",
    )


def amount_at_risk_daily(
    spark: SparkSession,
    location: str,
    since: date | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Return the amount at risk and days past due for each day on which a loan was overdue.

    The output covers `since`, by default 1 January, through `as_of`. The values also account for
    all earlier history.
    """
    warehouse = Warehouse(spark, location)
    entries = build_ledger_entries(warehouse.schedule, warehouse.payments).filter(
        col("day") <= as_of
    )
    start, end = validity_bounds(since or date(as_of.year, 1, 1), as_of)
    is_overdue_in_range = (col("amount_at_risk") > 0) & (start <= end)
    return (
        with_oldest_unpaid(build_daily_ledger(entries), wanted=is_overdue_in_range)
        .withColumn("day_number", explode(sequence(unix_date(start), unix_date(end))))
        .withColumn("risk_date", date_from_unix_date("day_number"))
        .withColumn("days_past_due", days_overdue("risk_date"))
        .select("loan_id", "risk_date", "amount_at_risk", "days_past_due")
    )


def delinquency_spells(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each spell of consecutive overdue days with its duration, peak amount and cure date.

    `cured_on` is the first day with nothing at risk again; null if still overdue on `as_of`.
    """
    warehouse = Warehouse(spark, location)
    entries = build_ledger_entries(warehouse.schedule, warehouse.payments).filter(
        col("day") <= as_of
    )
    is_overdue = col("amount_at_risk") > 0
    _, last_day = validity_bounds(None, as_of)
    spell_end = F.max(last_day)
    return (
        build_daily_ledger(entries)
        .withColumn(
            "starts",
            is_overdue & ~lag(is_overdue, default=False).over(loan_day_window()),
        )
        .withColumn(
            "spell_no",
            count_if("starts").over(cumulative_loan_day_window()).cast("int"),
        )
        .filter(is_overdue)
        .groupBy("loan_id", "spell_no")
        .agg(
            F.min("day").alias("started_on"),
            when(spell_end < as_of, date_add(spell_end, 1)).alias("cured_on"),
            (datediff(spell_end, F.min("day")) + 1).alias("spell_days"),
            F.max("amount_at_risk").alias("peak_amount"),
        )
    )


def monthly_overdue(
    spark: SparkSession,
    location: str,
    since: date = FIRST_MONTH,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Return the overdue loan count, overdue amount and newly overdue count at each month end."""
    warehouse = Warehouse(spark, location)
    opening_date = last_of_month(since, -1)
    # Monthly grain is sufficient here, with all earlier history rolled into the opening row.
    entries = (
        build_ledger_entries(warehouse.schedule, warehouse.payments)
        .filter(col("day") <= as_of)
        .withColumn("day", greatest(F.last_day("day"), lit(opening_date)))
    )
    is_overdue = col("amount_at_risk") > 0
    overdue = (
        build_daily_ledger(entries)
        .withColumn(
            "was_behind", lag(is_overdue, default=False).over(loan_day_window())
        )
        .filter(is_overdue)
        .withColumn("month_end", explode(month_ends(*validity_bounds(since, as_of))))
        .groupBy("month_end")
        .agg(
            count("*").alias("loans"),
            F.sum("amount_at_risk").alias("amount"),
            count_if((col("month_end") == col("day")) & ~col("was_behind")).alias(
                "newly"
            ),
        )
    )
    calendar = spark.range(1).select(
        explode(month_ends(lit(since), lit(as_of))).alias("month_end")
    )
    return calendar.join(overdue, "month_end", "left").select(
        "month_end",
        zeroifnull("loans").alias("overdue_loans"),
        zero_if_null("amount").alias("overdue_amount"),
        zeroifnull("newly").alias("newly_overdue"),
    )


def approx_par_days_quantiles(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE, accuracy: int = 2000
) -> DataFrame:
    """The median, 90th and 99th percentile delay of the late instalments of each due month.

    Each is a real delay whose rank is off by at most `late_count / accuracy`.
    """
    percentiles = (50, 90, 99)
    warehouse = Warehouse(spark, location)
    delay_percentiles = percentile_approx(
        "delay", [p / 100 for p in percentiles], accuracy
    )
    return (
        settle_instalments(warehouse.schedule, warehouse.payments, as_of)
        .filter(col("delay") > 0)
        .groupBy(trunc("day", "month").alias("due_month"))
        .agg(count("*").alias("late_count"), delay_percentiles.alias("delays"))
        .select(
            "due_month",
            "late_count",
            explode(map_from_arrays(lit(list(percentiles)), "delays")).alias(
                "percentile", "delay_days"
            ),
        )
        .select("due_month", "percentile", "late_count", "delay_days")
    )
