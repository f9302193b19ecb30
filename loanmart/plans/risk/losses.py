"""Post-default recoveries and provisions for expected credit losses.

A loan defaults at the first month end at which it is over 90 days past due.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    first,
    greatest,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from loanmart.defaults import FIRST_MONTH, REPORT_DATE
from loanmart.functions.dates import calendar_months_between
from loanmart.functions.money import MONEY, safe_divide, total
from loanmart.operators.ledger import (
    DEFAULTED,
    arrears_stage,
    build_ledger_entries,
    month_end_positions,
    loan_positions_as_of,
)
from loanmart.plans.risk.migration import eventual_default_probability
from loanmart.runtime import materialize
from loanmart.sources.warehouse import Warehouse

# Lower bound of each age band, in months since default. Recoveries are low after the first few months.
_AGE_BANDS = (0, 1, 3, 6, 12)


def recovery_curves(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the cumulative recovery rate on the balance at default, by months since default.

    Each row covers the loans that defaulted at least that long ago. `cured_loans` counts those that
    no longer have any amount at risk.
    """
    warehouse = Warehouse(spark, location)
    return (
        _months_after_default(warehouse, as_of)
        .groupBy("months_since_default")
        .agg(
            count("*").alias("defaulted_loans"),
            count_if(col("amount_at_risk") == 0).alias("cured_loans"),
            total("at_default.balance").alias("balance_at_default"),
            total(col("at_default.balance") - col("balance")).alias("recovered"),
        )
        .withColumn(
            "recovery_rate", safe_divide(col("recovered"), col("balance_at_default"))
        )
    )


def loan_loss_provision(
    spark: SparkSession,
    location: str,
    since: date = FIRST_MONTH,
    as_of: date = REPORT_DATE,
    recovery_months: int = 12,
) -> DataFrame:
    """Estimate the expected loss on open loans per arrears stage from the portfolio's history.

    Expected loss is balance * probability of default * loss given default (LGD). LGD is the share
    of a defaulted balance that isn't recovered within `recovery_months`. It is estimated from loans
    in the same default age band, since older defaults recover far less than recent ones. If no loan
    in the band has been observed for that long, recovery is assumed to be zero. A stage with no
    observed transitions has a null probability and provision.
    """
    warehouse = Warehouse(spark, location)
    history = materialize(_months_after_default(warehouse, as_of))
    future_balance = lead("balance", recovery_months).over(_loan_months())
    recovery_rate = safe_divide(F.sum(col("balance") - col("later")), F.sum("balance"))
    recoveries = (
        history.withColumn("later", future_balance)
        .filter((arrears_stage() == DEFAULTED) & col("later").isNotNull())
        .groupBy(_age_band(col("months_since_default")))
        .agg(greatest(recovery_rate, lit(0)).alias("recovery"))
    )
    default_ages = history.groupBy("loan_id").agg(
        F.max("months_since_default").alias("age")
    )
    is_defaulted = col("stage") == DEFAULTED
    unrecovered_balance = F.sum(col("balance") * (1 - zeroifnull("recovery")))
    stage_probabilities = eventual_default_probability(spark, location, since, as_of)
    probability = when(is_defaulted, 1.0).otherwise(col("default_probability"))
    return (
        loan_positions_as_of(
            build_ledger_entries(warehouse.schedule, warehouse.payments), as_of
        )
        .filter((col("scheduled") > 0) & (col("balance") > 0))
        .join(default_ages, "loan_id", "left")
        .withColumn("stage", arrears_stage())
        .groupBy("stage", _age_band(when(is_defaulted, col("age"))))
        .agg(count("*").alias("loan_count"), total("balance").alias("balance"))
        .join(recoveries, "age_band", "left")
        .groupBy("stage")
        .agg(
            F.sum("loan_count").alias("loan_count"),
            total("balance").alias("balance"),
            safe_divide(unrecovered_balance, F.sum("balance")).alias("loss_share"),
        )
        .join(stage_probabilities, "stage", "left")
        .select(
            "stage",
            "loan_count",
            "balance",
            probability.alias("default_probability"),
            "loss_share",
        )
        .withColumn(
            "provision", expr("balance * default_probability * loss_share").cast(MONEY)
        )
    )


def _loan_months() -> WindowSpec:
    return Window.partitionBy("loan_id").orderBy("month_end")


def _months_after_default(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return each loan's month-end positions from default onward, with `months_since_default`."""
    default_position = when(
        arrears_stage() == DEFAULTED, struct("month_end", "balance")
    )
    return (
        month_end_positions(
            build_ledger_entries(warehouse.schedule, warehouse.payments), None, as_of
        )
        .withColumn(
            "at_default", first(default_position, ignorenulls=True).over(_loan_months())
        )
        .filter(col("at_default").isNotNull())
        .withColumn(
            "months_since_default",
            calendar_months_between("month_end", "at_default.month_end"),
        )
    )


def _age_band(months: Column) -> Column:
    """Bucket months since default into an age band. Null maps to the first band."""
    matched_bounds = [
        when(months >= lower_bound, lower_bound) for lower_bound in _AGE_BANDS
    ]
    return greatest(lit(0), *matched_bounds).alias("age_band")
