"""Interest calculations based on loan terms, schedules and payments."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    col,
    collect_list,
    count,
    datediff,
    exp,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from loanmart.defaults import REPORT_DATE
from loanmart.functions.cells import folded
from loanmart.functions.interest import (
    log_yield,
    amortization_schedule,
    replay_payments,
)
from loanmart.functions.money import MONEY, safe_divide
from loanmart.operators.ledger import counted_payments, select_instalments
from loanmart.operators.sizes import repartition_small_input
from loanmart.sources.warehouse import Warehouse

_MAX_TERM = 600

# Plausible yearly factors range from 1/100 to 100. The tolerance keeps both bounds inclusive.
_MAX_LOG_FACTOR = math.log(100) + 1e-12


def effective_interest_rate(spark: SparkSession, location: str) -> DataFrame:
    """Return each loan's stated rate and the yield implied by its schedule, including fees.

    `yearly_factor` is 1 plus the effective annual rate, at which the present value of instalments
    due after release equals the principal. It is null outside 0.01 to 100, a likely data error.
    """
    warehouse = Warehouse(spark, location)
    cash_flow = struct(
        (datediff("day", "date_of_release") / 365).alias("years"),
        safe_divide(col("due"), col("loan_amount")).alias("amount"),
    )
    loan_yields = (
        select_instalments(warehouse.schedule)
        .groupBy("loan_id", "day")
        .agg(F.sum("due").alias("due"), count("*").alias("flow_count"))
        .repartition("loan_id")
        .join(_filter_funded_loans(warehouse.loans), "loan_id")
        .filter(col("day") > col("date_of_release"))
        .groupBy("loan_id", "interest_rate")
        .agg(
            F.sum("flow_count").alias("flow_count"),
            sort_array(collect_list(cash_flow)).alias("flows"),
        )
        .withColumn("log_factor", log_yield(col("flows")))
    )
    factor = when(F.abs("log_factor") <= _MAX_LOG_FACTOR, exp("log_factor"))
    return loan_yields.select(
        "loan_id", "interest_rate", "flow_count", factor.alias("yearly_factor")
    )


def amortization_table(spark: SparkSession, location: str) -> DataFrame:
    """Build each monthly loan's amortization schedule, split into interest and principal."""
    principal = col("loan_amount")
    rate = col("interest_rate")
    term = col("term")
    loans = _filter_funded_loans(Warehouse(spark, location).loans).filter(
        (folded(col("payment_frequency")) == "monthly")
        & (rate >= 0)
        & term.between(1, _MAX_TERM)
    )
    periods = amortization_schedule(principal, rate, term)
    period_no = col("index") + 1
    return (
        repartition_small_input(loans, "loan_id")
        .select(
            "loan_id", "date_of_release", posexplode(periods).alias("index", "period")
        )
        .select(
            "loan_id",
            period_no.alias("period_no"),
            add_months("date_of_release", period_no).alias("due_date"),
            "period.*",
        )
    )


def accrued_balance(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each loan's outstanding principal and interest, applying payments to interest first.

    Payments are netted per day. Those dated before the release or after `as_of` are excluded.
    """
    warehouse = Warehouse(spark, location)
    release_date = col("date_of_release")
    rate = col("interest_rate")
    daily_payments = (
        counted_payments(warehouse.payments)
        .filter(col("day") <= as_of)
        .groupBy("loan_id", "day")
        .agg(F.sum("paid").alias("net"))
        .repartition("loan_id")
    )

    def build_step(day: Column, net: Column) -> Column:
        return struct(
            datediff(day, release_date).alias("age"), net.cast(MONEY).alias("net")
        )

    payment_steps = collect_list(
        when(col("day") >= release_date, build_step(col("day"), col("net")))
    )
    steps = array_append(sort_array("paying"), build_step(lit(as_of), lit(0)))
    return (
        _filter_funded_loans(warehouse.loans)
        .filter((release_date <= as_of) & (rate >= 0))
        .join(daily_payments, "loan_id", "left")
        .groupBy("loan_id", "loan_amount", rate, release_date)
        .agg(payment_steps.alias("paying"))
        .select(
            "loan_id", replay_payments(col("loan_amount"), rate, steps).alias("end")
        )
        .select("loan_id", "end.*")
    )


def _filter_funded_loans(loans: DataFrame) -> DataFrame:
    return loans.filter(col("date_of_release").isNotNull() & (col("loan_amount") > 0))
