"""Loan transitions between arrears stages from one month end to the next.

A loan is `paid` once its payments cover all its instalments. Until then its stage is determined by
its days past due: `current`, `1_30`, `31_60`, `61_90` or `over_90`.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead

from loanmart.defaults import FIRST_MONTH, REPORT_DATE
from loanmart.functions.money import safe_divide
from loanmart.operators.ledger import (
    DEFAULTED,
    DELINQUENCY_BUCKETS,
    arrears_stage,
    build_ledger_entries,
    month_end_positions,
)
from loanmart.sources.warehouse import Warehouse


def roll_rates(
    spark: SparkSession,
    location: str,
    since: date = FIRST_MONTH,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Compute, per month end and stage, the share of loans that are in each stage a month later.

    Loans are included from their first due date. Staying in the same stage counts as a transition.
    """
    warehouse = Warehouse(spark, location)
    loan_window = Window.partitionBy("loan_id").orderBy("month_end")
    from_stage_total = F.sum("loan_count").over(
        Window.partitionBy("month_end", "from_stage")
    )
    return (
        month_end_positions(
            build_ledger_entries(warehouse.schedule, warehouse.payments), since, as_of
        )
        .where(col("due_to_date") > 0)
        .withColumn("from_stage", arrears_stage())
        .withColumn("to_stage", lead("from_stage").over(loan_window))
        .where(col("to_stage").isNotNull())
        .groupBy("month_end", "from_stage", "to_stage")
        .agg(count("*").alias("loan_count"))
        .withColumn("roll_rate", safe_divide(col("loan_count"), from_stage_total))
    )


def eventual_default_probability(
    spark: SparkSession,
    location: str,
    since: date = FIRST_MONTH,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Estimate, per open stage, the probability that a loan ever goes over 90 days past due.

    The roll rates of all months are pooled into one Markov chain. Its absorbing states are `paid`,
    `over_90` and any stage with no observed outgoing transitions.
    """

    def solve_absorption_probabilities(transitions: pd.DataFrame) -> pd.DataFrame:
        counts = transitions.pivot(
            index="from_stage", columns="to_stage", values="moves"
        ).fillna(0)
        row_totals = counts.sum(axis="columns")
        transition_matrix = counts.div(row_totals, axis="index")
        transient_matrix = transition_matrix.reindex(
            columns=transition_matrix.index, fill_value=0
        ).to_numpy()
        one_step_probs = transition_matrix.reindex(
            columns=[DEFAULTED], fill_value=0
        ).to_numpy()[:, 0]
        # Stages that can't reach default have probability 0 and could make the system singular.
        identity = np.eye(len(transition_matrix))
        can_default = (
            np.linalg.matrix_power(identity + transient_matrix, len(transition_matrix))
            @ one_step_probs
            > 0
        )
        default_probs = np.linalg.solve(
            identity - transient_matrix * can_default[:, None], one_step_probs
        ).clip(0, 1)
        result = {
            "move_count": row_totals.astype("int64"),
            "default_probability": default_probs * can_default,
        }
        return pd.DataFrame(result).reset_index(names="stage")

    # A single group is safe: the transition matrix is at most 4 x 6, regardless of portfolio size.
    return (
        roll_rates(spark, location, since, as_of)
        .where(col("from_stage").isin(*DELINQUENCY_BUCKETS))
        .groupBy("from_stage", "to_stage")
        .agg(F.sum("loan_count").alias("moves"))
        .groupBy()
        .applyInPandas(
            solve_absorption_probabilities,
            "stage string, move_count bigint, default_probability double",
        )
    )
