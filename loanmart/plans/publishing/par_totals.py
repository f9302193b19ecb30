"""Incremental refresh of the persisted per-loan totals of the late-pair report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from loanmart.defaults import LOAD_TIME
from loanmart.functions.money import CENTS
from loanmart.operators.late_pairs import late_pair_totals
from loanmart.operators.sieve import prefilter_by_keys
from loanmart.operators.skew import HotKeys, skew_aware_join
from loanmart.operators.unions import union_all
from loanmart.plans.loading.landed import validate_landed
from loanmart.plans.loading.loader import load
from loanmart.runtime import materialize
from loanmart.schema import LOANS, PAYMENTS, SCHEDULES, Table
from loanmart.sources.warehouse import Warehouse

PAR_TOTALS = "par_totals"


def par_totals_refresh(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load the landed payments, refresh the persisted totals, and return before and after values.

    `action` is `inserted` for a loan's first late pair, `updated` if it gained more, and otherwise
    `unchanged`. Without a `warehouse`, this is a dry run on a branch of the tables in `source`.
    """
    target = Warehouse.for_writing(spark, source, warehouse)
    before = refresh_par_totals(target).toDF("loan_id", "pairs_before", "total_before")
    load(target, validate_landed(spark, source, [PAYMENTS]), load_time)
    after = refresh_par_totals(target).toDF("loan_id", "pairs_after", "total_after")
    action = (
        when(col("pairs_before") == 0, "inserted")
        .when(col("pairs_after") > col("pairs_before"), "updated")
        .otherwise("unchanged")
    )
    joined = before.join(after, "loan_id", "right")
    return joined.fillna(0, "pairs_before").withColumn("action", action)


def refresh_par_totals(warehouse: Warehouse) -> DataFrame:
    """Refresh and return the persisted `late_pairs` and `total_amount_at_risk`.

    Only loans referenced by new batches are computed and upserted. The totals are committed with
    their source table versions, so each batch is counted exactly once, whichever job loaded it.
    If a table was rewritten, for example by archiving, all totals are recomputed.
    """
    totals_table = warehouse.derived(PAR_TOTALS)
    tables = {table: warehouse.table(table) for table in (LOANS, SCHEDULES, PAYMENTS)}
    current_versions = {
        table.name: stored_table.version for table, stored_table in tables.items()
    }
    last_versions = totals_table.last_note() or {}
    if last_versions != current_versions:
        full_dfs = {
            table: stored_table.read() for table, stored_table in tables.items()
        }
        new_paths = {
            t: tables[t].added_since(last_versions[t.name])
            for t in tables
            if t.name in last_versions
        }
        if new_paths and None not in new_paths.values():
            incremental_dfs = {
                table: tables[table].read(paths) for table, paths in new_paths.items()
            }
            updates = _compute_changed_totals(
                totals_table.read_latest("loan_id"), full_dfs, incremental_dfs
            )
            batch = totals_table.stage_update(updates, "loan_id")
        else:
            batch = totals_table.stage(
                _compute_totals(full_dfs, full_dfs[PAYMENTS]), replace=True
            )
        batch.note(current_versions)
        batch.commit()
    return warehouse.derived(PAR_TOTALS).read_latest("loan_id")


def _compute_changed_totals(
    stored_totals: DataFrame,
    full_dfs: dict[Table, DataFrame],
    incremental_dfs: dict[Table, DataFrame],
) -> DataFrame:
    """Compute updated totals for the loans affected by new batches.

    Totals are additive over payments, so payment history is read only for loans with changed terms.
    """
    payments = incremental_dfs[PAYMENTS]
    term_changes = union_all(
        incremental_dfs[table].select("loan_id") for table in (LOANS, SCHEDULES)
    )
    changed_ids = materialize(term_changes.distinct())
    if not changed_ids.isEmpty():
        history = _join_to_loans(
            prefilter_by_keys(full_dfs[PAYMENTS], changed_ids, "loan_id"),
            changed_ids,
            "left_semi",
        )
        payments = materialize(
            union_all([history, _join_to_loans(payments, changed_ids, "left_anti")])
        )
    new_totals = materialize(_compute_totals(full_dfs, payments))
    prior_totals = prefilter_by_keys(stored_totals, new_totals, "loan_id").join(
        new_totals, "loan_id", "left_semi"
    )
    return (
        union_all([new_totals, prior_totals.join(changed_ids, "loan_id", "left_anti")])
        .groupBy("loan_id")
        .agg(
            F.sum("late_pairs").alias("late_pairs"),
            F.sum("total_amount_at_risk").cast(CENTS).alias("total_amount_at_risk"),
        )
    )


def _compute_totals(full_dfs: dict[Table, DataFrame], payments: DataFrame) -> DataFrame:
    loans, schedule = (
        prefilter_by_keys(full_dfs[table], payments, "loan_id")
        for table in (LOANS, SCHEDULES)
    )
    totals = late_pair_totals(loans, schedule, payments)
    return totals.select("loan_id", "late_pairs", "total_amount_at_risk")


def _join_to_loans(payments: DataFrame, loans: DataFrame, how: str) -> DataFrame:
    return skew_aware_join(
        payments, loans, HotKeys.of(payments, "loan_id"), ["payment_id"], how
    )
