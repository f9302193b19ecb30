"""Checks of landed rows against existing warehouse keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from loanmart.functions.cells import folded
from loanmart.operators.sieve import prefilter_by_keys
from loanmart.operators.skew import HotKeys, skew_aware_join
from loanmart.operators.unions import union_all
from loanmart.operators.validate import validate, select_valid_rows
from loanmart.runtime import materialize
from loanmart.schema import BORROWERS, LOANS, TABLES, Table
from loanmart.sources.landing import read_landed
from loanmart.sources.warehouse import Warehouse


def missing_parents(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Find borrower and loan foreign keys in valid landed rows that a load would leave unmatched.

    The `cause` is `refused` if the parent landed but can't be loaded, and otherwise `unknown`.
    `near_match` is a known id that differs only in surrounding spaces and ASCII letter case.

    Args:
        warehouse: location of the warehouse tables. Defaults to `source`.
    """
    target = Warehouse(spark, warehouse or source)
    landed_dfs = {table: read_landed(spark, source, table) for table in TABLES}
    valid_dfs = {
        table: select_valid_rows(df, table) for table, df in landed_dfs.items()
    }

    borrower_ids = _distinct_keys(
        [target.borrowers, valid_dfs[BORROWERS]], "borrower_id"
    )
    with_borrower = valid_dfs[LOANS].filter(col("borrower_id").isNotNull())
    with_known_borrower = skew_aware_join(
        with_borrower,
        borrower_ids,
        HotKeys.of(landed_dfs[LOANS], "borrower_id"),
        ["row_no"],
        "left_semi",
    )
    without_borrower = valid_dfs[LOANS].filter(col("borrower_id").isNull())
    loan_ids = _distinct_keys(
        [target.loans, with_known_borrower, without_borrower], "loan_id"
    )

    def find_orphans(parent: Table, known_keys: DataFrame) -> DataFrame:
        foreign_keys = union_all(
            valid_dfs[child].select(
                lit(child.landed_name).alias("source_table"),
                col(parent.key).alias("parent_id"),
                "row_no",
            )
            for child in TABLES
            if child.parent is parent
        )
        landed_keys = landed_dfs[parent].select(col(parent.key).alias("parent_id"))
        return _explain_orphans(
            foreign_keys, materialize(known_keys.toDF("parent_id")), landed_keys
        )

    return find_orphans(BORROWERS, borrower_ids).union(find_orphans(LOANS, loan_ids))


def ignored_changes(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Find updates that an insert-only load ignores: landed values that differ from stored ones.

    Values are compared after parsing, so a reformatted date or number doesn't count as a change.

    Args:
        warehouse: location of the warehouse tables. Defaults to `source`.
    """
    target = Warehouse(spark, warehouse or source)
    return union_all(
        _changed_values(
            validate(read_landed(spark, source, table), table),
            target.read(table),
            table,
        )
        for table in TABLES
    )


def _distinct_keys(dfs: list[DataFrame], key: str) -> DataFrame:
    return union_all(df.select(key) for df in dfs).distinct()


def _explain_orphans(
    foreign_keys: DataFrame, known_keys: DataFrame, landed_keys: DataFrame
) -> DataFrame:
    normalized_id = folded(col("parent_id")).alias("spelling")
    near_matches = known_keys.groupBy(normalized_id).agg(
        F.min("parent_id").alias("near_match")
    )
    rejected_keys = landed_keys.distinct().withColumn("cause", lit("refused"))
    return (
        foreign_keys.filter(col("parent_id").isNotNull())
        .groupBy("source_table", "parent_id")
        .agg(count("*").alias("orphan_rows"), F.min("row_no").alias("first_row_no"))
        .join(known_keys.withColumn("is_known", lit(True)), "parent_id", "left")
        .filter(col("is_known").isNull())
        .join(rejected_keys, "parent_id", "left")
        .select("*", normalized_id)
        .join(near_matches, "spelling", "left")
        .select(
            "source_table",
            "parent_id",
            "orphan_rows",
            "first_row_no",
            coalesce("cause", lit("unknown")).alias("cause"),
            "near_match",
        )
    )


def _changed_values(
    landed_df: DataFrame, stored_df: DataFrame, table: Table
) -> DataFrame:
    compared_columns = [
        name for name in table.columns if name not in (table.key, "created_at")
    ]

    def diff_column(name: str) -> Column:
        before, after = col("stored")[name], col(name)
        return when(
            ~before.eqNullSafe(after),
            struct(
                lit(name).alias("column_name"),
                col(table.key).alias("row_key"),
                before.cast("string").alias("stored_value"),
                after.cast("string").alias("landed_value"),
            ),
        )

    lookup_df = prefilter_by_keys(stored_df, landed_df, table.key).select(
        table.key, struct(*compared_columns).alias("stored")
    )
    valid_df = landed_df.filter(col("defect").isNull())
    return skew_aware_join(
        valid_df, lookup_df, HotKeys.of(landed_df, table.key), ["row_no"], "inner"
    ).select(
        lit(table.name).alias("target_table"),
        "row_no",
        inline(array_compact(array(*map(diff_column, compared_columns)))),
    )
