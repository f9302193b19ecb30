"""Tests that skew-aware operators match native Spark results and reduce partition skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    last,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from loanmart.operators.numbering import with_row_number
from loanmart.operators.running import CumulativeSpec, apply_cumulative_steps
from loanmart.operators.skew import (
    HotKeys,
    SaltedPairJoin,
    skew_aware_join,
    with_group_aggregates,
)
from tests.tables import assert_same_rows, collect_tuples

ROWS = 6000


@pytest.fixture
def facts(strained):
    """Return skewed rows: half share one key, a sixth have a null key, and the rest are unique."""
    row_id = col("id")
    key = when(row_id < ROWS / 2, -1).when(row_id >= ROWS * 2 / 3, row_id)
    value = when(F.hash(row_id) > 2**30, F.hash(row_id, row_id).cast("decimal(15,2)"))
    return strained.range(ROWS).select(key.alias("key"), "id", value.alias("value"))


def largest_task_share(df):
    partition_ids = [
        row[0] for row in collect_tuples(df.select(spark_partition_id(), "*"))
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_only_keys_above_skew_threshold_are_hot(facts):
    hot_keys = HotKeys.of(facts, "key")
    assert_same_rows(
        facts.filter(hot_keys.is_hot()).select("key").distinct(), [(-1,), (None,)]
    )
    assert not HotKeys.of(facts, "id")


def test_small_tables_have_no_hot_keys(spark):
    assert not HotKeys.of(spark.range(1000).select(lit(1).alias("key")), "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_native_join(strained, facts, how):
    dim_df = strained.range(-1, 5000).select(
        col("id").alias("key"), F.hash("id").alias("note")
    )
    actual_df = skew_aware_join(facts, dim_df, HotKeys.of(facts, "key"), ["id"], how)
    expected_df = facts.join(dim_df, "key", how)
    assert_same_rows(actual_df, collect_tuples(expected_df))
    assert largest_task_share(actual_df) < 0.33 < largest_task_share(expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_pair_join_handles_skew_on_either_side(strained, how):
    def make_skewed_df(id_column, hot_key):
        row_id = col("id")
        key = (
            when(row_id < 1000, hot_key)
            .when(row_id < 1100, row_id % 20)
            .otherwise(-hot_key)
        )
        return strained.range(1105).select(key.alias("key"), row_id.alias(id_column))

    left = make_skewed_df("left_id", 1)
    right = make_skewed_df("right_id", 2)
    actual_df = SaltedPairJoin.of(left, right, "key").join(
        left, right, "left_id", "right_id", how
    )
    expected_df = left.join(right, "key", how)
    assert_same_rows(actual_df, collect_tuples(expected_df))
    assert largest_task_share(actual_df) < 0.33 < largest_task_share(expected_df)


@pytest.mark.parametrize("group", [["key"], []], ids=["per key", "overall"])
def test_cumulative_steps_match_native_window(facts, group):
    df = facts.fillna(-2, "key").withColumn("day", nullif(col("id") % 3, lit(0)))
    window = Window.partitionBy(*group).orderBy("day", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    sparse_value = when(col("id") % 1999 == 0, col("id"))
    expected_df = df.withColumns(
        {
            "number": count("*").over(window),
            "total": F.sum("value").over(window),
            "rare_total": F.sum(sparse_value).over(window),
            "least_value": F.min("value").over(window),
            "last_value": last("value", ignorenulls=True).over(preceding_window),
            "last_rare": last(sparse_value, ignorenulls=True).over(preceding_window),
        }
    )
    spec = CumulativeSpec(
        ["day", "id"],
        totals={"number": lit(1), "total": col("value"), "rare_total": sparse_value},
        lowest={"least_value": col("value")},
        carried={"last_value": col("value"), "last_rare": sparse_value},
    )
    actual_df = apply_cumulative_steps(
        df, HotKeys.of(df, *group) if group else None, spec
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, collect_tuples(expected_df))
    assert largest_task_share(actual_df) < 0.45 < largest_task_share(expected_df)


def test_group_aggregates_match_native_window(facts):
    df = facts.fillna(-2, "key").repartition(8, "id")
    aggs = {"rows": count("*"), "least": F.min("value")}
    expected_df = df.withColumns(
        {n: v.over(Window.partitionBy("key")) for n, v in aggs.items()}
    )
    actual_df = with_group_aggregates(df, HotKeys.of(df, "key"), aggs)
    assert_same_rows(actual_df, collect_tuples(expected_df))
    assert largest_task_share(actual_df) < 0.33 < largest_task_share(expected_df)


def test_row_number_matches_native_window(facts):
    order_by = [desc("value"), "id"]
    expected_df = facts.withColumn(
        "number", row_number().over(Window.orderBy(*order_by))
    )
    actual_df = with_row_number(facts, order_by, "number")
    assert_same_rows(actual_df, collect_tuples(expected_df))
    assert largest_task_share(actual_df) < 0.45 < largest_task_share(expected_df)
