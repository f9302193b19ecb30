"""Running aggregates and forward fills over ordered groups of any size.

A window function processes each group in a single task, which works for regular groups. Hot groups
are range-partitioned into blocks instead: each block is windowed separately, then combined with a
one-row summary of the preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    least,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from loanmart.operators.sizes import repartition_for_windows
from loanmart.operators.skew import HotKeys
from loanmart.operators.unions import union_all
from loanmart.runtime import materialize, shuffle_partitions

_BLOCK = "_block"


@dataclass(frozen=True)
class CumulativeSpec:
    """The cumulative columns to compute in one ordered pass over each group.

    Attributes:
        order: columns that sort a group's rows (ascending, nulls first) without ties.
        totals: maps output columns to expressions to sum over the current and all preceding rows.
        lowest: maps output columns to expressions to take the minimum of over the same frame.
        carried: maps output columns to expressions whose last non-null value is taken from the
            preceding rows, excluding the current row.
    """

    order: Sequence[str]
    totals: Mapping[str, Column] = field(default_factory=dict)
    lowest: Mapping[str, Column] = field(default_factory=dict)
    carried: Mapping[str, Column] = field(default_factory=dict)


Step = CumulativeSpec | Callable[[DataFrame], DataFrame]


def apply_cumulative_steps(
    rows: DataFrame, hot_keys: HotKeys | None, *steps: Step
) -> DataFrame:
    """Apply the steps in order. Regular groups are shuffled once, regardless of the step count.

    Args:
        hot_keys: the non-null grouping key and its hot values; None if all rows form one group.
        steps: cumulative specs, optionally interleaved with row-wise transformations or filters.
    """

    def apply_steps(df: DataFrame, accumulate: Callable[..., DataFrame]) -> DataFrame:
        group = () if hot_keys is None else hot_keys.key
        for step in steps:
            df = (
                accumulate(df, group, step)
                if isinstance(step, CumulativeSpec)
                else step(df)
            )
        return df

    if hot_keys is None:
        return apply_steps(rows, _accumulate_by_blocks)
    if not hot_keys:
        return apply_steps(
            repartition_for_windows(rows, *hot_keys.key), _accumulate_by_window
        )
    regular_df = repartition_for_windows(rows.filter(~hot_keys.is_hot()), *hot_keys.key)
    hot_df = rows.filter(hot_keys.is_hot())
    return union_all(
        [
            apply_steps(regular_df, _accumulate_by_window),
            apply_steps(hot_df, _accumulate_by_blocks),
        ]
    )


def _accumulate_by_window(
    rows: DataFrame, group: Sequence[str], sweep: CumulativeSpec
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*sweep.order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumns(
        {name: F.sum(expr).over(running_window) for name, expr in sweep.totals.items()}
        | {
            name: F.min(expr).over(running_window)
            for name, expr in sweep.lowest.items()
        }
        | {
            name: last(expr, ignorenulls=True).over(preceding_window)
            for name, expr in sweep.carried.items()
        }
    )


def _accumulate_by_blocks(
    rows: DataFrame, group: Sequence[str], sweep: CumulativeSpec
) -> DataFrame:
    # Range boundaries are nondeterministic, and both passes below must see the same ones.
    partitioned_df = rows.repartitionByRange(*group, *sweep.order)
    blocks = materialize(partitioned_df.withColumn(_BLOCK, spark_partition_id()))

    by_block_df = blocks.repartitionById(shuffle_partitions(rows.sparkSession), _BLOCK)
    partial_df = _accumulate_by_window(by_block_df, [*group, _BLOCK], sweep)
    opening = col("_opening")
    totals = {
        name: coalesce(col(name) + opening[name], name, opening[name])
        for name in sweep.totals
    }
    merged_cols = (
        {
            name: total.cast(partial_df.schema[name].dataType)
            for name, total in totals.items()
        }
        | {name: least(name, opening[name]) for name in sweep.lowest}
        | {name: coalesce(name, opening[name]) for name in sweep.carried}
    )
    # Safe to broadcast at any input size: at most one row per range partition plus one per hot key.
    joined_df = partial_df.join(
        broadcast(_block_opening_values(blocks, group, sweep)), [*group, _BLOCK]
    )
    return joined_df.withColumns(merged_cols).drop(_BLOCK, "_opening")


def _block_opening_values(
    blocks: DataFrame, group: Sequence[str], sweep: CumulativeSpec
) -> DataFrame:
    """Return, for each block, the cumulative values at the end of the previous block."""
    summaries = blocks.groupBy(*group, _BLOCK).agg(
        *(F.sum(expr).alias(name) for name, expr in sweep.totals.items()),
        *(F.min(expr).alias(name) for name, expr in sweep.lowest.items()),
        *(
            max_by(expr, when(expr.isNotNull(), struct(*sweep.order))).alias(name)
            for name, expr in sweep.carried.items()
        ),
    )
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in sweep.totals),
        *(F.min(name).over(preceding_window).alias(name) for name in sweep.lowest),
        *(
            last(name, ignorenulls=True).over(preceding_window).alias(name)
            for name in sweep.carried
        ),
    )
    return summaries.select(*group, _BLOCK, opening.alias("_opening"))
