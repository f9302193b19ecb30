"""Assign consecutive row numbers from 1 without moving all rows to a single partition.

Rows are numbered locally within ordered blocks. Only one summary row per block goes through a
global window, which computes each block's offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from loanmart.runtime import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add global row numbers using a single sort. The ordering must have no ties."""
    sorted_df = df.orderBy(*order_by).withColumn("_range", spark_partition_id())
    return with_input_row_number(sorted_df, ["_range"], output_col).drop("_range")


def with_input_row_number(
    df: DataFrame, block_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add row numbers by block, then by input order within each block, without sorting the rows.

    Args:
        block_cols: columns that order the blocks. Each block must be contiguous in one partition.
    """
    # The generated IDs are nondeterministic, and both passes below must see the same values.
    indexed_df = materialize(df.withColumn(output_col, monotonically_increasing_id()))
    running_count = F.sum(count("*")).over(Window.orderBy(*block_cols))
    offsets = indexed_df.groupBy(*block_cols).agg(
        (running_count - F.max(output_col)).alias("_shift")
    )
    # Materialize the offsets so Spark knows their size without first shuffling the input rows.
    joined_df = indexed_df.join(materialize(offsets), list(block_cols))
    return joined_df.select(
        *df.columns, (col(output_col) + col("_shift")).alias(output_col)
    )
