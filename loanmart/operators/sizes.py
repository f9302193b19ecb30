"""Estimate a DataFrame's input size from the file listing, without running a job."""

import math

from pyspark.sql import DataFrame

_SPLIT_BYTES = 128 * 2**20
_UNKNOWN_BYTES = 2**63 - 1

# Rows sorted for a few window functions take up about 30 times their Parquet size.
_WINDOW_BYTES = 4 * 2**20


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the files `df` reads. Unknown sizes are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within the auto broadcast join threshold."""
    return input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_small_input(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition an input with too few splits to use all cores, ahead of expensive per-row work.

    Larger inputs are returned unchanged, so this never shuffles more than one split per core.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, id_col)
        if input_bytes(df) < num_cores * _SPLIT_BYTES
        else df
    )


def repartition_for_windows(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by the window partition key, scaling the partition count with the input size.

    This replaces the window's own shuffle, which Spark would size by compressed bytes and cap at
    the session's shuffle partition count, making each task's sorts grow with the input.
    Inputs that fit in one task or have an unknown size are returned unchanged.
    """
    size_bytes = input_bytes(df)
    if not _WINDOW_BYTES < size_bytes < _UNKNOWN_BYTES:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(math.ceil(size_bytes / _WINDOW_BYTES), num_cores), *key_cols
    )
