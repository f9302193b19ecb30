"""Compute global running totals without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

from loanmart.runtime import shuffle_partitions


def hashed_fraction(*columns: str) -> Column:
    """Hash the columns to a deterministic value in [0, 1)."""
    return pmod(xxhash64(*columns), lit(2**30)) / 2**30


def with_exclusive_running_total(
    df: DataFrame, size: Column, sort_key: Column, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add `total_before`, the sum of `size` over all preceding rows. Scans `df` twice.

    Args:
        sort_key: the value to order rows by, uniformly distributed in [0, 1).
        tiebreakers: the columns that order rows with the same sort key.
    """
    n_buckets = shuffle_partitions(df.sparkSession)
    bucketed_df = df.withColumn("_band", floor(sort_key * n_buckets).cast("int"))
    bucket_totals = dict(bucketed_df.groupBy("_band").agg(F.sum(size)).collect())
    offsets = accumulate(
        (bucket_totals.get(bucket, 0) for bucket in range(n_buckets)), initial=0
    )
    bucket_offset = lit(list(offsets)).cast("array<long>")[col("_band")]
    window = Window.partitionBy("_band").orderBy(sort_key, *tiebreakers)
    running_sum = F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0))
    return bucketed_df.withColumn(
        "total_before", bucket_offset + running_sum - size
    ).drop("_band")
