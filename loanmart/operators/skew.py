"""Salted joins that keep partitions balanced when the join keys are skewed.

One fleet loan, bulk borrower or placeholder ID can account for a third of a table. Adaptive query
execution (AQE) splits such a key only if both join sides come directly from a shuffle, and only by
input size, so it misses joins to an aggregate and joins that multiply rows. These joins detect hot
keys first and split them into salt buckets. Salting only affects partitioning: the result is the
same regardless of which keys are treated as hot.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from loanmart.operators.sizes import is_broadcastable
from loanmart.operators.unions import union_all
from loanmart.runtime import shuffle_partitions

HOT_ROWS_SETTING = "spark.loanmart.hotKeyRows"

_DEFAULT_HOT_ROWS = 50_000
_SALT_BUCKETS_PER_PARTITION = 4

# Expected sample count for the smallest hot key, enough to estimate its size to within about 10%.
_SAMPLES_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """The keys with too many rows for a single task.

    Attributes:
        key: the key columns.
        slices: the number of salt buckets each hot key needs, by key hash. Hashing supports any
            key type, including null. A hash collision only causes the other key to be salted too.
        slice_column: the name of the salt column.
    """

    key: Sequence[str]
    slices: Mapping[int, float]
    slice_column: str = "_slice"

    @classmethod
    def of(cls, df: DataFrame, *key_cols: str) -> HotKeys:
        """Detect hot keys. This evaluates `df`, so pass a scan or a similarly cheap DataFrame.

        Like Spark's range partitioner, it samples the keys, so very little data is shuffled.
        """
        if is_broadcastable(df):
            return cls(key_cols, {})
        spark = df.sparkSession
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / _min_salt_bucket_size(spark))
        sample_df = (
            df.select(*key_cols)
            .sample(fraction, seed=0)
            .select(xxhash64(*key_cols).alias("key_hash"))
        )
        counts = sample_df.rollup("key_hash").agg(
            (F.count("*") / fraction).alias("rows")
        )
        top_counts = dict(
            counts.orderBy(desc("rows")).limit(_max_salt_buckets(spark) + 1).collect()
        )
        bucket_size = _salt_bucket_size(spark, total=top_counts.pop(None, 0))
        return cls(
            key_cols,
            {
                key_hash: n / bucket_size
                for key_hash, n in top_counts.items()
                if n > bucket_size
            },
        )

    def __bool__(self) -> bool:
        return bool(self.slices)

    @property
    def sliced_key(self) -> list[str]:
        """The columns to join or group by after `scatter` and `replicate`."""
        return [*self.key, self.slice_column] if self else list(self.key)

    def is_hot(self) -> Column:
        """Return a condition that is true for rows with a hot key."""
        return xxhash64(*self.key).isin(*self.slices)

    def scatter(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Assign each row a salt bucket by hashing its ID, so task retries are deterministic."""
        if not self:
            return df
        return df.withColumn(
            self.slice_column, pmod(F.hash(*id_cols), self._slice_count())
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        if not self:
            return df
        salts = sequence(lit(0), self._slice_count() - 1)
        return df.withColumn(self.slice_column, explode(salts))

    def _slice_count(self) -> Column:
        # Rounding up to powers of two keeps this to a few set lookups, however many keys are hot.
        hashes_by_count = defaultdict(list)
        for key_hash, num_buckets in self.slices.items():
            hashes_by_count[2 ** math.ceil(math.log2(num_buckets))].append(key_hash)
        key_hash = xxhash64(*self.key)
        cases = [
            when(key_hash.isin(*hashes), count)
            for count, hashes in hashes_by_count.items()
        ]
        return coalesce(*cases, lit(1))


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    hot_keys: HotKeys,
    id_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per key and the same key types.

    Args:
        hot_keys: the join key and its hot values in `df`.
        id_cols: columns that identify a row within its key.
        how: inner, left, left_semi or left_anti.
    """
    joined_df = hot_keys.scatter(df, id_cols).join(
        hot_keys.replicate(lookup_df), hot_keys.sliced_key, how
    )
    return joined_df.drop(hot_keys.slice_column)


def with_group_aggregates(
    df: DataFrame, hot_keys: HotKeys, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add the named per-key aggregates to each row. Keys must not be null.

    Regular keys use a window. Hot keys use a broadcast join, so their rows are never shuffled.
    """
    key_window = Window.partitionBy(*hot_keys.key)
    regular_df = df.filter(~hot_keys.is_hot()).withColumns(
        {name: expr.over(key_window) for name, expr in aggregates.items()}
    )
    if not hot_keys:
        return regular_df
    hot_df = df.filter(hot_keys.is_hot())
    # Safe to broadcast: one row per hot key, and there are fewer hot keys than salt buckets.
    hot_aggs = hot_df.groupBy(*hot_keys.key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return union_all([regular_df, hot_df.join(broadcast(hot_aggs), list(hot_keys.key))])


@dataclass(frozen=True)
class SaltedPairJoin:
    """A many-to-many join balanced by output pair count rather than input row count.

    When a key has too many pairs for one task, its larger side is salted and its smaller side is
    replicated to every salt bucket.
    """

    long_left: HotKeys
    long_right: HotKeys

    @classmethod
    def of(cls, left: DataFrame, right: DataFrame, *key_cols: str) -> SaltedPairJoin:
        """Count pairs per key. This evaluates both sides, so pass scans or other cheap inputs."""
        spark = left.sparkSession
        key_hash = xxhash64(*key_cols).alias("key_hash")
        tagged_keys = left.select(key_hash, lit(True).alias("is_left")).union(
            right.select(key_hash, lit(False))
        )
        left_count = count_if("is_left")
        right_count = count_if(~col("is_left"))
        # Unmatched rows still need processing, so count each side as at least 1.
        pair_count = greatest(left_count, lit(1.0)) * greatest(right_count, lit(1.0))
        hot_candidate = when(
            pair_count > _min_salt_bucket_size(spark),
            struct("key_hash", left_count > right_count),
        )
        counts = (
            tagged_keys.groupBy("key_hash")
            .agg(pair_count.alias("pairs"), hot_candidate.alias("large"))
            .rollup("large")
            .agg(F.sum("pairs").alias("pairs"))
        )
        top_counts = (
            counts.orderBy(desc("pairs")).limit(_max_salt_buckets(spark) + 2).collect()
        )
        bucket_size = _salt_bucket_size(
            spark, total=top_counts[0].pairs if top_counts else 0
        )
        hot_keys = [
            (*row.large, row.pairs / bucket_size)
            for row in top_counts
            if row.large and row.pairs > bucket_size
        ]
        left_buckets = {
            key_hash: num_buckets
            for key_hash, is_left, num_buckets in hot_keys
            if is_left
        }
        right_buckets = {
            key_hash: num_buckets
            for key_hash, is_left, num_buckets in hot_keys
            if not is_left
        }
        return cls(
            HotKeys(key_cols, left_buckets, "_left_slice"),
            HotKeys(key_cols, right_buckets, "_right_slice"),
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        left_id: str,
        right_id: str,
        how: str = "inner",
    ) -> DataFrame:
        """Inner or left join the sides counted by `of`. Keys and IDs must not be null."""
        left = self.long_right.replicate(self.long_left.scatter(left, [left_id]))
        right = self.long_left.replicate(self.long_right.scatter(right, [right_id]))
        join_keys = list(
            dict.fromkeys(self.long_left.sliced_key + self.long_right.sliced_key)
        )
        # An explicit partition count stops AQE from coalescing based on the small input size.
        num_partitions = shuffle_partitions(left.sparkSession)
        joined_df = (
            left.repartition(num_partitions, *join_keys)
            .join(right.repartition(num_partitions, *join_keys), join_keys, how)
            .drop(self.long_left.slice_column, self.long_right.slice_column)
        )
        if self.long_right:
            # Keys salted on the right always match, so drop unmatched rows from empty salt buckets.
            return joined_df.filter(
                col(right_id).isNotNull() | ~self.long_right.is_hot()
            )
        return joined_df


def _salt_bucket_size(spark: SparkSession, total: float) -> float:
    """Return the maximum number of rows a single key may contribute to a task."""
    return max(_min_salt_bucket_size(spark), total / _max_salt_buckets(spark))


def _max_salt_buckets(spark: SparkSession) -> int:
    """Return the most full salt buckets the data can fill. Fewer keys than this can be hot."""
    return shuffle_partitions(spark) * _SALT_BUCKETS_PER_PARTITION


def _min_salt_bucket_size(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS)))
