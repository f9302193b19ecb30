"""Hot key detection and skew-aware aggregation by key."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, xxhash64

from loanmart.operators.skew import HotKeys, with_group_aggregates
from loanmart.runtime import shuffle_partitions

# The threshold is a fraction of a partition, as several nearly hot keys can hash to the same one.
_SHARES_PER_PARTITION = 4
_MIN_HOT_KEY_ROWS = 200

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 50


def detect_hot_keys(df: DataFrame, key: str, row_count: int | None = None) -> HotKeys:
    """Sample `df` to find keys that would fill a large fraction of an average shuffle partition.

    There are at most a few hot keys per partition. The sample size depends only on the number of
    partitions, which matters for tables with a row for every few words of a corpus.

    Args:
        df: a table scan, or a DataFrame that is similarly cheap to recompute.
        row_count: the number of rows in `df`, if known.
    """
    row_count = df.count() if row_count is None else row_count
    shares = _SHARES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    threshold = max(row_count / shares, _MIN_HOT_KEY_ROWS)
    if row_count <= threshold:
        return HotKeys([key], {})
    grouped_sample = df.sample(_SAMPLES_PER_HOT_KEY / threshold, seed=0).groupBy(
        xxhash64(key)
    )
    shares = grouped_sample.agg(
        (count("*") / _SAMPLES_PER_HOT_KEY).alias("shares")
    ).filter("shares > 1")
    return HotKeys([key], dict(shares.collect()))


def with_key_aggregates(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    row_count: int | None = None,
) -> DataFrame:
    """Add the named per-key aggregates to each row of `df`, which should be a table scan."""
    return with_group_aggregates(df, detect_hot_keys(df, key, row_count), aggregates)
