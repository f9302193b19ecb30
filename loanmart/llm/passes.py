"""Split a shuffle that would exceed disk space into several passes, each over a subset of keys."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from loanmart.operators.unions import union_all
from loanmart.runtime import materialize, settings

# Without this setting, Spark keeps shuffle files until their plan is garbage collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Materialized tables share disks with shuffle files. These settings make text about 25% smaller.
_COMPRESSION_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def materialize_with_cleanup(df: DataFrame) -> DataFrame:
    """Materialize `df` and have Spark delete its shuffle files afterwards."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF | _COMPRESSION_CONF):
        return materialize(df)


def compute_num_passes(shuffle_bytes: int, max_bytes_per_pass: int) -> int:
    """Return the number of passes needed to shuffle at most `max_bytes_per_pass` at a time."""
    return max(math.ceil(shuffle_bytes / max_bytes_per_pass), 1)


def materialize_in_passes(
    build_pass: Callable[[int], DataFrame], num_passes: int
) -> DataFrame:
    """Run `materialize_with_cleanup` on each pass in order, from index 0, and union the results."""
    return union_all(
        [
            materialize_with_cleanup(build_pass(pass_index))
            for pass_index in range(num_passes)
        ]
    )
