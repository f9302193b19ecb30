"""Union DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

# Spark 4.1 can plan a union as preserving its inputs' partitioning but execute it without doing so,
# which splits groups across partitions. The setting is read at execution time, so it must stay
# disabled for the session.
_UNION_PARTITIONING_SETTING = "spark.sql.unionOutputPartitioning"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    union_df.sparkSession.conf.set(_UNION_PARTITIONING_SETTING, "false")
    return union_df
