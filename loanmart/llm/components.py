"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from loanmart.runtime import TempTableScope, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Link each node directly to the smallest node in its connected component.

    Input and output rows are edges from a `node` to a smaller `parent`. Each iteration points every
    node at its minimum parent's minimum parent (pointer jumping) and attaches its other parents to
    the minimum one, so even long chains converge quickly. Both sides of each join are materialized,
    which truncates the lineage and lets Spark split partitions skewed by high-degree nodes.
    """
    with TempTableScope() as scope:
        edges = materialize(edges)
        while True:
            observation = Observation()
            min_parents = materialize(
                edges.groupBy("node").agg(F.min("parent").alias("lowest"))
            )
            updated_edges = materialize(_relink_nodes(edges, min_parents, observation))
            if not observation.get.get("moved"):
                return scope.keep(updated_edges)
            scope.release(edges)
            scope.release(min_parents)
            edges = updated_edges


def _relink_nodes(
    edges: DataFrame, min_parents: DataFrame, observation: Observation
) -> DataFrame:
    """Run one iteration, recording the number of changed edges as `moved` in `observation`."""
    grandparents = min_parents.toDF("parent", "grandparent")
    joined_df = (
        edges.distinct().join(min_parents, "node").join(grandparents, "parent", "left")
    )
    is_min_parent = col("parent") == col("lowest")
    moved_count = count_if(~is_min_parent | col("grandparent").isNotNull()).alias(
        "moved"
    )
    return joined_df.observe(observation, moved_count).select(
        when(is_min_parent, col("node")).otherwise(col("parent")).alias("node"),
        coalesce(when(is_min_parent, col("grandparent")), "lowest").alias("parent"),
    )
