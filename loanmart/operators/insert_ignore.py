"""Classify validated rows for an insert-only load, which keeps the first valid row per new key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, when

from loanmart.functions.cells import ascii_lower
from loanmart.operators.skew import HotKeys, skew_aware_join
from loanmart.operators.validate import DEFECTS
from loanmart.runtime import materialize
from loanmart.schema import Table

# A row's status is the first of these that applies.
STATUSES = (*DEFECTS, "orphan", "exists", "duplicate", "insert")


def classify(
    rows: DataFrame,
    table: Table,
    stored: DataFrame,
    parents: DataFrame | None,
    order: Sequence[str] = ("row_no",),
) -> DataFrame:
    """Assign a `status` to each validated row, eagerly materializing once to the shared folder.

    Invalid and orphan rows are excluded from deduplication, so a later correction can be inserted.
    `faulty_cell` is also set for orphans (the foreign key cell) and duplicates (the key cell). For
    a duplicate, `kept_<order column>` identifies the row inserted instead. Only rejected rows are
    guaranteed to keep their original `cells`.

    Args:
        stored: the table's existing keys, or at least those that appear in `rows`.
        parents: the parent table's keys, or at least those that `rows` reference.
        order: the columns that define the source order, without ties.
    """
    hot_keys = HotKeys.of(rows, table.key)

    # The status stays null while a row is still a candidate for insertion.
    checked = rows.withColumnRenamed("defect", "status")
    if table.parent:
        checked = _flag_orphans(checked, table, parents, order)
    flagged = _flag_key_conflicts(checked, stored.select(table.key), hot_keys, order)

    is_duplicate = col("status").isNull() & (col("first_claim") != struct(*order))
    return flagged.withColumns(
        {
            "status": coalesce(
                "status", when(is_duplicate, "duplicate"), lit("insert")
            ),
            "faulty_cell": _record_faulty_cell(is_duplicate, table, table.key),
            **{
                f"kept_{name}": when(is_duplicate, col("first_claim")[name])
                for name in order
            },
        }
    ).drop("first_claim")


def classify_caseless(
    rows: DataFrame,
    table: Table,
    stored: DataFrame,
    parents: DataFrame | None,
    order: Sequence[str] = ("row_no",),
) -> DataFrame:
    """Like `classify`, but compare ids case-insensitively (ASCII only).

    A row's own key keeps its original case. Its foreign key takes the parent's case: the exact
    match if any, otherwise the smallest match. `stored` and `parents` must contain all keys.
    """
    if table.parent:
        rows = materialize(
            _match_parent_key_case(rows, table.parent.key, parents, order)
        )
    key = table.key
    normalized = rows.withColumns({"spelling": col(key), key: ascii_lower(key)})
    existing_keys = stored.select(ascii_lower(key).alias(key)).distinct()
    classified = classify(normalized, table, existing_keys, parents, order)
    return classified.withColumn(key, col("spelling")).drop("spelling")


def _match_parent_key_case(
    rows: DataFrame, key: str, parents: DataFrame, row_id_cols: Sequence[str]
) -> DataFrame:
    rows = rows.withColumn("lowered", ascii_lower(key))
    exact_keys = parents.select(key, col(key).alias("exact"))
    fallback_keys = parents.groupBy(ascii_lower(key).alias("lowered")).agg(
        F.min(key).alias("smallest")
    )
    joined = skew_aware_join(rows, exact_keys, HotKeys.of(rows, key), row_id_cols)
    joined = skew_aware_join(
        joined, fallback_keys, HotKeys.of(rows, "lowered"), row_id_cols
    )
    resolved = joined.withColumn(key, coalesce("exact", "smallest", key))
    return resolved.drop("lowered", "exact", "smallest")


def _flag_orphans(
    rows: DataFrame, table: Table, parents: DataFrame, row_id_cols: Sequence[str]
) -> DataFrame:
    key = table.parent.key
    parent_keys = parents.select(key).withColumn("has_parent", lit(True))
    is_orphan = (
        col("status").isNull() & col(key).isNotNull() & col("has_parent").isNull()
    )
    return (
        skew_aware_join(rows, parent_keys, HotKeys.of(rows, key), row_id_cols)
        .withColumns(
            {
                "status": coalesce("status", when(is_orphan, "orphan")),
                "faulty_cell": _record_faulty_cell(is_orphan, table, key),
            }
        )
        .drop("has_parent")
    )


def _flag_key_conflicts(
    rows: DataFrame, stored_keys: DataFrame, hot_keys: HotKeys, order: Sequence[str]
) -> DataFrame:
    """Flag rows whose key `exists`, and set `first_claim` to each new key's first valid position.

    Both steps share one shuffle by key. Hot keys are aggregated per salt bucket, then globally.
    """
    status = col("status")
    position = struct(*order)
    existing_keys = stored_keys.withColumn("is_stored", lit(True))
    first_in_bucket = F.min(when(status.isNull(), position)).over(
        Window.partitionBy(*hot_keys.sliced_key)
    )
    may_be_rejected = coalesce(
        status != "exists", hot_keys.is_hot() | (col("first_claim") != position)
    )
    flagged = materialize(
        hot_keys.scatter(rows, order)
        .join(hot_keys.replicate(existing_keys), hot_keys.sliced_key, "left")
        .withColumn("status", coalesce(status, when(col("is_stored"), "exists")))
        .withColumn("first_claim", first_in_bucket)
        .withColumn("cells", when(may_be_rejected, col("cells")))
        .drop("is_stored", hot_keys.slice_column)
    )
    if not hot_keys:
        return flagged
    # Small enough to broadcast: one row per hot key, and there are fewer hot keys than buckets.
    first_per_key = (
        flagged.filter(hot_keys.is_hot())
        .groupBy(*hot_keys.key)
        .agg(F.min("first_claim").alias("overall"))
    )
    return (
        flagged.join(broadcast(materialize(first_per_key)), list(hot_keys.key), "left")
        .withColumn("first_claim", coalesce("overall", "first_claim"))
        .drop("overall")
    )


def _record_faulty_cell(condition: Column, table: Table, column: str) -> Column:
    cell_name = next(cell.name for cell in table.cells if cell.column == column)
    return coalesce("faulty_cell", when(condition, cell_name))
