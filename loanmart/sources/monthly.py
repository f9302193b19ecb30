"""Plain Parquet tables partitioned by month, readable by any tool and refreshed by partition."""

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanmart.sources.folders import Folder

# Written once a refresh is fully staged. Maps each partition to replace to whether it has new rows.
_SWAP_MANIFEST = "_swaps.json"


def publish_months(
    df: DataFrame, location: str, month_col: str, months: Collection[str] | None = None
) -> DataFrame:
    """Overwrite the given month partitions (all by default) and return the table as read back.

    A refreshed partition with no rows is dropped. Nothing is replaced until all new rows are
    staged. Old partitions move to `_superseded`, which readers ignore, so a bad refresh can be
    rolled back. Any earlier refresh that was interrupted between renames is completed first.
    """
    table_dir = Folder(df.sparkSession, location)
    for pending_run in table_dir.names_holding("_staged-*", _SWAP_MANIFEST):
        _apply_pending_swaps(table_dir, pending_run)
    run = f"_staged-{uuid.uuid4().hex}"
    staging_dir = table_dir / run
    if months is not None:
        df = df.filter(col(month_col).cast("string").isin(*months))
    # Rebalancing coalesces each small month into one file and splits large months across tasks.
    df.hint("rebalance", month_col).write.partitionBy(month_col).parquet(
        staging_dir.path
    )

    pattern = f"{month_col}=*"
    old = set(table_dir.names(pattern))
    new = set(staging_dir.names(pattern))
    partitions = (
        old | new if months is None else {f"{month_col}={month}" for month in months}
    )
    staging_dir.write_note(
        _SWAP_MANIFEST, json.dumps({name: name in new for name in sorted(partitions)})
    )
    _apply_pending_swaps(table_dir, run)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(table_dir.path)
        .select(*df.columns)
    )


def _apply_pending_swaps(table_dir: Folder, run: str) -> None:
    """Apply a staged refresh's partition swaps, skipping any that are already complete."""
    staging_dir = table_dir / run
    backup_dir = table_dir / f"_superseded/{run.removeprefix('_staged-')}"
    for partition, has_rows in json.loads(
        staging_dir.read_note(_SWAP_MANIFEST) or "{}"
    ).items():
        is_swapped = has_rows and not (staging_dir / partition).exists()
        if not is_swapped and (table_dir / partition).exists():
            (table_dir / partition).rename_to(backup_dir / partition)
        if not is_swapped and has_rows:
            (staging_dir / partition).rename_to(table_dir / partition)
    staging_dir.rename_to(backup_dir / "_refresh")
