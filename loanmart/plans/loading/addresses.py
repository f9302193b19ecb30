"""Apply borrower address updates, which the insert-only load cannot do.

Both jobs take the landing directory as `source`, and the `warehouse` to write to.
Without a warehouse they perform a dry run on a branch of the existing tables in `source`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when

from loanmart.operators.running import CumulativeSpec, apply_cumulative_steps
from loanmart.operators.skew import HotKeys
from loanmart.operators.unions import union_all
from loanmart.operators.validate import validate, select_valid_rows
from loanmart.plans.loading.loader import refused
from loanmart.runtime import materialize
from loanmart.schema import BORROWERS
from loanmart.sources.landing import read_landed
from loanmart.sources.warehouse import Warehouse

ADDRESS_HISTORY = "borrower_address_history"
ADDRESS_OBSERVATIONS = "borrower_address_sightings"

_ADDRESS_COLUMNS = ("state", "city", "zip_code")


def borrower_upsert(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert each borrower's latest valid landed row (SCD Type 1) and return the dimension.

    For an existing borrower, the address is overwritten, even with nulls, and `created_at` is
    preserved. `action` is `inserted`, `updated` or `unchanged`.
    """
    dimension = Warehouse.for_writing(spark, source, warehouse).table(BORROWERS)
    landed = validate(read_landed(spark, source, BORROWERS), BORROWERS)
    version = struct(struct(*_ADDRESS_COLUMNS).alias("address"), "created_at", "row_no")
    latest = (
        landed.filter(col("defect").isNull())
        .groupBy("borrower_id")
        .agg(max_by(version, "row_no").alias("new"))
    )
    in_target = col("is_stored").isNotNull()
    in_source = col("new").isNotNull()
    action = (
        when(~in_target, "inserted")
        .when(
            in_source & ~struct(*_ADDRESS_COLUMNS).eqNullSafe(col("new.address")),
            "updated",
        )
        .otherwise("unchanged")
    )
    updates = {name: col("new.address")[name] for name in _ADDRESS_COLUMNS} | {
        "created_at": when(in_target, col("created_at")).otherwise(
            col("new.created_at")
        ),
        "source_file_no": lit(None),
        "source_row_no": col("new.row_no"),
    }
    is_unchanged = col("action") == "unchanged"
    merged = materialize(
        dimension.read()
        .withColumn("is_stored", lit(True))
        .join(latest, "borrower_id", "full")
        .withColumn("action", action)
        .withColumns(
            {
                c: when(is_unchanged, col(c)).otherwise(value)
                for c, value in updates.items()
            }
        )
        .drop("new", "is_stored")
    )
    rejected = refused(landed.withColumnRenamed("defect", "status"), BORROWERS)
    dimension.stage(merged.drop("action"), replace=True, refused=rejected).commit()
    return merged.select(*BORROWERS.columns, "action")


def borrower_address_history(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return each borrower's address history with validity intervals (SCD Type 2).

    The existing row is the first version. Each landed row, in arrival order, starts a new version
    if the address changed. The current version has a null `valid_to`. Rows from all deliveries are
    retained, so a later delivery extends the history and reprocessing one is idempotent.
    """
    target = Warehouse.for_writing(spark, source, warehouse)
    observations = _record_observations(
        target, select_valid_rows(read_landed(spark, source, BORROWERS), BORROWERS)
    )
    arrival_order = ["landed_at", "delivery_no", "row_no"]
    history = apply_cumulative_steps(
        observations,
        HotKeys.of(observations, "borrower_id"),
        CumulativeSpec(arrival_order, carried={"before": col("address")}),
        lambda df: df.filter(~col("address").eqNullSafe(col("before"))).drop("before"),
        CumulativeSpec(arrival_order, totals={"version_no": lit(1)}),
        lambda df: df.withColumn("latest_first", -col("version_no")),
        CumulativeSpec(["latest_first"], carried={"valid_to": col("landed_at")}),
    ).select(
        "borrower_id",
        col("version_no").cast("int"),
        "address.*",
        col("landed_at").alias("valid_from"),
        "valid_to",
    )
    target.derived(ADDRESS_HISTORY).replace(history)
    return target.derived(ADDRESS_HISTORY).read()


def _record_observations(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Append new landed rows and untracked borrowers' stored rows, and return all observations."""
    table = warehouse.derived(ADDRESS_OBSERVATIONS)
    borrowers = warehouse.borrowers
    if table.exists():
        tracked_ids = table.read().select("borrower_id").distinct()
        borrowers = borrowers.join(tracked_ids, "borrower_id", "left_anti")
    address = struct(*_ADDRESS_COLUMNS).alias("address")
    new_rows = union_all([borrowers, landed]).select(
        "borrower_id", "landed_at", "row_no", address
    )
    if table.exists():
        new_rows = new_rows.subtract(table.read().select(*new_rows.columns))
    table.append(new_rows.withColumn("delivery_no", lit(table.version)))
    return warehouse.derived(ADDRESS_OBSERVATIONS).read()
