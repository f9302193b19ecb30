"""Tests for BatchTable upserts, atomic commits and compaction."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error

from loanmart.sources.batches import BatchTable
from loanmart.sources.folders import Folder
from tests.tables import assert_same_rows


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that reopens the same table on each call, as a separate job would."""
    return lambda: BatchTable(Folder(spark, str(tmp_path)))


def test_upserts_keep_latest_row_per_key_within_batch_limit(spark, table):
    for version in range(6):
        updates_df = spark.range(version, version + 2).withColumn(
            "version", lit(version)
        )
        table().update(updates_df, "id", tag=f"v{version}", most_batches=3)
        assert len(table().paths()) <= 3
    assert_same_rows(
        table().read_latest("id"), [(key, min(key, 5)) for key in range(7)]
    )
    assert table().has_tag("v0") and not table().has_tag("v6")


def test_batch_is_not_visible_when_writing_rejected_rows_fails(spark, table):
    table().append(spark.range(2))
    failing_df = spark.range(1).select(
        raise_error(lit("made-up fault")).cast("int").alias("id")
    )
    with pytest.raises(SparkRuntimeException, match="made-up fault"):
        table().stage(spark.range(2, 9), refused=failing_df).commit()
    assert_same_rows(table().read(), [(0,), (1,)])


def test_compaction_skips_large_batches_and_adds_no_rows(spark, table):
    for df in (
        spark.range(2),
        spark.range(100, 50_000),
        spark.range(2, 4),
        spark.range(4, 6),
    ):
        table().append(df)
    large_batch_path = table().paths()[1]
    version = table().version
    table().merge_small_batches(["id"], least=3, small_bytes=20_000)
    table().append(spark.range(6, 8))

    assert len(table().paths()) == 3 and large_batch_path in table().paths()
    assert_same_rows(table().read().filter("id < 100"), [(key,) for key in range(8)])
    assert_same_rows(table().read(table().added_since(version)), [(6,), (7,)])
