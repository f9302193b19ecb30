"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loanmart.operators.skew import HOT_ROWS_SETTING
from loanmart.runtime import CHECKPOINT_DIR_SETTING, build_session, settings
from tests.awkward import write_edge_case_book
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "loanmart-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            # On tables this small the optimizing JIT compiler costs CPU for almost no speedup.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Reduce codegen and file creation overhead, which dominate the run time.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def strained(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the session configured to force large-table code paths, in a non-UTC time zone."""
    overrides = {
        HOT_ROWS_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    with settings(spark, overrides):
        yield spark


@pytest.fixture
def work_tables(spark: SparkSession) -> Callable[[], set[Path]]:
    """Return a function that lists the work tables written by this test that still exist."""
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_SETTING))
    preexisting = set(checkpoint_dir.glob("rows-*"))
    return lambda: set(checkpoint_dir.glob("rows-*")) - preexisting


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_book(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_book(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_book(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward_book", "empty_book"])
def odd_book(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_book", "awkward_book", "empty_book"])
def any_book(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
