"""Shared fixtures for the Spark session, sample data and an empty per-test table store."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from crawlgauge.session import build_session
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.store import Store
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "2g",
            # The suite runs thousands of tiny jobs, so favour fast JIT compilation and small allocations.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Xmn400m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Fail on codegen compilation errors instead of silently falling back.
            "spark.sql.codegen.fallback": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample crawls."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stage(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Inputs]:
    """Return a factory that writes rows, keyed by table name, to a new input directory. Omitted tables are empty."""

    def stage_inputs(**rows_by_table: list[dict]) -> Inputs:
        return Inputs(
            spark, write_tables(tmp_path_factory.mktemp("inputs"), rows_by_table)
        )

    return stage_inputs
