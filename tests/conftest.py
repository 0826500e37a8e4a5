"""Shared pytest fixtures for the Spark session and input data directories."""

import os
import shutil
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cratehouse import TableStore, build_session
from cratehouse.operators.sizes import BROADCAST_LIMIT_CONF
from cratehouse.plans.warehouse import load_warehouse
from cratehouse.session import temporary_settings
from tests import awkward, crowded
from tests.support import write_inputs


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test jobs are too short to justify the cost of the JVM's optimising compiler or a per-session class loader.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        # Skipping checksum files halves the write time for tables with many small partitions.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a sample dataset with enough customers to evaluate a model."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a sample dataset with enough sales for per-product analysis."""
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write edge-case inputs with nulls, duplicates, ties and extreme values."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def merged_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case inputs with their deliveries already merged into the staged tables."""
    return write_inputs(
        tmp_path_factory.mktemp("merged"), **awkward.TABLES_AFTER_DELIVERY
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty input tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def loaded(
    spark: SparkSession, awkward_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> TableStore:
    """Load a warehouse from the edge-case inputs, for read-only tests."""
    warehouse_dir = str(tmp_path_factory.mktemp("loaded"))
    load_warehouse(spark, awkward_dir, warehouse_dir)
    return TableStore(spark, warehouse_dir)


@pytest.fixture
def warehouse(loaded: TableStore, tmp_path: Path) -> TableStore:
    """Return a copy of the loaded warehouse that a test can modify."""
    return TableStore(
        loaded.spark, str(shutil.copytree(loaded.folder, tmp_path / "warehouse"))
    )


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so that every join uses its large-table code path."""
    with temporary_settings(
        spark, {BROADCAST_LIMIT_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture
def crowded_dir(spark: SparkSession, tmp_path: Path) -> Iterator[str]:
    """Write inputs where customers and sales exceed the broadcast limit, but sellers and the catalogue do not."""
    with temporary_settings(
        spark,
        {BROADCAST_LIMIT_CONF: "50000", "spark.sql.autoBroadcastJoinThreshold": "1"},
    ):
        yield write_inputs(tmp_path / "crowded", **crowded.TABLES)
