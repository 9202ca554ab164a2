"""Shared fixtures for the Spark session and shop datasets."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from cinetill import build_session
from cinetill.sources import store
from tests.messy_shop import generate_messy_tables
from tests.support import make_arrow_table, settings, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Tests that count files need the same scan partitioning regardless of core count.
            "spark.sql.files.minPartitionNum": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_shop() -> str:
    """Path to a realistic shop dataset with 14,000 orders."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_shop(spark, tmp_path_factory) -> str:
    """Path to a small shop dataset with nulls, duplicates, ties, orphan rows and edge-case text."""
    return write_shop(tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory) -> str:
    """Path to a shop dataset whose tables are all empty."""
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_shop(spark, tmp_path):
    """Write a shop dataset from rows per table; omitted columns are null, omitted tables empty."""
    return lambda **tables: write_shop(tmp_path / "shop", **tables)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a schema and rows given as tuples or dictionaries."""

    def build(schema: str, rows) -> DataFrame:
        return spark.createDataFrame(make_arrow_table(schema, rows), schema)

    return build


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small inputs span all shuffle partitions, as large ones do."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def stopped(monkeypatch):
    """Context manager that injects and expects a failure after table writes, just before commit."""

    def fail_manifest_write(_):
        raise OSError("stopped")

    @contextmanager
    def expect_commit_failure():
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(store, "_write_manifest", fail_manifest_write)
            yield

    return expect_commit_failure
