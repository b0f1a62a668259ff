"""Shared pytest fixtures.

TEST_DATA_DIR is the directory containing sf0.001, sf0.01 and sf0.1. Optionally, TEST_SCALE selects
the scale factor, TEST_SEED seeds the edge-case rows, and TEST_SPARK_CONF adds Spark settings as
whitespace-separated name=value pairs.
"""

import os
from pathlib import Path

import duckdb
import pytest

from ledgerspark.session import build_session, settings
from ledgerspark.sources.warehouse import Warehouse
from tests.support.odd_rows import copy_with_edge_case_rows

# Disable auto-broadcast joins and partition coalescing so small inputs are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            **dict(
                pair.split("=", 1) for pair in os.getenv("TEST_SPARK_CONF", "").split()
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def test_data():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(test_data, tmp_path_factory):
    """Return a temporary directory containing the source tables plus synthetic edge-case rows."""
    target_dir = tmp_path_factory.mktemp("tables")
    source_dir = test_data / os.getenv("TEST_SCALE", "sf0.001")
    copy_with_edge_case_rows(
        source_dir, target_dir, seed=int(os.getenv("TEST_SEED", "7"))
    )
    return str(target_dir)


@pytest.fixture
def duck(data_dir):
    """Yield a DuckDB connection with a view for each table in data_dir."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).iterdir():
            connection.sql(
                f"create view {table.stem} as select * from '{table}/*.parquet'"
            )
        yield connection
