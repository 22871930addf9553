"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.helpers import settings, write_responses, write_table
from tonegauge import limits
from tonegauge.session import build_session
from tonegauge.sources.schemas import INPUT_SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "tonegauge-tests",
        # Retry a failed task once, since a cluster would also retry it.
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def minimal_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write one response with an empty comment, empty lookup tables and a constant-output CNN."""
    folder = tmp_path_factory.mktemp("minimal")
    for name in INPUT_SCHEMAS:
        write_table(folder, name, [])
    write_responses(folder, [""])
    intercept = {
        "filter_name": "f",
        "width": 1,
        "kernel": [0.0],
        "bias": 1.0,
        "out_weight": 4.0,
    }
    write_table(folder, "cnn_embeddings", [{"term": "", "embedding": [0.0]}])
    write_table(folder, "cnn_filters", [intercept])
    return str(folder)


@pytest.fixture
def large_table_plans(spark: SparkSession) -> Iterator[None]:
    """Lower the size limits to force every operator to use its large-table plan."""
    low_limits = {
        limits.MAX_INLINE_ENTRIES.key: 0,
        limits.MAX_BROADCAST_BYTES.key: 300,
        limits.ROWS_PER_TASK.key: 7,
    }
    with settings(spark, low_limits):
        yield
