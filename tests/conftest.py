"""Shared pytest fixtures for the Spark session and sample data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.joins import BROADCAST_SETTING
from tablewright.operators.reshape import create_literal_df
from tablewright.session import build_session
from tablewright.workspace import settings
from tests.rough_tables import write_dirty_copy

# Force small inputs through the large-table code paths: multiple range partitions and shuffle joins.
LARGE_TABLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_SETTING: "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.fallback": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    """Return the path to a sample dataset large enough for model training."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def largest_data_dir() -> str:
    """Return the path to a sample dataset large enough to measure recall on a rare class."""
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the smallest dataset with nulls, duplicates, hot keys and edge-case strings added."""
    dirty_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(data_dir), dirty_dir)
    return str(dirty_dir)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory: ``frame("a int, b string", (1, "x"), ...)``. Single-column rows can be scalars."""

    def create_df(schema: str, *rows: object) -> DataFrame:
        return create_literal_df(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )

    return create_df


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")
