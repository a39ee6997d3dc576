"""Shared fixtures for the Spark session and sample data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from subtide.runtime import open_session
from tests.support import SMALL_TASK_SETTINGS, settings


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a non-UTC time zone, since results must not depend on the session time zone."""
    session = open_session(
        "subtide-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a realistic CRM dump with 1,000 accounts."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_sample() -> str:
    """Return the path to a realistic CRM dump with 100 accounts."""
    return _sample_folder("sf0.001")


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Run a test with hot keys split across tasks and broadcast joins disabled."""
    with settings(spark, SMALL_TASK_SETTINGS):
        yield
