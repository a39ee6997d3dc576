"""Spark settings that make small test inputs exercise the code paths used for a large corpus."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from subtide.functions.skew import ROWS_PER_TASK_SETTING
from tests.support import settings


@pytest.fixture(scope="module", autouse=True)
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Force multiple partitions and Arrow batches, disable broadcast joins, and lower the hot key threshold."""
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        ROWS_PER_TASK_SETTING: "40",
    }
    with settings(spark, overrides):
        yield
