"""Building, rebuilding and testing the warehouse."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col
from subtide.operators.quality.checks import expression_is_true, not_null
from subtide.operators.success.churn import pivot_column_name
from subtide.plans.models import MODELS
from subtide.plans.quality import run_warehouse_checks, has_failures
from subtide.plans.warehouse import build_warehouse
from subtide.sources.crm import read_table
from subtide.sources.schemas import SOURCE_TABLES
from subtide.sources.target import Target
from tests.support import collect_sorted_rows


def test_models_are_in_topological_order():
    available_inputs = {*SOURCE_TABLES, "session", "as_of", "period"}
    for name, model in MODELS.items():
        assert set(model.inputs) <= available_inputs
        available_inputs.add(name)


def test_pivot_column_names_do_not_collide():
    values = [
        "",
        "!",
        "x",
        "X",
        "x ",
        "for x",
        "for_x",
        "For_x",
        "дорого",
        "高い",
        "Subscriptions",
        "x" * 500,
        "x" * 501,
    ]
    names = [
        pivot_column_name(dimension, value)
        for dimension in ("churn_reason", "plan_tier")
        for value in values
    ]
    assert (
        len({*names, "cancelled_subscriptions"}) == len(names) + 1
        and max(map(len, names)) < 128
    )


@pytest.mark.parametrize("database", [None, "survivor"])
def test_failed_overwrite_preserves_existing_table(spark, tmp_path, database):
    target = Target(spark, str(tmp_path), database)
    table_name = "survivor.numbers" if database else "numbers"
    target.overwrite_table("numbers", spark.range(3))
    failing_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 90, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        target.overwrite_table("numbers", failing_df)
    assert (
        collect_sorted_rows(target.read_table("numbers"))
        == collect_sorted_rows(spark.table(table_name))
        == [(0,), (1,), (2,)]
    )

    target.overwrite_table("numbers", spark.table(table_name).filter("id = 1"))
    (backup_path,) = Path(tmp_path, "_replaced").iterdir()
    assert (
        collect_sorted_rows(spark.table(table_name)) == [(1,)]
        and pq.read_table(backup_path).num_rows == 3
    )
    assert not any(Path(tmp_path, "_staged").iterdir())
