"""Physical plan properties that the jobs rely on to scale."""

import re

import pytest

from subtide.plans import product, quality, revenue
from subtide.plans.models import MODELS, Relations
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield


@pytest.mark.parametrize("name", MODELS)
def test_models_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    spark, small_sample, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python",
        get_physical_plan(Relations(spark, small_sample)[name]),
    )


def test_mrr_snapshot_avoids_joins_and_hash_shuffles(spark, small_sample):
    assert not re.search(
        "Join|hashpartitioning",
        get_physical_plan(Relations(spark, small_sample)["mrr_snapshot"]),
    )


def test_product_mart_scans_usage_once_with_column_pruning(spark, small_sample):
    plan = get_physical_plan(Relations(spark, small_sample)["retention_metrics"])
    scans = re.findall(r"ReadSchema: struct<usage_id.*", plan)
    assert len(scans) == 1 and not re.search("usage_count|error_count", scans[0])


def test_support_marts_prune_ticket_body_column(spark, small_sample):
    assert "body" not in get_physical_plan(
        Relations(spark, small_sample)["monthly_churn_metrics"]
    )


def test_account_filter_is_pushed_down_to_every_scan(spark, small_sample):
    plan = get_physical_plan(quality.account_trace(spark, small_sample, "A1"))
    assert plan.count("FileScan") == plan.count("EqualTo(account_id,A1)") == 3


def test_top_accounts_applies_partial_window_limit_before_shuffle(spark, small_sample):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(revenue.top_accounts_by_mrr(spark, small_sample)),
    )
