"""Error bounds of sketch estimates, checked against exact counts."""

import pytest
from pyspark.sql.functions import col, concat, lit, when
from subtide.operators.product.sketches import heavy_subscriptions
from subtide.plans import product
from tests.support import collect_sorted_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_estimates_within_tolerance(pairs: list[tuple[int, int]]) -> None:
    assert all(
        abs(estimate - exact) <= (max(0.15 * exact, 3) if exact else 0)
        for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ) >= 0.95 * len(pairs)


def assert_heavy_hitters(
    heavy_hitters: list[tuple], exact_counts: dict[tuple, int]
) -> None:
    total = sum(exact_counts.values())
    assert {pair for pair, count in exact_counts.items() if count > 0.001 * total} <= {
        row[:2] for row in heavy_hitters
    }
    for *pair, estimate, total_rows in heavy_hitters:
        count = exact_counts[tuple(pair)]
        assert (
            total_rows == total
            and count >= 0.0005 * total
            and abs(estimate - count) <= 0.0005 * total
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    subscription_id = when(
        id_col % 997 < 20, concat(lit("1:é"), id_col % 997)
    ).otherwise(id_col.cast("string"))
    usage_df = spark.range(400_000, numPartitions=5).select(
        subscription_id.alias("subscription_id")
    )
    usage_df = usage_df.withColumn("feature_name", lit(":"))
    exact_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(usage_df.groupBy(*usage_df.columns).count())
    }
    heavy_hitters = collect_sorted_rows(heavy_subscriptions(usage_df))
    assert len(heavy_hitters) == 20
    assert_heavy_hitters(heavy_hitters, exact_counts)
