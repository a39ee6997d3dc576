"""Feature popularity and stickiness among retained and churned customers.

The first aggregation leaves at most two rows per product feature. All other metrics are
computed with window functions over those rows, so the usage table is processed only once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    every,
    greatest,
    lit,
    when,
)

from subtide.functions.keys import surrogate_key
from subtide.functions.numeric import percent, safe_divide, round_half_up
from subtide.operators.product.usage import CHURNED, RETAINED, customer_statuses

# Weights of the stickiness score components, and the minimum score for each category.
STICKINESS_WEIGHTS = {
    "adoption_gap_normalized": 0.4,
    "usage_intensity_gap_normalized": 0.3,
    "retention_rate": 0.3,
}
POPULARITY_CATEGORIES = {
    "highly_popular": 0.75,
    "moderately_popular": 0.5,
    "somewhat_popular": 0.25,
}
STICKINESS_CATEGORIES = {
    "highly_sticky": 75,
    "moderately_sticky": 50,
    "somewhat_sticky": 25,
}

_STATUSES = (RETAINED, CHURNED)
_RELATIVE_SCORES = (
    "usage_intensity_score",
    "duration_engagement_score",
    "frequency_consistency_score",
)
_GAPS = {"adoption_gap": "penetration_pct", "usage_intensity_gap": "avg_usage_minutes"}


def feature_popularity(account_features: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each feature's penetration, intensity, duration and consistency per customer status.

    Penetration is the fraction of customers with that status who use the feature. The other three
    are normalized by their maximum across features within the status.
    """
    customer_counts = (
        customer_statuses(accounts)
        .groupBy("customer_status")
        .agg(count("*").alias("total_customers"))
    )
    feature_stats = account_features.groupBy("customer_status", "feature_name").agg(
        bool_or("is_beta_feature").alias("is_beta_feature"),
        count("*").alias("users_count"),
        F.sum("usage_events").alias("total_usage_events"),
        F.sum("usage_duration_secs").alias("total_usage_duration_secs"),
        avg("months_with_usage").alias("avg_months_with_usage"),
    )
    avg_minutes = safe_divide(col("total_usage_duration_secs") / 60.0, "users_count")
    user_averages = (
        safe_divide("total_usage_events", "users_count"),
        avg_minutes,
        col("avg_months_with_usage"),
    )
    status_window = Window.partitionBy("customer_status")
    return feature_stats.join(customer_counts, "customer_status").select(
        "customer_status",
        "feature_name",
        "is_beta_feature",
        "users_count",
        "total_customers",
        "total_usage_events",
        "total_usage_duration_secs",
        "avg_months_with_usage",
        safe_divide("users_count", "total_customers").alias("penetration_rate"),
        *[
            safe_divide(value, F.max(value).over(status_window)).alias(name)
            for name, value in zip(_RELATIVE_SCORES, user_averages)
        ],
        avg_minutes.alias("avg_usage_minutes_per_user"),
    )


def _with_stickiness(popularity: DataFrame) -> DataFrame:
    """Add columns comparing retained and churned customers for each row's feature.

    If a feature has rows for both statuses, null and negative minutes are treated as 0.
    """
    feature_window = Window.partitionBy("feature_name")
    measures = {
        "users": col("users_count"),
        "penetration_pct": percent("users_count", "total_customers"),
        "avg_usage_minutes": col("avg_usage_minutes_per_user"),
    }

    def get_status_value(status: str, value: Column) -> Column:
        has_status = col("customer_status") == status
        status_value = F.max(when(has_status, value)).over(feature_window)
        return when(every(has_status).over(feature_window), status_value).otherwise(
            greatest(status_value, lit(0))
        )

    def normalize_gap(gap: str) -> Column:
        return (
            safe_divide(
                gap, greatest(F.max(F.abs(gap)).over(Window.partitionBy()), lit(1.0))
            )
            * 100
        )

    total_users = col("retained_users") + col("churned_users")
    status_columns = {
        f"{status}_{name}": get_status_value(status, value)
        for name, value in measures.items()
        for status in _STATUSES
    }
    return (
        popularity.withColumns(status_columns)
        .withColumns(
            {
                gap: col(f"retained_{name}") - col(f"churned_{name}")
                for gap, name in _GAPS.items()
            }
        )
        .withColumns(
            {
                "total_feature_users": total_users,
                "retention_rate": percent("retained_users", total_users),
            }
        )
        .withColumns({f"{gap}_normalized": normalize_gap(gap) for gap in _GAPS})
    )


def feature_stickiness(popularity: DataFrame) -> DataFrame:
    """Return each feature's adoption and usage gaps (retained minus churned), raw and scaled to [-100, 100]."""
    return (
        _with_stickiness(popularity)
        .select(
            "feature_name",
            "retained_users",
            "churned_users",
            "total_feature_users",
            *[f"{status}_{name}" for name in _GAPS.values() for status in _STATUSES],
            *_GAPS,
            "retention_rate",
            *[f"{gap}_normalized" for gap in _GAPS],
        )
        .distinct()
    )


def _categorize_score(
    score: Column, thresholds: Mapping[str, float], default: str
) -> Column:
    return coalesce(
        *[when(score >= min_score, name) for name, min_score in thresholds.items()],
        lit(default),
    )


def retention_metrics(popularity: DataFrame) -> DataFrame:
    """Build the product mart: popularity and stickiness scores and categories per feature and customer status.

    Scores and categories are computed from unrounded values. Rows with a null feature name are excluded
    from the output but still contribute to the maxima used for normalization.
    """

    def round_columns(scale: int, *names: str) -> list[Column]:
        return [round_half_up(name, scale).alias(name) for name in names]

    components = ("penetration_rate", *_RELATIVE_SCORES)
    scored = _with_stickiness(popularity).withColumns(
        {
            "penetration_pct": percent("users_count", "total_customers"),
            "penetration_score": col("penetration_rate"),
            "total_usage_minutes": col("total_usage_duration_secs") / 60.0,
            "popularity_score": sum(col(name) for name in components) / len(components),
            "stickiness_score": sum(
                col(name) * weight for name, weight in STICKINESS_WEIGHTS.items()
            ),
        }
    )
    return scored.filter(col("feature_name").isNotNull()).select(
        surrogate_key("customer_status", "feature_name").alias("retention_metrics_key"),
        "customer_status",
        "feature_name",
        "is_beta_feature",
        "users_count",
        *round_columns(2, "penetration_pct"),
        "total_usage_events",
        *round_columns(2, "total_usage_minutes", "avg_months_with_usage"),
        *round_columns(4, "penetration_score", *_RELATIVE_SCORES, "popularity_score"),
        _categorize_score(
            col("popularity_score"), POPULARITY_CATEGORIES, "low_popularity"
        ).alias("popularity_category"),
        *round_columns(2, *_GAPS, "retention_rate", "stickiness_score"),
        _categorize_score(
            col("stickiness_score"), STICKINESS_CATEGORIES, "low_stickiness"
        ).alias("stickiness_category"),
    )
