"""On-demand product usage analytics jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtide.business import DEFAULT_AS_OF, DEFAULT_PERIOD
from subtide.operators.learning import usage_segments
from subtide.operators.product import bundles, retention, sketches, usage
from subtide.operators.product.semantic import FEATURE_RETENTION
from subtide.plans.models import Relations
from subtide.sources.target import Target


def account_feature_usage(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate usage by account and feature, labeling each account as retained or churned."""
    return Relations(spark, source)["account_feature_usage"]


def feature_popularity(spark: SparkSession, source: str) -> DataFrame:
    """Compute each feature's penetration, intensity, duration and frequency for retained and churned customers."""
    return Relations(spark, source)["feature_popularity"]


def feature_stickiness(spark: SparkSession, source: str) -> DataFrame:
    """Compute each feature's adoption and usage gaps between retained and churned customers."""
    return Relations(spark, source).apply(
        retention.feature_stickiness, "feature_popularity"
    )


def semantic_rollup(
    spark: SparkSession,
    source: str,
    measures: Sequence[str] | None = None,
    dimensions: Sequence[str] = (
        "customer_status",
        "popularity_category",
        "stickiness_category",
    ),
    where: str | None = "NOT is_beta_feature",
) -> DataFrame:
    """Aggregate feature retention measures by the given dimensions.

    Defaults to all measures for non-beta features, grouped by customer status and score categories.
    """
    return FEATURE_RETENTION.rollup(
        Relations(spark, source)["retention_metrics"], measures, dimensions, where
    )


def semantic_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate feature retention measures over every combination of dimensions, for self-service dashboards."""
    return Relations(spark, source).apply(FEATURE_RETENTION.cube, "retention_metrics")


def monthly_feature_adoption(spark: SparkSession, source: str) -> DataFrame:
    """Compute active, new and returning account counts and the error rate by feature and month."""
    return Relations(spark, source).apply(
        usage.monthly_feature_adoption, "account_usage"
    )


def usage_before_churn(spark: SparkSession, source: str) -> DataFrame:
    """Report whether an account's usage declined in the 30 days before each of its churn events."""
    return Relations(spark, source).apply(
        usage.usage_before_churn, "stage_churn_events", "account_usage"
    )


def feature_bundles(spark: SparkSession, source: str) -> DataFrame:
    """Find frequent itemsets of two or three features and the retention rate of the accounts that use them."""
    return Relations(spark, source).apply(
        bundles.feature_bundles, "account_feature_usage"
    )


def account_usage_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster accounts into five segments by feature usage and compute each segment's churn rate."""
    return Relations(spark, source).apply(
        usage_segments.account_usage_segments, "account_feature_usage"
    )


def approx_feature_accounts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct accounts per feature by month, quarter and year."""
    monthly_sketches = Relations(spark, source).apply(
        sketches.monthly_feature_sketches, "account_usage"
    )
    return sketches.feature_accounts(
        Target(spark, target).overwrite_table(
            "monthly_feature_sketches", monthly_sketches
        )
    )


def approx_rolling_active_accounts(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    start: date = DEFAULT_PERIOD.start,
) -> DataFrame:
    """Estimate rolling daily, weekly and monthly active accounts for each calendar day."""
    return Relations(spark, source).apply(
        sketches.rolling_active_accounts, "account_usage", start=start, end=as_of
    )


def approx_heavy_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    """Find the heavy-hitter (subscription, feature) pairs in the raw usage table."""
    return Relations(spark, source).apply(sketches.heavy_subscriptions, "feature_usage")
