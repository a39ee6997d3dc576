"""Jobs that publish individual warehouse models.

Each job builds its model from the raw tables, overwrites the table or replaces the view of the same
name, and returns the result. Tables are written to the ``target`` directory, or to a scratch directory
if none is given. To publish multiple models, use ``subtide.plans.warehouse``, which reuses intermediate results.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtide.business import DEFAULT_AS_OF, DEFAULT_PERIOD, Period
from subtide.operators.success.churn import select_documented_columns
from subtide.plans.warehouse import Warehouse
from subtide.sources.target import Target


def _publish(
    name: str,
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    return Warehouse(Target(spark, target), source, as_of, period).publish(name)


def stage_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Publish the accounts staging view, with columns renamed for the marts."""
    return _publish("stage_accounts", spark, source)


def stage_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    """Publish the subscriptions staging view, with the columns used by the marts."""
    return _publish("stage_subscriptions", spark, source)


def stage_churn_events(spark: SparkSession, source: str) -> DataFrame:
    """Publish the churn events staging view, with columns renamed for the marts."""
    return _publish("stage_churn_events", spark, source)


def stage_feature_usage(spark: SparkSession, source: str) -> DataFrame:
    """Publish the feature usage staging view, keeping only events whose ID occurs exactly once."""
    return _publish("stage_feature_usage", spark, source)


def stage_support_tickets(spark: SparkSession, source: str) -> DataFrame:
    """Publish the support tickets staging view, with time columns converted to timestamps."""
    return _publish("stage_support_tickets", spark, source)


def mrr_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the MRR snapshot, with one row per subscription and active month."""
    return _publish("mrr_snapshot", spark, source, target, as_of)


def monthly_recurring_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Recurring revenue per month, with new and churned amounts and growth."""
    return _publish("monthly_recurring_revenue", spark, source, target, as_of)


def mrr_by_industry(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish paid MRR by month and customer industry."""
    return _publish("mrr_by_industry", spark, source, target, as_of)


def mrr_by_plan(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish paid MRR by month and plan tier."""
    return _publish("mrr_by_plan", spark, source, target, as_of)


def mrr_by_segments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the union of MRR by industry and MRR by plan, for dashboards."""
    return _publish("mrr_by_segments", spark, source, target, as_of)


def monthly_active_accounts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish monthly counts of paying accounts and active paid subscriptions, with a breakdown by tier."""
    return _publish("monthly_active_accounts", spark, source, target, as_of, period)


def account_subscription_details(spark: SparkSession, source: str) -> DataFrame:
    """Publish each account's subscription history and latest plan."""
    return _publish("account_subscription_details", spark, source)


def conversion_metrics(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish monthly trial conversion and tier upgrade rates, overall and by referral source."""
    return _publish("conversion_metrics", spark, source, target, as_of, period)


def conversion_by_referral_source(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish a comparison of monthly trial conversion and upgrade rates by referral source."""
    return _publish(
        "conversion_by_referral_source", spark, source, target, as_of, period
    )


def churn_events_by_customer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish each customer's latest churn event and total refunds."""
    return _publish("churn_events_by_customer", spark, source, target)


def support_metrics_by_account(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Publish ticket volume, satisfaction, response and resolution times, and escalations by account."""
    return _publish("support_metrics_by_account", spark, source, as_of=as_of)


def customer_churn_analysis(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish churn, subscription and support history with risk flags per customer."""
    return _publish("customer_churn_analysis", spark, source, target, as_of)


def monthly_churned_accounts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish monthly counts of cancelling accounts by reason and tier.

    The stored table has a column for every reason and tier in the data; only documented columns are returned.
    """
    return select_documented_columns(
        _publish("monthly_churned_accounts", spark, source, target)
    )


def monthly_support_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish ticket volume, satisfaction, response and resolution times, and escalations by month."""
    return _publish("monthly_support_metrics", spark, source, target)


def monthly_churn_metrics(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish monthly churn rates joined with support metrics.

    The stored table has a column for every reason and tier in the data; only documented columns are returned.
    """
    return select_documented_columns(
        _publish("monthly_churn_metrics", spark, source, target, as_of, period)
    )


def retention_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish popularity and stickiness scores and categories by feature and customer status."""
    return _publish("retention_metrics", spark, source, target)
