"""On-demand churn and support analyses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtide.business import DEFAULT_AS_OF, DEFAULT_PERIOD
from subtide.operators.learning import churn_reasons, churn_risk
from subtide.operators.success import churn, customers, support
from subtide.plans.models import AS_OF, Relations


def monthly_churn_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Break down monthly cancellations by each observed reason, tier, industry, country and referral source."""
    return Relations(spark, source).apply(
        churn.monthly_churn_breakdown, "stage_churn_events", "stage_accounts"
    )


def account_health(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return revenue, recent usage, risk flags and revenue at risk for each retained customer."""
    return Relations(spark, source, as_of).apply(
        customers.account_health,
        "stage_accounts",
        "priced_terms",
        "account_usage",
        "support_metrics_by_account",
        AS_OF,
    )


def support_churn_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Measure how ticket volume, satisfaction, escalations and support speed correlate with churn."""
    return Relations(spark, source).apply(
        customers.support_churn_correlation,
        "stage_accounts",
        "support_metrics_by_account",
    )


def daily_ticket_backlog(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    start: date = DEFAULT_PERIOD.start,
) -> DataFrame:
    """Count opened, closed and still-open tickets by day and priority."""
    return Relations(spark, source).apply(
        support.daily_ticket_backlog, "stage_support_tickets", start=start, end=as_of
    )


def approx_support_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate median and tail percentiles of response and resolution times by month and priority."""
    return Relations(spark, source).apply(
        support.support_percentiles, "stage_support_tickets"
    )


def churn_risk_scores(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Predict the churn probability of each account."""
    return Relations(spark, source, as_of).apply(
        churn_risk.churn_risk_scores, "stage_accounts", "support_metrics_by_account"
    )


def churn_reason_from_feedback(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing churn reasons from customer feedback."""
    return Relations(spark, source).apply(
        churn_reasons.churn_reason_from_feedback, "stage_churn_events"
    )
