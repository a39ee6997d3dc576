"""On-demand revenue and conversion analyses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtide.business import DEFAULT_AS_OF, DEFAULT_PERIOD
from subtide.operators.calendar import spines
from subtide.operators.conversion import events, funnel
from subtide.operators.revenue import accounts, daily, forecast, renewals, retention
from subtide.plans.models import AS_OF, Relations


def month_spine(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return a month spine spanning the subscriptions; ``start`` and ``end`` override its bounds."""
    return Relations(spark, source, as_of).apply(
        spines.subscription_month_spine,
        "stage_subscriptions",
        AS_OF,
        start=start,
        end=end,
    )


def mrr_movements(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Break down each month's MRR change into new, reactivation, expansion, contraction and churn amounts."""
    return Relations(spark, source, as_of).apply(
        retention.mrr_movements, "priced_terms", "month_spine"
    )


def net_revenue_retention(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute year-over-year net revenue retention by month and industry."""
    return Relations(spark, source, as_of).apply(
        retention.net_revenue_retention, "priced_terms", "stage_accounts", "month_spine"
    )


def customer_lifetime_value(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute realized revenue and expected lifetime value per paying customer, by acquisition channel."""
    return Relations(spark, source, as_of).apply(
        retention.customer_lifetime_value,
        "priced_terms",
        "stage_accounts",
        "stage_churn_events",
        "month_spine",
        AS_OF,
    )


def cohort_retention(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly paying accounts and revenue for each signup cohort."""
    return Relations(spark, source, as_of).apply(
        retention.cohort_retention, "priced_terms", "stage_accounts", "month_spine"
    )


def daily_recurring_revenue(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    start: date = DEFAULT_PERIOD.start,
) -> DataFrame:
    """Compute paid subscriptions, paying accounts and recurring revenue for each calendar day."""
    return Relations(spark, source).apply(
        daily.daily_recurring_revenue, "stage_subscriptions", start=start, end=as_of
    )


def top_accounts_by_mrr(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each month's top ten accounts by MRR and their share of the total."""
    return Relations(spark, source, as_of).apply(
        accounts.top_accounts_by_mrr, "priced_terms", "stage_accounts"
    )


def account_paid_periods(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's contiguous paid periods and the gaps between them."""
    return Relations(spark, source).apply(
        accounts.account_paid_periods, "stage_subscriptions"
    )


def subscription_survival(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the survival rate of paid subscriptions by age and tier."""
    return Relations(spark, source, as_of).apply(
        retention.subscription_survival, "stage_subscriptions", AS_OF
    )


def renewal_chains(spark: SparkSession, source: str) -> DataFrame:
    """Trace each subscription back to the root of its renewal chain."""
    return Relations(spark, source).apply(
        renewals.renewal_chains, "stage_subscriptions"
    )


def tier_forecast(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast the number of accounts per tier for the next twelve months."""
    return Relations(spark, source, as_of).apply(
        forecast.tier_forecast, "priced_terms", AS_OF
    )


def trial_conversions(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's trial months and whether it converted to paid in the same month."""
    return Relations(spark, source).apply(
        events.trial_conversions, "stage_subscriptions", "stage_accounts"
    )


def tier_upgrades(spark: SparkSession, source: str) -> DataFrame:
    """Identify which subscriptions flagged as upgrades actually moved to a higher tier."""
    return Relations(spark, source).apply(
        events.tier_upgrades, "stage_subscriptions", "stage_accounts"
    )


def conversion_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Compute the account funnel (signup, trial, paid, upgrade) by signup month and referral source."""
    return Relations(spark, source).apply(
        funnel.conversion_funnel, "stage_subscriptions", "stage_accounts"
    )
