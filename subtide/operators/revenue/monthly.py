"""Company-wide revenue and customer counts per month.

The unpartitioned windows in this module run after aggregation, over one row per month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, least, lit, when

from subtide.business import TIERS
from subtide.functions.dates import month_date, month_number
from subtide.functions.numeric import percent, safe_divide, round_half_up
from subtide.operators.revenue.terms import (
    count_distinct_accounts_by_month,
    explode_months,
    is_first_month,
    is_last_month,
    is_paid,
    build_priced_terms,
    exclude_end_month,
)


def _sum_if(col_name: str, condition: Column) -> Column:
    return F.sum(when(condition, col(col_name)).otherwise(0))


def monthly_recurring_revenue(terms: DataFrame) -> DataFrame:
    """Recurring revenue per month, with what began and ended in it and its growth.

    A term still counts in the month in which it churns. Growth compares with the previous month
    that has any subscription.
    """
    spans = terms.groupBy("first_month", "last_month", "ends", "is_trial").agg(
        F.sum("calculated_mrr").alias("mrr"), count("*").alias("subscriptions")
    )
    monthly_totals = (
        explode_months(spans)
        .groupBy("month")
        .agg(
            F.sum("mrr").alias("total_mrr"),
            _sum_if("mrr", is_first_month() & is_paid()).alias("new_mrr"),
            _sum_if("mrr", is_last_month()).alias("churned_mrr"),
            _sum_if("mrr", col("is_trial")).alias("trial_mrr"),
            _sum_if("mrr", is_paid()).alias("paid_mrr"),
            F.sum("subscriptions").alias("total_subscriptions"),
            _sum_if("subscriptions", is_first_month()).alias("new_subscriptions"),
            _sum_if("subscriptions", is_last_month()).alias("churned_subscriptions"),
            _sum_if("subscriptions", col("is_trial")).alias("trial_count"),
            _sum_if("subscriptions", is_paid()).alias("paid_count"),
        )
    )
    account_counts = count_distinct_accounts_by_month(
        terms, {"total_accounts": lit(True)}
    )

    month_window = Window.orderBy("month")
    prior_mrr = lag("total_mrr").over(month_window)
    mrr_change = col("total_mrr") - prior_mrr
    return (
        monthly_totals.join(account_counts, "month", "left")
        .fillna(0, "total_accounts")
        .select(
            month_date("month").alias("month_start"),
            "total_mrr",
            "new_mrr",
            "churned_mrr",
            "total_subscriptions",
            "new_subscriptions",
            "churned_subscriptions",
            "total_accounts",
            "trial_mrr",
            "paid_mrr",
            "trial_count",
            "paid_count",
            prior_mrr.alias("prior_month_mrr"),
            lag("total_subscriptions")
            .over(month_window)
            .alias("prior_month_subscriptions"),
            mrr_change.alias("mrr_change"),
            round_half_up(percent(mrr_change, prior_mrr), 2).alias(
                "mrr_growth_rate_pct"
            ),
            (col("new_mrr") - col("churned_mrr")).alias("net_new_mrr"),
            round_half_up(safe_divide("total_mrr", "total_accounts"), 2).alias(
                "avg_mrr_per_account"
            ),
            round_half_up(safe_divide("paid_mrr", "paid_count"), 2).alias(
                "avg_mrr_per_paid_subscription"
            ),
        )
    )


def monthly_active_accounts(
    subscriptions: DataFrame, start: date, end: date
) -> DataFrame:
    """Count paying accounts (total and by tier) and active subscriptions per month from ``start`` to ``end``.

    These counts are the churn rate denominators, so unlike revenue they exclude the month in which a
    subscription ends. Months with no paying accounts are omitted.
    """
    first = month_number(lit(start))
    last = month_number(lit(end))
    terms = (
        exclude_end_month(build_priced_terms(subscriptions.filter(is_paid()), last))
        .withColumns(
            {
                "first_month": greatest("first_month", first),
                "last_month": least("last_month", last),
            }
        )
        .filter(col("first_month") <= col("last_month"))
    )
    tier_filters = {
        f"{tier.lower()}_at_start": col("plan_tier") == tier for tier in reversed(TIERS)
    }
    account_counts = count_distinct_accounts_by_month(
        terms, {"accounts_at_start": lit(True), **tier_filters}
    )
    subscription_counts = (
        explode_months(terms.groupBy("first_month", "last_month").count())
        .groupBy("month")
        .agg(F.sum("count").alias("subscriptions_at_start"))
    )
    account_change = col("accounts_at_start") - lag("accounts_at_start").over(
        Window.orderBy("month")
    )
    return (
        account_counts.filter(col("accounts_at_start") > 0)
        .join(subscription_counts, "month")
        .select(
            month_date("month").alias("month_start"),
            "accounts_at_start",
            "subscriptions_at_start",
            *tier_filters,
            account_change.alias("accounts_change_from_previous_month"),
        )
    )
