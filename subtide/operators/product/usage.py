"""Attribution of usage events to accounts, and base usage aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    lag,
    lit,
    unix_date,
    when,
)

from subtide.functions.dates import month_bitmask, month_block, month_date, month_number
from subtide.functions.numeric import zero_if_null, percent, safe_divide, sums
from subtide.functions.skew import salted_join, estimate_key_counts
from subtide.operators.success.customers import has_churned
from subtide.runtime import union_by_name

RETAINED, CHURNED = "retained", "churned"


def customer_statuses(accounts: DataFrame) -> DataFrame:
    """Tag each account as churned or retained."""
    return accounts.select(
        "account_id",
        when(has_churned(), CHURNED).otherwise(RETAINED).alias("customer_status"),
    )


def account_usage(
    usage: DataFrame, subscriptions: DataFrame, raw_usage: DataFrame | None = None
) -> DataFrame:
    """Add the subscription's ``account_id`` to each usage event, dropping events with no matching account.

    A single subscription can make up much of the usage table, so the join is salted to handle skew. If
    ``raw_usage`` (the table that ``usage`` was staged from) is provided, hot keys are sampled from its
    join key column to avoid running the staging twice.
    """
    join_keys = ["subscription_id"]
    account_lookup = subscriptions.select("subscription_id", "account_id").filter(
        col("account_id").isNotNull()
    )
    key_counts = estimate_key_counts(
        usage if raw_usage is None else raw_usage, join_keys
    )
    return salted_join(
        usage, account_lookup, join_keys, left_id="usage_id", left_sizes=key_counts
    )


def account_feature_usage(usage: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate attributed usage by known account and feature, tagged as retained or churned.

    Active months are aggregated as bitmasks, giving an exact distinct count without shuffling a row per month.
    """
    month = month_number("usage_date")
    usage_by_block = usage.groupBy(
        "account_id", "feature_name", month_block(month)
    ).agg(
        count("*").alias("usage_events"),
        *sums("usage_count", "usage_duration_secs"),
        bit_count(bit_or(month_bitmask(month, month))).alias("months"),
        bool_or("is_beta_feature").alias("is_beta_feature"),
    )
    return (
        usage_by_block.join(customer_statuses(accounts), "account_id")
        .groupBy("customer_status", "feature_name", "account_id")
        .agg(
            *sums("usage_events", "usage_count", "usage_duration_secs"),
            zero_if_null(F.sum("months")).alias("months_with_usage"),
            bool_or("is_beta_feature").alias("is_beta_feature"),
        )
    )


def monthly_feature_adoption(usage: DataFrame) -> DataFrame:
    """Compute active, new and returning account counts and the error rate per feature and month."""
    monthly_usage = (
        usage.dropna(subset=["usage_date", "feature_name"])
        .groupBy(
            "account_id", "feature_name", month_number("usage_date").alias("month")
        )
        .agg(
            count("*").alias("usage_events"),
            count_if("is_beta_feature").alias("beta_events"),
            F.sum(zero_if_null("usage_count")).alias("interactions"),
            F.sum(zero_if_null("error_count")).alias("errors"),
        )
    )
    history_window = Window.partitionBy("account_id", "feature_name").orderBy("month")
    return (
        monthly_usage.withColumn(
            "months_since", col("month") - lag("month").over(history_window)
        )
        .groupBy(month_date("month").alias("month_start"), "feature_name")
        .agg(
            count("*").alias("active_accounts"),
            count_if(col("months_since").isNull()).alias("new_accounts"),
            count_if(col("months_since") == 1).alias("returning_accounts"),
            *sums("usage_events", "beta_events", "interactions", "errors"),
        )
        .withColumn(
            "error_rate",
            when(col("interactions") > 0, safe_divide("errors", "interactions")),
        )
    )


def usage_before_churn(
    churn_events: DataFrame, usage: DataFrame, period_days: int = 30
) -> DataFrame:
    """Compare an account's usage in the period before each churn event with the preceding period.

    To avoid a range join, churn events and usage are aggregated into one daily timeline per account.
    Rolling sums are computed for both periods, then joined to the events on account and churn date.
    """
    events = churn_events.select("churn_event_id", "account_id", "churn_date").dropna()
    usage_events = usage.select(
        "account_id",
        col("usage_date").alias("day"),
        zero_if_null("usage_duration_secs").alias("secs"),
    )
    churn_flags = events.select(
        "account_id", col("churn_date").alias("day"), lit(True).alias("churns")
    )
    timeline = (
        union_by_name([usage_events, churn_flags])
        .filter(col("day").isNotNull())
        .groupBy("account_id", "day")
        .agg(
            count("secs").alias("events"),
            F.sum("secs").alias("secs"),
            bool_or("churns").alias("churns"),
        )
    )
    date_bounds = events.groupBy("account_id").agg(
        date_sub(F.min("churn_date"), 2 * period_days).alias("since"),
        F.max("churn_date").alias("until"),
    )
    account_window = Window.partitionBy("account_id").orderBy("day_number")
    period_windows = {
        "recent": account_window.rangeBetween(-period_days, -1),
        "earlier": account_window.rangeBetween(-2 * period_days, -period_days - 1),
    }
    rolling_sums = {
        f"{period}_{metric}": zero_if_null(F.sum(metric).over(window))
        for metric in ("events", "secs")
        for period, window in period_windows.items()
    }
    churn_days = (
        timeline.join(date_bounds, "account_id")
        .filter(col("day").between(col("since"), col("until")))
        .withColumn("day_number", unix_date("day"))
        .withColumns(rolling_sums)
        .filter("churns")
        .select("account_id", col("day").alias("churn_date"), *rolling_sums)
    )
    change_pct = percent(col("recent_events") - col("earlier_events"), "earlier_events")
    return salted_join(
        events, churn_days, ["account_id", "churn_date"], left_id="churn_event_id"
    ).select(*events.columns, *rolling_sums, change_pct.alias("events_change_pct"))
