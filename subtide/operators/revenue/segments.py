"""Paid recurring revenue per month and segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit

from subtide.functions.dates import month_date
from subtide.functions.numeric import (
    zero_if_null,
    percent,
    safe_divide,
    round_half_up,
    sums,
)
from subtide.operators.revenue.terms import (
    TIER_COUNT_COLUMNS,
    aggregate_account_months,
    count_distinct_accounts_by_month,
    explode_months,
    is_paid,
)
from subtide.runtime import union_by_name


def _build_segment_report(
    totals: DataFrame, segment_type: str, segment_col: str, *extra_cols: Column | str
) -> DataFrame:
    """Select the columns shared by all segment reports. Growth is relative to the segment's previous row."""
    prior_mrr = lag("mrr").over(Window.partitionBy(segment_col).orderBy("month"))
    mrr_change = col("mrr") - prior_mrr
    return totals.select(
        lit(segment_type).alias("segment_type"),
        col(segment_col).alias("segment_value"),
        month_date("month").alias("month_start"),
        "mrr",
        "subscription_count",
        zero_if_null("account_count").alias("account_count"),
        safe_divide("mrr", "priced_count").alias("avg_mrr_per_subscription"),
        *extra_cols,
        prior_mrr.alias("prior_month_mrr"),
        mrr_change.alias("mrr_change"),
        round_half_up(percent(mrr_change, prior_mrr), 2).alias("mrr_growth_rate_pct"),
    )


def mrr_by_industry(terms: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute paid MRR, tier mix and growth by month and industry. Unmatched accounts have a null industry."""
    totals = (
        aggregate_account_months(terms.filter(is_paid()))
        .join(accounts.select("account_id", "industry"), "account_id", "left")
        .groupBy("industry", "month")
        .agg(
            *sums(
                "mrr",
                "subscription_count",
                "priced_count",
                *TIER_COUNT_COLUMNS.values(),
            ),
            count("account_id").alias("account_count"),
        )
    )
    return _build_segment_report(
        totals, "Customer Industry", "industry", *TIER_COUNT_COLUMNS.values()
    )


def mrr_by_plan(terms: DataFrame) -> DataFrame:
    """Compute paid MRR, seats, share of total MRR and growth by month and plan tier."""
    paid_terms = terms.filter(is_paid())
    range_totals = paid_terms.groupBy("plan_tier", "first_month", "last_month").agg(
        F.sum("calculated_mrr").alias("mrr"),
        count("*").alias("subscription_count"),
        count("calculated_mrr").alias("priced_count"),
        F.sum("seats").alias("total_seats"),
        count("seats").alias("seated_count"),
    )
    account_counts = count_distinct_accounts_by_month(
        paid_terms, {"account_count": lit(True)}, by=["plan_tier"]
    )
    totals = (
        union_by_name([explode_months(range_totals), account_counts])
        .groupBy("plan_tier", "month")
        .agg(
            *sums(
                "mrr",
                "subscription_count",
                "priced_count",
                "total_seats",
                "seated_count",
                "account_count",
            )
        )
        .filter(col("subscription_count") > 0)
        .withColumn("total_month_mrr", F.sum("mrr").over(Window.partitionBy("month")))
    )
    return _build_segment_report(
        totals,
        "Subscription Plan",
        "plan_tier",
        "total_seats",
        round_half_up(safe_divide("total_seats", "seated_count"), 1).alias(
            "avg_seats_per_subscription"
        ),
        "total_month_mrr",
        round_half_up(percent("mrr", "total_month_mrr"), 2).alias("pct_of_total_mrr"),
    )


def mrr_by_segments(by_industry: DataFrame, by_plan: DataFrame) -> DataFrame:
    """Union the industry and plan reports, filling missing columns with nulls."""
    reports = {"mrr_by_industry": by_industry, "mrr_by_plan": by_plan}
    return union_by_name(
        df.select(lit(name).alias("source_relation"), "*")
        for name, df in reports.items()
    )
