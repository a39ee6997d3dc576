"""Account-level subscription and revenue metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    min_by,
    row_number,
    struct,
    when,
)

from subtide.functions.dates import month_date
from subtide.functions.numeric import is_true, percent, round_half_up
from subtide.operators.revenue.terms import aggregate_account_months, is_paid
from subtide.runtime import run_view_query

SUBSCRIPTION_DETAILS_VIEW = """
SELECT account_id, account_name, customer_churn_flag,
       coalesce(terms, 0) AS total_subscriptions,
       first_start AS first_subscription_date,
       latest.start_date AS last_subscription_date,
       latest.plan_tier AS latest_plan_tier,
       latest.seats AS latest_seats,
       coalesce(upgrades, 0) AS upgrade_count,
       coalesce(downgrades, 0) AS downgrade_count
FROM {stage_accounts}
LEFT JOIN (
    SELECT account_id,
           count(*) AS terms,
           min(start_date) AS first_start,
           max(struct(start_date, subscription_id, plan_tier, seats)) AS latest,
           count_if(upgrade_flag) AS upgrades,
           count_if(downgrade_flag) AS downgrades
    FROM {stage_subscriptions}
    GROUP BY account_id
) USING (account_id)
"""


def account_subscription_details(
    accounts: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Summarize each account's subscription history and latest plan. Start date ties go to the larger ID."""
    return run_view_query(
        SUBSCRIPTION_DETAILS_VIEW,
        stage_accounts=accounts,
        stage_subscriptions=subscriptions,
    )


def paying_months(terms: DataFrame) -> DataFrame:
    """Return paid ``mrr`` per account and month, rounded to cents, keeping only positive amounts."""
    account_months = aggregate_account_months(
        terms.filter(is_paid() & col("account_id").isNotNull())
    )
    return account_months.select(
        "account_id", "month", round_half_up("mrr", 2).alias("mrr")
    ).filter(col("mrr") > 0)


def top_accounts_by_mrr(
    terms: DataFrame, accounts: DataFrame, top: int = 10
) -> DataFrame:
    """Return each month's ``top`` accounts by MRR and their share of revenue.

    Filtering on the rank directly after the window lets Spark apply the per-month limit within each
    task before the shuffle, instead of sending all of a month's rows to one task.
    """
    account_mrr = paying_months(terms)
    rank_window = Window.partitionBy("month").orderBy(desc("mrr"), "account_id")
    top_accounts = (
        account_mrr.withColumn("mrr_rank", row_number().over(rank_window))
        .filter(col("mrr_rank") <= top)
        .withColumn("cumulative_mrr", F.sum("mrr").over(rank_window))
    )
    monthly_totals = account_mrr.groupBy("month").agg(F.sum("mrr").alias("month_mrr"))
    return (
        top_accounts.join(monthly_totals, "month")
        .join(accounts.select("account_id", "account_name"), "account_id", "left")
        .select(
            month_date("month").alias("month_start"),
            "mrr_rank",
            "account_id",
            "account_name",
            "mrr",
            percent("mrr", "month_mrr").alias("share_pct"),
            percent("cumulative_mrr", "month_mrr").alias("cumulative_share_pct"),
        )
    )


def filter_effective_paid_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return paid subscriptions that are active for at least one day (start inclusive, end exclusive)."""
    has_duration = col("end_date").isNull() | (col("end_date") > col("start_date"))
    return subscriptions.filter(
        is_paid() & col("start_date").isNotNull() & has_duration
    )


def account_paid_periods(subscriptions: DataFrame) -> DataFrame:
    """Merge each account's overlapping or adjacent paid subscriptions into continuous periods.

    Subscriptions are pre-aggregated by start date, so each account's window partition has at most
    one row per day.
    """
    # Compare end dates as (is_open, day) so that a null end date sorts last.
    end_sort_key = struct(
        col("end_date").isNull().alias("is_open"), col("end_date").alias("day")
    )
    daily_starts = (
        filter_effective_paid_subscriptions(subscriptions)
        .filter(col("account_id").isNotNull())
        .groupBy("account_id", "start_date")
        .agg(F.max(end_sort_key).alias("end"), count("*").alias("subscriptions"))
    )
    window = Window.partitionBy("account_id").orderBy("start_date")
    prior_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )["day"]
    return (
        daily_starts.withColumn("gap_days", datediff("start_date", prior_max_end))
        .withColumn(
            "period_number",
            (count_if(is_true(col("gap_days") > 0)).over(window) + 1).cast("int"),
        )
        .groupBy("account_id", "period_number")
        .agg(
            F.min("start_date").alias("period_start"),
            when(~bool_or("end.is_open"), F.max("end.day")).alias("period_end"),
            F.sum("subscriptions").alias("subscriptions"),
            min_by("gap_days", "start_date").alias("gap_days"),
        )
    )
