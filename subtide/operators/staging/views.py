"""The five staging views.

Staging renames and casts columns. Apart from dropping usage events with a null or duplicate ID, it
does no filtering or cleaning, so data quality tests see the CRM data as received. The views are
written in Spark SQL because the same definitions are published to the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from subtide.functions.dates import utc_instant_sql
from subtide.runtime import run_view_query

ACCOUNTS_VIEW = """
SELECT account_id, account_name, industry, country, signup_date, referral_source, plan_tier, seats, is_trial,
       churn_flag AS customer_churn_flag
FROM {accounts}
"""

SUBSCRIPTIONS_VIEW = """
SELECT subscription_id, account_id, start_date, end_date, plan_tier, seats, mrr_amount, arr_amount, is_trial,
       upgrade_flag, downgrade_flag, churn_flag, billing_frequency, auto_renew_flag
FROM {subscriptions}
"""

CHURN_EVENTS_VIEW = """
SELECT churn_event_id, account_id, churn_date, reason_code AS churn_reason, refund_amount_usd,
       preceding_upgrade_flag, preceding_downgrade_flag, is_reactivation, feedback_text
FROM {churn_events}
"""

FEATURE_USAGE_VIEW = """
SELECT usage_id,
       max(subscription_id) AS subscription_id,
       max(usage_date) AS usage_date,
       max(feature_name) AS feature_name,
       max(usage_count) AS usage_count,
       max(usage_duration_secs) AS usage_duration_secs,
       max(error_count) AS error_count,
       max(is_beta_feature) AS is_beta_feature
FROM {feature_usage}
WHERE usage_id IS NOT NULL
GROUP BY usage_id
HAVING count(*) = 1
"""

SUPPORT_TICKETS_VIEW = f"""
SELECT ticket_id, account_id,
       {utc_instant_sql("submitted_at")} AS submitted_at,
       {utc_instant_sql("closed_at")} AS closed_at,
       resolution_time_hours, priority, first_response_time_minutes, satisfaction_score, escalation_flag,
       subject, body
FROM {{support_tickets}}
"""


def stage_accounts(accounts: DataFrame) -> DataFrame:
    """Stage accounts, renaming ``churn_flag`` to distinguish it from the subscription-level flag."""
    return run_view_query(ACCOUNTS_VIEW, accounts=accounts)


def stage_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Stage subscriptions, selecting the columns used by the marts."""
    return run_view_query(SUBSCRIPTIONS_VIEW, subscriptions=subscriptions)


def stage_churn_events(churn_events: DataFrame) -> DataFrame:
    """Stage churn events, renaming ``reason_code`` to ``churn_reason``."""
    return run_view_query(CHURN_EVENTS_VIEW, churn_events=churn_events)


def stage_feature_usage(feature_usage: DataFrame) -> DataFrame:
    """Stage usage events with a unique, non-null ID. All rows sharing an ID are dropped as unreliable.

    The aggregation needs only one scan and one shuffle. Unlike a window or self-join, map-side
    aggregation reduces an ID with millions of duplicates to one row per task before the shuffle.
    """
    return run_view_query(FEATURE_USAGE_VIEW, feature_usage=feature_usage)


def stage_support_tickets(support_tickets: DataFrame) -> DataFrame:
    """Stage tickets, interpreting the timezone-naive ``submitted_at`` and ``closed_at`` as UTC."""
    return run_view_query(SUPPORT_TICKETS_VIEW, support_tickets=support_tickets)
