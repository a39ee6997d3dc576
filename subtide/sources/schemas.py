"""Column names and types of the source tables. The first column of each schema is its primary key."""

from __future__ import annotations

from collections.abc import Mapping

ACCOUNTS = {
    "account_id": "string",
    "account_name": "string",
    "industry": "string",
    "country": "string",
    "signup_date": "date",
    "referral_source": "string",
    "plan_tier": "string",
    "seats": "int",
    "is_trial": "boolean",
    "churn_flag": "boolean",
}

SUBSCRIPTIONS = {
    "subscription_id": "string",
    "account_id": "string",
    "start_date": "date",
    "end_date": "date",
    "plan_tier": "string",
    "seats": "int",
    "mrr_amount": "double",
    "arr_amount": "double",
    "is_trial": "boolean",
    "upgrade_flag": "boolean",
    "downgrade_flag": "boolean",
    "churn_flag": "boolean",
    "billing_frequency": "string",
    "auto_renew_flag": "boolean",
}

CHURN_EVENTS = {
    "churn_event_id": "string",
    "account_id": "string",
    "churn_date": "date",
    "reason_code": "string",
    "refund_amount_usd": "double",
    "preceding_upgrade_flag": "boolean",
    "preceding_downgrade_flag": "boolean",
    "is_reactivation": "boolean",
    "feedback_text": "string",
}

FEATURE_USAGE = {
    "usage_id": "string",
    "subscription_id": "string",
    "usage_date": "date",
    "feature_name": "string",
    "usage_count": "int",
    "usage_duration_secs": "int",
    "error_count": "int",
    "is_beta_feature": "boolean",
}

# The CRM stores UTC timestamps without a time zone.
SUPPORT_TICKETS = {
    "ticket_id": "string",
    "account_id": "string",
    "submitted_at": "timestamp_ntz",
    "closed_at": "timestamp_ntz",
    "resolution_time_hours": "double",
    "priority": "string",
    "first_response_time_minutes": "int",
    "satisfaction_score": "int",
    "escalation_flag": "boolean",
    "subject": "string",
    "body": "string",
}

SUBSCRIPTION_UPDATES = {
    "update_id": "bigint",
    "changed_at": "timestamp_ntz",
    "is_deleted": "boolean",
} | SUBSCRIPTIONS

TOPIC_LEXICON = {
    "term_id": "bigint",
    "topic": "string",
    "term": "string",
    "weight": "double",
    "is_regex": "boolean",
    "polarity": "string",
}

# Tables included in a CRM dump.
CRM_TABLES = {
    "accounts": ACCOUNTS,
    "subscriptions": SUBSCRIPTIONS,
    "churn_events": CHURN_EVENTS,
    "feature_usage": FEATURE_USAGE,
    "support_tickets": SUPPORT_TICKETS,
}

SOURCE_TABLES = CRM_TABLES | {
    "subscription_updates": SUBSCRIPTION_UPDATES,
    "topic_lexicon": TOPIC_LEXICON,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
