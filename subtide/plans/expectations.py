"""Data quality checks for the warehouse models and raw tables."""

from __future__ import annotations

from subtide.business import BILLING_FREQUENCIES, CHURN_REASONS, PRIORITIES, TIERS
from subtide.operators.quality.checks import (
    Check,
    accepted_range,
    accepted_values,
    expression_is_true,
    not_null,
    unique,
)

_SEATS_RANGE = (1, 10_000)
_SCORE_RANGE = (1, 5)


def primary_key(column: str) -> list[Check]:
    """Return the uniqueness and not-null checks for a primary key column."""
    return [unique(column), not_null(column)]


def _filled(*columns: str) -> list[Check]:
    return [not_null(column) for column in columns]


def _non_negative(*columns: str) -> list[Check]:
    return [accepted_range(column, 0) for column in columns]


MODEL_CHECKS = {
    "stage_accounts": primary_key("account_id"),
    "stage_subscriptions": primary_key("subscription_id"),
    "stage_churn_events": primary_key("churn_event_id"),
    "stage_feature_usage": primary_key("usage_id"),
    "stage_support_tickets": primary_key("ticket_id"),
    "churn_events_by_customer": primary_key("account_id"),
    "retention_metrics": [
        *primary_key("retention_metrics_key"),
        not_null("feature_name"),
    ],
    "account_subscription_details": [
        *primary_key("account_id"),
        *_filled("first_subscription_date", "last_subscription_date", "latest_seats"),
        *_filled("total_subscriptions", "upgrade_count", "downgrade_count"),
        *_non_negative("total_subscriptions", "upgrade_count", "downgrade_count"),
        accepted_values("latest_plan_tier", TIERS),
        accepted_range("latest_seats", *_SEATS_RANGE),
        expression_is_true(
            "first_subscription_date",
            "first_subscription_date <= last_subscription_date",
        ),
        expression_is_true("total_subscriptions", "total_subscriptions >= 1"),
    ],
    "customer_churn_analysis": [
        *primary_key("account_id"),
        *_filled(
            "account_name",
            "signup_date",
            "seats",
            "customer_churn_flag",
            "total_subscriptions",
        ),
        *_filled(
            "total_tickets",
            "has_low_satisfaction",
            "has_escalations",
            "high_ticket_volume",
        ),
        *_non_negative("total_refund_amount", "total_tickets", "total_subscriptions"),
        *_non_negative("upgrade_count", "downgrade_count"),
        accepted_values("plan_tier", TIERS),
        accepted_values(
            "latest_churn_reason", CHURN_REASONS, where="customer_churn_flag"
        ),
        accepted_range("seats", *_SEATS_RANGE),
        accepted_range("avg_satisfaction_score", *_SCORE_RANGE),
        expression_is_true("total_tickets", "total_tickets >= 0"),
        expression_is_true(
            "customer_churn_date",
            "(customer_churn_date IS NOT NULL) = (customer_churn_flag IS TRUE)",
        ),
    ],
}

SOURCE_CHECKS = {
    "accounts": [
        *_filled("account_name", "signup_date", "seats", "churn_flag"),
        accepted_values("plan_tier", TIERS),
        accepted_range("seats", *_SEATS_RANGE),
    ],
    "subscriptions": [
        *_filled("account_id", "start_date"),
        accepted_values("plan_tier", TIERS),
        accepted_values("billing_frequency", BILLING_FREQUENCIES),
        accepted_range("seats", *_SEATS_RANGE),
        accepted_range("mrr_amount", 0, where="NOT is_trial"),
        expression_is_true("end_date", "end_date >= start_date"),
        expression_is_true("arr_amount", "abs(arr_amount - 12 * mrr_amount) <= 0.005"),
    ],
    "churn_events": [
        *_filled("account_id", "churn_date"),
        accepted_values("reason_code", CHURN_REASONS),
        accepted_range("refund_amount_usd", 0),
    ],
    "support_tickets": [
        *_filled("account_id", "submitted_at"),
        accepted_values("priority", PRIORITIES),
        accepted_range("satisfaction_score", *_SCORE_RANGE),
        expression_is_true("closed_at", "closed_at >= submitted_at"),
    ],
}

# Maps each raw table to its foreign key column and the referenced table.
RELATIONSHIPS = {
    "subscriptions": ("account_id", "accounts"),
    "churn_events": ("account_id", "accounts"),
    "support_tickets": ("account_id", "accounts"),
    "feature_usage": ("subscription_id", "subscriptions"),
}
