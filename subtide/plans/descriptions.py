"""Analyst-facing catalog descriptions for published models and their columns."""

from __future__ import annotations

from subtide.business import TIERS

MODEL_DESCRIPTIONS = {
    "stage_accounts": "One row per customer account, as the CRM has it.",
    "stage_subscriptions": "One row per trial or paid term, as the CRM has it.",
    "stage_churn_events": "One row per recorded cancellation, as the CRM has it.",
    "stage_feature_usage": "One row per reported use of a feature whose id occurs exactly once.",
    "stage_support_tickets": "One row per support ticket, with its times as instants.",
    "day_spine": "One row per calendar day before the as-of date.",
    "mrr_snapshot": "One row per subscription and month in which it is active, with its price.",
    "monthly_recurring_revenue": "One row per month, with its recurring revenue, subscriptions and growth.",
    "mrr_by_industry": "One row per month and customer industry, with its paid revenue.",
    "mrr_by_plan": "One row per month and plan tier, with its paid revenue and seats.",
    "mrr_by_segments": "One row per month and industry or plan tier: both revenue breakdowns in one table.",
    "monthly_active_accounts": "One row per month of the reporting period that has a paying account.",
    "account_subscription_details": "One row per account, with its subscription history and latest plan.",
    "conversion_metrics": "One row per month and referral source, and one for all sources, with conversion rates.",
    "conversion_by_referral_source": "One row per month and referral source that had a trial in it.",
    "support_metrics_by_account": "One row per account that has raised a ticket, with its support history.",
    "churn_events_by_customer": "One row per account that has a churn event, with the latest one and all refunds.",
    "customer_churn_analysis": "One row per account that has a churn event, with its support record and risk flags.",
    "monthly_churned_accounts": "One row per month with a churn event, counting accounts by reason and tier.",
    "monthly_support_metrics": "One row per month in which a ticket was submitted.",
    "monthly_churn_metrics": "One row per month with a paying account, with churn rates beside support indicators.",
    "retention_metrics": "One row per feature and customer status, with popularity and stickiness scores.",
}

_SOURCE_DESCRIPTIONS = {
    "account_id": "Identifies the customer account.",
    "account_name": "The customer's display name; it need not be unique.",
    "industry": "The customer's line of business.",
    "country": "The customer's country, as two letters.",
    "signup_date": "The day on which the account was opened.",
    "referral_source": "The channel through which the customer was won.",
    "plan_tier": "The plan: Basic, Pro or Enterprise, or whatever else the CRM recorded.",
    "seats": "The number of licensed users.",
    "is_trial": "Whether this is an unpaid trial.",
    "customer_churn_flag": "Whether the CRM marks the customer as having left.",
    "subscription_id": "Identifies the trial or paid term.",
    "start_date": "The first day of the term.",
    "end_date": "The day on which the term ends; null while it runs.",
    "mrr_amount": "The monthly amount in USD as booked, which may be missing or wrong.",
    "arr_amount": "The yearly amount in USD as booked.",
    "upgrade_flag": "Whether the term is marked as an upgrade of the plan before.",
    "downgrade_flag": "Whether the term is marked as a downgrade of the plan before.",
    "churn_flag": "Whether the term was cancelled.",
    "billing_frequency": "How often the term is invoiced: monthly or annual.",
    "auto_renew_flag": "Whether the term renews by itself.",
    "churn_event_id": "Identifies the cancellation.",
    "churn_date": "The day of the cancellation.",
    "churn_reason": "The reason code given for the cancellation.",
    "refund_amount_usd": "The amount paid back, in USD.",
    "preceding_upgrade_flag": "Whether an upgrade came before the cancellation.",
    "preceding_downgrade_flag": "Whether a downgrade came before the cancellation.",
    "is_reactivation": "Whether the customer came back.",
    "feedback_text": "What the customer wrote on leaving.",
    "usage_id": "Identifies the reported use.",
    "usage_date": "The day of the use.",
    "feature_name": "The product feature.",
    "usage_count": "The number of interactions.",
    "usage_duration_secs": "The time spent, in seconds.",
    "error_count": "The number of errors met.",
    "is_beta_feature": "Whether the feature was in beta when it was used.",
    "ticket_id": "Identifies the support ticket.",
    "submitted_at": "When the ticket was raised.",
    "closed_at": "When the ticket was closed; null while it is open.",
    "resolution_time_hours": "Hours until the ticket was resolved.",
    "priority": "The urgency: low, normal, high or critical.",
    "first_response_time_minutes": "Minutes until support first answered.",
    "satisfaction_score": "The customer's rating, from 1 to 5, the best.",
    "escalation_flag": "Whether the ticket was escalated.",
    "subject": "The ticket's headline.",
    "body": "The ticket's full text.",
}

_CALENDAR_DESCRIPTIONS = {
    "date_day": "The calendar day.",
    "date_year": "The day's year.",
    "date_month": "The day's month, from 1 to 12.",
    "date_day_of_month": "The day's number in its month.",
    "date_quarter": "The day's quarter, from 1 to 4.",
    "date_day_of_week": "The weekday; Sunday is 1.",
    "date_week": "The Sundays of the year through this day.",
    **{
        f"date_{unit}_start": f"The first day of the day's {unit}."
        for unit in ("month", "quarter", "year")
    },
    "month_start": "The first day of the month.",
    "ticket_month": "The first day of the month, in UTC, in which the tickets were raised.",
}

_REVENUE_DESCRIPTIONS = {
    "mrr_month_key": "A hash that identifies the subscription and month.",
    "is_active": "Always true: only active months have a row.",
    "is_first_month": "Whether the term starts in this month.",
    "is_last_month": "Whether the term ends in this month.",
    "calculated_mrr": "Monthly revenue in USD: 0 for a trial, else the booked amount, else the seats' list price.",
    "revenue_status": "Trial, Non-Revenue if booked at 0, or Revenue.",
    "total_mrr": "Recurring revenue of all active terms, those that end in the month included.",
    "new_mrr": "Revenue of the paid terms that start in the month.",
    "churned_mrr": "Revenue of the terms that end in the month, renewed or not.",
    "net_new_mrr": "New less churned revenue.",
    "trial_mrr": "Revenue of trials, which are priced at 0.",
    "paid_mrr": "Revenue of the terms known not to be trials.",
    "mrr": "Recurring revenue of the segment's paid terms, in USD.",
    "total_subscriptions": "The number of terms, trials included.",
    "new_subscriptions": "Terms that start in the month, trials included.",
    "churned_subscriptions": "Terms that end in the month.",
    "total_accounts": "Distinct accounts with an active term.",
    "trial_count": "Active trials.",
    "paid_count": "Active paid terms.",
    "prior_month_mrr": "Revenue in the last earlier month that has a row.",
    "prior_month_subscriptions": "Terms in the last earlier month that has a row.",
    "mrr_change": "Revenue less that of the prior month.",
    "mrr_growth_rate_pct": "The change of revenue, in percent of the prior month.",
    "avg_mrr_per_account": "Revenue divided by accounts.",
    "avg_mrr_per_paid_subscription": "Paid revenue divided by paid terms.",
    "source_relation": "The model that the row comes from.",
    "segment_type": "Whether the segment is an industry or a plan.",
    "segment_value": "The industry or plan tier; null if unknown.",
    "subscription_count": "The segment's paid terms.",
    "account_count": "The segment's distinct paying accounts.",
    "avg_mrr_per_subscription": "The mean revenue of the segment's paid terms.",
    "total_seats": "The seats of all the segment's paid terms.",
    "avg_seats_per_subscription": "The mean seats of the segment's paid terms.",
    "total_month_mrr": "The month's paid revenue over all tiers.",
    "pct_of_total_mrr": "The tier's part of the month's paid revenue, in percent.",
    "accounts_at_start": "Distinct accounts with a paid term in force, not counting terms that end in the month.",
    "subscriptions_at_start": "Paid terms in force, not counting those that end in the month.",
    "accounts_change_from_previous_month": "Paying accounts less those of the last earlier month that has a row.",
    "first_subscription_date": "The earliest start of the account's terms.",
    "last_subscription_date": "The latest start of the account's terms.",
    "latest_plan_tier": "The tier of the term that started last.",
    "latest_seats": "The seats of the term that started last.",
    "upgrade_count": "The account's terms that are marked as upgrades.",
    "downgrade_count": "The account's terms that are marked as downgrades.",
    **{
        f"{tier.lower()}_count": f"The segment's paid terms on the {tier} plan."
        for tier in TIERS
    },
    **{
        f"{tier.lower()}_at_start": f"Distinct accounts with a paid {tier} term in force."
        for tier in TIERS
    },
}

_CONVERSION_DESCRIPTIONS = {
    "overall_or_referral_source": "Overall, or a referral source; null pools the sources without a trial that month.",
    "trial_starts": "Accounts that began a trial in the month.",
    "trial_conversions": "Accounts that began both a trial and a paid term in the month.",
    "trial_to_paid_conversion_rate": "Conversions divided by trial starts, as a fraction.",
    "basic_tier_accounts": "Accounts with an upgrade in the month whose upgrade before was to Basic.",
    "pro_tier_accounts": "Accounts with an upgrade in the month whose upgrade before was to Pro.",
    "lower_tier_accounts": "Accounts with an upgrade in the month whose upgrade before was to Basic or Pro.",
    "basic_to_higher_upgrades": "Accounts that went from Basic to a higher tier.",
    "pro_to_enterprise_upgrades": "Accounts that went from Pro to Enterprise.",
    "total_tier_upgrades": "The upgrades from Basic plus those from Pro.",
    "tier_upgrades": "Distinct accounts that went to a higher tier.",
    "lower_to_higher_tier_conversion_rate": "Upgrades divided by the accounts that came from a lower tier.",
}

_SUPPORT_DESCRIPTIONS = {
    "total_tickets": "The number of support tickets.",
    "first_ticket_date": "When the account's first ticket was raised.",
    "last_ticket_date": "When the account's latest ticket was raised.",
    "tickets_with_satisfaction": "Tickets that were rated.",
    "avg_satisfaction_score": "The mean rating of the rated tickets.",
    "min_satisfaction_score": "The lowest rating.",
    "low_satisfaction_count": "Tickets rated 3 or lower.",
    "very_low_satisfaction_count": "Tickets rated 2 or lower.",
    "low_satisfaction_tickets": "The month's tickets rated 3 or lower.",
    "high_satisfaction_tickets": "The month's tickets rated 4 or higher.",
    "avg_first_response_minutes": "The mean minutes until the first answer.",
    "max_first_response_minutes": "The most minutes until a first answer.",
    "avg_resolution_hours": "The mean hours until resolution.",
    "max_resolution_hours": "The most hours until a resolution.",
    "escalated_tickets": "Tickets that were escalated.",
    "high_priority_tickets": "Tickets of priority high; critical ones are not included.",
    "accounts_with_tickets": "Distinct accounts that raised a ticket.",
    "accounts_with_low_satisfaction": "Distinct accounts that gave a rating of 3 or lower.",
    "accounts_with_escalations": "Distinct accounts with an escalated ticket.",
    "has_low_satisfaction": "Whether the account's mean rating is 3 or lower.",
    "has_escalations": "Whether any of the account's tickets was escalated.",
    "high_ticket_volume": "Whether the account has five or more tickets since 90 days before the as-of date.",
    **{
        f"tickets_last_{days}d": f"Tickets since {days} days before the as-of date."
        for days in (30, 90)
    },
    **{
        f"satisfaction_last_{days}d": f"The mean rating since {days} days before the as-of date."
        for days in (30, 90)
    },
}

_CHURN_DESCRIPTIONS = {
    "customer_churn_date": "The day of the latest cancellation, if the customer is marked as having left.",
    "last_churn_event_date": "The day of the latest cancellation.",
    "latest_churn_reason": "The reason code of the latest cancellation.",
    "latest_preceding_upgrade_flag": "Whether an upgrade came before the latest cancellation.",
    "latest_preceding_downgrade_flag": "Whether a downgrade came before the latest cancellation.",
    "latest_is_reactivation": "Whether the latest cancellation is marked as a return.",
    "total_refund_amount": "All refunds to the account, in USD.",
    "total_churn_events": "The account's recorded cancellations.",
    "churned_accounts": "Accounts with a cancellation in the month that are marked as having left.",
    "cancelled_subscriptions": "Distinct accounts with a cancellation in the month; accounts are counted, not terms.",
    "total_refunds": "The month's refunds, in USD.",
    "churned_after_upgrade": "Accounts that cancelled after an upgrade.",
    "churned_after_downgrade": "Accounts that cancelled after a downgrade.",
    "churn_rate": "Churned accounts divided by paying accounts, as a fraction.",
    "churn_rate_3m_avg": "The mean churn rate of this and the two months before, in percent.",
    "cancel_rate_subscriptions": "Cancelling accounts divided by paid terms in force, as a fraction.",
    "avg_refund_per_churned_account": "Refunds divided by churned accounts.",
    "pct_churned_after_upgrade": "Accounts that cancelled after an upgrade, in percent of churned accounts.",
    "pct_accounts_with_tickets": "Accounts with a ticket, in percent of paying accounts.",
    "pct_tickets_low_satisfaction": "Accounts with a low rating, in percent of accounts with a ticket.",
    "pct_tickets_escalated": "Escalated tickets, in percent of all tickets.",
    "low_satisfaction_to_churn_ratio": "Accounts with a low rating, in percent of churned accounts.",
    "satisfaction_score_3m_avg": "The mean of the monthly mean ratings of this and the two months before.",
    **{
        f"cancel_rate_{tier.lower()}": f"Cancelling {tier} accounts divided by paying ones."
        for tier in TIERS
    },
}

_PRODUCT_DESCRIPTIONS = {
    "retention_metrics_key": "A hash that identifies the status and feature.",
    "customer_status": "Churned if the customer is marked as having left, else retained.",
    "users_count": "Accounts of this status that used the feature.",
    "penetration_pct": "Those users in percent of all accounts of this status.",
    "penetration_score": "Those users as a fraction of all accounts of this status.",
    "total_usage_events": "The reported uses.",
    "total_usage_minutes": "The time spent, in minutes.",
    "avg_months_with_usage": "The mean number of months in which a user used the feature.",
    "usage_intensity_score": "Uses per user, as a fraction of the status's best feature.",
    "duration_engagement_score": "Minutes per user, as a fraction of the status's best feature.",
    "frequency_consistency_score": "Months of use, as a fraction of the status's best feature.",
    "popularity_score": "The mean of the penetration, intensity, duration and frequency scores.",
    "popularity_category": "The popularity score's band, with steps at 0.25, 0.5 and 0.75.",
    "adoption_gap": "Penetration among retained less that among churned accounts, in points.",
    "usage_intensity_gap": "Minutes per retained user less minutes per churned user.",
    "retention_rate": "Retained users in percent of all the feature's users.",
    "stickiness_score": "A weighted mean of the two scaled gaps and the retention rate.",
    "stickiness_category": "The stickiness score's band, with steps at 25, 50 and 75.",
}

_DESCRIPTIONS_BY_NAME = (
    _SOURCE_DESCRIPTIONS
    | _CALENDAR_DESCRIPTIONS
    | _REVENUE_DESCRIPTIONS
    | _CONVERSION_DESCRIPTIONS
    | _SUPPORT_DESCRIPTIONS
    | _CHURN_DESCRIPTIONS
    | _PRODUCT_DESCRIPTIONS
)
# Templates for pivoted columns, whose names depend on the data. More specific prefixes must come first.
_DESCRIPTIONS_BY_PREFIX = {
    "pct_cancelled_for_": "Accounts that cancelled with the reason {}, in percent of all cancelling accounts.",
    "pct_cancelled_": "Cancelling accounts on the tier {}, in percent of all cancelling accounts.",
    "cancelled_for_": "Distinct accounts that cancelled with the reason {}.",
    "cancelled_": "Distinct cancelling accounts on the tier {}.",
}


def get_column_description(name: str) -> str:
    """Return the description of a published column, matching by exact name and then by prefix."""
    if name in _DESCRIPTIONS_BY_NAME:
        return _DESCRIPTIONS_BY_NAME[name]
    for prefix, template in _DESCRIPTIONS_BY_PREFIX.items():
        if name.startswith(prefix):
            return template.format(name.removeprefix(prefix))
    raise KeyError(f"the column {name} has no description")
