"""Customer-level churn and risk metrics.

Every input is aggregated to one row per account before joining, which avoids skewed join keys.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
)

from subtide.business import HIGH_TICKET_VOLUME, LOW_SATISFACTION
from subtide.functions.dates import month_number
from subtide.functions.numeric import is_true, zero_if_null, safe_divide, round_half_up

SUPPORT_MEASURES = (
    "total_tickets",
    "escalated_tickets",
    "avg_satisfaction_score",
    "avg_first_response_minutes",
    "avg_resolution_hours",
)


def has_churned() -> Column:
    """Return whether an account is flagged as churned, treating a null flag as retained."""
    return is_true("customer_churn_flag")


def _risk_flags() -> dict[str, Column]:
    """Build risk flags from an account's support metrics. All flags are false for accounts without tickets."""
    return {
        "has_low_satisfaction": is_true(
            col("avg_satisfaction_score") <= LOW_SATISFACTION
        ),
        "has_escalations": is_true(col("escalated_tickets") > 0),
        "high_ticket_volume": is_true(col("tickets_last_90d") >= HIGH_TICKET_VOLUME),
    }


def churn_events_by_customer(accounts: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Return total refunds and the latest churn event for each account that has churn events.

    Ties on date are broken by event ID. ``customer_churn_date`` is set only for accounts flagged as churned.
    """
    flags = ("preceding_upgrade_flag", "preceding_downgrade_flag", "is_reactivation")
    churn_summary = churn_events.groupBy("account_id").agg(
        F.max(struct("churn_date", "churn_event_id", "churn_reason", *flags)).alias(
            "latest"
        ),
        F.sum("refund_amount_usd").alias("total_refund_amount"),
        count("*").alias("total_churn_events"),
    )
    latest_event = col("latest")
    return accounts.join(churn_summary, "account_id").select(
        *accounts.columns,
        when(has_churned(), latest_event["churn_date"]).alias("customer_churn_date"),
        latest_event["churn_date"].alias("last_churn_event_date"),
        latest_event["churn_reason"].alias("latest_churn_reason"),
        "total_refund_amount",
        *[latest_event[flag].alias(f"latest_{flag}") for flag in flags],
        "total_churn_events",
    )


def customer_churn_analysis(
    churned: DataFrame, subscription_details: DataFrame, support: DataFrame
) -> DataFrame:
    """Join churn, subscription and support history and add risk flags for each customer with a churn event."""
    count_cols = ("total_subscriptions", "upgrade_count", "downgrade_count")
    customers = churned.drop(
        "last_churn_event_date",
        "latest_preceding_upgrade_flag",
        "latest_preceding_downgrade_flag",
        "latest_is_reactivation",
        "total_churn_events",
    )
    return (
        customers.join(
            subscription_details.select("account_id", *count_cols), "account_id", "left"
        )
        .join(support, "account_id", "left")
        .select(
            *customers.columns,
            *count_cols,
            zero_if_null("total_tickets").alias("total_tickets"),
            round_half_up("avg_satisfaction_score", 2).alias("avg_satisfaction_score"),
            *[flag.alias(name) for name, flag in _risk_flags().items()],
        )
    )


def account_health(
    accounts: DataFrame,
    terms: DataFrame,
    account_usage: DataFrame,
    support: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute MRR, recent usage and support risk for each retained customer on the ``as_of`` date.

    If any risk flag is set, the customer's entire MRR counts as at risk.
    """
    as_of_date = lit(as_of)
    current_mrr = (
        terms.filter(
            month_number(as_of_date).between(col("first_month"), col("last_month"))
        )
        .groupBy("account_id")
        .agg(F.sum("calculated_mrr").alias("current_mrr"))
    )
    usage_summary = (
        account_usage.filter(col("usage_date") <= as_of_date)
        .groupBy("account_id")
        .agg(
            F.max("usage_date").alias("last_usage_date"),
            count_if(datediff(as_of_date, "usage_date") < 30).alias("usage_events_30d"),
        )
    )
    flags = _risk_flags()
    risk_flag_count = sum(flag.cast("int") for flag in flags.values())
    return (
        accounts.filter(~has_churned())
        .join(current_mrr, "account_id", "left")
        .join(usage_summary, "account_id", "left")
        .join(support, "account_id", "left")
        .fillna(0, ["current_mrr", "usage_events_30d"])
        .select(
            "account_id",
            "current_mrr",
            "last_usage_date",
            "usage_events_30d",
            *[flag.alias(name) for name, flag in flags.items()],
            risk_flag_count.alias("risk_flags"),
            when(risk_flag_count > 0, col("current_mrr"))
            .otherwise(0.0)
            .alias("mrr_at_risk"),
        )
    )


def support_churn_correlation(accounts: DataFrame, support: DataFrame) -> DataFrame:
    """Compute each support measure's mean for churned and retained accounts and its Pearson correlation with churn."""
    churn_indicator = has_churned().cast("double")

    def compute_stats(measure: str) -> Column:
        value = col(measure).cast("double")
        stddev_product = stddev_pop(value) * stddev_pop(
            when(value.isNotNull(), churn_indicator)
        )
        mean_churned = avg(when(has_churned(), value))
        mean_retained = avg(when(~has_churned(), value))
        has_variance = (
            (F.min(value) < F.max(value))
            & mean_churned.isNotNull()
            & mean_retained.isNotNull()
        )
        return struct(
            lit(measure).alias("measure"),
            count(value).alias("accounts"),
            mean_churned.alias("mean_churned"),
            mean_retained.alias("mean_retained"),
            when(
                has_variance,
                safe_divide(covar_pop(value, churn_indicator), stddev_product),
            ).alias("correlation"),
        )

    customers = accounts.join(support, "account_id", "left").fillna(
        0, ["total_tickets", "escalated_tickets"]
    )
    stats = customers.agg(
        array(*[compute_stats(measure) for measure in SUPPORT_MEASURES]).alias(
            "measures"
        )
    )
    return stats.select(inline("measures"))
