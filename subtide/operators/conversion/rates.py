"""Monthly conversion rates per referral source.

Trials and tier changes are aggregated to one row of flags per account and month, then
counted per source. Each account has one source, so the counts are additive across sources,
and trials are never joined to upgrades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, explode, lit, when

from subtide.functions.dates import month_start
from subtide.functions.numeric import safe_divide, round_half_up, sums
from subtide.operators.conversion.events import tier_changes
from subtide.operators.revenue.terms import is_paid
from subtide.runtime import union_by_name

OVERALL = "Overall"
UNKNOWN_SOURCE = "Unknown"


def conversion_counts(
    subscriptions: DataFrame, accounts: DataFrame, months: DataFrame
) -> DataFrame:
    """Count accounts with trial starts, conversions and tier changes, per referral source and month in ``months``."""
    from_basic = col("previous_tier") == "Basic"
    from_pro = col("previous_tier") == "Pro"
    flags = (
        union_by_name(
            [
                subscriptions.select("account_id", "start_date", "is_trial"),
                tier_changes(subscriptions),
            ]
        )
        .groupBy("account_id", month_start("start_date").alias("month_start"))
        .agg(
            bool_or("is_trial").alias("trial_starts"),
            (bool_or("is_trial") & bool_or(is_paid())).alias("trial_conversions"),
            bool_or(from_basic).alias("basic_tier_accounts"),
            bool_or(from_pro).alias("pro_tier_accounts"),
            bool_or(from_basic | from_pro).alias("lower_tier_accounts"),
            bool_or(from_basic & col("is_upgrade")).alias("basic_to_higher_upgrades"),
            bool_or(from_pro & col("is_upgrade")).alias("pro_to_enterprise_upgrades"),
            bool_or("is_upgrade").alias("tier_upgrades"),
        )
    )
    return (
        flags.filter(col("trial_starts") | col("lower_tier_accounts"))
        .join(accounts.select("account_id", "referral_source"), "account_id")
        .groupBy("month_start", "referral_source")
        .agg(
            *[
                count_if(name).alias(name)
                for name in flags.drop("account_id", "month_start").columns
            ]
        )
        .join(months, "month_start", "left_semi")
    )


def _rate(numerator: Column | str, denominator: Column | str) -> Column:
    return round_half_up(safe_divide(numerator, denominator), 4)


def conversion_metrics(counts: DataFrame) -> DataFrame:
    """Compute monthly trial and tier conversion metrics, overall and per referral source.

    Accounts with a null source count only toward the overall row. Sources with tier changes but
    no trials in a month are grouped into one row with a null label.
    """
    source = col("referral_source")
    totals = (
        counts.withColumn("is_overall", explode(lit([True, False])))
        .filter(col("is_overall") | source.isNotNull())
        .withColumn(
            "label",
            when(col("is_overall"), OVERALL).when(col("trial_starts") > 0, source),
        )
        .groupBy("month_start", "is_overall", "label")
        .agg(*sums(*counts.drop("month_start", "referral_source").columns))
    )
    upgrades = col("basic_to_higher_upgrades") + col("pro_to_enterprise_upgrades")
    eligible_accounts = col("basic_tier_accounts") + col("pro_tier_accounts")
    return totals.select(
        "month_start",
        col("label").alias("overall_or_referral_source"),
        "trial_starts",
        "trial_conversions",
        _rate("trial_conversions", "trial_starts").alias(
            "trial_to_paid_conversion_rate"
        ),
        "basic_tier_accounts",
        "pro_tier_accounts",
        "basic_to_higher_upgrades",
        "pro_to_enterprise_upgrades",
        upgrades.alias("total_tier_upgrades"),
        _rate(upgrades, eligible_accounts).alias(
            "lower_to_higher_tier_conversion_rate"
        ),
    )


def conversion_by_referral_source(counts: DataFrame, months: DataFrame) -> DataFrame:
    """Compute trial conversion and upgrade rates for each month and referral source with a trial.

    Null sources are labelled "Unknown", as is the single placeholder row for a month with no trials.
    Tier changes for other sources with no trials in that month are not reported.
    """
    totals = (
        union_by_name([counts, months])
        .fillna(UNKNOWN_SOURCE, "referral_source")
        .groupBy("month_start", "referral_source")
        .agg(
            *sums(
                "trial_starts",
                "trial_conversions",
                "lower_tier_accounts",
                "tier_upgrades",
            )
        )
        .fillna(0)
        .withColumn(
            "month_trials",
            F.sum("trial_starts").over(Window.partitionBy("month_start")),
        )
    )
    is_placeholder = (col("month_trials") == 0) & (
        col("referral_source") == UNKNOWN_SOURCE
    )
    return totals.filter((col("trial_starts") > 0) | is_placeholder).select(
        "month_start",
        "referral_source",
        "trial_starts",
        "trial_conversions",
        _rate("trial_conversions", "trial_starts").alias(
            "trial_to_paid_conversion_rate"
        ),
        "lower_tier_accounts",
        "tier_upgrades",
        _rate("tier_upgrades", "lower_tier_accounts").alias(
            "lower_to_higher_tier_conversion_rate"
        ),
    )
