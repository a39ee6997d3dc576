"""Trial and tier change events used to compute conversion rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, nullif, when

from subtide.business import TIERS
from subtide.functions.dates import month_start
from subtide.functions.numeric import is_true
from subtide.functions.skew import salted_join, estimate_key_counts, with_window_columns
from subtide.operators.revenue.terms import is_paid


def _tier_rank(tier_col: str) -> Column:
    return nullif(array_position(lit(list(TIERS)), col(tier_col)), lit(0))


def _flagged_upgrades(subscriptions: DataFrame) -> DataFrame:
    flagged = subscriptions.filter(
        is_paid() & col("upgrade_flag") & col("account_id").isNotNull()
    )
    return flagged.select(
        "subscription_id",
        "account_id",
        "start_date",
        col("plan_tier").alias("current_tier"),
    )


def tier_changes(subscriptions: DataFrame) -> DataFrame:
    """Return each paid subscription flagged as an upgrade, with the tier of the account's previous flagged upgrade."""
    with_previous_tier = with_window_columns(
        _flagged_upgrades(subscriptions),
        ["account_id"],
        ["start_date", "subscription_id"],
        previous={"previous_tier": col("current_tier")},
    )
    return with_previous_tier.withColumn(
        "is_upgrade", is_true(_tier_rank("previous_tier") < _tier_rank("current_tier"))
    )


def tier_upgrades(subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the flagged upgrades of known accounts, with ``is_upgrade`` marking actual moves to a higher tier."""
    with_referral_source = salted_join(
        tier_changes(subscriptions),
        accounts.select("account_id", "referral_source"),
        ["account_id"],
        left_id="subscription_id",
        left_sizes=estimate_key_counts(
            _flagged_upgrades(subscriptions), ["account_id"]
        ),
    )
    return with_referral_source.select(
        "subscription_id",
        month_start("start_date").alias("upgrade_month"),
        "referral_source",
        "account_id",
        "previous_tier",
        "current_tier",
        "is_upgrade",
    )


def trial_conversions(subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per known account and trial start month, with the first paid start date in that month.

    The paid start may precede the trial. ``first_paid_tier`` is the alphabetically first paid tier.
    """
    start_date = col("start_date")
    account_months = subscriptions.groupBy(
        month_start(start_date).alias("conversion_month"), "account_id"
    ).agg(
        F.min(when(col("is_trial"), start_date)).alias("trial_start_date"),
        F.min(when(is_paid(), start_date)).alias("paid_start_date"),
        F.min(when(is_paid(), col("plan_tier"))).alias("first_paid_tier"),
    )
    return (
        account_months.filter(col("trial_start_date").isNotNull())
        .join(accounts.select("account_id", "referral_source"), "account_id")
        .select(
            "conversion_month",
            "referral_source",
            *account_months.drop("conversion_month").columns,
        )
    )
