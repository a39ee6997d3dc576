"""Account conversion funnel from signup to first upgrade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, datediff, when

from subtide.functions.dates import month_start
from subtide.functions.numeric import safe_divide
from subtide.operators.revenue.terms import is_paid


def _account_milestones(subscriptions: DataFrame) -> DataFrame:
    """Return each account's first trial date, and its first paid start and latest flagged upgrade on or after it."""
    start_date = col("start_date")
    daily_flags = (
        subscriptions.dropna(subset=["account_id", "start_date", "is_trial"])
        .groupBy("account_id", "start_date")
        .agg(
            bool_or("is_trial").alias("tries"),
            bool_or(is_paid()).alias("pays"),
            bool_or(is_paid() & col("upgrade_flag")).alias("upgrades"),
        )
    )
    return (
        daily_flags.withColumn(
            "trial_date",
            F.min(when(col("tries"), start_date)).over(
                Window.partitionBy("account_id")
            ),
        )
        .filter(start_date >= col("trial_date"))
        .groupBy("account_id", "trial_date")
        .agg(
            F.min(when(col("pays"), start_date)).alias("paid_date"),
            F.max(when(col("upgrades"), start_date)).alias("upgrade_date"),
        )
    )


def conversion_funnel(subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count the accounts that reach the trial, paid and upgrade stages, per signup month and referral source.

    Unlike the monthly rates, the funnel requires stages to occur in order and allows them to span months.
    """
    return (
        accounts.join(_account_milestones(subscriptions), "account_id", "left")
        .groupBy(month_start("signup_date").alias("signup_month"), "referral_source")
        .agg(
            count("*").alias("signed_up"),
            count("trial_date").alias("trialled"),
            count("paid_date").alias("converted"),
            count_if(col("upgrade_date") > col("paid_date")).alias("upgraded"),
            safe_divide(count("paid_date"), count("trial_date")).alias(
                "conversion_rate"
            ),
            avg(datediff("paid_date", "trial_date")).alias("avg_days_to_convert"),
        )
    )
