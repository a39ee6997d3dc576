"""Entitlement checks for product usage outside subscription terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_date, when

from subtide.functions.numeric import is_true, zero_if_null, sums
from subtide.runtime import union_by_name

# Sentinel end date, in days since the epoch, for open-ended subscriptions.
_OPEN_END = 2**31 - 1


def usage_without_subscription(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return accounts with usage events dated outside the term of the subscription they reference.

    Such an event is misbooked if another of the account's subscriptions, including trials, covers its date, and
    uncovered otherwise. Start and end dates are inclusive; a term with a null start date covers nothing.

    Usage dates and term start dates form one timeline per account, with at most one row per day. A day is covered
    if it is on or before the running maximum end date, which avoids joining each event to all of its account's terms.
    """
    terms = subscriptions.filter(col("account_id").isNotNull()).select(
        "subscription_id",
        "account_id",
        "start_date",
        coalesce(unix_date("end_date"), lit(_OPEN_END)).alias("last_day"),
    )
    is_in_term = is_true(
        (col("start_date") <= col("day")) & (unix_date("day") <= col("last_day"))
    )
    daily_usage = (
        usage.filter(col("usage_date").isNotNull())
        .groupBy("subscription_id", col("usage_date").alias("day"))
        .agg(count("*").alias("events"), F.sum("usage_duration_secs").alias("secs"))
        .join(terms, "subscription_id")
        .select(
            "account_id",
            "day",
            "events",
            "secs",
            when(~is_in_term, col("events")).alias("strays"),
        )
    )
    term_starts = terms.select(
        "account_id", col("start_date").alias("day"), "last_day"
    ).dropna(subset="day")
    running_max_end = F.max("last_day").over(
        Window.partitionBy("account_id").orderBy("day")
    )
    is_uncovered = col("events").isNotNull() & ~col("is_covered")
    uncovered_day = when(is_uncovered, col("day"))
    return (
        union_by_name([daily_usage, term_starts])
        .groupBy("account_id", "day")
        .agg(*sums("events", "secs", "strays"), F.max("last_day").alias("last_day"))
        .withColumn("is_covered", is_true(unix_date("day") <= running_max_end))
        .groupBy("account_id")
        .agg(
            F.sum("events").alias("usage_events"),
            zero_if_null(F.sum(when(col("is_covered"), col("strays")))).alias(
                "misbooked_events"
            ),
            zero_if_null(F.sum(when(is_uncovered, col("events")))).alias(
                "uncovered_events"
            ),
            count(uncovered_day).alias("uncovered_days"),
            zero_if_null(F.sum(when(is_uncovered, col("secs")))).alias(
                "uncovered_secs"
            ),
            F.min(uncovered_day).alias("first_uncovered_date"),
            F.max(uncovered_day).alias("last_uncovered_date"),
        )
        .filter("misbooked_events + uncovered_events > 0")
    )
