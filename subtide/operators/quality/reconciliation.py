"""Reconciliation of ended subscriptions against churn events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    greatest,
    inline,
    last,
    least,
    lit,
    struct,
    when,
)

from subtide.functions.numeric import zero_if_null
from subtide.functions.skew import salted_join
from subtide.runtime import union_by_name

MATCH = "MATCH"
NO_CHURN_RECORD = "NO_CHURN_RECORD"
DATE_MISMATCH = "DATE_MISMATCH"

# Join keys for matching ended subscriptions to churn events.
ENDING_JOIN_KEYS = ["account_id", "subscription_end_date"]


def get_ended_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return subscriptions with an end date, including trials and future end dates."""
    return subscriptions.filter(col("end_date").isNotNull()).withColumnRenamed(
        "end_date", "subscription_end_date"
    )


def get_keyed_churn_events(churn_events: DataFrame) -> DataFrame:
    """Return churn events keyed by ``ENDING_JOIN_KEYS``, dropping those with a null account or date."""
    return churn_events.select(
        "churn_event_id", "account_id", col("churn_date").alias("subscription_end_date")
    ).dropna(subset=ENDING_JOIN_KEYS)


def match_status_label(is_matched: Column) -> Column:
    """Return the same-day match status of an ended subscription."""
    return (
        when(is_matched, MATCH).otherwise(NO_CHURN_RECORD).alias("data_quality_issue")
    )


def reconcile_endings(subscriptions: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Left join each ended subscription to all of its account's churn events on the end date."""
    joined = salted_join(
        get_ended_subscriptions(subscriptions),
        get_keyed_churn_events(churn_events),
        ENDING_JOIN_KEYS,
        "left",
        left_id="subscription_id",
        right_id="churn_event_id",
    )
    return joined.select(
        "account_id",
        "subscription_id",
        "churn_event_id",
        "subscription_end_date",
        "plan_tier",
        "seats",
        match_status_label(col("churn_event_id").isNotNull()),
    )


def reconcile_endings_nearest(
    subscriptions: DataFrame, churn_events: DataFrame
) -> DataFrame:
    """Match each ended subscription to its account's nearest churn event to detect date mismatches.

    Ties go to the earlier date, then the smaller ID. Backward and forward window passes over one row
    per account and day avoid joining each subscription to all of its account's events.
    """
    ended = get_ended_subscriptions(subscriptions)
    day = col("subscription_end_date")
    days = (
        union_by_name(
            [
                ended.select(*ENDING_JOIN_KEYS).dropna(),
                get_keyed_churn_events(churn_events),
            ]
        )
        .groupBy(*ENDING_JOIN_KEYS)
        .agg(F.min("churn_event_id").alias("churn_event_id"))
        .withColumn(
            "event",
            when(
                col("churn_event_id").isNotNull(),
                struct(day.alias("churn_date"), "churn_event_id"),
            ),
        )
    )

    def find_nearest(sort_order: Column) -> Column:
        window = (
            Window.partitionBy("account_id")
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        event = last("event", ignorenulls=True).over(window)
        distance = F.abs(datediff(event["churn_date"], day))
        return when(
            event.isNotNull(), struct(distance.alias("distance"), event.alias("event"))
        )

    nearest = days.select(
        *ENDING_JOIN_KEYS,
        least(find_nearest(day.asc()), find_nearest(day.desc()))["event"].alias(
            "nearest"
        ),
    )
    day_offset = datediff("nearest.churn_date", day)
    issue = (
        when(day_offset == 0, MATCH)
        .when(day_offset != 0, DATE_MISMATCH)
        .otherwise(NO_CHURN_RECORD)
    )
    return salted_join(
        ended, nearest, ENDING_JOIN_KEYS, "left", left_id="subscription_id"
    ).select(
        "subscription_id",
        *ENDING_JOIN_KEYS,
        "nearest.churn_event_id",
        "nearest.churn_date",
        day_offset.alias("days_off"),
        issue.alias("data_quality_issue"),
    )


def reconciliation_summary(
    subscriptions: DataFrame, churn_events: DataFrame
) -> DataFrame:
    """Return three summary rows that share the same three count columns.

    SUBSCRIPTION_DATA counts total, ended and active subscriptions, and CHURN_DATA counts all churn events.
    DATA_QUALITY_ISSUES counts the rows of ``reconcile_endings``, those without a churn record, and
    date mismatches (always zero with same-day matching). These are derived from subscription and
    event counts per account and day, without running the join.
    """
    daily_counts = (
        union_by_name(
            [
                subscriptions.select(
                    "account_id",
                    col("end_date").alias("day"),
                    lit(False).alias("is_event"),
                ),
                churn_events.select(
                    "account_id",
                    col("churn_date").alias("day"),
                    lit(True).alias("is_event"),
                ),
            ]
        )
        .groupBy("account_id", "day")
        .agg(
            count_if(~col("is_event")).alias("terms"),
            count_if("is_event").alias("events"),
        )
    )
    total, zero = col("terms"), lit(0)
    ended = when(col("day").isNotNull(), total).otherwise(0)
    matches = when(col("account_id").isNotNull(), col("events")).otherwise(0)

    def summarize(analysis_type: str, *counts: Column) -> Column:
        names = ("total_subscriptions", "ended_subscriptions", "active_subscriptions")
        agg_exprs = [
            zero_if_null(F.sum(count)).alias(name)
            for name, count in zip(names, counts, strict=True)
        ]
        return struct(lit(analysis_type).alias("analysis_type"), *agg_exprs)

    summary_rows = array(
        summarize("SUBSCRIPTION_DATA", total, ended, total - ended),
        summarize("CHURN_DATA", col("events"), zero, zero),
        summarize(
            "DATA_QUALITY_ISSUES",
            ended * greatest(matches, lit(1)),
            when(matches == 0, ended),
            zero,
        ),
    )
    return daily_counts.agg(summary_rows.alias("rows")).select(inline("rows"))
