"""Streaming reconciliation of ended subscriptions against churn events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from subtide.functions.numeric import sums
from subtide.functions.skew import salted_join
from subtide.operators.quality.reconciliation import (
    ENDING_JOIN_KEYS,
    get_ended_subscriptions,
    get_keyed_churn_events,
    match_status_label,
)
from subtide.runtime import union_by_name
from subtide.streaming.job import StreamJob, open_job_table

_DAILY_EVENTS_SCHEMA = (
    "account_id string, subscription_end_date date, matching_events bigint"
)
_STATUS_SCHEMA = (
    f"subscription_id string, {_DAILY_EVENTS_SCHEMA}, data_quality_issue string"
)


def ending_statuses(
    subscriptions: DataFrame, churn_events: DataFrame, location: str
) -> StreamJob:
    """Maintain the count of same-day churn events for each ended subscription, regardless of arrival order.

    Events are stored as counts per account and day. Newly ended subscriptions are joined to these counts,
    and a changed count updates the stored subscriptions for that account and day. Unlike a stream-stream
    outer join, this emits each ended subscription immediately and needs no watermark on late events.
    """
    spark = subscriptions.sparkSession
    counts_table = open_job_table(
        spark, location, "event_counts", _DAILY_EVENTS_SCHEMA, ENDING_JOIN_KEYS
    )
    status_keys = ["subscription_id", *ENDING_JOIN_KEYS]
    status_table = open_job_table(
        spark,
        location,
        "statuses",
        _STATUS_SCHEMA,
        status_keys,
        lookup=ENDING_JOIN_KEYS,
    )

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        event_keys = batch_df.filter(col("churn_event_id").isNotNull()).select(
            *ENDING_JOIN_KEYS
        )
        batch_counts = event_keys.groupBy(*ENDING_JOIN_KEYS).agg(
            count("*").alias("matching_events")
        )
        combined_counts = union_by_name(
            [counts_table.read(version - 1, among=event_keys.distinct()), batch_counts]
        )
        counts_table.commit(
            version,
            combined_counts.groupBy(*ENDING_JOIN_KEYS).agg(*sums("matching_events")),
        )

        new_endings = batch_df.filter(col("subscription_id").isNotNull()).select(
            *status_keys
        )
        current_counts = counts_table.read(
            version, among=new_endings.select(*ENDING_JOIN_KEYS).distinct()
        )
        existing_endings = status_table.read(
            version - 1, among=event_keys.distinct()
        ).select(*status_keys)
        upserts = union_by_name(
            [
                salted_join(
                    new_endings,
                    current_counts,
                    ENDING_JOIN_KEYS,
                    "left",
                    left_id="subscription_id",
                ),
                salted_join(
                    existing_endings,
                    counts_table.changes(version - 1, version),
                    ENDING_JOIN_KEYS,
                    left_id="subscription_id",
                ),
            ]
        )
        status_table.commit(
            version,
            upserts.fillna(0).select(
                "*", match_status_label(col("matching_events") > 0)
            ),
        )

    input_stream = union_by_name(
        [
            get_ended_subscriptions(subscriptions).select(*status_keys),
            get_keyed_churn_events(churn_events),
        ]
    )
    return StreamJob(input_stream, location, apply_batch, status_table.read)
