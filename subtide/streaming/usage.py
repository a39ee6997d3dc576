"""Streaming jobs for usage events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, first, lit, xxhash64

from subtide.functions.numeric import zero_if_null, sums
from subtide.functions.skew import salted_join
from subtide.operators.product.usage import customer_statuses
from subtide.runtime import materialize, union_by_name
from subtide.streaming.job import StreamJob, aggregate_with_new_flag, open_job_table

_DAILY_KEYS = ["usage_date", "feature_name", "customer_status"]
_MEASURE_COLUMNS = ["usage_count", "usage_duration_secs", "error_count"]
_DAILY_SCHEMA = (
    "usage_date date, feature_name string, customer_status string, "
    "usage_events bigint, usage_count bigint, usage_duration_secs bigint, error_count bigint"
)


def staged_usage(usage: DataFrame, location: str) -> StreamJob:
    """Stage usage events as they arrive, permanently deleting any event whose ID appears more than once."""
    staging_table = open_job_table(
        usage.sparkSession, location, "staged", usage.schema, ["usage_id"]
    )
    usage_by_id = (
        usage.filter(col("usage_id").isNotNull())
        .groupBy("usage_id")
        .agg(
            count("*").alias("copies"),
            *[first(name).alias(name) for name in usage.drop("usage_id").columns],
        )
    )
    return StreamJob(
        usage_by_id,
        location,
        lambda batch_df, version: staging_table.commit(version, batch_df, "copies > 1"),
        staging_table.read,
    )


def daily_feature_usage(
    usage: DataFrame, subscriptions: DataFrame, accounts: DataFrame, location: str
) -> StreamJob:
    """Maintain daily usage and error totals per feature and customer status.

    Exact duplicate rows are counted once. Each subscription's customer status is looked up when the
    job starts, and each batch adds its new rows to the stored daily totals.
    """
    totals_table = open_job_table(
        usage.sparkSession, location, "totals", _DAILY_SCHEMA, _DAILY_KEYS
    )
    enriched_subscriptions = salted_join(
        subscriptions,
        customer_statuses(accounts),
        ["account_id"],
        left_id="subscription_id",
    )
    status_lookup = materialize(
        enriched_subscriptions.select("subscription_id", "customer_status"), "statuses"
    )
    valid_usage = usage.dropna(subset=["usage_id", "usage_date", "subscription_id"])
    deduplicated_usage = (
        aggregate_with_new_flag(valid_usage, usage.columns)
        .filter("is_new")
        .withColumn("row_hash", xxhash64(*usage.columns))
        .drop("usage_id")
    )

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        increments = salted_join(
            batch_df, status_lookup, ["subscription_id"], left_id="row_hash"
        ).select(
            *_DAILY_KEYS,
            lit(1).alias("usage_events"),
            *[zero_if_null(name).alias(name) for name in _MEASURE_COLUMNS],
            "is_new",
        )
        daily_totals = (
            union_by_name([totals_table.read(version - 1), increments])
            .groupBy(*_DAILY_KEYS)
            .agg(
                *sums("usage_events", *_MEASURE_COLUMNS),
                bool_or("is_new").alias("is_touched"),
            )
        )
        totals_table.commit(version, daily_totals.filter("is_touched"))

    return StreamJob(deduplicated_usage, location, apply_batch, totals_table.read)
