"""Streaming revenue metrics computed from the subscription change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from subtide.functions.numeric import AMOUNT_DECIMAL_TYPE, zero_if_null, sums
from subtide.operators.changes.merge import SubscriptionStore
from subtide.operators.revenue.terms import is_paid, monthly_price
from subtide.runtime import union_by_name
from subtide.sources import files
from subtide.streaming.job import RETAINED_VERSIONS, StreamJob, open_job_table


def _contributions(subscriptions: DataFrame, sign: int) -> DataFrame:
    """Return each active paid subscription's contribution to its tier totals, negated when ``sign`` is -1."""
    return subscriptions.filter(is_paid() & col("end_date").isNull()).select(
        "plan_tier",
        lit(sign).alias("running_subscriptions"),
        (zero_if_null("seats").cast("long") * sign).alias("total_seats"),
        (zero_if_null(monthly_price()) * sign).cast(AMOUNT_DECIMAL_TYPE).alias("mrr"),
    )


def _sum_by_tier(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("plan_tier").agg(
        *sums("running_subscriptions", "total_seats", "mrr")
    )


def live_mrr(updates: DataFrame, subscriptions: DataFrame, location: str) -> StreamJob:
    """Maintain the count, seats and MRR of active paid subscriptions per plan tier.

    ``subscriptions`` is the initial snapshot. Each batch is merged into the stored subscriptions,
    and the totals are adjusted by the delta between the old and new versions of the changed rows.
    """
    spark = updates.sparkSession
    store = SubscriptionStore(
        spark, files.join(location, "subscriptions"), RETAINED_VERSIONS
    )
    store.start_from(subscriptions)
    totals_table = open_job_table(
        spark,
        location,
        "totals",
        _sum_by_tier(_contributions(subscriptions, 1)).schema,
        ["plan_tier"],
    )
    if totals_table.version() is None:
        totals_table.create(_sum_by_tier(_contributions(store.subscriptions(0), 1)))

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        store.merge(batch_df, version)
        changed_ids = store.changed_ids(version - 1, version)
        before_df = store.subscriptions(version - 1, changed_ids)
        after_df = store.written_by(version)
        totals_and_deltas = union_by_name(
            [
                totals_table.read(version - 1),
                _contributions(before_df, -1),
                _contributions(after_df, 1),
            ]
        )
        totals_table.commit(
            version,
            _sum_by_tier(totals_and_deltas),
            removed="running_subscriptions = 0",
        )

    return StreamJob(
        updates,
        location,
        apply_batch,
        lambda: totals_table.read().withColumn("mrr", col("mrr").cast("double")),
    )
