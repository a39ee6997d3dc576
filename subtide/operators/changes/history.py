"""Subscription version history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from subtide.functions.dates import utc_instant_sql
from subtide.functions.skew import with_window_columns
from subtide.runtime import union_by_name


def subscription_history(subscriptions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per subscription version, valid from its update until the next update or deletion.

    The initial snapshot row is version 1 and has a null ``valid_from``. Redelivered updates are deduplicated.
    """
    initial_snapshot = subscriptions.withColumn("is_deleted", lit(False))
    changed_at = expr(utc_instant_sql("changed_at"))
    versions = with_window_columns(
        union_by_name([initial_snapshot, updates.distinct()]),
        ["subscription_id"],
        ["changed_at", "update_id"],
        following={"valid_to": changed_at},
        counted={"version": ~col("is_deleted")},
        like=updates,
    )
    return versions.filter(~col("is_deleted")).select(
        *subscriptions.columns,
        col("version").cast("int"),
        changed_at.alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
