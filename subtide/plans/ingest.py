"""Ingestion jobs for the CRM dump and the subscription change data capture (CDC) feed."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from subtide.business import DEFAULT_AS_OF
from subtide.operators.changes import history
from subtide.operators.changes.merge import SubscriptionStore
from subtide.operators.changes.snapshot import refresh_mrr_snapshot
from subtide.operators.quality.profile import profile_tables
from subtide.plans.models import Relations
from subtide.runtime import run_in_parallel, materialize, union_by_name
from subtide.sources import files
from subtide.sources.crm import read_table, table_path
from subtide.sources.dump import FILE_NAME_COLUMN, CORRUPT_RECORD_COLUMN, read_dump
from subtide.sources.schemas import CRM_TABLES
from subtide.sources.target import Target

log = logging.getLogger(__name__)

REJECTS_TABLE = "rejected_records"


def load_dump(
    spark: SparkSession, dump: str, target: str, line_end: str = "\n"
) -> DataFrame:
    """Load the CRM's CSV dump into the five raw tables in ``target``, and profile their columns.

    All tables are staged before any is replaced, so an invalid header or a failed write leaves the
    existing tables intact. Malformed records are quarantined in the ``rejected_records`` table.
    """
    destination = Target(spark, target)

    def parse_table(table: str) -> DataFrame:
        return materialize(read_dump(spark, dump, table, line_end), table).withColumn(
            "table_name", lit(table)
        )

    def promote_table(table: str, staging_path: str) -> DataFrame:
        destination.switch(table, staging_path, table_path(target, table))
        return spark.read.schema(output_dfs[table].schema).parquet(
            table_path(target, table)
        )

    parsed_dfs = dict(zip(CRM_TABLES, run_in_parallel(spark, parse_table, CRM_TABLES)))
    is_rejected = col(CORRUPT_RECORD_COLUMN).isNotNull()
    output_dfs = {
        table: df.filter(~is_rejected).select(*CRM_TABLES[table])
        for table, df in parsed_dfs.items()
    }
    output_dfs[REJECTS_TABLE] = union_by_name(
        df.filter(is_rejected).select(
            "table_name", FILE_NAME_COLUMN, CORRUPT_RECORD_COLUMN
        )
        for df in parsed_dfs.values()
    )
    staging_paths = run_in_parallel(
        spark, lambda table: destination.stage(table, output_dfs[table]), output_dfs
    )
    loaded_dfs = dict(zip(output_dfs, map(promote_table, output_dfs, staging_paths)))
    if rejected_count := loaded_dfs.pop(REJECTS_TABLE).count():
        log.warning(
            "%d records did not parse; see %s",
            rejected_count,
            table_path(target, REJECTS_TABLE),
        )
    return profile_tables(loaded_dfs)


def _split_into_batches(updates: DataFrame, loads: int) -> Iterator[DataFrame]:
    """Split a backlog of updates into equal date ranges, so an interrupted run loses at most one batch of work."""
    change_date = col("changed_at").cast("date")
    min_date, max_date = updates.agg(F.min(change_date), F.max(change_date)).first()
    if min_date is None:
        return
    interval = timedelta(days=(max_date - min_date).days // loads + 1)
    for i in range(loads):
        if min_date + i * interval <= max_date:
            yield updates.filter(
                (change_date >= min_date + i * interval)
                & (change_date < min_date + (i + 1) * interval)
            )


def _open_subscription_store(
    spark: SparkSession, source: str, location: str
) -> SubscriptionStore:
    store = SubscriptionStore(spark, files.join(location, "current_subscriptions"))
    store.start_from(read_table(spark, source, "subscriptions"))
    return store


def merge_subscription_updates(
    spark: SparkSession, source: str, target: str | None = None, loads: int = 2
) -> DataFrame:
    """Merge CDC inserts, updates and deletes into the subscription store and return the current subscriptions.

    The first run on a target seeds the store with the dump's subscriptions. Runs are idempotent.
    """
    store = _open_subscription_store(spark, source, Target(spark, target).location)
    for batch in _split_into_batches(
        read_table(spark, source, "subscription_updates"), loads
    ):
        store.merge(batch)
    return store.subscriptions()


def refresh_mrr_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally refresh the stored MRR snapshot from the CDC feed and return it."""
    location = Target(spark, target).location
    store = _open_subscription_store(spark, source, location)
    snapshot_path = files.join(location, "current_mrr_snapshot")
    refresh_mrr_snapshot(store, snapshot_path, as_of)
    store.merge(read_table(spark, source, "subscription_updates"))
    return refresh_mrr_snapshot(store, snapshot_path, as_of).read()


def subscription_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history: one row per subscription version with its validity interval."""
    versions = Relations(spark, source).apply(
        history.subscription_history, "subscriptions", "subscription_updates"
    )
    return Target(spark, target).overwrite_table("subscription_history", versions)
