"""Incremental refresh of the stored MRR snapshot from subscription changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, sequence

from subtide.operators.calendar.spines import last_reported_month
from subtide.operators.changes.merge import SubscriptionStore
from subtide.operators.revenue.terms import (
    mrr_month_key,
    mrr_snapshot,
    priced_terms,
    select_snapshot_columns,
    build_priced_terms,
)
from subtide.runtime import union_by_name
from subtide.sources.keyed_table import KeyedTable

_KEYS = ["subscription_id", "month_start"]


def _get_horizon_month(subscriptions: DataFrame, as_of: date) -> int:
    return (
        subscriptions.sparkSession.range(1)
        .select(last_reported_month(subscriptions, as_of))
        .first()[0]
    )


def _subscription_change_rows(
    before: DataFrame, after: DataFrame, old_horizon: int, new_horizon: int
) -> DataFrame:
    """Return upserts for changed subscriptions and deletes for the months they no longer cover."""
    old_keys = mrr_snapshot(build_priced_terms(before, lit(old_horizon))).select(*_KEYS)
    upserts = mrr_snapshot(build_priced_terms(after, lit(new_horizon))).withColumn(
        "removed", lit(False)
    )
    return upserts.join(old_keys, _KEYS, "full").fillna({"removed": True})


def _horizon_change_rows(
    open_ended: DataFrame, old_horizon: int, new_horizon: int
) -> DataFrame:
    """Return the monthly rows to insert or delete for unchanged open-ended subscriptions when the horizon moves."""
    min_horizon, max_horizon = sorted((old_horizon, new_horizon))
    months = sequence(greatest("first_month", lit(min_horizon + 1)), lit(max_horizon))
    df = select_snapshot_columns(
        build_priced_terms(open_ended, lit(max_horizon)).withColumn(
            "month", explode(months)
        )
    )
    return df.withColumn("removed", lit(new_horizon < old_horizon))


def refresh_mrr_snapshot(
    store: SubscriptionStore, location: str, as_of: date
) -> KeyedTable:
    """Refresh the snapshot at ``location`` to the latest version of the subscriptions table.

    The first call writes the full snapshot. Later calls recompute only the subscriptions changed
    since the last refresh. If the latest end date has moved to another month, they also add or
    remove the trailing months of open-ended subscriptions. The snapshot's version matches its
    source version, so the refresh is idempotent and safe to retry after an interruption.
    """
    latest_version = store.table.version()
    if latest_version is None:
        raise ValueError(
            "the subscription store is empty; give it a starting table first"
        )
    current = store.subscriptions(latest_version)
    full_snapshot = mrr_snapshot(priced_terms(current, as_of))
    layout = {
        "lookup": ["subscription_id"],
        "derived": {"mrr_month_key": mrr_month_key()},
        "is_clustered": True,
    }
    snapshot = KeyedTable(
        current.sparkSession, location, full_snapshot.schema, _KEYS, **layout
    )
    snapshot.create(full_snapshot, latest_version)
    snapshot_version = snapshot.version()
    if snapshot_version == latest_version:
        return snapshot

    changed_ids = store.changed_ids(snapshot_version, latest_version)
    horizons = _get_horizon_month(
        store.subscriptions(snapshot_version), as_of
    ), _get_horizon_month(current, as_of)
    changes = [
        _subscription_change_rows(
            store.subscriptions(snapshot_version, changed_ids),
            store.subscriptions(latest_version, changed_ids),
            *horizons,
        )
    ]
    if horizons[0] != horizons[1]:
        open_ended = current.filter(col("end_date").isNull()).join(
            changed_ids, "subscription_id", "left_anti"
        )
        changes.append(_horizon_change_rows(open_ended, *horizons))
    snapshot.commit(latest_version, union_by_name(changes), removed="removed")
    return snapshot
