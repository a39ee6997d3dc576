"""Keyed tables and the effect of the change feed on stored subscriptions and the MRR snapshot."""

import random
from pathlib import Path

import pytest
from subtide.operators.changes.history import subscription_history
from subtide.operators.revenue.terms import mrr_snapshot, priced_terms
from subtide.plans import ingest
from subtide.sources.crm import read_table
from tests.support import assert_results_equal, run_reference_query, collect_sorted_rows
from tests.tables import make_source_df, make_subscription


def update(update_id: int, day: int, row: dict) -> dict:
    return {
        "update_id": update_id,
        "changed_at": f"2025-01-{day:02d}",
        "is_deleted": len(row) == 1,
    } | row


@pytest.mark.parametrize(
    "job", [ingest.merge_subscription_updates, ingest.refresh_mrr_incremental]
)
def test_applying_change_feed_is_idempotent(spark, small_sample, tmp_path, job):
    job(spark, small_sample, str(tmp_path))
    assert_results_equal(
        job(spark, small_sample, str(tmp_path)),
        run_reference_query(small_sample, job.__name__),
    )


def test_history_version_numbers_continue_after_delete(spark):
    row = make_subscription("S1", "A", "2024-01-01")
    updates = [
        update(3, 8, row),
        update(2, 5, {"subscription_id": "S1"}),
        update(1, 5, row),
        update(1, 5, row),
    ]
    history_df = subscription_history(
        make_source_df(spark, "subscriptions", [row]),
        make_source_df(spark, "subscription_updates", updates),
    )
    periods = collect_sorted_rows(
        history_df, "version", "valid_from", "valid_to", "is_current"
    )
    actual = [
        (version, start and start.day, end and end.day, is_current)
        for version, start, end, is_current in periods
    ]
    assert actual == [(1, None, 5, False), (2, 5, 5, False), (3, 8, None, True)]
