"""Full reports tested on small synthetic datasets, with expected values hand-calculated from each report's rules."""

from datetime import date
from itertools import combinations

import numpy as np
import pytest

from subtide.operators.product import bundles
from subtide.plans import product
from subtide.runtime import create_literal_df
from tests.support import collect_sorted_rows

JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE, JULY, AUGUST, SEPTEMBER = (
    date(2024, month, 1) for month in range(1, 10)
)


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts keyed by column name, generating a sequential ID for the first column."""
    return [
        dict(zip(columns.split(), (f"id{index}", *row), strict=True))
        for index, row in enumerate(rows)
    ]


def make_accounts(columns: str = "", **rows: tuple) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True), account_id=account_id)
        for account_id, row in rows.items()
    ]


def assert_rows(result, columns: str, *expected: tuple) -> None:
    assert collect_sorted_rows(result, *columns.split()) == [
        pytest.approx(row) for row in expected
    ]


def test_candidate_triples_are_pruned_by_frequent_pairs(spark, monkeypatch):
    usage_matrix = np.random.default_rng(1).random((1000, 300)).argsort(axis=0) < 120
    usage_matrix[:, 1:4] = usage_matrix[:, :1]
    rows = [
        (f"A{account}", f"f{feature:03d}", "retained")
        for account, feature in np.argwhere(usage_matrix)
    ]
    captured_candidates = []
    original_count_bundles = bundles.count_bundles
    monkeypatch.setattr(
        bundles,
        "count_bundles",
        lambda *args: captured_candidates.append(args[-1])
        or original_count_bundles(*args),
    )
    usage_df = create_literal_df(
        spark, rows, "account_id string, feature_name string, customer_status string"
    )
    bundles_df = bundles.feature_bundles(usage_df)
    pairs, triples = captured_candidates
    assert len(pairs) == 300 * 299 / 2 and sorted(map(tuple, triples)) == list(
        combinations(range(4), 3)
    )
    assert collect_sorted_rows(bundles_df, "accounts") == [(120,)] * (6 + 4)
