"""Metric rules tested on small synthetic datasets with hand-calculated expected values."""

from datetime import date, timedelta
from hashlib import md5

import pytest
from subtide.operators.quality import checks
from subtide.operators.revenue.renewals import renewal_chains
from subtide.runtime import create_literal_df
from tests.support import collect_sorted_rows
from tests.tables import make_source_df, make_subscription

JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE = (
    date(2024, month, 1) for month in range(1, 7)
)


@pytest.mark.parametrize("length", [2, 3, 1025, 5000])
def test_resolves_renewal_chains_of_any_length(spark, length):
    days = [date(2000, 1, 1) + timedelta(days=offset) for offset in range(length + 1)]
    subscriptions = [
        make_subscription(f"S{depth:04d}", "A", days[depth], days[depth + 1])
        for depth in range(length)
    ]
    chains_df = renewal_chains(make_source_df(spark, "subscriptions", subscriptions))
    assert collect_sorted_rows(
        chains_df, "subscription_id", "root_id", "depth", "chain_size"
    ) == [(f"S{depth:04d}", "S0000", depth, length) for depth in range(length)]


def test_value_checks_ignore_nulls_and_apply_where_filter(spark):
    rows = [(1, "it's", 5), (1, "b", 11), (None, None, None), (None, "b", -1)]
    df = create_literal_df(spark, rows, "id int, kind string, size int")
    quality_checks = [
        checks.unique("id"),
        checks.unique("kind", where="size > 0"),
        checks.not_null("id", severity="warn"),
        checks.accepted_values("kind", ["it's"]),
        checks.accepted_range("size", high=10),
        checks.expression_is_true("size", "size > 0", where="id = 1"),
    ]
    assert collect_sorted_rows(checks.run_checks(df, quality_checks)) == [
        ("id", "not_null", 2, "warn"),
        ("id", "unique", 1, "fail"),
        ("kind", "accepted_values", 2, "fail"),
        ("kind", "unique", 0, "pass"),
        ("size", "accepted_range", 1, "fail"),
        ("size", "expression_is_true", 0, "pass"),
    ]
    assert collect_sorted_rows(quality_checks[0].failures(df)) == [(1, 2)]
    assert collect_sorted_rows(quality_checks[4].failures(df)) == [(1, "b", 11)]
