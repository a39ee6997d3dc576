"""Test that histogram-based bin packing matches per-group packing and yields complete, balanced shards."""

import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from subtide.llm.balanced_tree import BalancedTree
from subtide.llm.sharding import assign_shards, best_fit_decreasing, find_min_capacity
from subtide.runtime import create_literal_df

COLUMNS = "id long, group string, size long, shard string, row string"


def reference_best_fit_decreasing(sizes, capacity):
    free_space = []
    for size in sorted(sizes, reverse=True):
        _, shard = min(
            ((free, shard) for shard, free in enumerate(free_space) if free >= size),
            default=(0, len(free_space)),
        )
        free_space += [capacity] * (shard == len(free_space))
        free_space[shard] -= size
        yield shard


def pack_and_collect_shards(spark, rows, **shard_options):
    df = create_literal_df(spark, [(*row, "extra", "extra") for row in rows], COLUMNS)
    result = assign_shards(df, col("size"), col("group"), **shard_options).collect()
    assert Counter((row.id, row.group, row.size) for row in result) == Counter(rows)
    shards = defaultdict(list)
    for row in result:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    assert len({(row.group, row.shard) for row in result}) == len(
        {row.group for row in result}
    )
    return [shards[shard_id] for shard_id in range(len(shards))]


@given(st.lists(st.tuples(st.booleans(), st.integers(0, 30))))
def test_tree_behaves_like_sorted_list(operations):
    tree, keys = BalancedTree(), []
    for is_insert, key in operations:
        if is_insert:
            tree.add(key)
            insort(keys, key)
        else:
            index = bisect_left(keys, key)
            assert tree.pop_at_least(key) == (
                keys.pop(index) if index < len(keys) else None
            )


@given(st.lists(st.integers(1, 500), max_size=40), st.integers(1, 8))
def test_min_capacity_fits_and_one_less_does_not(sizes, num_shards):
    histogram = np.array(
        sorted(Counter(sizes).items(), reverse=True), np.int64
    ).reshape(-1, 2)
    capacity = find_min_capacity(histogram, num_shards)
    assert max(reference_best_fit_decreasing(sizes, capacity), default=0) < num_shards
    assert (
        capacity == 1
        or max(reference_best_fit_decreasing(sizes, capacity - 1)) >= num_shards
    )


def test_tree_stays_balanced():
    tree = BalancedTree()
    for key in range(4095):
        tree.add(key)
    assert tree.height == 12
    assert [tree.pop_at_least(100) for _ in range(3900)] == list(range(100, 4000))
    assert tree.height <= 10


@given(st.lists(st.integers(1, 25)), st.integers(1, 40))
def test_histogram_packing_matches_per_group_packing(sizes, capacity):
    histogram = np.array(sorted(Counter(sizes).items(), reverse=True))
    shards = [
        shard
        for first, last, shard in best_fit_decreasing(histogram, capacity)
        for _ in range(first, last + 1)
    ]
    assert shards == list(reference_best_fit_decreasing(sizes, capacity))


def test_assigns_groups_by_best_fit_not_first_fit(spark):
    rows = [
        (1, "a", 7),
        (2, "b", 2),
        (2, "b", 2),
        (None, None, 4),
        (4, None, None),
        (5, "d", 0),
        (6, "e", 25),
    ]
    shards = pack_and_collect_shards(spark, rows, capacity=10)
    assert [{row.group for row in shard} for shard in shards] == [
        {"e"},
        {"a"},
        {None, "b", "d"},
    ]


def test_oversized_group_does_not_skew_other_shards(spark):
    rng = random.Random(1)
    rows = [
        (n, "hot" if n % 3 == 0 else str(n // 4), rng.randint(1, 500))
        for n in range(900)
    ]
    hot_size, *other_sizes = [
        sum(row.size for row in shard)
        for shard in pack_and_collect_shards(spark, rows, shards=8)
    ]
    assert hot_size == sum(size for _, group, size in rows if group == "hot")
    assert len(other_sizes) == 7
    assert max(other_sizes) < 1.01 * min(other_sizes)


def test_handles_empty_input_and_requires_capacity_or_shard_count(spark):
    assert pack_and_collect_shards(spark, [], shards=8) == []
    with pytest.raises(ValueError, match="either"):
        pack_and_collect_shards(spark, [])
