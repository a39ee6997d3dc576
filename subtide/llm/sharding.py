"""Bin-pack indivisible groups of rows into fixed-capacity shards using best fit decreasing (Johnson, 1973).

In descending size order, each group is assigned to the shard with the least free space that still fits it. The
algorithm is sequential but depends only on sizes, so it runs on a size histogram: groups that total n bytes have
fewer than sqrt(2n) distinct sizes. Spark builds the histogram, sorts the groups and joins them to the packing plan.
The result is identical to packing the groups one at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
)

from subtide.functions.skew import salted_join
from subtide.llm.balanced_tree import BalancedTree
from subtide.llm.ordering import with_global_row_number
from subtide.llm.tasks import keeps_only_result, materialize
from subtide.runtime import create_literal_df

_NUMBERS_PER_PAGE = 64


class Placement(NamedTuple):
    """Shard assignment for groups ``first`` to ``last`` inclusive, numbered in descending size order."""

    first: int
    last: int
    shard: int


def best_fit_decreasing(histogram: np.ndarray, capacity: int) -> Iterator[Placement]:
    """Pack groups from (size, count) rows in descending size order. An oversized group gets its own shard."""
    open_shards = BalancedTree()
    n_shards = 0
    n_placed = 0
    for size, count in map(np.ndarray.tolist, histogram):
        while count:
            free_space, shard = open_shards.pop_at_least((size, 0)) or (
                capacity,
                n_shards,
            )
            # The best-fit shard stays the best fit as it fills, so assign as many groups of this size as it can hold.
            n_groups = min(count, max(free_space // size, 1))
            if free_space > n_groups * size:
                open_shards.add((free_space - n_groups * size, shard))
            yield Placement(n_placed, n_placed + n_groups - 1, shard)
            n_shards = max(n_shards, shard + 1)
            n_placed = n_placed + n_groups
            count = count - n_groups


def find_min_capacity(histogram: np.ndarray, shards: int) -> int:
    """Find a capacity at which the groups fit into ``shards`` shards, but do not fit at one unit less.

    The search starts at the lower bound, where all shards would be full. With many small groups, this first try fits.
    """
    sizes, counts = histogram.T

    def has_total_capacity(capacity: int) -> bool:
        return int(sizes.clip(max=capacity) @ counts) <= shards * capacity

    def can_pack(capacity: int) -> bool:
        return all(
            placement.shard < shards
            for placement in best_fit_decreasing(histogram, capacity)
        )

    low = bisect_left(range(1, int(sizes @ counts)), True, key=has_total_capacity)
    step = 1
    while not can_pack(low + step):
        low, step = low + step, 2 * step
    return low + 1 + bisect_left(range(low + 1, low + step), True, key=can_pack)


def _range_join(rows: DataFrame, key_col: str, ranges: DataFrame) -> DataFrame:
    """Join each row to the ``first`` to ``last`` range containing ``key_col``. Binning limits the rows per join key."""
    bins = expr(
        f"explode(sequence(first DIV {_NUMBERS_PER_PAGE}, last DIV {_NUMBERS_PER_PAGE}))"
    )
    binned = rows.withColumn("page", expr(f"{key_col} DIV {_NUMBERS_PER_PAGE}"))
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast the binned ranges.
    joined = binned.join(ranges.withColumn("page", bins).hint("merge"), "page")
    return joined.filter(f"{key_col} BETWEEN first AND last")


def _assign_group_shards(
    groups: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    size_counts = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    histogram = np.column_stack(
        [size_counts["size"].to_numpy(), size_counts["count"].to_numpy()]
    )
    placements = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shards)
    )
    plan = create_literal_df(
        groups.sparkSession, placements, "first long, last long, shard int"
    )
    return _range_join(groups, "number", plan).select("group", "number", "shard")


@keeps_only_result
def assign_shards(
    rows: DataFrame,
    size: Column,
    group: Column,
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` within it, both contiguous from 0. Rows in a group get adjacent slots.

    Rows with a null group key form one group. Sizes that are null or below 1 count as 1. Groups of equal size are
    assigned in key order. Duplicate rows each get a slot, and empty input gives empty output. Existing ``shard``
    and ``slot`` columns are overwritten. Other columns are preserved and materialized, so drop large ones first.

    Args:
        rows: Rows to assign to shards.
        size: Integer size of each row.
        group: Grouping key. Rows with the same key are assigned to the same shard.
        capacity: Maximum shard size, exceeded only by a single oversized group. Packing keeps the shard count low.
        shards: Maximum number of shards, instead of ``capacity``. Uses the tightest capacity to balance shard sizes.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    sized_rows = rows.select(
        struct("*").alias("columns"),
        struct(group.alias("key")).alias("group"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        monotonically_increasing_id().alias("row"),
    )
    sized_rows = materialize(sized_rows, "sized-rows")
    groups = sized_rows.groupBy("group").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    groups = with_global_row_number(groups, [desc("size"), "group"], "number")

    assignments = _assign_group_shards(groups, capacity, shards)
    sharded = salted_join(
        sized_rows, assignments, ["group"], left_id="row", left_sizes=groups
    ).drop("group", "size")
    ordered = with_global_row_number(sharded, ["shard", "number", "row"], "place")
    shard_ranges = ordered.groupBy("shard").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    joined = _range_join(ordered, "place", shard_ranges.drop("shard"))
    result = (
        col("columns")
        .withField("shard", col("shard"))
        .withField("slot", col("place") - col("first"))
    )
    return joined.select(result.alias("result")).select("result.*")
