"""Skew-aware joins and ordered windows that stay parallel on hot keys.

Most operators avoid skew by aggregating before they join. These helpers cover operators that
must preserve the input grain. Each uses a small sample to detect keys that exceed the per-task
row target and splits only those. Sampling affects only partitioning: no rows are dropped and
the result is the same for any sample. Without hot keys, the plan falls back to a regular
join or window.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    from_json,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from subtide.functions.arrays import count_at_most
from subtide.functions.numeric import zero_if_null
from subtide.runtime import SEED, materialize

ROWS_PER_TASK_SETTING = "spark.subtide.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

# A key outside the top MAX_SALT_BUCKETS has less than 1 / MAX_SALT_BUCKETS of the rows, as does
# each bucket of a key split this many ways. This also caps how much of the sample is collected.
MAX_SALT_BUCKETS = 4096
_SAMPLES_PER_TASK = 32
# Keep buckets smaller than a task, because several may hash to the same partition.
_SALT_BUCKETS_PER_TASK = 4


def rows_per_task(rows: DataFrame) -> int:
    """Return the target number of rows per task from the DataFrame's session config."""
    return int(
        rows.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def _sample_fraction(rows: DataFrame) -> float:
    return min(1.0, _SAMPLES_PER_TASK / rows_per_task(rows))


def estimate_key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate each frequent key's row count (output column ``rows``) from a small sample."""
    fraction = _sample_fraction(rows)
    return (
        rows.select(*keys)
        .sample(fraction, seed=SEED)
        .groupBy(*keys)
        .agg((count("*") / fraction).alias("rows"))
    )


def _find_hot_keys(counts_df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the hash of each key that exceeds the per-task row target to the number of tasks it would fill."""
    tasks = col("rows") / rows_per_task(counts_df)
    hot_df = (
        counts_df.filter(tasks > 1)
        .orderBy(desc("rows"))
        .select(xxhash64(*keys), tasks)
        .limit(MAX_SALT_BUCKETS)
    )
    return dict(hot_df.collect())


def _salt_bucket_count(counts_df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salt buckets per key, or None if no key needs salting."""
    keys_by_buckets = defaultdict(list)
    for key, tasks in _find_hot_keys(counts_df, keys).items():
        keys_by_buckets[
            min(
                2 ** math.ceil(math.log2(tasks * _SALT_BUCKETS_PER_TASK)),
                MAX_SALT_BUCKETS,
            )
        ].append(key)
    cases = [
        when(xxhash64(*keys).isin(hot_keys), num_buckets)
        for num_buckets, hot_keys in keys_by_buckets.items()
    ]
    return coalesce(*cases, lit(1)) if cases else None


def _row_salt(id_col: str, num_buckets: Column) -> Column:
    """Derive a deterministic salt from ``id_col``, so task retries assign the same bucket."""
    return pmod(xxhash64(id_col), num_buckets).cast("int")


def _explode_salts(num_buckets: Column) -> Column:
    return explode(sequence(lit(0), num_buckets - 1))


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    left_id: str,
    right_id: str | None = None,
    left_sizes: DataFrame | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting hot keys to distribute their rows across tasks.

    Args:
        left_df: The potentially skewed side.
        right_df: The other side. Rows matching a hot key are replicated to each of its salt buckets.
        keys: Join keys, with the same names and types on both sides.
        how: "inner" or "left".
        left_id: Left column used to derive the salt. It should vary among rows with the same key.
        right_id: The equivalent right column, if that side may also be skewed.
        left_sizes: Approximate left row count per key, in a ``rows`` column. Pass this when it is
            cheaper to compute than sampling ``left_df``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    if left_df.select(*keys).dtypes != right_df.select(*keys).dtypes:
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")
    left_buckets = _salt_bucket_count(
        estimate_key_counts(left_df, keys) if left_sizes is None else left_sizes, keys
    )
    right_buckets = (
        _salt_bucket_count(estimate_key_counts(right_df, keys), keys)
        if right_id
        else None
    )

    salt_cols = []
    if left_buckets is not None:
        salt_cols.append("_left_piece")
        left_df = left_df.withColumn("_left_piece", _row_salt(left_id, left_buckets))
        right_df = right_df.withColumn("_left_piece", _explode_salts(left_buckets))
    if right_buckets is None:
        return left_df.join(right_df, [*keys, *salt_cols], how).drop(*salt_cols)

    # With the right side salted, each task sees only some of a left row's matches and cannot tell
    # whether it is unmatched. Find unmatched rows with an anti join on the distinct right keys.
    joined_df = left_df.withColumn("_right_piece", _explode_salts(right_buckets)).join(
        right_df.withColumn("_right_piece", _row_salt(right_id, right_buckets)),
        [*keys, *salt_cols, "_right_piece"],
    )
    if how == "left":
        unmatched_df = left_df.join(
            right_df.select(*keys, *salt_cols).distinct(),
            [*keys, *salt_cols],
            "left_anti",
        )
        joined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return joined_df.drop(*salt_cols, "_right_piece")


def count_by_key(rows: DataFrame, key: str, count_col: str) -> DataFrame:
    """Count rows per key, bounding the number of keys per task regardless of cardinality.

    Spark sizes tasks by compressed bytes, which understates the cost of millions of short keys, and would reuse
    the partitioning of an earlier aggregation on that key. Hot keys are still partially aggregated before the shuffle.
    """
    output_cols = (*rows.select(key).columns, count_col)
    keys_df = rows.select(key).toDF("key")
    estimates_df = materialize(estimate_key_counts(keys_df, ["key"]), "sizes")
    num_partitions = math.ceil(
        estimates_df.agg(zero_if_null(F.sum("rows"))).first()[0] / rows_per_task(rows)
    )
    if num_partitions <= 1:
        return keys_df.groupBy("key").count().toDF(*output_cols)
    is_hot = xxhash64("key").isin(list(_find_hot_keys(estimates_df, ["key"])))
    cold_counts_df = (
        keys_df.filter(~is_hot)
        .repartition(num_partitions, "key")
        .groupBy("key")
        .count()
    )
    return cold_counts_df.unionByName(
        keys_df.filter(is_hot).groupBy("key").count()
    ).toDF(*output_cols)


def _range_bucket_id(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Column | None:
    """Return an expression that assigns hot-key rows to ordered range buckets, or None if no key is hot.

    Bucket boundaries are sampled from the hot-key rows. The expression is null for all other keys.
    """
    hot_keys = _find_hot_keys(estimate_key_counts(rows, keys), keys)
    if not hot_keys:
        return None
    is_hot = xxhash64(*keys).isin(list(hot_keys))
    sort_key = struct(*keys, *order)
    sort_keys_df = rows.filter(is_hot).select(*keys, *order)
    (boundaries_json,) = (
        sort_keys_df.sample(_sample_fraction(rows), seed=SEED)
        .orderBy(xxhash64(sort_key))
        .limit(MAX_SALT_BUCKETS)
        .agg(to_json(collect_list(sort_key)))
        .first()
    )
    boundaries = sort_array(
        from_json(lit(boundaries_json), ArrayType(sort_keys_df.schema))
    )
    return when(is_hot, count_at_most(boundaries, sort_key))


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    counted: Mapping[str, Column] | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add lag, lead and running-count columns without sorting a skewed window partition in one task.

    Skewed partitions are split into range buckets that are sorted independently. One summary row
    per bucket then propagates boundary values and counts across buckets.

    Args:
        rows: Input DataFrame; ``keys`` must not be null.
        keys: Window partition columns.
        order: Sort columns (ascending, nulls first). There must be no ties within a partition.
        previous: Lag columns, as a mapping of output name to expression.
        following: Lead columns, as a mapping of output name to expression.
        counted: Running counts up to and including the current row, as a mapping of output name to condition.
        like: A DataFrame with roughly the same key skew as ``rows`` that is cheaper to sample.
    """
    # Wrap values in a struct to distinguish a null value from a missing row.
    previous = {
        name: struct(value.alias("value")) for name, value in (previous or {}).items()
    }
    following = {
        name: struct(value.alias("value")) for name, value in (following or {}).items()
    }
    counted = dict(counted or {})
    input_cols = rows.columns

    bucket_id = _range_bucket_id(rows if like is None else like, keys, order)
    group_cols = list(keys)
    if bucket_id is not None:
        rows = rows.withColumn("_stretch", bucket_id)
        group_cols.append("_stretch")
    bucket_window = Window.partitionBy(*group_cols).orderBy(*order)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = rows.select(
        "*",
        *[lag(expr).over(bucket_window).alias(name) for name, expr in previous.items()],
        *[
            lead(expr).over(bucket_window).alias(name)
            for name, expr in following.items()
        ],
        *[
            count_if(condition).over(running_window).alias(name)
            for name, condition in counted.items()
        ],
    )

    if bucket_id is not None:
        sort_key = struct(*order)
        cross_bucket_window = Window.partitionBy(*keys).orderBy("_stretch")
        preceding_window = cross_bucket_window.rowsBetween(
            Window.unboundedPreceding, -1
        )
        summary_df = (
            rows.filter(col("_stretch").isNotNull())
            .groupBy(*group_cols)
            .agg(
                *[
                    max_by(expr, sort_key).alias(name)
                    for name, expr in previous.items()
                ],
                *[
                    min_by(expr, sort_key).alias(name)
                    for name, expr in following.items()
                ],
                *[
                    count_if(condition).alias(name)
                    for name, condition in counted.items()
                ],
            )
        )
        carryover = struct(
            *[lag(name).over(cross_bucket_window).alias(name) for name in previous],
            *[lead(name).over(cross_bucket_window).alias(name) for name in following],
            *[F.sum(name).over(preceding_window).alias(name) for name in counted],
        )
        # Safe to broadcast: one bucket per hot key plus one per boundary, each capped at MAX_SALT_BUCKETS.
        df = df.join(
            broadcast(summary_df.select(*group_cols, carryover.alias("_carried"))),
            group_cols,
            "left",
        )
        df = df.withColumns(
            {
                name: coalesce(name, f"_carried.{name}")
                for name in (*previous, *following)
            }
            | {name: col(name) + zero_if_null(f"_carried.{name}") for name in counted}
        )
    return df.select(
        *input_cols,
        *[col(name)["value"].alias(name) for name in (*previous, *following)],
        *counted,
    )
