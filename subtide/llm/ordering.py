"""Global ranks and row numbers from a single range-partitioned sort, which lets a skewed key span many tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from subtide.llm.arrays import mix64, segment_ids
from subtide.llm.tasks import Columns, map_partitions, materialize

# monotonically_increasing_id stores the row number within a partition in this many low bits, below the partition id.
_ROW_BITS = 33


def _range_sort(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], col_name: str
) -> DataFrame:
    """Materialize rows and number them from 0. The ordering must have no ties. Collects one count per partition."""
    sorted_df = materialize(
        _range_sort(df, order_by).withColumn(col_name, monotonically_increasing_id()),
        "numbered",
    )
    partition_id = shiftright(col_name, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    partition_offset = from_json(lit(str(list(offsets))), "array<long>")[partition_id]
    return sorted_df.withColumn(
        col_name, partition_offset + col(col_name).bitwiseAND(2**_ROW_BITS - 1)
    )


def run_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask marking the first row of each run of equal integer keys in a sorted batch."""
    is_start = np.zeros(batch.num_rows, bool)
    is_start[:1] = True
    for key in (batch[name].to_numpy() for name in keys):
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no run of equal keys spans batches. The caller must bound the run lengths."""
    last_run = []
    for batch in batches:
        batch = pa.concat_batches([*last_run, batch])
        last_run_start = np.flatnonzero(run_start_mask(batch, keys))[-1]
        if last_run_start:
            yield batch[:last_run_start]
        last_run = [batch[last_run_start:]]
    yield from last_run


def rank_duplicate_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Sort by long-typed ``keys`` then ``order_by``, drop rows with unique keys, and replace the keys with a ``rank``.

    Equal keys get equal ranks. Each sorted batch is ranked independently, so its first and last runs may continue
    in other batches. These boundary runs are kept even if they have one row, and get a negative rank hashed from
    their keys, which is consistent across batches. A run with a non-negative rank is therefore smaller than a
    batch. ``leads`` marks the first row of a run in each batch.
    """
    schema = df.drop(*keys).schema

    def add_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        next_rank = TaskContext.get().partitionId() << _ROW_BITS
        for batch in batches:
            is_start = run_start_mask(batch, keys)
            run_lengths = np.diff(np.flatnonzero(is_start), append=len(is_start))
            ranks = next_rank + np.arange(len(run_lengths))
            keep_mask = run_lengths > 1
            next_rank += len(run_lengths)
            hashes = np.zeros(2, np.uint64)
            for name in keys:
                hashes = mix64(hashes + batch[name].to_numpy()[[0, -1]].view(np.uint64))
            ranks[[0, -1]], keep_mask[[0, -1]] = (hashes | np.uint64(2**63)).view(
                np.int64
            ), True
            run_ids = segment_ids(run_lengths)
            indices = np.flatnonzero(keep_mask[run_ids])
            columns = {name: batch[name].take(indices) for name in schema.names}
            yield columns | {
                "rank": ranks[run_ids[indices]],
                "leads": is_start[indices],
            }

    return map_partitions(
        _range_sort(df, [*keys, *order_by]),
        add_ranks,
        f"{schema.toDDL()}, rank long, leads boolean",
    )
