"""Approximate nearest neighbour search by Euclidean distance, using multiple shifted Hilbert curves.

The index sorts all vectors by their key on each curve, range-partitions them and splits them into equal-sized
blocks. A query scans a window of blocks around its own key on each curve, and the candidates are merged and
ranked by exact distance. Blocks that are close on a curve can be far apart in vector space, so distant blocks
within a window are pruned. The search radius and pruning threshold depend on the data, so both are calibrated
to a target recall against brute-force results for a small sample of queries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from subtide.functions.arrays import nested_literal
from subtide.functions.skew import salted_join
from subtide.llm.arrays import matrix_to_list_array
from subtide.llm.hilbert import HilbertCurve
from subtide.llm.ordering import with_global_row_number
from subtide.llm.tasks import Columns, with_batch_columns, map_partitions, materialize
from subtide.runtime import SEED

log = logging.getLogger(__name__)

_ROWS_PER_BLOCK = 64
_QUERIES_PER_MATMUL = 1024
# Blocks are grouped into ranges of this size. A query is shuffled once to each range its window overlaps.
_BLOCKS_PER_RANGE = 64
# Blocks within this radius of a query's home block are never pruned, so every query gets some candidates.
_MIN_SEARCH_RADIUS = 1
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.select(col("vec_id").cast("long"), "embedding").filter(is_valid)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _with_curve_keys(vectors: DataFrame, curves: list[HilbertCurve]) -> DataFrame:
    """Return one row per vector and ``curve``, with the vector's Hilbert ``key`` on that curve."""

    def compute_keys(embeddings: pa.Array) -> Columns:
        matrix = _to_matrix(embeddings)
        return {
            "keys": matrix_to_list_array(
                np.column_stack([curve.keys(matrix) for curve in curves])
            )
        }

    keyed = with_batch_columns(
        vectors, compute_keys, "keys array<long>", col("embedding")
    )
    return keyed.select("vec_id", "embedding", posexplode("keys").alias("curve", "key"))


def _compute_block_stats(blocks: pa.Array) -> Columns:
    """Compute each block's centroid (``centre``) and its vectors' mean squared distance from it (``spread``)."""
    matrices = [_to_matrix(members.values.field("embedding")) for members in blocks]
    return {
        "centre": [mat.mean(axis=0) for mat in matrices],
        "spread": [mat.var(axis=0).sum() for mat in matrices],
    }


def _mean_squared_distance(centroid: Column, variance: Column) -> Column:
    """Return the mean squared distance from ``embedding`` to vectors with the given centroid and total variance."""
    squared_diffs = zip_with("embedding", centroid, lambda x, y: (x - y) ** 2)
    return aggregate(squared_diffs, variance, lambda acc, x: acc + x)


def _search_block_range(
    queries: pa.StructArray, blocks: pa.StructArray, k: int
) -> Iterator[Columns]:
    """Yield each query's candidates from blocks ``first`` to ``last``, pruning blocks beyond its distance ``limit``.

    A matrix product shortlists rows that could enter the current top k. Exact distances are computed only for those.
    """
    query_ids, home_blocks, first_blocks, last_blocks, limits = (
        queries.field(name).to_numpy()
        for name in ("vec_id", "home", "first", "last", "limit")
    )
    vectors = _to_matrix(queries.field("embedding"))
    top_k = np.full((len(queries), k), np.inf)
    for block in blocks:
        block_id = block["block"].as_py()
        members = block["members"].values
        active = np.flatnonzero((first_blocks <= block_id) & (block_id <= last_blocks))
        sq_dists = ((vectors[active] - block["centre"].values.to_numpy()) ** 2).sum(
            axis=1
        ) + block["spread"].as_py()
        active = active[
            (sq_dists <= limits[active])
            | (np.abs(home_blocks[active] - block_id) <= _MIN_SEARCH_RADIUS)
        ]
        if not len(active):
            continue
        xq = vectors[active]
        xb = _to_matrix(members.field("embedding"))
        ids = members.field("vec_id").to_numpy()
        sq_norms = (xq**2).sum(axis=1, keepdims=True) + (xb**2).sum(axis=1)
        approx = sq_norms - 2 * xq @ xb.T
        tolerance = 1e-12 * sq_norms
        not_self = query_ids[active, None] != ids
        upper_bounds = np.hstack(
            [top_k[active], np.where(not_self, approx + tolerance, np.inf)]
        )
        top_k[active] = np.partition(upper_bounds, k - 1, axis=1)[:, :k]
        rows, columns = np.nonzero(
            not_self & (approx - tolerance <= top_k[active, -1:])
        )
        exact = ((xq[rows] - xb[columns]) ** 2).cumsum(axis=1)[:, -1]
        yield {
            "query_id": query_ids[active[rows]],
            "vec_id": ids[columns],
            "score": np.sqrt(exact),
        }


def _min_threshold_for_recall(
    neighbours: DataFrame, metric: Column, recall: float
) -> float:
    """Return the lowest ``metric`` threshold met by a ``recall`` fraction of true neighbours on at least one curve."""
    values = sorted(
        row[-1]
        for row in neighbours.groupBy("query_id", "vec_id").agg(F.min(metric)).collect()
    )
    return values[math.ceil(recall * len(values)) - 1] if values else 0


def _merge_top_k(candidates: list[Columns], k: int) -> Columns:
    """Merge and deduplicate candidate batches, keeping the ``k`` nearest per query."""
    merged = {
        name: np.concatenate([batch[name] for batch in candidates])
        for name in candidates[0]
    }
    order = np.lexsort([merged["vec_id"], merged["score"], merged["query_id"]])
    query_ids = merged["query_id"][order]
    vec_ids = merged["vec_id"][order]
    is_first = np.append(
        True, (query_ids[1:] != query_ids[:-1]) | (vec_ids[1:] != vec_ids[:-1])
    )[: len(order)]
    order, query_ids = order[is_first], query_ids[is_first]
    order = order[np.arange(len(order)) - np.searchsorted(query_ids, query_ids) < k]
    return {name: values[order] for name, values in merged.items()}


@dataclass(frozen=True)
class HilbertIndex:
    """Index for top-``k`` searches, with vectors stored in ``blocks`` numbered consecutively across curves.

    Blocks are pruned by relative distance: a query's mean squared distance to the block's vectors, divided by
    its mean squared distance to a sample of all vectors (``usual``).
    """

    curves: list[HilbertCurve]
    blocks: DataFrame
    blocks_per_curve: int
    k: int
    usual: Column

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 10,
        curves: int = 6,
        dimensions: int = 12,
        block_rows: int | None = None,
        sample_rows: int = 4096,
    ) -> HilbertIndex:
        """Build an index of ``embedding`` vectors keyed by ``vec_id``.

        Rows are dropped if the id is null, or the vector is null, zero, contains a null or non-finite value, or
        differs from the most common length. Duplicate rows are indexed once, and other columns are ignored. Among
        identical vectors, only the ``k + 1`` with the smallest ids are kept, since no others can appear in a result.

        Args:
            vectors: Rows to index. May be empty.
            k: Number of neighbours to return per query.
            curves: Number of Hilbert curves. Each stores one copy of the vectors.
            dimensions: Number of projected dimensions per curve, at most 31.
            block_rows: Rows per block. Defaults to at least ``k``, so every window can supply a full result.
            sample_rows: Maximum sample size for fitting the projection directions and scales.
        """
        valid = _filter_valid_vectors(vectors)
        length_counts = valid.groupBy(size("embedding").alias("length")).count()
        mode_row = length_counts.orderBy(desc("count"), "length").first()
        df = valid.filter(
            size("embedding") == (mode_row.length if mode_row else 1)
        ).distinct()
        duplicate_rank = row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        df = materialize(
            df.withColumn("copy", duplicate_rank)
            .filter(col("copy") <= k + 1)
            .drop("copy"),
            "vectors",
        )

        sample_array = (
            df.orderBy(xxhash64("vec_id"))
            .limit(sample_rows)
            .toArrow()["embedding"]
            .combine_chunks()
        )
        sample = _to_matrix(sample_array) if mode_row else np.zeros((1, 1))
        rng = np.random.default_rng(SEED)
        fitted_curves = [
            HilbertCurve.fit(sample, dimensions, rng) for _ in range(curves)
        ]

        n_rows = df.count()
        block_rows = block_rows or max(_ROWS_PER_BLOCK, k)
        blocks_per_curve = max(math.ceil(n_rows / block_rows), 1)
        ordered = with_global_row_number(
            _with_curve_keys(df, fitted_curves), ["curve", "key", "vec_id"], "place"
        )
        block_id = expr(
            f"curve * {blocks_per_curve}L + (place - curve * {n_rows}L) DIV {block_rows}"
        ).alias("block")
        members = collect_list(struct("vec_id", "embedding")).alias("members")
        blocks = ordered.groupBy("curve", block_id).agg(
            F.min("key").alias("key"), members
        )
        blocks = with_batch_columns(
            blocks,
            _compute_block_stats,
            "centre array<double>, spread double",
            col("members"),
        )
        mean = nested_literal(sample.mean(axis=0).tolist(), "array<double>")
        variance = float(sample.var(axis=0).sum())
        baseline_distance = _mean_squared_distance(mean, lit(variance or 1.0))
        return cls(
            fitted_curves,
            materialize(blocks, "vector-blocks"),
            blocks_per_curve,
            k,
            baseline_distance,
        )

    def _located(self, queries: DataFrame) -> DataFrame:
        """Find each query's ``home`` block on each curve by sorting query keys together with the block boundaries."""
        queries = (
            _filter_valid_vectors(queries)
            .filter(size("embedding") == len(self.curves[0].directions))
            .distinct()
        )
        query_keys = with_global_row_number(
            _with_curve_keys(queries, self.curves), ["curve", "key", "vec_id"], "turn"
        )
        boundaries = self.blocks.select(
            "curve", "key", (-1 - col("block")).alias("turn")
        )
        merged = with_global_row_number(
            query_keys.unionByName(boundaries, True), ["curve", "key", "turn"], "place"
        )
        home_block = greatest(col("place") - col("turn") - 1, self._first_block())
        return merged.filter("turn >= 0").select(
            "vec_id", "embedding", "curve", "turn", home_block.alias("home")
        )

    def _first_block(self) -> Column:
        return col("curve").cast("long") * self.blocks_per_curve

    def _scan(
        self, queries: DataFrame, reach: int, max_rel_dist: float = math.inf
    ) -> DataFrame:
        """Find the nearest rows within ``reach`` blocks of each home block, pruning blocks beyond ``max_rel_dist``."""
        k = self.k

        def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                pairs = (
                    (group.values, blocks.values)
                    for group, blocks in zip(batch["queries"], batch["blocks"])
                )
                if results := [
                    result for pair in pairs for result in _search_block_range(*pair, k)
                ]:
                    yield _merge_top_k(results, k)

        first = greatest(col("home") - reach, self._first_block())
        last = least(
            col("home") + reach, self._first_block() + self.blocks_per_curve - 1
        )
        range_id = expr(
            f"explode(sequence(first DIV {_BLOCKS_PER_RANGE}, last DIV {_BLOCKS_PER_RANGE}))"
        )
        # Allow for floating-point differences between Spark, which computed the threshold, and NumPy.
        limit = self.usual * (max_rel_dist * (1 + 1e-9))
        exploded = queries.withColumns(
            {"first": first, "last": last, "limit": limit}
        ).withColumn("stretch", range_id)
        query_groups = exploded.groupBy(
            "stretch", expr(f"turn DIV {_QUERIES_PER_MATMUL}").alias("party")
        ).agg(
            collect_list(
                struct("vec_id", "embedding", "home", "first", "last", "limit")
            ).alias("queries")
        )
        block_ranges = self.blocks.groupBy(
            expr(f"block DIV {_BLOCKS_PER_RANGE}").alias("stretch")
        ).agg(
            collect_list(struct("block", "centre", "spread", "members")).alias("blocks")
        )
        counts = exploded.groupBy("stretch").agg(count("*").alias("rows"))
        # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast the query groups.
        joined = salted_join(
            query_groups.hint("merge"),
            block_ranges,
            ["stretch"],
            left_id="party",
            left_sizes=counts,
        )
        candidates = map_partitions(
            joined.select("queries", "blocks"), scan_partition, _RESULT_SCHEMA
        )
        rank = (
            row_number()
            .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
            .alias("rank")
        )
        deduplicated = candidates.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        return deduplicated.select("query_id", rank, "vec_id", "score").filter(
            col("rank") <= k
        )

    def _needed_limits(
        self, queries: DataFrame, recall: float, probes: int
    ) -> tuple[int, float]:
        """Calibrate the search radius and relative distance threshold to meet the target recall on sampled queries."""
        probe_queries = (
            queries.filter("curve = 0")
            .orderBy(xxhash64("vec_id"), "turn")
            .limit(probes)
        )
        ground_truth = self._scan(probe_queries, self.blocks_per_curve)
        vector_blocks = self.blocks.select(
            "curve", "block", explode("members.vec_id").alias("vec_id")
        )
        home_blocks = queries.select(
            col("vec_id").alias("query_id"), "embedding", "curve", "home"
        )
        block_gap = F.abs(col("block") - col("home"))
        rel_dist = _mean_squared_distance(col("centre"), col("spread")) / self.usual
        neighbours = materialize(
            ground_truth.join(vector_blocks, "vec_id")
            .join(self.blocks.select("block", "centre", "spread"), "block")
            .join(home_blocks, ["query_id", "curve"])
            .select(
                "query_id",
                "vec_id",
                block_gap.alias("gap"),
                rel_dist.alias("remoteness"),
            ),
            "true-neighbours",
        )
        # Pruning a block is cheap, so use a wide radius that accounts for at most a sixth of the allowed recall loss.
        reach = max(
            _min_threshold_for_recall(neighbours, col("gap"), 1 - (1 - recall) / 6),
            _MIN_SEARCH_RADIUS,
        )
        threshold = when(col("gap") <= _MIN_SEARCH_RADIUS, 0.0).when(
            col("gap") <= reach, col("remoteness")
        )
        return reach, _min_threshold_for_recall(
            neighbours, threshold.otherwise(math.inf), recall
        )

    def search(
        self,
        queries: DataFrame,
        recall: float = 0.97,
        probes: int = 200,
        reach: int | None = None,
    ) -> DataFrame:
        """Return approximate nearest neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` (distance).

        Rows with the query's own id are excluded, and ties are broken by the smaller id. Queries that fail index
        validation return no rows. Different vectors that share an id count as one result, at their minimum distance.

        Args:
            queries: Rows with ``vec_id`` and ``embedding``.
            recall: Target fraction of true neighbours to find.
            probes: Maximum number of queries to answer by brute force for calibration.
            reach: Fixed search radius, in blocks on either side of a query. Disables calibration and pruning.
        """
        located_queries = self._located(queries)
        if reach is not None:
            return self._scan(located_queries, reach)
        reach, max_rel_dist = self._needed_limits(located_queries, recall, probes)
        log.info(
            "reach %d of %d blocks and remoteness %g give the recall",
            reach,
            self.blocks_per_curve,
            max_rel_dist,
        )
        return self._scan(located_queries, reach, max_rel_dist)
