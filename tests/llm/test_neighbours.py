"""Test Hilbert curve properties and check nearest-neighbour search against brute force."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from subtide.llm.hilbert import hilbert_keys
from subtide.llm.neighbours import HilbertIndex, _search_block_range
from subtide.runtime import create_literal_df


def make_embeddings_df(spark, rows):
    extra_columns = {name: lit("extra") for name in ("key", "curve", "block", "score")}
    return (
        create_literal_df(spark, rows, "vec_id long, embedding array<double>")
        .coalesce(3)
        .withColumns(extra_columns)
    )


def reference_neighbours(rows, query_ids, k=10):
    vectors = dict(rows)
    for query_id in query_ids:
        nearest = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest[:k], 1)
        )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(("true_dimensions", "reach"), [(4, 1), (24, None)])
def test_recall_with_narrow_windows_on_low_rank_data_and_calibrated_windows_on_noise(
    spark, true_dimensions, reach
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, true_dimensions)) @ rng.normal(
        size=(true_dimensions, 24)
    )
    rows = list(enumerate(points.tolist()))
    vectors_df = make_embeddings_df(spark, rows)
    neighbours_df = HilbertIndex.build(vectors_df, block_rows=32).search(
        vectors_df.filter("vec_id % 50 = 0"), probes=30, reach=reach
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in reference_neighbours(rows, range(0, 3000, 50))
    }
    assert len(
        expected & {(row.query_id, row.vec_id) for row in neighbours_df.collect()}
    ) >= 0.9 * len(expected)


def test_prunes_distant_blocks_unless_adjacent_to_home_block():
    query = {
        "vec_id": -1,
        "embedding": [0.0],
        "home": 1,
        "first": 0,
        "last": 4,
        "limit": 25.0,
    }
    blocks = [
        {
            "block": block_id,
            "centre": [coordinate],
            "spread": 0.0,
            "members": [{"vec_id": block_id, "embedding": [coordinate]}],
        }
        for block_id, coordinate in enumerate([9.0, 1.0, 9.0, 6.0, 5.0, 1.0])
    ]
    block_results = _search_block_range(pa.array([query]), pa.array(blocks), k=10)
    assert [result["vec_id"].item() for result in block_results] == [0, 1, 2, 4]


def test_narrowest_window_returns_k_neighbours_for_large_k(spark):
    vectors_df = make_embeddings_df(
        spark, [(vec_id, [vec_id + 1.0]) for vec_id in range(801)]
    )
    neighbours_df = HilbertIndex.build(vectors_df, k=200, curves=1).search(
        vectors_df.filter("vec_id % 400 = 0"), reach=1
    )
    assert dict(neighbours_df.groupBy("query_id").count().collect()) == {
        0: 200,
        400: 200,
        800: 200,
    }


def test_handles_invalid_vectors_duplicates_and_ties(spark):
    grid = [(10 * x + y, [x + 1.0, y + 1.0]) for x in range(5) for y in range(5)]
    duplicates = [(vec_id, [3.0, 3.5]) for vec_id in range(100, 300)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = make_embeddings_df(
        spark,
        [
            *grid,
            *grid[:3],
            *duplicates,
            *enumerate(invalid_vectors, 400),
            (None, [1.0, 1.0]),
        ],
    )
    queries_df = vectors_df.filter("vec_id IN (0, 22, 100, 299) OR vec_id >= 400")
    actual = sorted(
        HilbertIndex.build(vectors_df, block_rows=4)
        .search(queries_df, recall=1)
        .collect()
    )
    expected = list(reference_neighbours(grid + duplicates, [0, 22, 100, 299]))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0]), (2, [4.0])]])
def test_handles_fewer_than_k_rows(spark, rows):
    neighbours_df = HilbertIndex.build(make_embeddings_df(spark, rows)).search(
        make_embeddings_df(spark, rows)
    )
    assert sorted(map(tuple, neighbours_df.collect())) == list(
        reference_neighbours(rows, dict(rows))
    )
