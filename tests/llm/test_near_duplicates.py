"""Test similarity sketch accuracy and check near-duplicate groups against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from subtide.llm.components import connected_components
from subtide.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from subtide.llm.sketching import similarity_sketches
from subtide.runtime import create_literal_df
from tests.llm.corpus import (
    row_counter,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    replace_words,
)


def reference_near_duplicates(rows, shingle_size):
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
            if words
        }
        for words in tokenized_docs
    ]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            merged_group = groups[a] | groups[b]
            for index in merged_group:
                groups[index] = merged_group
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        min_doc_id = min(
            (rows[index][0] for index in group if rows[index][0] is not None),
            default=None,
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def test_groups_match_all_pairs_reference(spark):
    original = generate_text(1, 100)
    boilerplate = generate_text(2, 60)
    chain_words = generate_text(3, 400).split()
    rng = random.Random(1)
    rows = [
        (1, "a b c d e"),
        (2, "A  b\tc d\ne f"),
        (3, "é"),
        (4, "É"),
        (5, "single"),
        (6, " SINGLE "),
        (None, original),
        *[(10 + copy, original) for copy in range(60)],
        # These pairs fall on both sides of the threshold, so many documents match each other but not their bucket's first member.
        *[
            (
                100 + n,
                replace_words(generate_text(4, 100), rng.sample(range(0, 100, 5), 6)),
            )
            for n in range(90)
        ],
        *[
            (200 + n, f"{boilerplate} {generate_text(200 + n // 2, 4 + n // 4)} {n}")
            for n in range(90)
        ],
        *[
            (400 - step, " ".join(chain_words[8 * step : 8 * step + 100]))
            for step in range(30)
        ],
        *make_edge_case_documents(),
    ]
    result = row_counter(
        group_near_duplicates(
            make_documents_df(spark, rows),
            SimilarityConfig(shingle_words=2, members_per_block=25),
        )
    )
    assert result == Counter(reference_near_duplicates(rows, 2))
    assert {
        (2, 5, 1, False),
        (4, 1, 4, True),
        (6, 1, 5, False),
        (400, 99, 371, False),
    } <= set(result)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    original = generate_text(1, 200)
    rows = [
        (3, original),
        (2, replace_words(original, [50])),
        (4, replace_words(original, range(0, 200, 20))),
    ]
    rows += [(2, replace_words(original, [60])), *make_edge_case_documents()]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_counter(deduplicated_df, "doc_id") == Counter(
        [(2,), (4,), *((doc_id,) for doc_id, _ in set(make_edge_case_documents()))]
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    unions = np.random.default_rng(size).integers(
        2**63, size=(200, size), dtype=np.uint64
    )
    full_sketches = similarity_sketches(unions.ravel(), np.full(200, size), 288)
    subset_sketches = similarity_sketches(
        unions[:, : size * 4 // 5].ravel(), np.full(200, size * 4 // 5), 288
    )
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert full_sketches.max() < np.iinfo(np.uint64).max
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < 1.15 * (0.8 * 0.2 / 288) ** 0.5


def test_single_element_sketch_fills_all_bins():
    assert (
        similarity_sketches(np.array([7], np.uint64), np.array([1]), 64).max()
        < np.iinfo(np.uint64).max
    )


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (700, 700),
    ]
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 200), 500]),
    ]
    assert row_counter(
        connected_components(create_literal_df(spark, edges, "a long, b long"))
    ) == Counter(expected)
