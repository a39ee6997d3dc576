"""Test that prefix doubling removes the same bytes as a brute-force sliding-window count."""

import random
from collections import Counter
from itertools import groupby

import pytest

from subtide.llm.suffix_dedup import remove_repeats
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    replace_words,
)
from tests.support import settings


def reference_suffix_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        removal_mask = [False] * len(text)
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = [True] * length
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(text)), removal_mask.__getitem__
            )
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), retained_bytes


def assert_matches_reference(spark, rows, length):
    result = remove_repeats(make_documents_df(spark, rows), length).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    )
    assert actual == Counter(reference_suffix_dedup(rows, length))
    return {row.doc_id: row.n_bytes - len(row.kept) for row in result}


@pytest.mark.parametrize("batch_rows", ["50", "10000"])
def test_handles_duplicates_shared_passages_and_periodic_texts(spark, batch_rows):
    passage = generate_text(1, 60, "abcdefgh")
    original = generate_text(2, 400)
    rows = [
        (1, "<" + passage[:199] + ">"),
        (2, "[" + passage[:200] + "]"),
        (3, generate_text(3, 30) + passage[:120]),
        (4, passage[120:300] + generate_text(4, 30)),
        (5, "a" * 200),
        (6, "b" * 201),
        (7, generate_text(5, 20) + "abc" * 150 + generate_text(6, 20)),
        (8, generate_text(7, 50) + "|" + generate_text(7, 50)),
        *[
            (10 + copy, replace_words(original, range(copy, 400, 31 + copy)))
            for copy in range(8)
        ],
        *[
            (
                100 + n,
                generate_text(100 + n, n % 9)
                + passage[n % 7 :]
                + generate_text(300 + n, n % 11),
            )
            for n in range(120)
        ],
        *make_edge_case_documents(),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        bytes_removed = assert_matches_reference(spark, rows, 200)
    assert [bytes_removed[doc_id] for doc_id in range(1, 7)] == [0, 200, 0, 0, 0, 201]


@pytest.mark.parametrize("length", [8, 27])
def test_handles_small_alphabet_with_many_near_matches(spark, length):
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("ab" if length > 8 else "abc", k=length // 3))
        for _ in range(12)
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 30))))
        for doc_id in range(40)
    ]
    bytes_removed = assert_matches_reference(spark, rows, length)
    assert 0 < sum(bytes_removed.values()) < sum(len(text) for _, text in rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_null_or_short_texts(spark, rows):
    assert_matches_reference(spark, rows, 200)


def test_rejects_length_below_minimum(spark):
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeats(make_documents_df(spark, []), 7)
