"""Test that spaced seeds find the same overlaps as a brute-force comparison of all windows."""

import random
import re
from collections import Counter

import pytest

from subtide.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    flag_contaminated,
)
from subtide.runtime import create_literal_df
from tests.llm.corpus import (
    row_counter,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    replace_words,
)

BENCHMARK_ITEMS = [
    (1, generate_text(1, 30)),
    (2, generate_text(2, 13)),
    (2, generate_text(2, 13)),
    (3, generate_text(3, 7)),
    (4, generate_text(4, 3)),
    (5, None),
]
BENCHMARK_ITEMS += [(6, replace_words(generate_text(1, 30), [4, 20])), (7, "")]


def make_benchmark_df(spark, items):
    return create_literal_df(
        spark,
        [(*item, "extra") for item in items],
        "item_id long, text string, seed string",
    )


def max_matching_words(doc_words, item_words):
    """Return the maximum number of matching words in any aligned 13-word window."""
    matches = {
        (i - j, j)
        for i, doc_word in enumerate(doc_words)
        for j, item_word in enumerate(item_words)
        if doc_word == item_word
    }
    return max(
        (
            sum((shift, start + step) in matches for step in range(13))
            for shift, start in matches
        ),
        default=0,
    )


def reference_contamination(rows):
    words_by_item = {item_id: (text or "").split() for item_id, text in BENCHMARK_ITEMS}
    for doc_id, text in rows:
        doc_words = re.findall(r"\w+", (text or "").lower())
        match_counts = {
            item_id: max_matching_words(doc_words, item_words)
            for item_id, item_words in words_by_item.items()
            if len(item_words) >= 6
        }
        hits = sorted(
            (-count, item_id)
            for item_id, count in match_counts.items()
            if count >= min(10, len(words_by_item[item_id]))
        )
        yield doc_id, bool(hits), len(hits), -hits[0][0] if hits else 0, (
            hits[0][1] if hits else None
        )


def test_contamination_flags_match_brute_force_reference(spark):
    rng = random.Random(1)
    rows = [
        (
            1,
            f"{generate_text(10, 5)} “{generate_text(2, 13).upper().replace(' ', ', ')}”",
        ),
        (2, f"{generate_text(11, 4000)} {generate_text(3, 7)}"),
        (3, f"{generate_text(3, 6)} {generate_text(4, 3)}"),
        (4, replace_words(generate_text(2, 13), [3, 6, 9])),
        (5, replace_words(generate_text(2, 13), [0, 1, 2, 3])),
        (None, generate_text(1, 30)),
        *[(10 + n, generate_text(1, 14)) for n in range(60)],
        *[
            (
                100 + n,
                replace_words(generate_text(1, 30), rng.sample(range(30), n % 16)),
            )
            for n in range(80)
        ],
        *[
            (
                200 + n,
                replace_words(generate_text(2, 13), rng.sample(range(13), 3 + n % 2)),
            )
            for n in range(80)
        ],
        *make_edge_case_documents(),
    ]
    flagged = flag_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).collect()
    assert Counter(row[:5] for row in flagged) == Counter(reference_contamination(rows))
    match_starts = {row.doc_id: row.first_word for row in flagged}
    assert [match_starts[doc_id] for doc_id in (1, 2, 3, 5)] == [5, 4000, None, None]
    assert match_starts[4] is not None


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs = make_documents_df(
        spark, [(1, generate_text(1, 30)), *make_edge_case_documents()]
    )
    clean_docs = drop_contaminated(
        docs, make_benchmark_df(spark, [(None, generate_text(1, 30))])
    )
    assert row_counter(clean_docs) == row_counter(
        make_documents_df(spark, make_edge_case_documents())
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, generate_text(1, 30)), (2, None)]),
            make_benchmark_df(spark, []),
        ).count()
        == 2
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask avoids"):
        SpacedSeeds(masks=("111111",))
