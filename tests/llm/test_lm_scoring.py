"""Tests for GRU gradients and probabilities, and for corpus token counts."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from subtide.llm.gru import END, NetworkConfig, log_likelihoods, window_gradient
from subtide.llm.lm_scoring import score_documents
from tests.llm.corpus import make_documents_df, make_edge_case_documents

TINY_NETWORK = NetworkConfig(hidden=3, classes=2, class_size=2)


@pytest.fixture
def parameters():
    return np.random.default_rng(1).normal(
        size=len(
            TINY_NETWORK.initial_parameters(np.ones(TINY_NETWORK.rare + 1), seed=1)
        )
    )


def test_gradient_matches_finite_differences(parameters):
    rng = np.random.default_rng(2)
    tokens = rng.integers(TINY_NETWORK.rare + 1, size=(7, 4))
    state = rng.normal(size=(TINY_NETWORK.hidden, 4))

    def loss(delta):
        return window_gradient(TINY_NETWORK, parameters + delta, tokens, state)[0]

    expected = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(len(parameters))
    ]
    assert window_gradient(TINY_NETWORK, parameters, tokens, state)[1] == pytest.approx(
        expected, abs=1e-6
    )


def test_continuation_probabilities_sum_to_one(parameters):
    state = np.zeros((TINY_NETWORK.hidden, 1))
    continuations = product(range(TINY_NETWORK.rare + 1), repeat=3)
    losses = [
        window_gradient(
            TINY_NETWORK, parameters, np.array([END, *ids])[:, None], state
        )[0]
        for ids in continuations
    ]
    assert np.exp(-np.array(losses)).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_texts(parameters):
    rng = np.random.default_rng(3)
    lengths = np.array([1, 9000, 5, 300])
    texts = [
        np.append(rng.integers(1, TINY_NETWORK.rare + 1, size=length - 1), END)
        for length in lengths
    ]
    state = np.zeros((TINY_NETWORK.hidden, 1))
    single_window_scores = [
        -window_gradient(
            TINY_NETWORK, parameters, np.append(END, text)[:, None], state
        )[0]
        for text in texts
    ]
    assert log_likelihoods(
        TINY_NETWORK, parameters, np.concatenate(texts), lengths
    ) == pytest.approx(single_window_scores, rel=1e-9)


def reference_unigram_scores(rows):
    tokenized_docs = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id is None or doc_id % 5
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, tokens in tokenized_docs:
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        in_vocab_count = sum(token in counts for token in tokens)
        yield doc_id, doc_id is not None and doc_id % 5 == 0, len(
            tokens
        ), in_vocab_count, counts.total(), round(score, 5)


def test_unigram_scores_match_reference_and_network_learns_word_order(spark):
    rng = random.Random(1)
    sentences = [
        f"The {noun} of {verb} {noun}s"
        for noun in ("cat", "dog", "owl", "elk")
        for verb in ("all", "most")
    ]
    rows = [
        (doc_id, " ".join(rng.choices(sentences, k=20))) for doc_id in range(1, 400)
    ]
    shuffled = " ".join(rng.sample(rows[4][1].split(), 100))
    rows += [
        (500, shuffled),
        (501, "z" * 100),
        (505, f"{'z' * 100} unseen"),
        *make_edge_case_documents(500),
    ]
    network = NetworkConfig(classes=4, class_size=4)
    result = score_documents(
        make_documents_df(spark, rows),
        col("doc_id") % 5 == 0,
        network,
        broadcast_tokens=40,
    ).collect()

    assert Counter((*row[:5], round(row.base_score, 5)) for row in result) == Counter(
        reference_unigram_scores(rows)
    )
    assert all(-math.inf < row.score < 0 for row in result)
    held_out = [row for row in result if row.held_out and row.doc_id < 400]
    assert sum(row.score for row in held_out) > 0.45 * sum(
        row.base_score for row in held_out
    )
    scores = {row.doc_id: row.score for row in result}
    assert scores[500] < 3 * scores[5]


def test_untrained_network_matches_unigram_baseline(spark):
    docs_df = make_documents_df(spark, make_edge_case_documents(200))
    result = score_documents(
        docs_df, col("doc_id") == 905, NetworkConfig(classes=2, class_size=8), passes=0
    ).collect()
    assert [row.score for row in result] == pytest.approx(
        [row.base_score for row in result], rel=1e-5
    )


def test_handles_empty_training_set(spark):
    assert score_documents(make_documents_df(spark, []), lit(False)).count() == 0
    (row,) = score_documents(
        make_documents_df(spark, [(1, "two words")]), lit(True)
    ).collect()
    # Without training data, the network has two equally likely outputs: an out-of-vocabulary token and EOS.
    assert tuple(row) == pytest.approx(
        (1, True, 3, 0, 0, 0, 3 * math.log10(0.5)), abs=1e-5
    )
