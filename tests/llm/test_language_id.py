"""Test that the language classifier matches kernel ridge regression and is accurate on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from subtide.llm.language_id import NgramHasher, fit_language_model, identify_language
from subtide.runtime import create_literal_df
from tests.llm.corpus import (
    row_counter,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

# Synthetic languages that differ only in their letter frequencies.
ALPHABETS = {"aa": "aaaeeiklmnst", "bb": "aeiiiooklmnrr", "cc": "aeéééuuklnstt"}


def make_labelled_df(spark, rows):
    return create_literal_df(
        spark, rows, "doc_id long, text string, lang string"
    ).coalesce(3)


def make_multilingual_rows(ids, n_words=40):
    languages = list(ALPHABETS)
    return [
        (n, generate_text(n, n_words, ALPHABETS[languages[n % 3]]), languages[n % 3])
        for n in ids
    ]


def normalized_features(texts, hasher=NgramHasher()):
    features = np.vstack(
        list(hasher.presence(pa.array([text.encode() for text in texts])))
    ).astype(float)
    return features / np.linalg.norm(features, axis=1, keepdims=True)


def test_kernel_counts_shared_ngrams_of_all_lengths():
    first, second = normalized_features(["ABAB", "ab!"], NgramHasher(longest=2))
    # Shared n-grams: " ", "a", "b", " a", "ab" and "b ". The first text also has "ba", and the second a double space.
    assert first @ second == pytest.approx(6 / 7)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    train_rows = make_multilingual_rows(range(30))
    test_rows = make_multilingual_rows(range(30, 45), n_words=8)
    x_train = normalized_features([row[1] for row in train_rows])
    x_test = normalized_features([row[1] for row in test_rows])
    system = np.block(
        [
            [x_train @ x_train.T + 0.01 * 30 * np.eye(30), np.ones((30, 1))],
            [np.ones(30), 0],
        ]
    )
    solution = np.linalg.solve(
        system, np.vstack([np.eye(3)[np.arange(30) % 3], np.zeros(3)])
    )
    expected = (x_test @ x_train.T @ solution[:-1] + solution[-1]).max(axis=1)
    model = fit_language_model(
        make_labelled_df(spark, train_rows + train_rows[:5]), ridge=0.01
    )
    scores = [
        row.score
        for row in sorted(
            identify_language(make_labelled_df(spark, test_rows), model).collect()
        )
    ]
    assert scores == pytest.approx(expected, abs=1e-3)


def test_held_out_accuracy_with_label_noise_rare_language_and_edge_cases(spark):
    train_rows = [
        (n, text, "aa" if n % 20 == 1 else lang)
        for n, text, lang in make_multilingual_rows(range(600))
    ]
    train_rows += [(n, generate_text(n, 40, "абвгдежз"), "dd") for n in range(600, 604)]
    train_rows += [
        (700, None, "ee"),
        (701, "123", "ee"),
        (None, generate_text(1, 9), None),
    ]
    model = fit_language_model(
        make_labelled_df(spark, train_rows), max_training_rows=300, landmarks=48
    )
    assert model.languages == ("aa", "bb", "cc", "dd")
    test_rows = [
        *make_multilingual_rows(range(1000, 1150)),
        (1200, "1 " * 50_000 + generate_text(1200, 30, "абвгдежз"), "dd"),
    ]
    misclassified = (
        identify_language(make_labelled_df(spark, test_rows), model)
        .filter("lang != lang_pred")
        .collect()
    )
    assert len(misclassified) <= 2
    assert all(row.lang != "dd" for row in misclassified)

    edge_case_predictions = identify_language(
        make_documents_df(spark, make_edge_case_documents()), model
    ).collect()
    assert len(edge_case_predictions) == len(make_edge_case_documents())
    for row in edge_case_predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und", 0 < row.score <= 1) == (has_letter, has_letter)


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(make_labelled_df(spark, []))
    assert identify_language(make_labelled_df(spark, []), model).collect() == []
    predictions = identify_language(make_documents_df(spark, [(1, "word")]), model)
    assert list(row_counter(predictions, "lang_pred", "score")) == [("und", 0)]
