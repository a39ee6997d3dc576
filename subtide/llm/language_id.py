"""Identify languages by kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel (Ionescu, Popescu and Cahill, 2014): the number of
character n-grams, up to a maximum length, that two texts share, normalized so that self-similarity is 1.
The Nyström method restricts the regression to a few landmark texts. Training then reduces to a Spark aggregation
and one small linear system, with a one-vs-rest regression for each language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, desc, lit, pmod, row_number, xxhash64

from subtide.llm.tasks import (
    Columns,
    with_batch_columns,
    map_batches,
    map_partitions,
    materialize,
    text_bytes,
)
from subtide.runtime import scratch_scope

UNDETERMINED = "und"

_ROWS_PER_MATMUL = 64
_HASH_FACTOR = np.uint32(0x9E3779B1)


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that keeps letters and maps everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return np.where(
        np.char.isalpha(code_points.view("<U1")), code_points, ord(" ")
    ).astype(np.uint32)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** bits`` features.

    Text is lowercased and non-letters are replaced with spaces before hashing.
    """

    longest: int = 4
    bits: int = 15

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield a binary feature matrix for each chunk of texts. Texts without letters get all-zero rows."""
        for start in range(0, len(texts), _ROWS_PER_MATMUL):
            chunk = texts[start : start + _ROWS_PER_MATMUL].to_pylist()
            matrix = np.zeros((len(chunk), 2**self.bits), bool)
            for features, text in zip(matrix, chunk):
                code_points = f" {text.decode(errors='replace').lower()} ".encode(
                    "utf-32-le"
                )
                letters = _build_letter_table().take(np.frombuffer(code_points, "<u4"))
                if letters.max() == ord(" "):
                    continue
                hashes = np.ones(len(letters) + 1, np.uint32)
                for offset in range(self.longest):
                    hashes = (hashes[:-1] + letters[offset:]) * _HASH_FACTOR
                    features[(hashes >> (32 - self.bits)).astype(np.intp)] = True
            yield matrix.astype(np.float32)

    def products(
        self, texts: pa.Array, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the L2-normalized features multiplied by ``vectors``, and a mask of texts that have any features."""
        augmented = np.column_stack([vectors, np.ones(len(vectors), np.float32)])
        products = np.concatenate(
            [augmented[:0], *(matrix @ augmented for matrix in self.presence(texts))]
        )
        return (
            products[:, :-1] / np.sqrt(products[:, -1:].clip(min=1)),
            products[:, -1] > 0,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    A text is scored by multiplying its landmark kernel values by the regression coefficients. ``weights`` holds the
    precomputed product of landmarks and coefficients, so scoring takes one matrix multiplication regardless of the
    number of landmarks.
    """

    languages: tuple[str, ...]
    spectrum: NgramHasher
    weights: np.ndarray
    intercepts: np.ndarray


def _sample_training_rows(labelled_docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with an equal quota per language, ranked deterministically by row hash."""
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    rows = valid_docs.select(
        "lang", text_bytes().alias("text"), xxhash64("doc_id", "text").alias("draw")
    )
    counts = (
        valid_docs.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_rows)
        .collect()
    )
    if not counts:
        return rows.withColumn("turn", lit(0)).limit(0)

    # Downsample each language to slightly above its quota first, to avoid sorting all of its rows.
    target_rows = 1.25 * max_rows / len(counts) + 20
    fractions = create_map(
        *[lit(value) for lang, count in counts for value in (lang, target_rows / count)]
    )
    downsampled = rows.filter(
        pmod("draw", lit(2**52)) / 2**52 < fractions[col("lang")]
    ).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = materialize(downsampled.withColumn("turn", rank), "language-sample")
    return ranked.filter(col("turn") <= max_rows // len(counts))


def _select_landmarks(sample: DataFrame, hasher: NgramHasher, count: int) -> np.ndarray:
    """Return bit-packed features for up to ``count`` sampled texts, selected round-robin across languages."""

    def pack_features(batch: pa.RecordBatch) -> Columns:
        rows = [
            np.packbits(row > 0).tobytes()
            for matrix in hasher.presence(batch["text"])
            for row in matrix
        ]
        return {"turn": batch["turn"], "lang": batch["lang"], "bits": rows}

    packed = map_batches(
        sample.filter(col("turn") <= count),
        pack_features,
        "turn int, lang string, bits binary",
    )
    return np.array(
        [
            np.frombuffer(row.bits, np.uint8)
            for row in packed.orderBy("turn", "lang").limit(count).collect()
        ]
    )


def _unpack_normalized_columns(packed: np.ndarray) -> np.ndarray:
    features = np.unpackbits(packed, axis=1).astype(np.float32)
    features /= np.sqrt(features.sum(axis=1, keepdims=True).clip(min=1))
    return features.T


def _compute_normal_equations(
    sample: DataFrame, hasher: NgramHasher, landmarks: np.ndarray, languages: list[str]
) -> np.ndarray:
    """Compute K'[K Y], where K is the landmark kernel matrix with an intercept column and Y holds one-hot labels."""
    shape = (len(landmarks) + 1, len(landmarks) + 1 + len(languages))

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        landmark_features = _unpack_normalized_columns(landmarks)
        total = np.zeros(shape)
        for batch in batches:
            kernel = np.column_stack(
                [
                    hasher.products(batch["text"], landmark_features)[0],
                    np.ones(batch.num_rows),
                ]
            )
            targets = batch["lang"].to_numpy(zero_copy_only=False)[:, None] == np.array(
                languages, object
            )
            total += kernel.T @ np.column_stack([kernel, targets])
        yield {"cell": np.flatnonzero(total), "value": total[total != 0]}

    coalesced = sample.coalesce(sample.sparkSession.sparkContext.defaultParallelism)
    partial_sums = map_partitions(
        coalesced, compute_partial_sums, "cell long, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros(shape)
    moments.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return moments


def fit_language_model(
    labelled_docs: DataFrame,
    max_training_rows: int = 12_000,
    landmarks: int = 256,
    ridge: float = 1e-4,
    hasher: NgramHasher = NgramHasher(),
) -> LanguageModel:
    """Fit a classifier that predicts ``lang`` from ``text``.

    Rows with a null ``lang`` or without letters are excluded, and duplicate rows count once. If no training rows
    remain, the model always predicts "und".

    Args:
        labelled_docs: Rows with ``doc_id``, ``text`` and ``lang``. The ID is used only for sampling.
        max_training_rows: Maximum sample size, split equally across languages.
        landmarks: Number of sampled texts to use as landmarks.
        ridge: L2 regularization strength, per training row.
        hasher: Extracts the n-gram features that the kernel compares.
    """
    with scratch_scope(labelled_docs.sparkSession):
        sample = _sample_training_rows(labelled_docs, max_training_rows)
        languages = sorted(
            row.lang for row in sample.select("lang").distinct().collect()
        )
        if not languages:
            return LanguageModel(
                (UNDETERMINED,),
                hasher,
                np.zeros((2**hasher.bits, 1), np.float32),
                np.zeros(1),
            )
        packed = _select_landmarks(sample, hasher, landmarks)
        gram, targets = np.hsplit(
            _compute_normal_equations(sample, hasher, packed, languages),
            [len(packed) + 1],
        )
    features = _unpack_normalized_columns(packed)
    n_rows = gram[-1, -1]
    gram[:-1, :-1] += ridge * n_rows * (features.T @ features)
    coefficients = np.linalg.lstsq(gram, targets, rcond=1e-12)[0]
    return LanguageModel(
        tuple(languages),
        hasher,
        features @ coefficients[:-1].astype(np.float32),
        coefficients[-1],
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the predicted language of the full ``text``, and its ``score`` between 0 and 1.

    Null texts and texts without letters get "und" with score 0, as do all texts if the model had no training data.
    Ties go to the language that sorts first. Each prediction depends only on the row's text, so duplicate rows and
    nulls elsewhere have no effect. Existing ``lang_pred`` and ``score`` columns are overwritten; others are preserved.
    """

    def predict_batch(texts: pa.Array) -> Columns:
        products, has_letters = model.spectrum.products(texts, model.weights)
        scores = products + model.intercepts
        predicted_langs = np.array(model.languages, object)[scores.argmax(axis=1)]
        return {
            "lang_pred": np.where(has_letters, predicted_langs, UNDETERMINED),
            "score": np.where(has_letters, scores.max(axis=1).clip(0, 1), 0.0),
        }

    return with_batch_columns(
        docs, predict_batch, "lang_pred string, score double", text_bytes()
    )
