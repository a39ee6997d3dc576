"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from subtide.llm.arrays import (
    GOLDEN_GAMMA,
    LOWER_CASE,
    NOT_SPACE,
    flatten_binary,
    hash_spans,
    mix64,
    find_runs,
)

_EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = np.uint64(44)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingle hashes in one flat array, and the count per text.

    Words are split on ASCII whitespace and ASCII-lowercased. A shorter text has one shingle, or none without words.
    """
    data, offsets = flatten_binary(texts)
    words = find_runs(NOT_SPACE.take(data), offsets)
    word_hashes = hash_spans(LOWER_CASE.take(data), words.starts, words.ends)
    ngram_hashes = [word_hashes]
    for shift in range(1, width):
        ngram_hashes.append(ngram_hashes[-1][:-1] * GOLDEN_GAMMA + word_hashes[shift:])
    sets = []
    for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        extra_words = max(min(end - start, width) - 1, 0)
        shingles = np.sort(ngram_hashes[extra_words][start : end - extra_words])
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return np.concatenate(sets), np.array([len(shingles) for shingles in sets])


def similarity_sketches(
    elements: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute ``n_bins`` values per set. Two sets match in a bin with probability equal to their Jaccard similarity.

    Each round hashes every element to a bin and a value, and each bin keeps the minimum value from the earliest
    round that hit it. A set is complete once all its bins are filled, which takes O(n_bins log n_bins + size) hashes.
    After ``n_bins`` rounds, each further round maps all elements to one bin, so no bin stays empty. The fraction of
    matching bins satisfies the same Chernoff bounds as independent MinHash values, however small the sets are.
    """
    sketches = np.full((len(sizes), n_bins), _EMPTY)
    pending = np.flatnonzero(sizes)
    row_offsets = np.repeat(pending * n_bins, sizes[pending])
    for round_index, seed in enumerate(
        mix64(np.arange(1, 2 * n_bins + 1, dtype=np.uint64))
    ):
        if not len(pending):
            break
        hashes = mix64(elements + seed)
        hashed_bins = (hashes >> _VALUE_BITS).view(np.int64) * n_bins >> (
            64 - int(_VALUE_BITS)
        )
        target_bins = hashed_bins if round_index < n_bins else round_index - n_bins
        values = hashes & (2**_VALUE_BITS - 1) | np.uint64(round_index) << _VALUE_BITS
        np.minimum.at(sketches.reshape(-1), row_offsets + target_bins, values)
        has_empty_bins = sketches[pending].max(axis=1) == _EMPTY
        if not has_empty_bins.all():
            keep_mask = np.repeat(has_empty_bins, sizes[pending])
            elements = elements[keep_mask]
            row_offsets = row_offsets[keep_mask]
            pending = pending[has_empty_bins]
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one LSH key per band of adjacent bins. Identical values in different bands hash differently."""
    bin_hashes = mix64(
        sketches + np.arange(sketches.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return bin_hashes.reshape(len(sketches), n_bands, -1).sum(axis=2).view(np.int64)
