"""Vectorized helpers for tokenizing and hashing a batch of texts stored as a flat byte array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Lookup tables indexed by byte value: ASCII lowercasing, and a mask that excludes ASCII whitespace.
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def flatten_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_binary``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment ID, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the lengths of consecutive segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Find the maximal runs of true values in a per-byte mask, splitting at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    starts = np.flatnonzero(mask > continues_run[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(mask > continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by at least one span. Ends are exclusive."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values using the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_integers(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the integer starting at each byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, in 8-byte blocks. Spans must be non-empty."""
    lengths = ends - starts
    block_counts = (lengths + 7) >> 3
    block_indices = segment_positions(block_counts)
    offsets = lengths_to_offsets(block_counts)
    values = sliding_integers(data, "<u8")[
        np.repeat(starts, block_counts) + 8 * block_indices
    ]
    values[offsets[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
    sums = np.add.reduceat(
        mix64(values + (block_indices + 1).view(np.uint64) * GOLDEN_GAMMA), offsets[:-1]
    )
    return mix64(sums + lengths.view(np.uint64))
