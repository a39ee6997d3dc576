"""Byte-level byte-pair encoding (BPE) by dynamic programming over prefixes.

A token sequence is the greedy BPE encoding of its bytes if and only if every adjacent token pair is
(Berglund and van der Merwe, 2023). Each prefix therefore has one valid last token: the token ending there that
can follow the last token of the preceding prefix. The last-token table holds the encodings of all prefixes.
No entry depends on later bytes, so most entries can be reused after an append or an edit.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
)

from subtide.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    flatten_binary,
    list_array,
    lengths_to_offsets,
)
from subtide.llm.tasks import Columns, with_batch_columns, text_bytes
from subtide.sources import files

# Pre-tokenize into contractions, words, numbers, other symbols and whitespace. Tokens never span these pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_START = -1
_LOW_32_MASK = 2**32 - 1
# Keep the caches small: the encoder stays in worker memory while later tasks run.
_MAX_REMEMBERED = 80_000
_STEP_CACHE_BITS = 18
_PAIR_CACHE_BITS = 20
# Below this many active pieces, one array operation per byte is slower than finishing each piece individually.
_MIN_VECTORIZED_BATCH = 32


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer definition: one base64 token and its rank (also its id) per line, plus the split pattern."""

    rank_lines: str
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a rank file. It must have a token for every byte, and the pattern must not skip any character."""
        vocabulary = cls(files.read_text(spark, path), pattern)
        if sum(len(token) == 1 for token in vocabulary.ranks()) < 256:
            raise ValueError(
                f"{path} is not a byte-level vocabulary: some bytes have no token"
            )
        return vocabulary

    def ranks(self) -> dict[bytes, int]:
        """Return a mapping from token to rank."""
        lines = filter(None, map(str.split, self.rank_lines.splitlines()))
        return {base64.b64decode(token): int(rank) for token, rank in lines}


class _BoundedCache(dict):
    """Memoization cache for an int-to-int function, cleared when full."""

    def __init__(self, compute: Callable[[int], int], cache_bits: int) -> None:
        self._compute = compute
        self._unused_bits = np.uint64(64 - cache_bits)
        self._cache = np.full((2**cache_bits, 2), np.iinfo(np.int64).min)

    def __missing__(self, key: int) -> int:
        if len(self) >= _MAX_REMEMBERED:
            self.clear()
        self[key] = value = self._compute(key)
        return value

    def of_all(self, keys: np.ndarray) -> np.ndarray:
        """Look up a batch of keys in a direct-mapped array cache, falling back to the dict on a miss."""
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> self._unused_bits).view(
            np.int64
        )
        cached_keys, values = self._cache.take(slots, axis=0).T
        if len(misses := np.flatnonzero(cached_keys != keys)):
            values[misses] = list(map(self.__getitem__, keys[misses].tolist()))
            self._cache[slots[misses]] = np.column_stack([keys[misses], values[misses]])
        return values


class PrefixEncoder:
    """Builds and backtracks last-token tables for one vocabulary. Integer pairs are bit-packed into one integer."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._split = partial(
            regex.compile(vocabulary.pattern).findall, concurrent=False
        )
        self._ranks = vocabulary.ranks()
        self._tokens = {rank: token for token, rank in self._ranks.items()} | {
            _START: b""
        }
        by_id = [self._tokens.get(rank, b"") for rank in range(max(self._tokens) + 1)]
        self._sizes = np.array([len(token) for token in by_id])
        self._by_id = _tokens_by_id(vocabulary)
        self._longest = max(map(len, by_id))
        self._next_shorter = np.array(
            [self._longest_end(token[1:], self._ranks) for token in by_id]
        )
        # The matcher state is the longest suffix of the consumed bytes that is a prefix of some token.
        self._states = sorted(
            {token[:size] for token in self._ranks for size in range(len(token) + 1)}
        )
        self._state_numbers = {
            state: state_id for state_id, state in enumerate(self._states)
        }
        self._steps = _BoundedCache(self._step, _STEP_CACHE_BITS)
        self._valid_pairs = _BoundedCache(self._is_valid_pair, _PAIR_CACHE_BITS)

    @staticmethod
    def _longest_end(data: bytes, lookup: dict[bytes, int]) -> int:
        return next(
            (
                lookup[data[start:]]
                for start in range(len(data))
                if data[start:] in lookup
            ),
            _START,
        )

    def _step(self, state_and_byte: int) -> int:
        """Consume one byte and return the next state, packed with the longest token ending at that byte."""
        consumed = self._states[state_and_byte >> 8] + bytes([state_and_byte & 255])
        return self._longest_end(
            consumed, self._state_numbers
        ) << 32 | self._longest_end(consumed, self._ranks)

    def _is_valid_pair(self, pair: int) -> bool:
        """Check whether merging a token pair's bytes (lowest rank first, then leftmost) reproduces the pair."""
        left = self._tokens[pair >> 32]
        right = self._tokens[pair & _LOW_32_MASK]
        parts = [bytes([byte]) for byte in left + right]
        get_rank = self._ranks.get
        merge_ranks = [
            get_rank(first + second, math.inf)
            for first, second in zip(parts, parts[1:])
        ]
        while merge_ranks and (min_rank := min(merge_ranks)) < math.inf:
            pos = merge_ranks.index(min_rank)
            parts[pos] += parts.pop(pos + 1)
            del merge_ranks[pos]
            for i in range(max(pos - 1, 0), min(pos + 1, len(merge_ranks))):
                merge_ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return parts == ([left, right] if left else [right])

    def _filled(self, piece: bytes, table: list[int]) -> list[int]:
        """Complete a piece's table in place, where ``table[n]`` is the last token of its first ``n`` bytes."""
        state = 0
        for pos in range(max(len(table) - 1 - self._longest, 0), len(piece)):
            state, token = divmod(self._steps[state << 8 | piece[pos]], 2**32)
            if pos + 1 == len(table):
                while not self._valid_pairs[
                    table[-len(self._tokens[token])] << 32 | token
                ]:
                    token = self._next_shorter.item(token)
                table.append(token)
        return table

    def _filled_side_by_side(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the tables of many pieces in vectorized steps. Return them concatenated, each led by ``_START``."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths)
        starts = offsets[order]
        states = np.zeros(len(order), np.int64)
        tables = np.full(len(data) + len(order), _START)
        n_active = len(order) - np.cumsum(np.bincount(lengths, None, 1))
        n_steps = int(np.argmax(n_active < _MIN_VECTORIZED_BATCH))
        for step, count in enumerate(n_active[:n_steps].tolist()):
            positions = starts[:count] + step
            transitions = self._steps.of_all(states[:count] << 8 | data.take(positions))
            states = transitions >> 32
            tokens = transitions & _LOW_32_MASK
            indices = positions + order[:count] + 1
            while len(indices):
                tables[indices] = tokens
                prev_tokens = tables.take(indices - self._sizes.take(tokens))
                invalid = np.flatnonzero(
                    self._valid_pairs.of_all(prev_tokens << 32 | tokens) == 0
                )
                indices = indices.take(invalid)
                tokens = self._next_shorter.take(tokens.take(invalid))
        for i in order[: n_active[n_steps]].tolist():
            table = tables[offsets[i] + i : offsets[i + 1] + i + 1]
            table[:] = self._filled(
                data[offsets[i] : offsets[i + 1]].tobytes(),
                table[: n_steps + 1].tolist(),
            )
        return tables

    def _ids(self, pieces: pa.Array, tables: np.ndarray) -> pa.Array:
        """Backtrack each table to get token ids. A piece in the vocabulary is one token, even if no merges yield it."""
        bounds = lengths_to_offsets(pc.binary_length(pieces).to_numpy() + 1)
        exact_ids = pc.index_in(pieces, self._by_id).fill_null(_START).to_numpy()
        indices = bounds[1:] - 1
        is_used = np.zeros(len(tables), bool)
        tables[indices] = np.where(exact_ids == _START, tables[indices], exact_ids)
        while len(indices):
            is_used[indices] = True
            indices = indices - self._sizes.take(tables.take(indices))
            indices = indices[tables.take(indices) != _START]
        used_indices = np.flatnonzero(is_used)
        return list_array(
            tables.take(used_indices).astype(np.int32),
            np.searchsorted(used_indices, bounds),
        )

    def encode(self, texts: Sequence[str]) -> pa.Array:
        """Return the token ids of each text, encoding each distinct piece only once."""
        split = [pa.array(self._split(text), pa.binary()) for text in texts]
        pieces = pa.concat_arrays(split).dictionary_encode()
        tables = self._filled_side_by_side(*flatten_binary(pieces.dictionary))
        ids = self._ids(pieces.dictionary, tables).take(pieces.indices)
        return list_array(
            ids.values,
            ids.offsets.to_numpy()[lengths_to_offsets([len(text) for text in split])],
        )

    def reencode(
        self,
        old_text: str,
        last_tokens: Sequence[int],
        start: int,
        end: int,
        replacement: str,
    ) -> dict:
        """Replace ``old_text[start:end]`` and recompute only the table entries the edit can affect."""
        text = old_text[:start] + replacement + old_text[end:]
        prefix_size = len(old_text[:start].encode())
        suffix_size = len(old_text[end:].encode())
        size = len(text.encode())
        old_starts = set(
            lengths_to_offsets(
                [len(piece.encode()) for piece in self._split(old_text)]
            ).tolist()
        )
        pieces = [piece.encode() for piece in self._split(text)]
        entries = []
        tables = []
        n_reused = 0
        for piece in pieces:
            pos = len(entries)
            old_pos = pos
            n_unchanged = max(min(len(piece), prefix_size - pos), 0)
            if pos >= size - suffix_size:
                old_pos = pos + len(last_tokens) - size
                n_unchanged = len(piece)
            # Entries are reusable only up to the end of the old piece that started at the same byte.
            n_valid = 0
            while n_valid < n_unchanged and (old_pos + n_valid in old_starts) == (
                n_valid == 0
            ):
                n_valid += 1
            table = [_START, *last_tokens[old_pos : old_pos + n_valid]]
            tables += table if n_valid == len(piece) else self._filled(piece, table)
            entries += table[1:]
            n_reused += n_valid
        ids = (
            self._ids(pa.array(pieces, pa.binary()), np.array(tables, np.int64))
            .flatten()
            .to_pylist()
        )
        return {
            "text": text,
            "token_ids": ids,
            "last_tokens": entries,
            "n_recomputed": size - n_reused,
        }


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> PrefixEncoder:
    """Return the worker process's shared encoder, so its caches are reused across tasks."""
    return PrefixEncoder(vocabulary)


@lru_cache(maxsize=1)
def _tokens_by_id(vocabulary: Vocabulary) -> pa.Array:
    tokens = {rank: token for token, rank in vocabulary.ranks().items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _encode_batch(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    return _get_encoder(vocabulary).encode(
        [text.decode(errors="replace") for text in texts.to_pylist()]
    )


def _decode_batch(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    tokens = _tokens_by_id(vocabulary).take(ids.flatten())
    if tokens.null_count:
        raise ValueError("some token ids are not in the vocabulary")
    data, token_offsets = flatten_binary(tokens)
    return binary_array(
        data,
        token_offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ],
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text``, without special tokens.

    Null and empty texts produce no ids. Runtime is linear in text length, even for a single very long word. Rows are
    encoded independently, so duplicates are preserved. Other columns are kept; an existing ``token_ids`` is replaced.
    """
    schema = "token_ids array<int>"
    return with_batch_columns(
        docs,
        lambda texts: {"token_ids": _encode_batch(texts, vocabulary)},
        schema,
        text_bytes(),
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null lists give empty bytes; unknown ids raise."""
    return with_batch_columns(
        encoded,
        lambda ids: {"decoded": _decode_batch(ids, vocabulary)},
        "decoded binary",
        col("token_ids"),
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode each text, adding ``packed_ids`` (little-endian uint32) and ``decoded``.

    The fused step needs one Python worker per task, whereas chaining ``encode`` and ``decode`` would need two.
    """

    def encode_and_decode(texts: pa.Array) -> Columns:
        ids = _encode_batch(texts, vocabulary)
        packed = binary_array(
            ids.values.to_numpy().astype("<u4").view(np.uint8),
            4 * ids.offsets.to_numpy(),
        )
        return {"packed_ids": packed, "decoded": _decode_batch(ids, vocabulary)}

    return with_batch_columns(
        docs, encode_and_decode, "packed_ids binary, decoded binary", text_bytes()
    )


def edit(
    docs: DataFrame,
    vocabulary: Vocabulary,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    """Replace the code points in ``[start, end)`` of each text and re-encode it incrementally.

    The input must come from ``encode_editable`` or an earlier edit. ``text``, ``token_ids`` and ``last_tokens`` are
    updated to match a full encoding of the new text; ``n_recomputed`` counts the recomputed table entries.
    Positions are clamped to the text, a null position means its end, and a null replacement is treated as empty.
    """
    output_cols = ("text", "token_ids", "last_tokens", "n_recomputed")

    def apply_edits(*columns: pa.Array) -> Columns:
        rows = [
            _get_encoder(vocabulary).reencode(*row)
            for row in zip(*(column.to_pylist() for column in columns))
        ]
        return {name: [row[name] for row in rows] for name in output_cols}

    text = make_valid_utf8(text_bytes().cast("string"))
    start = greatest(least(start, length(text)), lit(0))
    end = greatest(least(end, length(text)), start)
    schema = (
        "text string, token_ids array<int>, last_tokens array<int>, n_recomputed int"
    )
    return with_batch_columns(
        docs,
        apply_edits,
        schema,
        text,
        col("last_tokens"),
        start,
        end,
        coalesce(replacement, lit("")),
    )


def append(docs: DataFrame, vocabulary: Vocabulary, suffix: Column) -> DataFrame:
    """Append ``suffix`` to each text and re-encode it incrementally. See ``edit`` for input requirements."""
    return edit(docs, vocabulary, length("text"), length("text"), suffix)


def encode_editable(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like ``encode``, but also keep ``last_tokens`` (one entry per byte) for later edits. Null texts become empty."""
    unencoded = docs.withColumn("last_tokens", array().cast("array<int>"))
    return edit(unencoded, vocabulary, lit(0), length("text"), col("text"))
