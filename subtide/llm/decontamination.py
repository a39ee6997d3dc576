"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes only the words selected by a fixed mask, so substitutions at other positions do not
change it (Ma, Tromp and Li, 2002). Benchmark seeds are joined to corpus seeds, and the context around each
hit is compared. The masks are lossless: for any placement of the allowed substitutions in a window, some mask
avoids them all. The result is therefore equivalent to an all-pairs window comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)

from subtide.functions.skew import salted_join
from subtide.llm.arrays import (
    flatten_binary,
    hash_spans,
    matrix_to_list_array,
    mix64,
    segment_ids,
    find_runs,
)
from subtide.llm.bloom import BloomFilter
from subtide.llm.tasks import (
    Columns,
    keeps_only_result,
    map_slices,
    materialize,
    text_bytes,
    text_digest,
    unique_column_name,
)

_WORD_BYTES = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
# Unicode spaces, quotes, dashes and marks that separate words like their ASCII equivalents.
_WIDE_PUNCTUATION = "\N{NO-BREAK SPACE}\N{NARROW NO-BREAK SPACE}\N{THIN SPACE}\N{IDEOGRAPHIC SPACE}‘’‚“”„«»–—…¿¡"


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed configuration. An overlap is ``window`` aligned words with at most ``substitutions`` mismatches.

    Each mask selects the words at its 1 bits. Mask sets that could miss an overlap are rejected.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "111111",
        "11100111",
        "101101101",
        "110101011",
        "1110000000111",
    )

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "a window has at most 32 words, and more words than substitutions"
            )
        if any(
            len(mask) > self.window or not mask.startswith("1") for mask in self.masks
        ):
            raise ValueError("a mask begins with 1 and is no longer than the window")
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(
            [1 << pos for pos in range(self.window)], self.substitutions
        ):
            if all(mask & sum(replaced) for mask in shifted_masks):
                raise ValueError(
                    f"no mask avoids the substitutions {sum(replaced):0{self.window}b}"
                )

    def hashes(self, word_hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per mask, with a seed for every position that is followed by a full window."""
        count = len(word_hashes) - self.window
        for mask_index, mask in enumerate(self.masks):
            factors = mix64(
                np.arange(len(mask), dtype=np.uint64) + np.uint64(64 * mask_index + 1)
            ) | np.uint64(1)
            seeds = np.zeros(count, np.uint64)
            for pos in (pos for pos, bit in enumerate(mask) if bit == "1"):
                seeds += word_hashes[pos : pos + count] * factors[pos]
            yield seeds


def _normalize_text(text: bytes) -> bytes:
    if text.isascii():
        return text.lower()
    normalized = text.decode(errors="replace").lower()
    for char in _WIDE_PUNCTUATION:
        normalized = normalized.replace(char, " ")
    return normalized.encode()


def _extract_seeds(
    batch: pa.RecordBatch, seeds: SpacedSeeds, pad_value: int, bloom: BloomFilter | None
) -> Columns:
    """Extract the seeds that pass the optional Bloom filter, each with its context padded with ``pad_value``."""
    data, offsets = flatten_binary(
        pa.array(map(_normalize_text, batch["text"].to_pylist()), pa.binary())
    )
    words = find_runs(_WORD_BYTES.take(data), offsets)
    n_words = np.diff(words.offsets)
    text_starts = words.offsets + seeds.window * np.arange(1, len(offsets) + 1)
    positions = np.arange(len(words.starts)) + seeds.window * (segment_ids(n_words) + 1)
    padded_hashes = np.full(text_starts[-1], pad_value, np.uint64)
    padded_hashes[positions] = hash_spans(data, words.starts, words.ends) | np.uint64(2)

    candidate_positions, candidate_seeds = [], []
    for hashes in seeds.hashes(padded_hashes):
        values = hashes[positions].view(np.int64)
        selected = bloom.passing(values) if bloom else slice(None)
        candidate_positions.append(positions[selected])
        candidate_seeds.append(values[selected])
    positions = np.concatenate(candidate_positions)
    text_indices = np.searchsorted(text_starts, positions, "right") - 1
    contexts = np.lib.stride_tricks.sliding_window_view(
        padded_hashes.astype(np.int32), 2 * seeds.window - 1
    )
    return {
        "key": batch["key"].take(text_indices),
        "n_words": n_words[text_indices],
        "word": positions - text_starts[text_indices],
        "seed": np.concatenate(candidate_seeds),
        "around": matrix_to_list_array(contexts[positions - seeds.window + 1]),
    }


def _word_match_bitmask(window: int) -> Column:
    """Build a bitmask of the positions around a hit where the document and benchmark item words match."""
    positions = range(2 * window - 1)
    return expr(
        " | ".join(
            f"if(around[{pos}] = item_around[{pos}], {1 << pos}L, 0L)"
            for pos in positions
        )
    )


@keeps_only_result
def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping pair of distinct text (``digest``) and benchmark item (``item_id``).

    ``equal_words`` is the maximum number of matching words in any window. ``first_word`` and ``last_word`` are the
    zero-based word positions in the text where the first and last verified seeds start.
    """
    items = benchmark.select(
        col("item_id").cast("long").alias("key"), text_bytes().alias("text")
    ).distinct()
    item_schema = "key long, n_words int, seed long, around array<int>"
    item_seeds = map_slices(
        items, lambda batch: _extract_seeds(batch, seeds, 1, None), item_schema
    )
    item_seeds = materialize(
        item_seeds.toDF("item_id", "item_words", "seed", "item_around"),
        "benchmark-seeds",
    )

    bloom = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(item_seeds.select("seed"), item_seeds.count())
    )
    texts = docs.select(text_digest().alias("key"), text_bytes().alias("text"))
    text_schema = "key binary, word int, seed long, around array<int>"
    text_seeds = map_slices(
        texts, lambda batch: _extract_seeds(batch, seeds, 0, bloom.value), text_schema
    )
    text_seeds = materialize(
        text_seeds.withColumn("hit", monotonically_increasing_id()), "corpus-seeds"
    )

    window_masks = [(2**seeds.window - 1) << shift for shift in range(seeds.window)]
    max_matches = greatest(
        lit(0), *[bit_count(col("equal").bitwiseAND(mask)) for mask in window_masks]
    )
    # Without the explode, Spark would inline the whole comparison into the filter once per window.
    match_bitmask = explode(array(_word_match_bitmask(seeds.window)))
    return (
        salted_join(text_seeds, item_seeds, ["seed"], left_id="hit", right_id="item_id")
        .withColumn("equal", match_bitmask)
        .withColumn("equal_words", max_matches)
        .filter(
            col("equal_words")
            >= least("item_words", lit(seeds.window - seeds.substitutions))
        )
        .groupBy(col("key").alias("digest"), "item_id")
        .agg(
            F.max("equal_words").alias("equal_words"),
            F.min("word").alias("first_word"),
            F.max("word").alias("last_word"),
        )
    )


def _with_overlap_summary(
    docs: DataFrame, overlaps: DataFrame, output_col: str
) -> DataFrame:
    """Add a struct column summarizing each text's overlaps, or null if it has none."""
    best_match = min_by(
        struct("item_id", "equal_words", "first_word"),
        struct(-col("equal_words"), "item_id"),
    )
    digest_col = unique_column_name(docs, "digest")
    summaries = overlaps.groupBy(col("digest").alias(digest_col)).agg(
        best_match.withField("n_items", F.count("*")).alias(output_col)
    )
    docs_with_digest = docs.withColumn(digest_col, text_digest())
    return salted_join(
        docs_with_digest, summaries, [digest_col], "left", left_id="doc_id"
    ).drop(digest_col)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the number of overlapping items (``n_items``).

    ``item_id``, ``equal_words`` and ``first_word`` describe the best match, with ties broken by smallest item id.

    Words are lowercased runs of letters and digits; non-ASCII characters count as letters, except common
    punctuation. Items with fewer words than an overlap requires must match in full, and items too short for any mask
    are ignored. Null and empty texts never match, and long texts are searched in full. Duplicate documents each get
    a row, duplicate items count once, and null ids are treated like any other id. Other columns are ignored. If
    the benchmark is empty, no document is flagged.
    """
    annotated = _with_overlap_summary(
        docs.select("doc_id", "text"), find_overlaps(docs, benchmark, seeds), "verdict"
    )
    return annotated.select(
        "doc_id",
        col("verdict").isNotNull().alias("contaminated"),
        coalesce("verdict.n_items", lit(0)).alias("n_items"),
        coalesce("verdict.equal_words", lit(0)).alias("equal_words"),
        "verdict.item_id",
        "verdict.first_word",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all input columns."""
    summary_col = unique_column_name(docs, "verdict")
    annotated = _with_overlap_summary(
        docs, find_overlaps(docs, benchmark, seeds), summary_col
    )
    return annotated.filter(col(summary_col).isNull()).drop(summary_col)
