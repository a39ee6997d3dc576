"""Deduplicate passages using content-defined chunking.

A gear rolling hash (Xia et al., 2016) places a chunk boundary wherever the last few bytes hash below a threshold.
A passage therefore gets the same boundaries at any offset, and an insertion changes only the adjacent chunks.
Chunk digests are sorted once to find first occurrences; texts are shuffled only to apply the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, collect_list, lit, row_number, struct

from subtide.llm.arrays import (
    WordSpans,
    binary_array,
    span_coverage_mask,
    flatten_binary,
    mix64,
    lengths_to_offsets,
    find_runs,
)
from subtide.llm.ordering import rank_duplicate_keys
from subtide.llm.tasks import (
    Columns,
    map_batches,
    materialize_texts_with_ids,
    materialize,
)

# Each byte shifts the hash left and adds its gear value, so the rolling window spans one byte per hash bit.
_HASH_BITS = 16
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes. A text's last chunk may be smaller, and chunks never split a UTF-8 character."""

    smallest: int = 16
    average: int = 32
    largest: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.smallest < self.average <= min(self.largest - 4, 2**_HASH_BITS):
            raise ValueError(f"the sizes must be positive and increase: {self}")

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of a batch's chunk boundaries, including the boundaries between texts."""
        hashes = GEAR_TABLE.take(data)
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[offsets] = True
        # True where the hash window can extend further back without crossing into the previous text.
        can_extend, width = ~is_text_start[:-1], 1
        while width < _HASH_BITS:
            hashes[width:] += (hashes[:-width] << width) * can_extend[width:]
            can_extend[width:] &= can_extend[:-width]
            width *= 2
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        below_threshold = hashes < 2**_HASH_BITS // (self.average - self.smallest)
        candidates = (
            np.flatnonzero(below_threshold & is_char_start[1:] | is_text_start[1:]) + 1
        )

        boundaries, last = [0], 0
        for candidate, is_text_end in zip(
            candidates.tolist(), is_text_start[candidates].tolist()
        ):
            if candidate - last >= self.smallest or is_text_end:
                while candidate - last > self.largest:
                    last += self.largest - int(
                        is_char_start[last + self.largest :: -1][:4].argmax()
                    )
                    boundaries.append(last)
                boundaries.append(last := candidate)
        return np.array(boundaries)


def _chunk_texts(texts: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return one row per chunk with its position and 128-bit digest, split into ``high`` and ``low`` halves."""

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_binary(batch["text"])
        boundaries = config.cuts(data, offsets)
        chunks = binary_array(data, boundaries).to_numpy(zero_copy_only=False)
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, chunks)), "<i8")
        text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        return {
            "high": digests[0::2],
            "low": digests[1::2],
            "doc_id": batch["doc_id"].take(text_indices),
            "row": batch["row"].take(text_indices),
            "start": boundaries[:-1] - offsets[text_indices],
            "size": np.diff(boundaries),
        }

    sortable_texts = texts.withColumn(
        "doc_id", coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    )
    return map_batches(
        sortable_texts,
        chunk_batch,
        "high long, low long, doc_id long, row long, start int, size int",
    )


def _find_duplicate_chunks(texts: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the chunks with a duplicate digest, setting ``is_copy`` on all but the first occurrence."""
    order_by = ["doc_id", "row", "start"]
    ranked = materialize(
        rank_duplicate_keys(_chunk_texts(texts, config), ["high", "low"], order_by),
        "shared-chunks",
    )
    # A run that touches a sorted batch's boundary has a first row in each batch. Only these few need comparing.
    is_unresolved = col("leads") & (col("rank") < 0)
    resolved = ranked.filter(is_unresolved).withColumn(
        "leads", row_number().over(Window.partitionBy("rank").orderBy(*order_by)) == 1
    )
    singletons = ranked.filter("rank < 0").groupBy("rank").count().filter("count = 1")
    duplicates = ranked.filter(~is_unresolved).unionByName(
        resolved.join(singletons, "rank", "left_anti")
    )
    return duplicates.select("row", "start", "size", (~col("leads")).alias("is_copy"))


def _merge_adjacent_chunks(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[WordSpans, np.ndarray]:
    """Return merged spans of at least ``min_length`` bytes, and their cumulative length before each text."""
    runs = find_runs(span_coverage_mask(starts, ends, offsets[-1]), offsets)
    is_long = runs.ends - runs.starts >= min_length
    spans = WordSpans(
        runs.starts[is_long],
        runs.ends[is_long],
        lengths_to_offsets(is_long)[runs.offsets],
    )
    return spans, lengths_to_offsets(spans.ends - spans.starts)[spans.offsets]


def _deduplicate_batch(batch: pa.RecordBatch, min_length: int) -> Columns:
    data, offsets = flatten_binary(batch["text"])
    chunks = batch["chunks"].flatten()
    starts = np.repeat(
        offsets[:-1], pc.list_value_length(batch["chunks"]).fill_null(0).to_numpy()
    )
    starts += chunks.field("start").to_numpy()
    ends = starts + chunks.field("size").to_numpy()
    is_copy = chunks.field("is_copy").to_numpy(zero_copy_only=False)
    _, cumulative_shared = _merge_adjacent_chunks(starts, ends, offsets, min_length)
    duplicate_spans, cumulative_removed = _merge_adjacent_chunks(
        starts[is_copy], ends[is_copy], offsets, min_length
    )
    deduplicated = data[
        ~span_coverage_mask(duplicate_spans.starts, duplicate_spans.ends, len(data))
    ]
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(offsets),
        "n_shared": np.diff(cumulative_shared),
        "n_removed": np.diff(cumulative_removed),
        "n_spans": np.diff(duplicate_spans.offsets),
        "text": binary_array(deduplicated, offsets - cumulative_removed),
    }


def remove_duplicate_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig(), min_length: int = 100
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``text`` with duplicate chunks removed.

    A chunk's first occurrence, ordered by id and then offset, is always kept. Later ones are removed only in runs of
    at least ``min_length`` bytes, so common phrases are not cut out of sentences. Of a text's ``n_bytes``,
    ``n_removed`` were removed in ``n_spans`` spans; ``n_shared`` also includes spans kept as first occurrences.

    Null texts become empty, and long texts are chunked in full. Null ids sort last, and among duplicate rows one is
    treated as the first occurrence. Other columns are ignored, and empty input produces empty output.
    """
    texts = materialize_texts_with_ids(docs)
    chunks = collect_list(struct("start", "size", "is_copy")).alias("chunks")
    texts_with_chunks = texts.join(
        _find_duplicate_chunks(texts, config).groupBy("row").agg(chunks), "row", "left"
    )
    schema = "doc_id long, n_bytes long, n_shared long, n_removed long, n_spans long, text binary"
    deduplicated = map_batches(
        texts_with_chunks, lambda batch: _deduplicate_batch(batch, min_length), schema
    )
    return deduplicated.withColumn("text", col("text").cast("string"))
