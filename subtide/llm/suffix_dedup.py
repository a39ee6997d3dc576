"""Exact substring deduplication: remove all repeated substrings of a minimum length using prefix doubling.

Prefix doubling (Manber and Myers, 1993) ranks suffixes by prefixes of increasing length: the rank of a doubled
prefix is obtained by sorting the rank pairs of its two halves. A suffix is discarded from the sort once it is unique
(Dementiev et al., 2008), or once its ranked prefix reaches the threshold.

One row per byte would be many times the corpus size in each iteration, so the suffix array is sparse. A window is
a substring of the minimum length. Minimizers (Roberts et al., 2004) assign each window an anchor near its start that
depends only on the window's bytes, and the anchors split a text into phrases. Only suffixes starting at anchors are
ranked, and offsets are measured in phrases. The threshold is a suffix's core: the phrases shared by all windows of
its anchor. Identical windows have identical cores, so they get the same final rank; comparing the few flanking bytes
on either side of the core then determines exactly which windows are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from subtide.llm.arrays import (
    binary_array,
    span_coverage_mask,
    flatten_binary,
    hash_spans,
    sliding_integers,
    list_array,
    lengths_to_offsets,
    segment_ids,
    find_runs,
)
from subtide.llm.ordering import run_start_mask, rank_duplicate_keys, rebatch_by_key
from subtide.llm.tasks import (
    Columns,
    keeps_only_result,
    map_batches,
    map_partitions,
    materialize_texts_with_ids,
    materialize,
)
from subtide.runtime import union_by_name

_NGRAM_BYTES = 4
_CACHED_BYTES = 2**15
_CORE_KEYS = ["rank", "depth"]


class _Anchors(NamedTuple):
    """A batch's anchors, ordered by position. Text ``i`` has the anchors in ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    first_windows: np.ndarray
    n_windows: np.ndarray
    depths: np.ndarray


@dataclass(frozen=True)
class _WindowConfig:
    """Minimizer settings: a window of ``length`` bytes is anchored at the smallest of its first ``choices`` 4-grams."""

    length: int

    @property
    def choices(self) -> int:
        return max(self.length // 3 - 2, 1)

    @property
    def least_core(self) -> int:
        """Minimum core length. The first anchor this far past a window's anchor is still selected within the window."""
        return self.length - _NGRAM_BYTES - 2 * (self.choices - 1)

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the position of the leftmost minimum hash among the next ``choices`` n-grams."""
        ngrams = sliding_integers(data, "<u4")
        minimizers = np.empty(len(data), np.int32)
        for start in range(0, len(data), _CACHED_BYTES):
            hashes = ngrams[start : start + _CACHED_BYTES + self.choices] * np.uint32(
                0x9E3779B1
            )
            minima = hashes.astype(np.int64) << 32 | np.arange(
                start, start + len(hashes)
            )
            width = 1
            while width < self.choices:
                step = min(width, self.choices - width)
                np.minimum(minima[:-step], minima[step:], out=minima[:-step])
                width += step
            minimizers[start : start + _CACHED_BYTES] = minima[:_CACHED_BYTES].astype(
                np.int32
            )
        return minimizers

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> _Anchors:
        """Find each anchor, its windows and its depth (the number of phrases in its core)."""
        minimizers = self._minimizers(data)
        is_boundary = np.concatenate(
            [[True], minimizers[1:] != minimizers[:-1], [True]]
        )
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[: len(data)])
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + self.choices + _NGRAM_BYTES - 1 <= offsets[text_ids + 1]
        starts = starts[in_bounds]
        text_ids = text_ids[in_bounds]
        positions = minimizers[starts].astype(np.int64)
        anchor_offsets = np.searchsorted(starts, offsets)
        ends = np.minimum(
            np.append(starts, len(data))[1:], offsets[text_ids + 1] - self.length + 1
        )
        core_ends = np.minimum(
            np.searchsorted(positions, positions + self.least_core),
            anchor_offsets[text_ids + 1] - 1,
        )
        return _Anchors(
            anchor_offsets,
            text_ids,
            positions,
            starts,
            ends - starts,
            core_ends - np.arange(len(positions)),
        )


def _initial_rank_pairs(texts: DataFrame, windows: _WindowConfig) -> DataFrame:
    """Build the rank pairs for the first iteration, using each phrase's hash as its rank."""

    def build_pairs(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_binary(batch["text"])
        anchors = windows.anchors(data, offsets)
        phrase_hashes = hash_spans(data, anchors.places[:-1], anchors.places[1:]).view(
            np.int64
        )
        anchor_ids = np.flatnonzero(anchors.depths > 1)
        return {
            "row": batch["row"].take(anchors.owners[anchor_ids]),
            "anchor": anchor_ids - anchors.offsets[anchors.owners[anchor_ids]],
            "depth": anchors.depths[anchor_ids],
            "head": phrase_hashes[anchor_ids],
            "tail": phrase_hashes[anchor_ids + 1],
        }

    return map_batches(
        texts.select("row", "text"),
        build_pairs,
        "row long, anchor int, depth int, head long, tail long",
    )


def _find_tied_suffixes(texts: DataFrame, windows: _WindowConfig) -> DataFrame:
    """Run prefix doubling and return the suffixes that are still tied after their entire core is ranked."""
    pairs = _initial_rank_pairs(texts, windows)
    prefix_length = 2
    finished = []
    while True:
        ranks = materialize(
            rank_duplicate_keys(pairs, ["head", "tail"], ["row", "anchor"]).drop(
                "leads"
            ),
            "ranks",
        )
        finished.append(ranks.filter(col("depth") <= prefix_length))
        unfinished = ranks.filter(col("depth") > prefix_length)
        if unfinished.isEmpty():
            return union_by_name(finished)
        # The halves overlap in a suffix's last iteration. A suffix whose tail was discarded as unique is also unique.
        offset = least(lit(prefix_length), col("depth") - prefix_length)
        heads = unfinished.withColumn("half", col("anchor") + offset).withColumnRenamed(
            "rank", "head"
        )
        tails = ranks.filter(col("depth") >= prefix_length).selectExpr(
            "row", "anchor AS half", "rank AS tail"
        )
        pairs = heads.join(tails, ["row", "half"]).drop("half")
        prefix_length = 2 * prefix_length


def _extract_flanking_bytes(
    texts: DataFrame, suffixes: DataFrame, windows: _WindowConfig
) -> DataFrame:
    """Extract each suffix's window bytes outside its core: ``lead`` bytes before the core, then the bytes after it."""

    def extract_flanks(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_binary(batch["text"])
        anchors = windows.anchors(data, offsets)
        tied = batch["suffixes"].flatten()
        text_ids = segment_ids(pc.list_value_length(batch["suffixes"]).to_numpy())
        indices = anchors.offsets[text_ids] + tied.field("anchor").to_numpy()
        has_windows = anchors.n_windows[indices] > 0
        tied = tied.filter(has_windows)
        text_ids = text_ids[has_windows]
        indices = indices[has_windows]
        starts = anchors.first_windows[indices]
        positions = anchors.places[indices]
        n_windows = anchors.n_windows[indices]
        core_ends = anchors.places[indices + anchors.depths[indices]]
        ends = starts + n_windows - 1 + windows.length
        text = data.tobytes()
        bounds = np.column_stack([starts, positions, core_ends, ends]).tolist()
        return {
            "rank": tied.field("rank"),
            "depth": tied.field("depth"),
            "row": batch["row"].take(text_ids),
            "first": starts - offsets[text_ids],
            "n_windows": n_windows,
            "lead": positions - starts,
            "flanks": [
                text[start:core_start] + text[core_end:end]
                for start, core_start, core_end, end in bounds
            ],
        }

    suffixes_by_text = suffixes.groupBy("row").agg(
        collect_list(struct("anchor", *_CORE_KEYS)).alias("suffixes")
    )
    ddl = "rank long, depth int, row long, first int, n_windows int, lead int, flanks binary"
    joined = texts.join(suffixes_by_text, "row").select(
        "row", "text", sort_array("suffixes").alias("suffixes")
    )
    return map_batches(joined, extract_flanks, ddl)


def _compute_lcp(
    group_ids: np.ndarray, strings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort byte strings within groups and return their sorted positions and the longest common prefix (LCP) array.

    The LCP array is in sorted order and holds -1 for the first string of each group.
    """
    sort_keys = np.column_stack(
        [group_ids.astype(">u4").view(np.uint8).reshape(-1, 4), strings]
    )
    order = np.argsort(sort_keys.view(f"S{sort_keys.shape[1]}").ravel())
    mismatches = np.column_stack(
        [sort_keys[order[1:]] != sort_keys[order[:-1]], np.ones(len(order) - 1, bool)]
    )
    return np.argsort(order), np.concatenate(
        [[-1], (mismatches.argmax(axis=1) - 4).clip(min=-1)]
    )


def _find_repeats_in_groups(batch: pa.RecordBatch, windows: _WindowConfig) -> Columns:
    """Find each suffix's first and last duplicate window. The batch must hold complete groups of identical cores."""
    data, offsets = flatten_binary(batch["flanks"])
    leads = batch["lead"].to_numpy()
    n_windows = batch["n_windows"].to_numpy()
    flank_lengths = np.diff(offsets) - n_windows + 1
    group_ids = np.cumsum(run_start_mask(batch, _CORE_KEYS))
    padded = np.pad(data, windows.length)
    split_points = offsets[:-1] + leads + windows.length
    left_flanks = sliding_window_view(padded, windows.choices)[
        split_points - windows.choices, ::-1
    ]
    right_flanks = sliding_window_view(padded, windows.length - windows.least_core)[
        split_points
    ]
    left_positions, left_lcp = _compute_lcp(group_ids, left_flanks)
    right_positions, right_lcp = _compute_lcp(group_ids, right_flanks)
    right_lcp[right_positions] -= flank_lengths

    min_lead = np.full(len(leads), windows.choices)
    max_lead = np.full(len(leads), -1)
    for lead in range(windows.choices):
        rows = np.flatnonzero((leads >= lead) & (leads - n_windows < lead))
        left_ranks = np.cumsum(left_lcp < lead)[left_positions[rows]]
        right_ranks = np.cumsum(right_lcp < -lead)[right_positions[rows]]
        _, window_ids, counts = np.unique(
            left_ranks << 32 | right_ranks, return_inverse=True, return_counts=True
        )
        rows = rows[counts[window_ids] > 1]
        min_lead[rows], max_lead[rows] = np.minimum(min_lead[rows], lead), lead
    rows = np.flatnonzero(max_lead >= 0)
    positions = batch["first"].to_numpy() + leads
    return {
        "row": batch["row"].take(rows),
        "first": (positions - max_lead)[rows],
        "last": (positions - min_lead)[rows],
    }


@keeps_only_result
def _window_verdicts(texts: DataFrame, windows: _WindowConfig) -> DataFrame:
    """Return ``repeated`` ranges of window starts (``first`` to ``last``), plus the unique exceptions within them."""
    flanks = materialize(
        _extract_flanking_bytes(texts, _find_tied_suffixes(texts, windows), windows),
        "flanks",
    )

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _find_repeats_in_groups(batch, windows)
            for batch in rebatch_by_key(batches, _CORE_KEYS)
        )

    small_groups = (
        flanks.filter("rank >= 0")
        .repartition(*_CORE_KEYS)
        .sortWithinPartitions(*_CORE_KEYS)
    )
    verified = map_partitions(
        small_groups, find_repeats, "row long, first int, last int"
    ).withColumn("repeated", lit(True))

    # A negative rank marks a group of unbounded size, so aggregate its window counts instead of sending it to one task.
    skewed = flanks.filter("rank < 0")
    candidates = skewed.selectExpr(
        "row", "first", "first + n_windows - 1 AS last", "true AS repeated"
    )
    location_aggs = [F.min("row").alias("row"), F.min("first").alias("first")]
    distinct = skewed.groupBy(*_CORE_KEYS, "lead", "n_windows", "flanks").agg(
        count("*").alias("copies"), *location_aggs
    )
    exploded = distinct.withColumn(
        "skipped", explode(sequence(lit(0), col("n_windows") - 1))
    ).selectExpr(
        *_CORE_KEYS,
        "lead - skipped AS lead",
        "substring(flanks, skipped + 1, length(flanks) - n_windows + 1) AS flanks",
        "copies",
        "row",
        "first + skipped AS first",
    )
    counts = exploded.groupBy(*_CORE_KEYS, "lead", "flanks").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )
    unique = counts.filter("copies = 1").selectExpr(
        "row", "first", "first AS last", "false AS repeated"
    )
    return union_by_name([verified, candidates, unique])


def _deduplicate_batch(batch: pa.RecordBatch, window_length: int) -> Columns:
    data, offsets = flatten_binary(batch["text"])
    ranges = batch["verdicts"].flatten()
    base_offsets = np.repeat(
        offsets[:-1], pc.list_value_length(batch["verdicts"]).fill_null(0).to_numpy()
    )
    first_starts, last_starts = (
        base_offsets + ranges.field(name).to_numpy() for name in ("first", "last")
    )
    is_repeat_start = span_coverage_mask(first_starts, last_starts + 1, len(data))
    is_repeat_start[
        first_starts[~ranges.field("repeated").to_numpy(zero_copy_only=False)]
    ] = False
    repeats = find_runs(is_repeat_start, offsets)
    is_removed = span_coverage_mask(
        repeats.starts, repeats.ends - 1 + window_length, len(data)
    )
    spans = find_runs(is_removed, offsets)
    cumulative_removed = lengths_to_offsets(spans.ends - spans.starts)[spans.offsets]
    base_offsets = np.repeat(offsets[:-1], np.diff(spans.offsets))
    removed = pa.StructArray.from_arrays(
        [spans.starts - base_offsets, spans.ends - base_offsets], ["start", "end"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(offsets),
        "removed": list_array(removed, spans.offsets),
        "kept": binary_array(data[~is_removed], offsets - cumulative_removed),
    }


def remove_repeats(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove repeated substrings, returning ``doc_id``, ``n_bytes``, ``removed`` UTF-8 byte spans and ``kept`` bytes.

    A byte is removed if it is part of ``min_length`` consecutive bytes that also occur at another position, in the
    same text or a different one. All occurrences are removed, including overlapping ones, and matches never cross
    text boundaries. Spans are maximal, have exclusive ends, and may split a multi-byte character.

    Null texts are treated as empty, and texts shorter than ``min_length`` are unchanged. Each row is a separate
    document regardless of its id, so repeated rows count as duplicates and ids may be null. Other columns are
    ignored, and empty input produces empty output.
    """
    if min_length < 2 * _NGRAM_BYTES:
        raise ValueError(
            f"the minimum length must be at least {2 * _NGRAM_BYTES} bytes, not {min_length}"
        )
    texts = materialize_texts_with_ids(docs)
    ranges = _window_verdicts(texts, _WindowConfig(min_length))
    text_ranges = ranges.groupBy("row").agg(
        collect_list(struct("first", "last", "repeated")).alias("verdicts")
    )
    ddl = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        texts.join(text_ranges, "row", "left"),
        lambda batch: _deduplicate_batch(batch, min_length),
        ddl,
    )
