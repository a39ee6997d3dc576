"""Size-bounded Bloom filter for pruning rows with no join match before the shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    explode,
    expr,
    shiftright,
    xxhash64,
)

from subtide.llm.tasks import Columns, with_batch_columns, unique_column_name

_BITS_PER_HASH, _MAX_BITS = 64, 2**28
_PROBE_SHIFTS = (36, 24, 12, 0)


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter capped at 32 MiB. Exceeding its capacity adds false positives but never false negatives."""

    bits: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame, expected_items: int) -> BloomFilter:
        """Build a filter in Spark from a single-column DataFrame of about ``expected_items`` uniform 64-bit hashes."""
        num_bits = min(
            2 ** (_BITS_PER_HASH * (expected_items + 1)).bit_length(), _MAX_BITS
        )
        probes = array(
            *[
                shiftright(hashes_df[0], shift).bitwiseAND(num_bits - 1)
                for shift in _PROBE_SHIFTS
            ]
        )
        nonzero_words = (
            hashes_df.select(explode(probes).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("cell"))
            .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, "<i8")
        words[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint8))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed hashes that may be in the filter."""
        indices = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bit = (hashes >> shift) & (8 * len(self.bits) - 1)
            hits = np.flatnonzero(
                (self.bits.take(bit >> 3) >> (bit.astype(np.uint8) & 7) & 1).view(bool)
            )
            indices, hashes = indices[hits], hashes[hits]
        return indices


def bloom_semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Approximate a left semi join without shuffling ``df``, keeping all matches and possibly a few false positives."""
    bloom = df.sparkSession.sparkContext.broadcast(
        BloomFilter.of(other_df.select(xxhash64(key)), other_df.count())
    )
    hit_col = unique_column_name(df, "passes")

    def probe(hashes: pa.Array) -> Columns:
        might_match = np.zeros(len(hashes), bool)
        might_match[bloom.value.passing(hashes.to_numpy())] = True
        return {hit_col: might_match}

    return (
        with_batch_columns(df, probe, f"{hit_col} boolean", xxhash64(key))
        .filter(col(hit_col))
        .drop(hit_col)
    )
