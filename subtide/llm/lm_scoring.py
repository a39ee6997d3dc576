"""Train a recurrent language model on a corpus, and score every document with it.

Spark counts all tokens. The most frequent form the network's vocabulary; the rest share a single rare-token class,
whose probability is split by smoothed counts so that the distribution stays normalized. Training runs for one epoch,
split into a few passes. In each pass, every task trains a model replica on its partition of that pass's documents,
and Spark averages the replicas' parameters (McDonald, Hall and Mann, 2010).

Counts for a bounded number of frequent tokens are broadcast. The rest are joined, so the join has no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from subtide.functions.skew import salted_join
from subtide.llm.arrays import (
    LOWER_CASE,
    NOT_SPACE,
    binary_array,
    flatten_binary,
    list_array,
    lengths_to_offsets,
    find_runs,
)
from subtide.llm.gru import NetworkConfig, Trainer, log_likelihoods
from subtide.llm.tasks import (
    Columns,
    keeps_only_result,
    map_batches,
    map_partitions,
    materialize,
    text_bytes,
)
from subtide.runtime import SEED

SMOOTHING = 0.1

# Words are never empty, so the empty token is safe to use as the end-of-text marker.
_END_TOKEN = b""
_LONGEST_BROADCAST_TOKEN = 64
_TOKENS_PER_BLOCK = 4_000_000
# Parameters are averaged in fixed point so that the result does not depend on summation order.
_FIXED_POINT_SCALE = 2**40


def _tokenize_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a batch's token dictionary, the dictionary index of every token, and the token count per text."""
    data, offsets = flatten_binary(texts)
    in_word = NOT_SPACE.take(data)
    words = find_runs(in_word, offsets)
    token_lengths = np.insert(
        words.ends - words.starts, words.offsets[1:], len(_END_TOKEN)
    )
    tokens = binary_array(
        LOWER_CASE.take(data[in_word]), lengths_to_offsets(token_lengths)
    ).dictionary_encode()
    return tokens.dictionary, tokens.indices.to_numpy(), np.diff(words.offsets) + 1


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Count occurrences of each ``token`` in the training texts (``count``) and in all texts (``rows``)."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        tokens, indices, lengths = _tokenize_batch(batch["text"])
        train_indices = indices[
            np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False), lengths)
        ]
        return {
            "token": tokens,
            "count": np.bincount(train_indices, None, len(tokens)),
            "rows": np.bincount(indices),
        }

    partial_counts = map_batches(
        texts.select("held_out", "text"),
        count_batch,
        "token binary, count long, rows long",
    )
    return partial_counts.groupBy("token").agg(
        F.sum("count").alias("count"), F.sum("rows").alias("rows")
    )


@dataclass(frozen=True)
class _Lexicon:
    """Frequent tokens and their counts, with the end token first and the rest in descending count order.

    The first ``n_own`` tokens form the network's vocabulary, in token ID order.
    """

    tokens: pa.Array
    counts: np.ndarray
    n_own: int

    @classmethod
    def gather(cls, counts: DataFrame, network: NetworkConfig, size: int) -> _Lexicon:
        is_end = col("token") == lit(_END_TOKEN)
        eligible = counts.filter(length("token") <= _LONGEST_BROADCAST_TOKEN).filter(
            is_end | (col("count") > 0)
        )
        frequent = (
            eligible.orderBy(~is_end, desc("count"), "token")
            .limit(max(size, network.rare))
            .toArrow()
        )
        return cls(
            frequent["token"].combine_chunks(),
            frequent["count"].to_numpy(),
            min(len(frequent), network.rare),
        )


class _TokenBlock(NamedTuple):
    """Concatenated token IDs for a batch of texts, with per-text metadata."""

    ids: np.ndarray
    rows: pa.RecordBatch


def _encode_batch(
    batch: pa.RecordBatch, lexicon: _Lexicon, network: NetworkConfig
) -> _TokenBlock:
    """Encode a batch as token IDs and compute per-text statistics.

    Tokens missing from the lexicon are returned in ``unlisted`` and excluded from ``n_known`` and the log-count sums.
    """
    tokens, indices, lengths = _tokenize_batch(batch["text"])
    lexicon_ids = (
        pc.index_in(tokens, lexicon.tokens).fill_null(len(lexicon.counts)).to_numpy()
    )
    in_lexicon = lexicon_ids < len(lexicon.counts)
    is_rare = lexicon_ids >= lexicon.n_own
    log_counts = (
        np.log10(lexicon.counts.take(lexicon_ids, mode="clip") + SMOOTHING) * in_lexicon
    )

    def sum_per_text(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.add.reduceat(
            values.take(indices), lengths_to_offsets(lengths)[:-1], dtype=dtype
        )

    n_unlisted = sum_per_text(~in_lexicon, np.int64)
    metadata = {
        "doc_id": batch["doc_id"],
        "held_out": batch["held_out"],
        "n_tokens": lengths,
        "n_known": sum_per_text(log_counts > 0, np.int64),
        "n_rare": sum_per_text(is_rare, np.int64),
        "log_counts": sum_per_text(log_counts, np.float64),
        "rare_log_counts": sum_per_text(log_counts * is_rare, np.float64),
        "unlisted": list_array(
            tokens.take(indices[~in_lexicon.take(indices)]),
            lengths_to_offsets(n_unlisted),
        ),
    }
    return _TokenBlock(
        np.where(is_rare, network.rare, lexicon_ids).take(indices),
        pa.record_batch(metadata),
    )


def _merge_blocks(blocks: Iterator[_TokenBlock]) -> Iterator[_TokenBlock]:
    """Merge blocks into larger ones so that a very long text can be batched with many others."""
    buffer = []
    for block in blocks:
        if sum(len(b.ids) for b in buffer) >= _TOKENS_PER_BLOCK:
            yield _TokenBlock(
                np.concatenate([b.ids for b in buffer]),
                pa.concat_batches([b.rows for b in buffer]),
            )
            buffer = []
        buffer.append(block)
    if buffer:
        yield _TokenBlock(
            np.concatenate([b.ids for b in buffer]),
            pa.concat_batches([b.rows for b in buffer]),
        )


def _train_and_average(
    texts: DataFrame,
    vocabulary: pa.Array,
    network: NetworkConfig,
    parameters: np.ndarray,
    train_tokens: int,
) -> np.ndarray:
    """Train one model replica per partition and average their parameters, weighted by tokens processed."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        trainer = Trainer(network, parameters)
        n_tokens = 0
        for batch in batches:
            tokens, indices, _ = _tokenize_batch(batch["text"])
            trainer.learn(
                pc.index_in(tokens, vocabulary)
                .fill_null(network.rare)
                .to_numpy()
                .take(indices)
            )
            n_tokens += len(indices)
        if n_tokens:
            weighted = np.append(trainer.parameters.astype(np.float64), 1) * (
                _FIXED_POINT_SCALE * n_tokens / train_tokens
            )
            yield {
                "place": np.arange(len(weighted)),
                "value": weighted.astype(np.int64),
            }

    replicas = map_partitions(
        texts.select("text"), train_partition, "place long, value long"
    )
    sums = (
        replicas.groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )
    return (sums[:-1] / sums[-1]).astype(np.float32) if len(sums) else parameters


def _score_texts(
    texts: DataFrame, lexicon: Broadcast, network: NetworkConfig, parameters: np.ndarray
) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for token_ids, metadata in _merge_blocks(
            _encode_batch(batch, lexicon.value, network) for batch in batches
        ):
            log_probs = log_likelihoods(
                network, parameters, token_ids, metadata["n_tokens"].to_numpy()
            )
            yield dict(zip(metadata.column_names, metadata.columns)) | {
                "network_score": log_probs / math.log(10)
            }

    schema = """doc_id long, held_out boolean, n_tokens long, n_known long, n_rare long, log_counts double,
        rare_log_counts double, unlisted array<binary>, network_score double"""
    return map_partitions(texts, score_partition, schema)


def _with_unlisted_counts(
    scored: DataFrame, counts: DataFrame, lexicon: _Lexicon
) -> DataFrame:
    """Join the token counts that were not broadcast and add their contributions to each text's totals."""
    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "network-scores"
    )
    occurrences = scored.select("row", explode("unlisted").alias("token"))
    min_lexicon_count = int(lexicon.counts[-1]) if len(lexicon.counts) else 0
    unlisted = counts.filter(
        (col("count") <= min_lexicon_count)
        | (length("token") > _LONGEST_BROADCAST_TOKEN)
    )
    joined = salted_join(
        occurrences,
        unlisted.select("token", "count"),
        ["token"],
        left_id="row",
        left_sizes=unlisted,
    )
    sums = joined.groupBy("row").agg(
        count_if(col("count") > 0).alias("more_known"),
        F.sum(log10(col("count") + SMOOTHING)).alias("more_logs"),
    )
    with_deltas = scored.join(sums, "row", "left").fillna(
        {"more_known": 0, "more_logs": 0.0}
    )
    delta_columns = {
        "n_known": "more_known",
        "log_counts": "more_logs",
        "rare_log_counts": "more_logs",
    }
    return with_deltas.withColumns(
        {name: col(name) + col(delta) for name, delta in delta_columns.items()}
    )


@keeps_only_result
def score_documents(
    docs: DataFrame,
    held_out: Column,
    network: NetworkConfig = NetworkConfig(),
    passes: int = 3,
    broadcast_tokens: int = 2**17,
) -> DataFrame:
    """Train on the documents that are not held out, then compute the log10 probability of every row's full text.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. The output columns are
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (a smoothed unigram baseline) and ``score``.

    Null and empty texts contain only the end token. Duplicate rows are each counted and scored, and IDs may be null.
    Without training data, the base score is 0 and the network is untrained. Other columns are ignored, and empty
    input gives empty output. Scores vary slightly with partitioning, which determines each replica's training data.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        held_out: Boolean column marking rows to score but exclude from training; null is treated as false.
        network: The model's dimensions.
        passes: Number of parameter averaging rounds. Each pass trains on a separate shard of the training texts.
        broadcast_tokens: Number of token counts to broadcast rather than join. Does not affect the results.
    """
    texts = docs.select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        text_bytes().alias("text"),
    )
    counts = materialize(_count_tokens(texts), "token-counts")
    train_tokens, n_distinct = counts.agg(
        coalesce(F.sum("count"), lit(0)), count_if(col("count") > 0)
    ).first()
    lexicon = _Lexicon.gather(counts, network, broadcast_tokens)

    # Additive smoothing reserves one extra pseudocount for all tokens unseen in training.
    total = train_tokens + SMOOTHING * (n_distinct + 1)
    frequencies = np.zeros(network.rare + 1)
    frequencies[: lexicon.n_own] = lexicon.counts[: lexicon.n_own] + SMOOTHING
    frequencies[-1] = rare_total = max(total - frequencies.sum(), SMOOTHING)
    parameters = network.initial_parameters(frequencies, SEED)
    vocabulary = lexicon.tokens.take(np.arange(lexicon.n_own))
    for shard_id in range(passes):
        shard = texts.filter(
            ~col("held_out") & (pmod(xxhash64("doc_id"), lit(passes)) == shard_id)
        )
        parameters = _train_and_average(
            shard, vocabulary, network, parameters, train_tokens
        )

    scored = _score_texts(
        texts, docs.sparkSession.sparkContext.broadcast(lexicon), network, parameters
    )
    rare_token_log_prob = col("rare_log_counts") - col("n_rare") * math.log10(
        rare_total
    )
    return _with_unlisted_counts(scored, counts, lexicon).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * math.log10(total)).alias("base_score"),
        (col("network_score") + rare_token_log_prob).alias("score"),
    )
