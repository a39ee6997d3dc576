"""Jobs for the corpus operators. Each takes a Spark session and a source directory and returns row-level results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
)

from subtide.llm import bpe
from subtide.llm.chunk_dedup import remove_duplicate_chunks
from subtide.llm.decontamination import flag_contaminated
from subtide.llm.language_id import fit_language_model, identify_language
from subtide.llm.lm_scoring import score_documents
from subtide.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from subtide.llm.neighbours import HilbertIndex
from subtide.llm.secret_scan import find_secrets
from subtide.llm.sharding import assign_shards
from subtide.llm.suffix_dedup import remove_repeats
from subtide.llm.tasks import text_bytes, text_digest
from subtide.sources import files
from subtide.sources.crm import ensure_parallelism, table_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Read the ``documents`` table, optionally selecting only the given columns."""
    return ensure_parallelism(
        spark.read.parquet(table_path(source, "documents")).select(*columns or "*"),
        "doc_id",
    )


def read_benchmark(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``benchmark`` table: the ``item_id`` and ``text`` of items to exclude from training data."""
    return spark.read.parquet(table_path(source, "benchmark"))


def read_vocabulary(spark: SparkSession, folder: str | None = None) -> bpe.Vocabulary:
    """Read the multilingual byte-level vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.read(
        spark, files.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], RANK_FILE)
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's plaintext secret counts by kind, and the spans of all its secrets."""

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(plaintext_secrets, lambda x: x.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_secrets = F.filter("secrets", lambda x: size(x.encodings) == 0)
    return find_secrets(read_documents(spark, source, "doc_id", "text")).select(
        "doc_id",
        *map(count_kind, ("assign", "access", "hex")),
        sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(plaintext_secrets)).cast("long").alias("n_decoded"),
    )


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language, training on 75% of the documents and holding out the rest for evaluation."""
    docs = read_documents(spark, source, "doc_id", "text", "lang").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and digests of both results."""
    docs = read_documents(spark, source, "doc_id", "text")
    return bpe.round_trip(docs, read_vocabulary(spark, tokenizer_folder)).select(
        "doc_id",
        expr("length(packed_ids) DIV 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def decontamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag every document that overlaps a benchmark item."""
    return flag_contaminated(
        read_documents(spark, source, "doc_id", "text"), read_benchmark(spark, source)
    )


def lm_scoring(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a recurrent language model trained on 90% of the documents."""
    return score_documents(
        read_documents(spark, source, "doc_id", "text"), held_out=_in_fold(0, 10)
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = spark.read.parquet(table_path(source, "embeddings"))
    return HilbertIndex.build(vectors, k=10).search(
        vectors.filter(col("vec_id") % 100 == 0)
    )


def near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams, and flag the first in each group."""
    return group_near_duplicates(
        read_documents(spark, source, "doc_id", "text"),
        SimilarityConfig(shingle_words=2),
    )


def suffix_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes, and report each document's removed bytes and remaining text digest."""
    return remove_repeats(
        read_documents(spark, source, "doc_id", "text"), min_length=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def chunk_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return every document with previously seen chunks removed."""
    return remove_duplicate_chunks(read_documents(spark, source, "doc_id", "text"))


def sharding(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into eight byte-balanced shards, counting one separator each and co-locating identical texts."""
    doc_metadata = read_documents(spark, source, "doc_id", "text").select(
        "doc_id",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(doc_metadata, col("size"), col("digest"), shards=8)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


JOBS = (
    near_dedup,
    suffix_dedup,
    chunk_dedup,
    lm_scoring,
    nearest_neighbours,
    decontamination,
    language_id,
    sharding,
    bpe_round_trip,
    secret_scan,
)
