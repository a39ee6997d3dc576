"""Training corpus pipeline: language filtering, near-deduplication, decontamination, redaction and tokenization.

Each stage consumes the previous stage's output. All but the last preserve the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from subtide.llm import bpe
from subtide.llm.decontamination import drop_contaminated
from subtide.llm.language_id import UNDETERMINED, fit_language_model, identify_language
from subtide.llm.near_duplicates import drop_near_duplicates
from subtide.llm.queries import read_benchmark, read_documents, read_vocabulary
from subtide.llm.secret_scan import redact_secrets
from subtide.runtime import materialize

# A document that mixes two languages still scores about 0.5 for the best match.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in ``lang``.

    If no documents are labelled, skip language scoring and keep every document that contains a letter.
    """
    model = fit_language_model(docs)
    if model.languages == (UNDETERMINED,):
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_language(
        docs.select(struct("*").alias("document"), "text"), model
    )
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (at least 80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets, including encoded ones, with a placeholder and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, adding ``token_ids`` and the token count ``n_tokens``."""
    return bpe.encode(docs, read_vocabulary(spark)).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_overlaps),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
