"""Test that each corpus pipeline stage is applied and clean documents pass through unchanged."""

import base64
from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from subtide.llm import bpe
from subtide.llm.queries import read_vocabulary
from subtide.runtime import materialize, create_literal_df
from tests.llm.corpus import (
    row_counter,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    replace_words,
)

BENCHMARK_ITEM = generate_text(50, 25)
# Fake credential for testing.
ENCODED_SECRET = base64.b64encode(b"password=madeup-value-1234").decode()


def write_corpus_source(spark, source_dir, rows, lang):
    docs_df = make_documents_df(spark, rows).withColumns(
        {"lang": lang, "n_chars": length("text").cast("long")}
    )
    docs_df.write.parquet(str(source_dir / "documents.parquet"))
    create_literal_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(source_dir / "benchmark.parquet"))
    return docs_df, str(source_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 100, "abcdefgh" if n % 2 else "mnoprstu"))
        for n in range(10, 30)
    ]
    rows = [
        (1, "12 + 34"),
        (2, None),
        (31, replace_words(clean_rows[1][1], [99])),
        (
            33,
            f"{generate_text(33, 100, 'abcdefgh')} {replace_words(BENCHMARK_ITEM, [5, 12, 19])}",
        ),
        (35, f"{generate_text(35, 100, 'abcdefgh')} {ENCODED_SECRET}"),
        *clean_rows,
        clean_rows[0],
    ]
    docs_df, source = write_corpus_source(
        spark, tmp_path, rows, (col("doc_id") % 2).cast("string")
    )
    result_df = bpe.decode(corpus_pipeline.run(spark, source), read_vocabulary(spark))
    assert result_df.columns == [*docs_df.columns, "token_ids", "n_tokens", "decoded"]
    expected = [*clean_rows, (35, f"{generate_text(35, 100, 'abcdefgh')} [REDACTED]")]
    actual = [
        (row.doc_id, row.text, row.decoded.decode(), row.n_chars, row.score)
        for row in result_df.collect()
    ]
    assert sorted(actual) == [
        (doc_id, text, text, len(text), "extra") for doc_id, text in expected
    ]


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_each_stage_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    docs_df, source = write_corpus_source(
        spark, tmp_path, rows, lit(None).cast("string")
    )
    expected_by_stage = {
        "language_id": [row for row in rows if any(map(str.isalpha, row[1] or ""))],
        "near_dedup": set(rows),
    }
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, source), name)
        assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
        assert row_counter(result_df, "doc_id", "text") == Counter(
            expected_by_stage.get(name, rows)
        )
