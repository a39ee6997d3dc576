"""Test each corpus job on realistic tables against its SQL definition or a direct computation."""

import hashlib
import math
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from subtide.llm import definitions, queries
from subtide.llm.__main__ import main
from subtide.llm.queries import JOBS
from tests.support import assert_results_equal, collect_sorted_rows


@pytest.fixture(scope="module", autouse=True)
def small_batches():
    """Override the small-batch fixture so the jobs run with their default settings."""


@pytest.fixture(scope="module")
def results(spark, small_sample):
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(JOBS, pool.map(lambda job: job(spark, small_sample).toArrow(), JOBS))
        )


@pytest.fixture(scope="module")
def documents(small_sample):
    return pq.read_table(f"{small_sample}/documents.parquet")


@pytest.fixture(scope="module")
def texts(documents):
    return dict(collect_sorted_rows(documents, "doc_id", "text"))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def checksum(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.near_dedup, definitions.NEAR_DEDUP_SQL),
        (queries.suffix_dedup, definitions.SUFFIX_DEDUP_SQL),
    ],
    ids=["near_dedup", "suffix_dedup"],
)
def test_job_matches_sql_definition(results, documents, job, sql):
    with duckdb.connect() as connection:
        assert_results_equal(
            results[job], pa.table(connection.register("documents", documents).sql(sql))
        )


def test_secret_scan_finds_plaintext_secrets(results, texts):
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    for doc_id, *counts, digest, spans, _ in collect_sorted_rows(
        results[queries.secret_scan]
    ):
        expected_spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, texts[doc_id])
            if len(match[group]) >= min_length
        ]
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span)
            for span in sorted(expected_spans, key=lambda span: span[1])
        )
        assert counts == [
            sum(span[0] == kind for span in expected_spans) for kind in rules
        ]
        assert (digest, spans) == (sha256(serialized_spans.encode()), serialized_spans)


def test_network_outperforms_unigram_baseline_on_held_out_documents(results, texts):
    tokens_by_doc = {
        doc_id: [*text.encode().lower().split(), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if checksum(doc_id) % 10
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scores = results[queries.lm_scoring].to_pandas()
    for row in scores.itertuples():
        assert (row.held_out, row.train_tokens) == (
            checksum(row.doc_id) % 10 == 0,
            counts.total(),
        )
        log_probs = [
            math.log10((counts[token] + 0.1) / smoothed_total)
            for token in tokens_by_doc[row.doc_id]
        ]
        assert row.base_score == pytest.approx(sum(log_probs))
    assert (
        scores[scores.held_out].score.sum() > scores[scores.held_out].base_score.sum()
    )


def test_neighbours_meet_recall_target_with_exact_distances(results, small_sample):
    vectors = dict(
        collect_sorted_rows(
            pq.read_table(f"{small_sample}/embeddings.parquet"), "vec_id", "embedding"
        )
    )
    neighbours = collect_sorted_rows(results[queries.nearest_neighbours])
    hits = 0
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in range(0, 500, 100) for rank in range(1, 11)
    ]
    for query_id, _, vec_id, score in neighbours:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), abs=1e-14
        )
        hits += (
            vec_id
            in sorted(
                vectors,
                key=lambda other_id: math.dist(vectors[query_id], vectors[other_id]),
            )[1:11]
        )
    assert hits >= 0.9 * len(neighbours)


def test_language_id_accuracy_on_held_out_documents(results, documents):
    labels = dict(collect_sorted_rows(documents, "doc_id", "lang"))
    predictions = {
        doc_id: lang
        for doc_id, is_held_out, lang, _ in collect_sorted_rows(
            results[queries.language_id]
        )
        if is_held_out
    }
    assert set(predictions) == {
        doc_id for doc_id in labels if checksum(doc_id) % 4 == 2
    }
    assert (
        np.mean([labels[doc_id] == lang for doc_id, lang in predictions.items()]) >= 0.9
    )


def test_token_digests_match_tiktoken(spark, results, texts):
    vocabulary = queries.read_vocabulary(spark)
    ranks = vocabulary.ranks()
    tokenizer = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    token_ids = {
        doc_id: np.array(tokenizer.encode_ordinary(text), "<u4")
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(token_ids[doc_id]),
            sha256(token_ids[doc_id].tobytes()),
            sha256(text.encode()),
        )
        for doc_id, text in texts.items()
    ]
    assert collect_sorted_rows(results[queries.bpe_round_trip]) == expected


def test_decontamination_flags_all_exact_matches_and_few_other_documents(
    results, texts, small_sample
):
    items = pq.read_table(f"{small_sample}/benchmark.parquet")["text"].to_pylist()
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        doc_id
        for doc_id, flag in collect_sorted_rows(
            results[queries.decontamination], "doc_id", "contaminated"
        )
        if flag
    }
    assert set() < exact_match_ids <= flagged_ids and len(flagged_ids) < 0.1 * len(
        texts
    )


def test_chunk_dedup_removes_all_text_from_later_duplicates(results, texts):
    first_id_by_text = {text: doc_id for doc_id, text in reversed(texts.items())}
    deduplicated = dict(
        collect_sorted_rows(results[queries.chunk_dedup], "doc_id", "text")
    )
    assert deduplicated.keys() == texts.keys()
    assert {
        deduplicated[doc_id]
        for doc_id, text in texts.items()
        if first_id_by_text[text] != doc_id and len(text) >= 100
    } == {""}


def test_sharding_balances_bytes_across_eight_shards(results, texts):
    shards = (
        results[queries.sharding]
        .to_pandas()
        .sort_values("doc_id")
        .assign(text=list(texts.values()))
    )
    assert list(shards["size"]) == [len(text.encode()) + 1 for text in shards.text]
    assert list(shards.text_crc32) == [
        zlib.crc32(text.encode()) for text in shards.text
    ]
    assert shards.groupby("text").shard.nunique().max() == 1
    sizes = shards.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(8)) and sizes.max() < 1.01 * sizes.min()


def test_cli_writes_complete_result(results, small_sample, tmp_path):
    main(["secret_scan", "--source", small_sample, "--output", str(tmp_path / "found")])
    assert_results_equal(
        pq.read_table(tmp_path / "found"), results[queries.secret_scan]
    )
