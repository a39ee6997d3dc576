"""Test that prefix-table BPE encoding matches tiktoken, including after appends and edits."""

import base64
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from subtide.llm import bpe
from subtide.llm.queries import read_vocabulary
from tests.llm.corpus import make_documents_df, make_edge_case_documents, generate_text

FRAGMENTS = [
    "'s",
    "'l",
    "l",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "the",
    "ing",
    "é",
    "語",
    "1",
    "!",
    "aaa",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8", max_codepoint=0x52F)
).map("".join)


def make_tiktoken_encoding(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.PrefixEncoder(vocabulary)


@pytest.fixture(scope="module")
def expected(vocabulary):
    return make_tiktoken_encoding(vocabulary).encode_ordinary


@settings(deadline=None)
@given(text=TEXTS)
def test_token_ids_match_tiktoken(encoder, expected, text):
    assert encoder.encode([text]).to_pylist() == [expected(text)]


@pytest.mark.parametrize("seed", range(20))
def test_handles_arbitrary_rank_order_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    lines = (
        f"{base64.b64encode(token).decode()} {rank}"
        for rank, token in enumerate(tokens)
    )
    vocabulary = bpe.Vocabulary("\n".join(lines))
    text = "\n".join(
        "".join(rng.choices("ab", k=rng.randint(1, 20))) for _ in range(200)
    )
    assert bpe.PrefixEncoder(vocabulary).encode([text]).to_pylist() == [
        make_tiktoken_encoding(vocabulary).encode_ordinary(text)
    ]


@settings(deadline=None, max_examples=300)
@given(head=TEXTS, removed=TEXTS, inserted=TEXTS, tail=TEXTS)
def test_incremental_edit_matches_full_encoding(
    encoder, expected, head, removed, inserted, tail
):
    original = encoder.reencode("", [], 0, 0, head + removed + tail)
    edited = encoder.reencode(
        original["text"],
        original["last_tokens"],
        len(head),
        len(head + removed),
        inserted,
    )
    assert edited["token_ids"] == expected(head + inserted + tail)
    assert (
        edited["last_tokens"]
        == encoder.reencode("", [], 0, 0, edited["text"])["last_tokens"]
    )


def test_encode_and_decode_handle_edge_case_documents(spark, vocabulary, expected):
    docs = make_documents_df(
        spark, [*make_edge_case_documents(), (1, "ab" * 30_000), (2, "<|endoftext|>")]
    )
    result = bpe.decode(
        bpe.encode(docs.withColumn("token_ids", lit(0)), vocabulary), vocabulary
    ).collect()
    assert len(result) == docs.count()
    for row in result:
        text = row.text or ""
        assert (row.token_ids, row.decoded, row["_made"]) == (
            expected(text),
            text.encode(),
            "extra",
        )


def test_round_trip_returns_packed_token_ids(spark, vocabulary, expected):
    result = bpe.round_trip(
        make_documents_df(spark, make_edge_case_documents()), vocabulary
    ).collect()
    assert len(result) == len(make_edge_case_documents())
    for row in result:
        assert np.frombuffer(row.packed_ids, "<u4").tolist() == expected(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert bpe.round_trip(make_documents_df(spark, []), vocabulary).collect() == []


def test_appends_and_edits_recompute_only_nearby_positions(spark, vocabulary, expected):
    docs = make_documents_df(
        spark, [(1, generate_text(1, 500)), (2, "o" * 5000), (3, None)]
    )
    appended = bpe.append(
        bpe.encode_editable(docs, vocabulary), vocabulary, lit("oops")
    )
    edited = bpe.edit(
        appended.filter("doc_id != 2"), vocabulary, lit(100), lit(103), lit("é x")
    )
    assert [
        (row.n_recomputed, row.token_ids == expected(row.text))
        for row in appended.collect()
    ] == [(4, True)] * 3
    for row in edited.collect():
        old_text = {1: generate_text(1, 500), 3: ""}[row.doc_id] + "oops"
        assert row.token_ids == expected(old_text[:100] + "é x" + old_text[103:])
        assert row.n_recomputed < 25


def test_handles_empty_input(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
