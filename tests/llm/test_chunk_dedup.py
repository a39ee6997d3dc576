"""Test content-defined chunking and chunk deduplication against sequential reference implementations."""

from collections import Counter
from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from subtide.llm.arrays import binary_array, flatten_binary
from subtide.llm.chunk_dedup import GEAR_TABLE, ChunkingConfig, remove_duplicate_chunks
from tests.llm.corpus import (
    row_counter,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)


def chunk_texts(*texts, chunking=ChunkingConfig()):
    data, offsets = flatten_binary(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return binary_array(data, chunking.cuts(data, offsets)).to_pylist()


def reference_chunks(text, chunking=ChunkingConfig()):
    chunks, pending, rolling_hash = [], "", 0
    for position, character in enumerate(text):
        pending += character
        for byte in character.encode():
            rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        is_cut_candidate = rolling_hash < 2**16 // (
            chunking.average - chunking.smallest
        )
        if (
            is_cut_candidate and len(pending.encode()) >= chunking.smallest
        ) or position == len(text) - 1:
            while pending:
                chunks.append(
                    pending.encode()[: chunking.largest].decode(errors="ignore")
                )
                pending = pending[len(chunks[-1]) :]
    return [chunk.encode() for chunk in chunks]


def reference_chunk_dedup(rows, min_length=100):
    chunk_counts = Counter(
        chunk for _, text in rows for chunk in reference_chunks(text or "")
    )
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        chunks, flagged_chunks = reference_chunks(text or ""), []
        for chunk in chunks:
            flagged_chunks.append((chunk in seen, chunk))
            seen.add(chunk)
        runs = [
            (is_duplicate, b"".join(chunk for _, chunk in run))
            for is_duplicate, run in groupby(flagged_chunks, lambda pair: pair[0])
        ]
        removed_sizes = [
            len(run)
            for is_duplicate, run in runs
            if is_duplicate and len(run) >= min_length
        ]
        retained_bytes = b"".join(
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(run) < min_length
        )
        shared_sizes = [
            len(b"".join(run))
            for is_shared, run in groupby(chunks, lambda x: chunk_counts[x] > 1)
            if is_shared
        ]
        n_shared_bytes = sum(size for size in shared_sizes if size >= min_length)
        yield doc_id, len(b"".join(chunks)), n_shared_bytes, sum(removed_sizes), len(
            removed_sizes
        ), retained_bytes.decode()


@settings(deadline=None)
@given(st.lists(st.text("ab é語\N{GRINNING FACE}", max_size=200), max_size=4))
def test_chunk_boundaries_match_rolling_hash_reference(texts):
    chunking = ChunkingConfig(4, 10, 16)
    expected = [chunk for text in texts for chunk in reference_chunks(text, chunking)]
    assert chunk_texts(*texts, chunking=chunking) == expected


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(1, 2000)
    before = chunk_texts(text)
    after = chunk_texts("x" + text[:5000] + "inserted" + text[5000:])
    assert 25 < len(text.encode()) / len(before) < 40
    assert len(set(before) - set(after)) <= 6


def test_deduplication_matches_sequential_reference(spark):
    passage = generate_text(1, 55)
    rows = [
        (
            300 - n,
            f"{generate_text(100 + n, n % 13)} {passage} {generate_text(400 + n, 30)}",
        )
        for n in range(130)
    ]
    rows += [
        (1, generate_text(2, 300)),
        (2, "語" * 2000),
        (3, generate_text(3, 60) * 2),
        *make_edge_case_documents(),
    ]
    result = row_counter(remove_duplicate_chunks(make_documents_df(spark, rows)))
    assert result == Counter(reference_chunk_dedup(rows))
    removed_bytes = {row[0]: row[3] for row in result}
    assert removed_bytes[1] == removed_bytes[171] == 0
    assert all(removed_bytes[doc_id] > 200 for doc_id in [2, 3, *range(172, 301)])


def test_handles_empty_input_and_null_text(spark):
    assert remove_duplicate_chunks(make_documents_df(spark, [])).count() == 0
    assert row_counter(
        remove_duplicate_chunks(make_documents_df(spark, [(1, None)]))
    ) == Counter([(1, 0, 0, 0, 0, "")])
