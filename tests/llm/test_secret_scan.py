"""Test that secrets are detected through nested encodings and mapped to the correct source spans."""

import base64
import bz2
import gzip
import lzma
import zlib
from urllib.parse import quote_from_bytes

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subtide.llm import secret_scan
from subtide.llm.secret_scan import find_secrets, redact_secrets, scan
from tests.llm.corpus import (
    row_counter,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

# All credentials in this file are fake test values.
ACCESS_KEY = b"AKIA" + b"MADEUP0123456789"

ENCODERS = {
    "url": lambda data: b"".join(b"%%%02X" % byte for byte in data),
    "unicode": lambda data: b"".join(b"\\u%04X" % byte for byte in data),
    "entities": lambda data: b"".join(b"&#%d;" % byte for byte in data),
    "base64": base64.b64encode,
    "quoted base64": lambda data: quote_from_bytes(
        base64.b64encode(data), safe=""
    ).encode(),
    "wrapped base64": lambda data: base64.encodebytes(b" " * 50 + data).strip(),
    "utf16": lambda data: base64.b64encode(data.decode().encode("utf-16-le")),
    "gzip": lambda data: base64.urlsafe_b64encode(gzip.compress(data, mtime=0)),
    "zlib in gzip": lambda data: base64.b64encode(
        gzip.compress(zlib.compress(data), mtime=0)
    ),
    "bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "xz": lambda data: base64.b64encode(lzma.compress(data, preset=0)),
}


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (b'API_KEY" : "madeup-value"', [("assign", 0, 24)]),
        (b"password=elevenchars", []),
        (b"token=secret: madeup-value-here", []),
        (b"token=0123456789abcdef", [("assign", 0, 22), ("hex", 6, 22)]),
        (b"x AKIAMADEUP01234567 AKIAMADEUP0123456", [("access", 2, 20)]),
        (b"0123456789abcde 0123456789ABCDEF", []),
        ("pa\N{LATIN SMALL LETTER LONG S}sword=madeup-value".encode(), []),
    ],
)
def test_detection_rules_on_plaintext(text, expected):
    assert scan(text) == [(*finding, []) for finding in expected]


@settings(deadline=None)
@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=4))
def test_nested_encodings_are_decoded_and_mapped_to_full_span(encodings):
    encoded = ACCESS_KEY
    for encoding in encodings:
        encoded = ENCODERS[encoding](encoded)
    assert ("access", 5, 5 + len(encoded)) in [
        finding[:3] for finding in scan(b"see: " + encoded + b" .")
    ]


def test_partially_escaped_secret_maps_to_exact_byte_span():
    text = b"a%20b pass%2577ord%3Dmadeup\\u002Dvalue%20after"
    ((kind, start, end, encodings),) = scan(text)
    assert (kind, text[start:end], encodings) == (
        "assign",
        b"pass%2577ord%3Dmadeup\\u002Dvalue",
        ["escapes"] * 2,
    )


@pytest.mark.parametrize(
    "hidden",
    [
        r"password\": \"madeup\/value",
        r"password\\\": \\\"madeup-value",
        "token=&amp;quot;madeup-value",
        "ＴＯＫＥＮ＝ｍａｄｅｕｐ－ｖａｌｕｅ",
        "\N{ZERO WIDTH SPACE}".join(ACCESS_KEY.decode()),
        ACCESS_KEY.decode(),
    ],
)
def test_obfuscated_secret_maps_to_exact_byte_span(hidden):
    text = f"\N{WORD JOINER}{hidden}\N{SOFT HYPHEN} after".encode()
    assert [text[start:end].decode() for _, start, end, _ in scan(text)] == [hidden]


def test_redacts_secret_with_unicode_only_obfuscation(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "é ＴＯＫＥＮ＝madeup\N{ZERO WIDTH JOINER}-value é"),
            (2, "ａ，ｂ &amp; c"),
        ],
    )
    assert [
        row.text for row in redact_secrets(docs_df).orderBy("doc_id").collect()
    ] == ["é [REDACTED] é", "ａ，ｂ &amp; c"]


def test_handles_deep_nesting_misaligned_base64_and_repeated_payloads():
    nested = (
        b"%" + b"25" * 1500 + b"41" + ACCESS_KEY[1:].replace(b"0123456789", b"X" * 10)
    )
    assert len(scan(nested)[0].encodings) == 1501
    payload = base64.b64encode(ACCESS_KEY)
    assert [
        finding.start for finding in scan(b"files/" + payload + b" " + payload)
    ] == [0, 7 + len(payload)]


def test_self_referential_layer_is_decoded_once(monkeypatch):
    def decode_to_self(layer, limit):
        return [layer.payload(layer.data, "gzip", (0, len(layer.data)))]

    monkeypatch.setattr(secret_scan, "_decodings", decode_to_self)
    assert scan(b"an archive of itself") == []


def test_compression_bomb_is_reported_as_opaque():
    bomb = base64.b64encode(gzip.compress(b" " * 5_000_000))
    assert ("opaque", 0, len(bomb), ["base64", "gzip"]) in scan(
        bomb, max_decoded_bytes=10_000
    )


@pytest.mark.parametrize(
    "compress", [gzip.compress, zlib.compress, bz2.compress, lzma.compress]
)
@pytest.mark.parametrize("words_before", [0, 2000])
def test_detects_secret_despite_corrupt_or_truncated_trailer(compress, words_before):
    compressed = compress(
        generate_text(1, words_before).encode() + b" " + ACCESS_KEY + b" and so on"
    )
    # Simulate corruption by flipping a bit in the trailer or truncating it.
    for corrupted in (
        compressed[:-2] + bytes([compressed[-2] ^ 1]) + compressed[-1:],
        compressed[:-2],
    ):
        encoded = base64.b64encode(corrupted)
        assert ("access", 0, len(encoded)) in [finding[:3] for finding in scan(encoded)]


def test_secret_in_concatenated_streams_maps_to_containing_stream():
    clean_stream, secret_stream = (
        ENCODERS["url"](zlib.compress(data)) for data in (b"nothing", ACCESS_KEY)
    )
    start = 500 * len(clean_stream)
    findings = scan(clean_stream * 500 + secret_stream + clean_stream * 500)
    assert findings == [
        ("access", start, start + len(secret_stream), ["escapes", "zlib"])
    ]


def test_finds_and_redacts_secrets_in_dataframe(spark):
    prefix = generate_text(1, 30_000) + " \N{GRINNING FACE} "
    encoded = ENCODERS["gzip"](ACCESS_KEY).decode()
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{prefix}{encoded} é token=0123456789abcdef"),
            *make_edge_case_documents(),
        ],
    )
    result = find_secrets(docs_df).collect()
    assert len(result) == docs_df.count()
    (row,) = [row for row in result if row.secrets]
    assert [
        (row.text[secret.start : secret.end], secret.encodings)
        for secret in row.secrets
    ] == [
        (encoded, ["base64", "gzip"]),
        ("token=0123456789abcdef", []),
        ("0123456789abcdef", []),
    ]
    expected_df = make_documents_df(
        spark, [(1, f"{prefix}[REDACTED] é [REDACTED]"), *make_edge_case_documents()]
    )
    assert row_counter(redact_secrets(docs_df)) == row_counter(expected_df)


def test_handles_empty_input(spark):
    assert (
        find_secrets(make_documents_df(spark, [])).collect()
        == redact_secrets(make_documents_df(spark, [])).collect()
        == []
    )
