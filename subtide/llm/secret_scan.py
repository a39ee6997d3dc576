"""Detect credentials in text, including inside arbitrarily nested escapes, base64 and compression.

Each text is processed as a queue of layers. A layer is scanned, and every encoded span in it is decoded into
a child layer, until no new layers appear. Each finding is mapped back through its parent layers to the span
of the original text to redact. The scan takes a single pass over the corpus, with no shuffle.
"""

from __future__ import annotations

import binascii
import bz2
import hashlib
import lzma
import math
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from subtide.llm.tasks import (
    Columns,
    with_batch_columns,
    text_bytes,
    unique_column_name,
)

Span = tuple[int, int]

# Secret types: a value assigned to a credential keyword, a cloud access key id, or a long hex string.
_SECRET_PATTERNS = {
    "assign": rb"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": rb"AKIA[A-Z0-9]{14,}",
    "hex": rb"[0-9a-f]{16,}",
}
_MIN_ASSIGNED_LENGTH = 12
OPAQUE = "opaque"
KINDS = (*_SECRET_PATTERNS, OPAQUE)

_NUMERIC_ESCAPE = (
    rb"(?:%|\\x)([0-9A-Fa-f]{2})"
    rb"|[\\%]u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\u\{([0-9A-Fa-f]{1,6})\}|&#[xX]([0-9A-Fa-f]{1,6});"
    rb"|&#([0-9]{1,7});"
)
_BYTE_ESCAPE, _DECIMAL_ESCAPE = 1, 6
_INVISIBLE_CHARS = (
    "\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
    "\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}"
)
# Normalize backslash escapes, named entities and full-width characters to ASCII, and strip invisible characters.
_ESCAPE_REPLACEMENTS = (
    {f"\\{char}": char for char in "\"'/\\"}
    | {"&amp;": "&", "&apos;": "'", "&quot;": '"'}
    | {chr(0xFEE0 + code): chr(code) for code in range(ord("!"), ord("~") + 1)}
    | dict.fromkeys(_INVISIBLE_CHARS, "")
)
_ESCAPE = b"|".join(
    [
        _NUMERIC_ESCAPE,
        *(
            b"".join(rb"\x%02x" % byte for byte in seq.encode())
            for seq in _ESCAPE_REPLACEMENTS
        ),
    ]
)
# Match line-wrapped or contiguous base64. The shortest secret encodes to 22 characters.
_BASE64 = (
    rb"(?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]*={0,2}|[A-Za-z0-9+/_-]{22,}={0,2}"
)
_URL_SAFE_ALPHABET = bytes.maketrans(b"-_", b"+/")
_UTF16 = rb"(?:[\t-~]\x00){15,}[\t-~]?"
# Magic bytes and decompressor factory for each compression format.
_COMPRESSION_FORMATS = {
    "gzip": (rb"\x1f\x8b\x08", partial(zlib.decompressobj, 31)),
    "zlib": (rb"\x78[\x01\x5e\x9c\xda]", zlib.decompressobj),
    "bzip2": (rb"BZh[1-9]1AY&SY", bz2.BZ2Decompressor),
    "xz": (rb"\xfd7zXZ\x00", lzma.LZMADecompressor),
}
_PREFILTER_PATTERN = b"|".join(
    [*_SECRET_PATTERNS.values(), _ESCAPE, _BASE64, _UTF16]
).decode()

MAX_DECODED_BYTES = 32 * 2**20
_MAX_COPIES_OF_TEXT = 16
# Keep reads small, because decompressors copy any input past the end of the stream.
_BYTES_PER_READ = 512


class Finding(NamedTuple):
    """A detected secret, with its span in the text and its enclosing encodings, outermost first."""

    kind: str
    start: int
    end: int
    encodings: list[str]


@dataclass(frozen=True)
class _DecodedLayer:
    """Decoded bytes, with a mapping from their spans to spans in the parent layer."""

    data: bytes
    encoding: str = ""
    parent: _DecodedLayer | None = None
    to_parent: Callable[[Span], Span] | None = None

    def traced(self, span: Span) -> tuple[Span, list[str]]:
        """Map a span back to the original bytes, and return it with its encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent is not None:
            encodings.append(layer.encoding)
            layer, span = layer.parent, layer.to_parent(span)
        return span, encodings[::-1]

    def payload(self, data: bytes, encoding: str, source: Span) -> _DecodedLayer:
        """Create a child layer in which every span maps back to the entire ``source`` span."""
        return _DecodedLayer(data, encoding, self, lambda _: source)


def _decode_escape(escape: re.Match[bytes]) -> bytes:
    if escape.lastindex is None:
        return _ESCAPE_REPLACEMENTS[escape[0].decode()].encode()
    value = int(
        escape[escape.lastindex], 10 if escape.lastindex == _DECIMAL_ESCAPE else 16
    )
    if escape.lastindex == _BYTE_ESCAPE:
        return bytes([value])
    return chr(min(value, 0x10FFFF)).encode(errors="replace")


def _unescape_layer(layer: _DecodedLayer) -> Iterator[_DecodedLayer]:
    """Yield a layer with URL and Unicode escapes decoded inline, since secrets are often only partly escaped."""
    data, new_offsets, old_offsets = bytearray(), [0], [0]
    for escape in re.finditer(_ESCAPE, layer.data):
        decoded = _decode_escape(escape)
        data += layer.data[old_offsets[-1] : escape.start()] + decoded
        new_offsets += len(data) - len(decoded), len(data)
        old_offsets += escape.span()

    def to_parent_span(span: Span) -> Span:
        """Map a span to the parent layer, excluding invisible characters on either side."""
        start, end = span
        first = bisect_right(new_offsets, start) - 1
        last = min(bisect_left(new_offsets, end), bisect_right(new_offsets, end) - 1)
        return (
            old_offsets[first] + start - new_offsets[first],
            old_offsets[last] + end - new_offsets[last],
        )

    if len(old_offsets) > 1:
        yield _DecodedLayer(
            bytes(data) + layer.data[old_offsets[-1] :],
            "escapes",
            layer,
            to_parent_span,
        )


def _decompress_stream(
    factory: Callable, data: memoryview, limit: int, valid_end: float = math.inf
) -> tuple[bytes, int]:
    """Decompress until end of stream, corruption or the output limit, and return the output and bytes consumed.

    A read that hits corrupt data loses its output, so the stream is retried, byte by byte from ``valid_end`` onwards.
    """
    decompressor = factory()
    output = bytearray()
    offset = 0
    while offset < len(data) and len(output) < limit and not decompressor.eof:
        chunk = data[offset : offset + (_BYTES_PER_READ if offset < valid_end else 1)]
        try:
            output += decompressor.decompress(chunk, limit - len(output))
        except (zlib.error, lzma.LZMAError, OSError):
            return (
                _decompress_stream(factory, data, limit, offset)
                if offset < valid_end
                else (bytes(output), offset)
            )
        offset += len(chunk)
    return bytes(output), offset - len(decompressor.unused_data)


def _decodings(layer: _DecodedLayer, limit: int) -> Iterator[_DecodedLayer]:
    """Yield all direct child layers. Each compressed stream is decompressed to at most ``limit`` bytes."""
    yield from _unescape_layer(layer)
    for match in re.finditer(_BASE64, layer.data):
        encoded = match[0].translate(_URL_SAFE_ALPHABET, b"\r\n=")
        # The match may start with characters that are not part of the payload, so try every alignment.
        for aligned in (encoded[offset:] for offset in range(4)):
            trimmed = aligned[:-1] if len(aligned) % 4 == 1 else aligned
            yield layer.payload(
                binascii.a2b_base64(trimmed + b"=="), "base64", match.span()
            )
    if b"\0" in layer.data:
        for match in re.finditer(_UTF16, layer.data):
            yield layer.payload(match[0][::2], "utf16", match.span())
    for encoding, (magic, factory) in (
        _COMPRESSION_FORMATS.items() if layer.parent else ()
    ):
        for header in re.finditer(magic, layer.data):
            decompressed, bytes_read = _decompress_stream(
                factory, memoryview(layer.data)[header.start() :], limit
            )
            if decompressed:
                yield layer.payload(
                    decompressed,
                    encoding,
                    (header.start(), header.start() + bytes_read),
                )


def _iter_matches(data: bytes) -> Iterator[tuple[str, Span]]:
    for kind, pattern in _SECRET_PATTERNS.items():
        for match in re.finditer(pattern, data):
            if kind != "assign" or len(match[1]) >= _MIN_ASSIGNED_LENGTH:
                yield kind, match.span()


def scan(text: bytes, max_decoded_bytes: int = MAX_DECODED_BYTES) -> list[Finding]:
    """Return the secrets in all layers of a text, with byte offsets, sorted by start and then by kind."""
    matches: dict[tuple[str, Span], list[str]] = {}
    seen: set[tuple[Span, bytes]] = set()
    byte_budget = max_decoded_bytes + _MAX_COPIES_OF_TEXT * len(text)
    queue = deque([_DecodedLayer(text)])
    while queue:
        layer = queue.popleft()
        for kind, span in _iter_matches(layer.data):
            source_span, encodings = layer.traced(span)
            matches.setdefault((kind, source_span), encodings)
        for child in _decodings(layer, byte_budget + 1):
            source_span, encodings = child.traced((0, len(child.data)))
            # Skip layers already reached by another decoding path, and payloads that contain themselves.
            dedup_key = (source_span, hashlib.sha256(child.data).digest())
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if len(child.data) > byte_budget:
                matches.setdefault((OPAQUE, source_span), encodings)
            else:
                byte_budget -= len(child.data)
                queue.append(child)
    findings = [
        Finding(kind, *span, encodings) for (kind, span), encodings in matches.items()
    ]
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _scan_batch(
    texts: pa.Array, max_decoded_bytes: int
) -> Iterator[tuple[int, bytes, list[Finding]]]:
    """Yield the rows that contain secrets. A linear-time prefilter skips texts with nothing to match or decode."""
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row_index].as_py()
        if findings := scan(text, max_decoded_bytes):
            yield row_index, text, findings


def _to_code_point_offsets(text: bytes, findings: list[Finding]) -> list[Finding]:
    continuation_offsets = [
        match.start() for match in re.finditer(rb"[\x80-\xbf]", text)
    ]

    def to_char_index(byte_offset: int) -> int:
        return byte_offset - bisect_left(continuation_offsets, byte_offset)

    return [
        finding._replace(
            start=to_char_index(finding.start), end=to_char_index(finding.end)
        )
        for finding in findings
    ]


def find_secrets(
    docs: DataFrame, max_decoded_bytes: int = MAX_DECODED_BYTES
) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``kind``, ``start``, ``end`` and enclosing ``encodings``.

    Offsets are in code points of ``text``, end-exclusive. Plaintext secrets have no encodings. Null and empty
    texts have no findings, and long texts are never truncated. Rows are scanned independently, so duplicate rows
    and null ids have no effect. Other columns are preserved; an existing ``secrets`` column is overwritten.
    Truncated or corrupt compressed data is scanned as far as it can be read.

    Args:
        docs: Documents with a ``text`` column.
        max_decoded_bytes: Decoded byte budget per text, in addition to 16 times the text's size. A span that
            exceeds the budget, such as a decompression bomb, is reported as ``opaque`` rather than treated as clean.
    """

    def detect_batch(texts: pa.Array) -> Columns:
        secrets = [[] for _ in range(len(texts))]
        for row_index, text, findings in _scan_batch(texts, max_decoded_bytes):
            secrets[row_index] = _to_code_point_offsets(text, findings)
        return {"secrets": secrets}

    schema = "secrets array<struct<kind: string, start: int, end: int, encodings: array<string>>>"
    return with_batch_columns(docs, detect_batch, schema, text_bytes())


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    max_decoded_bytes: int = MAX_DECODED_BYTES,
) -> DataFrame:
    """Replace each span that ``find_secrets`` detects in ``text`` with ``mask``, merging overlapping spans.

    All rows and other columns are preserved. Texts without findings, including nulls, are unchanged.
    """
    redacted_col = unique_column_name(docs, "redacted")

    def redact_batch(texts: pa.Array) -> Columns:
        redacted_texts = [None] * len(texts)
        for row_index, text, findings in _scan_batch(texts, max_decoded_bytes):
            segments, offset = [], 0
            for finding in findings:
                if finding.start >= offset:
                    segments.append(text[offset : finding.start])
                offset = max(offset, finding.end)
            redacted_texts[row_index] = (
                mask.encode().join([*segments, text[offset:]]).decode(errors="replace")
            )
        return {redacted_col: redacted_texts}

    redacted_df = with_batch_columns(
        docs, redact_batch, f"{redacted_col} string", text_bytes()
    )
    return redacted_df.withColumn("text", coalesce(redacted_col, "text")).drop(
        redacted_col
    )
