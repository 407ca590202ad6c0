"""Detect credentials in text, including under nested URL, Unicode and base64 encoding and compression.

Each document is processed with a worklist of layers. Each layer is scanned, its decodable content is queued as new
layers, and matches are mapped back to spans of the original document. The job is a single scan with no shuffle.
"""

import base64
import bz2
import gzip
import hashlib
import html
import io
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from visitmill.llm.batches import configure_arrow_batch_size
from visitmill.llm.expressions import sanitize_text

Span = tuple[int, int]

# Maps each secret kind to (pattern, minimum secret length). The pattern's first group captures the secret.
DETECTORS = {
    "assign": (
        re.compile(
            r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
# Kind for encoded spans that exceed the decoding budget. They are reported because they may contain secrets.
UNSCANNED = "unscanned"
KINDS = (*DETECTORS, UNSCANNED)
DECODING_BUDGET = 16 << 20

_BUDGET_PER_CHARACTER = 32
_SECRETS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "encoding": pa.string(),
        }
    )
)
_URL_ESCAPE_PATTERN = re.compile(
    r"%(?:[C-Fc-f][0-9A-Fa-f](?:%[89ABab][0-9A-Fa-f]){1,3}|[0-9A-Fa-f]{2})"
)
# Matches code point escapes, HTML character references, full-width ASCII and invisible characters.
_UNICODE_ESCAPE_PATTERN = re.compile(
    r"\\(?:u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|u\{[0-9A-Fa-f]{1,6}\}|x[0-9A-Fa-f]{2})|%u[0-9A-Fa-f]{4}"
    r"|&(?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});|[\uFF01-\uFF5E\u00AD\u200B-\u200D\u2060\uFEFF]"
)
_ESCAPE_PREFILTER = re.compile(r"[\\%&\uFF01-\uFF5E\u00AD\u200B-\u200D\u2060\uFEFF]")
# Standard or URL-safe base64, on a single line or wrapped at the PEM and MIME line widths.
_BASE64_PATTERN = re.compile(r"[\w+/-]{16,}={0,2}", re.ASCII)
_WRAPPED_BASE64_PATTERN = re.compile(
    r"(?:(?:[\w+/-]{64}|[\w+/-]{76})\r?\n)+[\w+/-]+={0,2}", re.ASCII
)
_PRINTABLE_PATTERN = re.compile(r"[\t\n\r -~]{12}")
# Header signature of each compression format.
_MAGIC_BYTES = {
    "gzip": re.compile(rb"\x1f\x8b\x08"),
    "zlib": re.compile(rb"\x78[\x01\x5e\x9c\xda]"),
    "bzip2": re.compile(rb"BZh[1-9]"),
    "xz": re.compile(rb"\xfd7zXZ\x00"),
    "zstd": re.compile(rb"\x28\xb5\x2f\xfd"),
}
# Single-member decoders for the formats that support concatenated streams.
_MEMBER_DECODERS = {
    "gzip": lambda: zlib.decompressobj(16 + zlib.MAX_WBITS),
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
_STREAM_ERRORS = (EOFError, OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError)


@dataclass(frozen=True)
class _Layer:
    """Decoded content (None if too large) and a mapping from its spans to spans of the enclosing layer."""

    content: str | bytes | None
    encoding: str = ""
    outer: "_Layer | None" = None
    to_outer: Callable[[int, int], Span] | None = None

    def outwards(self) -> Iterator["_Layer"]:
        layer = self
        while layer.outer:
            yield layer
            layer = layer.outer

    def locate(self, start: int, end: int) -> Span:
        for layer in self.outwards():
            start, end = layer.to_outer(start, end)
        return start, end

    def encodings(self) -> str:
        return "/".join(
            reversed([layer.encoding for layer in self.outwards() if layer.encoding])
        )


def _unescape_unicode(escape: str) -> str:
    if len(escape) == 1:
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    if escape[0] == "&":
        return html.unescape(escape)
    return chr(min(int(escape[2:].strip("{}"), 16), 0x10FFFF))


def _decode_escapes(
    layer: _Layer, encoding: str, pattern: re.Pattern, decode: Callable[[str], str]
) -> Iterator[_Layer]:
    """Yield the text with its escapes decoded in place, so that partially escaped secrets are detected."""
    text = layer.content
    parts = []
    starts = [0]
    escapes = [(0, 0, 0)]
    for match in pattern.finditer(text):
        if (decoded := decode(match[0])) != match[0]:
            write_offset, _, read_offset = escapes[-1]
            parts += text[read_offset : match.start()], decoded
            starts.append(write_offset + match.start() - read_offset)
            escapes.append((starts[-1] + len(decoded), *match.span()))

    def get_source_span(pos: int) -> Span:
        end, outer_start, outer_end = escapes[bisect_right(starts, pos) - 1]
        return (
            (outer_start, outer_end)
            if pos < end
            else (outer_end + pos - end, outer_end + pos - end + 1)
        )

    if parts:
        content = "".join(parts) + text[escapes[-1][2] :]
        yield _Layer(
            content,
            encoding,
            layer,
            lambda start, end: (get_source_span(start)[0], get_source_span(end - 1)[1]),
        )


def _find_base64_runs(text: str) -> Iterator[re.Match]:
    """Yield each single-line base64 run, plus any line-wrapped block that it starts."""
    wrapped_end = 0
    for run in _BASE64_PATTERN.finditer(text):
        yield run
        if run.start() >= wrapped_end and (
            wrapped := _WRAPPED_BASE64_PATTERN.match(text, run.start())
        ):
            yield wrapped
            wrapped_end = wrapped.end()


def _decode_base64(layer: _Layer, run: re.Match) -> Iterator[_Layer]:
    """Decode a base64 run at all four alignments, since it may be prefixed by a path or a name."""
    encoded = "".join(run[0].rstrip("=").split())
    for offset in range(4):
        aligned = encoded[offset:]
        aligned = aligned[:-1] if len(aligned) % 4 == 1 else aligned
        yield _Layer(
            base64.urlsafe_b64decode(aligned + "=="),
            "base64",
            layer,
            lambda *_: run.span(),
        )


def _decompress(data: bytes, start: int, encoding: str, limit: int) -> bytes | None:
    """Decompress a stream, tolerating truncation and trailing bytes. Return None if the output exceeds ``limit``."""
    readers = {
        "gzip": gzip.open,
        "bzip2": bz2.open,
        "xz": lzma.open,
        "zstd": zstandard.open,
    }
    content, source = bytearray(), io.BytesIO(data)
    with suppress(*_STREAM_ERRORS):
        if encoding == "zlib":
            source.seek(start + 2)
            decoder = zlib.decompressobj(-zlib.MAX_WBITS)
            while (
                len(content) <= limit
                and not decoder.eof
                and (chunk := source.read(io.DEFAULT_BUFFER_SIZE))
            ):
                content += decoder.decompress(chunk, limit + 1 - len(content))
        else:
            source.seek(start)
            with readers[encoding](source) as stream:
                while len(content) <= limit and (
                    chunk := stream.read1(io.DEFAULT_BUFFER_SIZE)
                ):
                    content += chunk
    return bytes(content) if len(content) <= limit else None


def _is_complete_member(data: bytes, encoding: str) -> bool:
    """Return whether ``data`` is exactly one complete stream, after which the reader continues into the next."""
    if encoding not in _MEMBER_DECODERS:
        return False
    decoder = _MEMBER_DECODERS[encoding]()
    with suppress(*_STREAM_ERRORS):
        decoder.decompress(data)
    return decoder.eof and not decoder.unused_data.strip(
        b"\0" if encoding == "gzip" else b""
    )


def _find_gzip_body_offset(data: bytes, start: int) -> int:
    """Return the end offset of the gzip header at ``start``, including any extra field, name, comment and checksum."""
    flags = int.from_bytes(data[start + 3 : start + 4])
    offset = start + 10
    if flags & gzip.FEXTRA:
        offset += 2 + int.from_bytes(data[offset : offset + 2], "little")
    for field in (gzip.FNAME, gzip.FCOMMENT):
        if flags & field:
            offset = data.find(0, offset) + 1 or len(data)
    return offset + 2 if flags & gzip.FHCRC else offset


def _decompress_streams(
    data: bytes, encoding: str, limit: int
) -> Iterator[bytes | None]:
    """Yield each decompressed stream of the given format, or None for one that exceeds the remaining ``limit``."""
    starts = (header.start() for header in _MAGIC_BYTES[encoding].finditer(data))
    if encoding == "gzip":
        # Deduplicate by body offset to avoid quadratic time: many spurious headers' name fields can end at one body.
        starts = sorted(
            {_find_gzip_body_offset(data, start): start for start in starts}.values()
        )
    prev_start, content = 0, None
    for start in starts:
        # Skip subsequent members of an archive, which were already read along with the first.
        if content is None or not _is_complete_member(data[prev_start:start], encoding):
            content = _decompress(data, start, encoding, limit)
            yield content
            if content is None and not limit:
                return
            # A decompression bomb marks all of the data as unscanned. Halving caps repeated bombs at the cost of two.
            limit = limit // 2 if content is None else limit - len(content)
        prev_start = start


def _decode_nested_layers(layer: _Layer, limit: int) -> Iterator[_Layer]:
    content = layer.content
    if isinstance(content, str):
        if _ESCAPE_PREFILTER.search(content):
            yield from _decode_escapes(layer, "url", _URL_ESCAPE_PATTERN, unquote)
            yield from _decode_escapes(
                layer, "unicode", _UNICODE_ESCAPE_PATTERN, _unescape_unicode
            )
        for run in _find_base64_runs(content):
            yield from _decode_base64(layer, run)
        return

    def get_full_span(*_: int) -> Span:
        return 0, len(content)

    for encoding in _MAGIC_BYTES:
        # A compressed stream can start at any offset, e.g. after garbage decoded from a path prefix or inside a PDF.
        for decompressed in _decompress_streams(content, encoding, limit):
            yield _Layer(decompressed, encoding, layer, get_full_span)
    # Stripping null bytes makes UTF-16 encoded ASCII decodable as UTF-8.
    text = (
        content.replace(b"\0", b"") if 3 * content.count(0) > len(content) else content
    ).decode(errors="replace")
    if _PRINTABLE_PATTERN.search(text) or "\N{REPLACEMENT CHARACTER}" not in text:
        yield _Layer(text, "", layer, get_full_span)


def find_secrets(
    text: str, budget: int = DECODING_BUDGET, with_names: bool = False
) -> list[tuple[str, int, int, str]]:
    """Return (kind, start, end, encodings) for each secret in ``text``, sorted by start, then in ``KINDS`` order."""
    budget += _BUDGET_PER_CHARACTER * len(text)
    findings = {}
    seen = set()
    worklist = deque([_Layer(text)])
    while worklist:
        layer = worklist.popleft()
        if isinstance(layer.content, str):
            for kind, (pattern, min_length) in DETECTORS.items():
                for match in pattern.finditer(layer.content):
                    if len(match[1]) >= min_length:
                        findings.setdefault(
                            (kind, *layer.locate(*match.span(0 if with_names else 1))),
                            layer,
                        )
        for inner in _decode_nested_layers(layer, budget):
            if inner.content is None or len(inner.content) > budget:
                findings.setdefault(
                    (UNSCANNED, *inner.locate(0, len(inner.content or ""))), inner
                )
            elif inner.content:
                # Identical content at the same span indicates a cycle, or the same decodings in a different order.
                state = hashlib.blake2b(
                    ascii(inner.content).encode()
                ).digest(), inner.locate(0, len(inner.content))
                if state not in seen:
                    seen.add(state)
                    budget -= len(inner.content)
                    worklist.append(inner)
    sorted_secrets = sorted(
        findings, key=lambda secret: (secret[1], KINDS.index(secret[0]), secret[2])
    )
    return [(*secret, findings[secret].encodings()) for secret in sorted_secrets]


def scan_secrets(
    docs: DataFrame, budget: int = DECODING_BUDGET, with_names: bool = False
) -> DataFrame:
    """Add or replace the ``secrets`` column, an array of (``kind``, ``start``, ``end``, ``encoding``) structs.

    Spans are end-exclusive code point offsets. For an assignment, the span covers only the value, as needed for
    redaction; ``with_names`` extends it to the full match, including a name such as ``password``. ``encoding`` lists
    the layers from outermost to innermost, e.g. ``base64/gzip``, and is empty for plaintext secrets. Escapes map back
    per character; a secret inside base64 spans the entire run, since a partial run could still be decoded.

    Decoded output per document is limited to ``budget`` characters plus 32 times the document length. Content over the
    limit, such as a decompression bomb, is reported with kind ``unscanned``. Null and empty texts yield no secrets, and
    each row is scanned independently.
    """

    @arrow_udf(from_arrow_type(_SECRETS_ARROW_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text.as_py(), budget, with_names) for text in texts],
            _SECRETS_ARROW_TYPE,
        )

    configure_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("secrets", scan_batch(sanitize_text()))


def redact_secrets(
    text: Column, secrets: Column, placeholder: str = "[SECRET]"
) -> Column:
    """Replace each span found by ``scan_secrets`` with ``placeholder``, merging overlapping spans."""

    @arrow_udf("string")
    def redact(texts: pa.Array, findings: pa.Array) -> pa.Array:
        return pa.array(
            [
                _redact(text.as_py(), spans.as_py(), placeholder)
                for text, spans in zip(texts, findings)
            ],
            pa.string(),
        )

    return redact(make_valid_utf8(text), secrets)


def _redact(
    text: str | None, secrets: list[dict] | None, placeholder: str
) -> str | None:
    if not text or not secrets:
        return text
    parts, read_offset = [], 0
    for secret in secrets:
        if secret["start"] >= read_offset:
            parts += text[read_offset : secret["start"]], placeholder
        read_offset = max(read_offset, secret["end"])
    return "".join(parts) + text[read_offset:]
