"""Decode one layer of encoding from a text, tracking the source offset of each decoded character.

Decoded output may be far larger than memory, so it is streamed as overlapping chunks, each a layer.
An encoded run belongs to the chunk it starts in, and is read from there to its end.
"""

import base64
import bz2
import codecs
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain
from urllib.parse import unquote

# One percent-encoded character: a UTF-8 lead byte with its continuation bytes, or any single byte.
PERCENT_ESCAPE = r"%(?:[c-fC-F][0-9a-fA-F](?:%[89abAB][0-9a-fA-F]){1,3}|[0-9a-fA-F]{2})"
# Source code and HTML escapes, followed by full-width ASCII and zero-width characters.
UNICODE_ESCAPE = (
    r"[\\%]u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\u\{[0-9a-fA-F]{1,6}\}|\\x[0-9a-fA-F]{2}"
    r"|&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};"
    "|[\uff01-\uff5e\u00ad\u200b-\u200d\u2060\ufeff]"
)
LONGEST_ESCAPE = 12
BASE64_START = r"[A-Za-z0-9+/_-]{16}"
# Standard or URL-safe alphabet, on one line or wrapped as in MIME and PEM.
BASE64_RUN = re.compile(
    r"(?<![\w+/-])(?=[\w+/-]{16})(?:[\w+/-]{60,76}\r?\n(?=[\w+/-]))*[\w+/-]+={0,2}",
    re.ASCII,
)
BASE64_SEQUEL = re.compile(rb"[\w+/\r\n-]*")
# Magic bytes of gzip, zlib, bzip2 and xz streams.
COMPRESSIONS = (
    ("gzip", (b"\x1f\x8b",), lambda: zlib.decompressobj(31)),
    (
        "zlib",
        (b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"),
        lambda: zlib.decompressobj(),
    ),
    ("bzip2", (b"BZh",), lambda: bz2.BZ2Decompressor()),
    ("xz", (b"\xfd7zXZ\x00",), lambda: lzma.LZMADecompressor()),
)
STREAM_START = re.compile(
    b"|".join(re.escape(magic) for _, magics, _ in COMPRESSIONS for magic in magics)
)
# Decompress in small blocks, so a false magic-byte match is cheap however much data follows it.
FED_BYTES = 256
CHUNK_BYTES = 4 << 20
OVERLAP_BYTES = 64 << 10

Span = tuple[int, int]
# Returns a fresh iterator over the same byte chunks on every call.
ChunkSource = Callable[[], Iterator[bytes]]


@dataclass(frozen=True)
class Layer:
    """Text decoded with ``encoding`` from the ``source`` span of its ``parent`` layer.

    ``rewrites`` maps spans of the text to the escape sequences they replace; characters in between
    map one to one. Without rewrites, every character maps to the whole source span.
    Invalid UTF-8 bytes are preserved as surrogate escapes.

    When output is chunked, a layer decodes the runs that start in its ``own`` range and continues
    reading from ``rest``. All chunks share ``unescaped``, the escape encodings that have already
    been decoded through to the end of the output.
    """

    text: str
    parent: "Layer | None" = None
    encoding: str = ""
    source: Span = (0, 0)
    rewrites: list[tuple[Span, Span]] = field(default_factory=list)
    own: range = range(1 << 62)
    rest: ChunkSource | None = None
    unescaped: set[str] = field(default_factory=set)

    def trace(self, start: int, end: int) -> tuple[Span, list[str]]:
        """Map a span back to the original text and return it with the encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent:
            start = layer._behind(start)[0]
            end = layer._behind(end - 1)[1]
            encodings.append(layer.encoding)
            layer = layer.parent
        return (start, end), encodings[::-1]

    def closes_cycle(self) -> bool:
        ancestor = self.parent
        while ancestor and ancestor.text != self.text:
            ancestor = ancestor.parent
        return ancestor is not None

    def _behind(self, position: int) -> Span:
        if not self.rewrites:
            return self.source
        index = (
            bisect_right(self.rewrites, position, key=lambda rewrite: rewrite[0][0]) - 1
        )
        (_, end), escape_span = (
            self.rewrites[index] if index >= 0 else ((0, 0), (0, self.source[0]))
        )
        parent_position = escape_span[1] + position - end
        return escape_span if position < end else (parent_position, parent_position + 1)


def unwrap(layer: Layer, charge_bytes: Callable[[int], None]) -> Iterator[Layer]:
    """Yield every layer produced by one decoding step on ``layer``.

    ``charge_bytes`` is called with the number of bytes read and produced during decompression.
    """
    yield from _decode_escaped_layers(
        layer, "url", re.compile(PERCENT_ESCAPE), _decode_percent_escape
    )
    yield from _decode_escaped_layers(
        layer, "unicode", re.compile(UNICODE_ESCAPE), _decode_unicode_escape
    )
    yield from _decode_base64_runs(layer)
    yield from _decompress_streams(layer, charge_bytes)


def _build_chunked_layers(
    pieces: ChunkSource, parent: Layer, encoding: str, source: Span
) -> Iterator[Layer]:
    buffer, offset, window_size = bytearray(), 0, CHUNK_BYTES + 2 * OVERLAP_BYTES
    make_layer = partial(
        Layer, parent=parent, encoding=encoding, source=source, unescaped=set()
    )

    def get_owned_range(end: int) -> range:
        return range(
            len(_to_text(buffer[: OVERLAP_BYTES * (offset > 0)])),
            len(_to_text(buffer[:end])),
        )

    for chunk in pieces():
        buffer += chunk
        while len(buffer) > window_size:
            rest = partial(_skip_bytes, pieces, offset + window_size)
            yield make_layer(
                _to_text(buffer[:window_size]),
                own=get_owned_range(window_size - OVERLAP_BYTES),
                rest=rest,
            )
            del buffer[:CHUNK_BYTES]
            offset += CHUNK_BYTES
    yield (
        make_layer(_to_text(buffer), own=get_owned_range(len(buffer)))
        if offset
        else make_layer(_to_text(buffer))
    )


def _skip_bytes(pieces: ChunkSource, skipped: int) -> Iterator[bytes]:
    for chunk in pieces():
        if len(chunk) > skipped:
            yield chunk[skipped:]
        skipped = max(skipped - len(chunk), 0)


def _decode_escaped_layers(
    layer: Layer, encoding: str, escape: re.Pattern, decode: Callable[[str], str]
) -> Iterator[Layer]:
    """Decode each line that contains escapes in full, as a secret may be only partly escaped."""
    text, end = layer.text, 0
    while encoding not in layer.unescaped and (first_match := escape.search(text, end)):
        start = cursor = text.rfind("\n", 0, first_match.start()) + 1
        end = text.find("\n", first_match.end()) % (len(text) + 1)
        if layer.rest:
            layer.unescaped.add(encoding)
            remaining_chunks = partial(
                _iter_unescaped_chunks, text[start:], layer.rest, escape, decode
            )
            yield from _build_chunked_layers(
                remaining_chunks, layer, encoding, (start, end)
            )
            return
        parts, rewrites, length = [], [], 0
        for match in escape.finditer(text, start, end):
            literal = text[cursor : match.start()]
            decoded = decode(match[0])
            length += len(literal) + len(decoded)
            parts += literal, decoded
            rewrites.append(((length - len(decoded), length), match.span()))
            cursor = match.end()
        yield Layer(
            "".join(parts) + text[cursor:end], layer, encoding, (start, end), rewrites
        )


def _iter_unescaped_chunks(
    held: str, rest: ChunkSource, escape: re.Pattern, decode: Callable
):
    for chunk in codecs.iterdecode(rest(), "utf-8", "surrogateescape"):
        held += chunk
        boundary = max(len(held) - LONGEST_ESCAPE, 0)
        boundary_matches = escape.finditer(held, max(boundary - LONGEST_ESCAPE, 0))
        boundary = min(
            [
                boundary,
                *(
                    match.start()
                    for match in boundary_matches
                    if match.end() > boundary
                ),
            ]
        )
        yield _to_bytes(escape.sub(lambda match: decode(match[0]), held[:boundary]))
        held = held[boundary:]
    yield _to_bytes(escape.sub(lambda match: decode(match[0]), held))


def _decode_percent_escape(escape: str) -> str:
    return unquote(escape, errors="surrogateescape")


def _decode_unicode_escape(escape: str) -> str:
    if len(escape) == 1:
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    is_decimal = escape.startswith("&#") and escape[2].isdigit()
    code_point = int(escape[2:].strip("xX{};"), 10 if is_decimal else 16)
    return (
        chr(code_point)
        if code_point < 0xD800 or 0xDFFF < code_point <= 0x10FFFF
        else "\ufffd"
    )


def _decode_base64_runs(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 run at all four alignments, as it may start with a path or other prefix."""
    for run in BASE64_RUN.finditer(layer.text):
        may_continue = not layer.text[run.end() : run.end() + 3].strip("\r\n")
        for alignment in range(4) if run.start() in layer.own else ():
            decoded_chunks = partial(
                _iter_base64_chunks,
                run[0][alignment:],
                layer.rest if may_continue else None,
            )
            yield from _build_chunked_layers(
                decoded_chunks, layer, "base64", run.span()
            )


def _iter_base64_chunks(start: str, rest: ChunkSource | None) -> Iterator[bytes]:
    buffer = b""
    for chunk in chain([start.encode()], rest() if rest else ()):
        continuation = BASE64_SEQUEL.match(chunk)[0]
        buffer += continuation.translate(None, b"\r\n")
        aligned_length = len(buffer) - len(buffer) % 4
        yield base64.urlsafe_b64decode(buffer[:aligned_length])
        buffer = buffer[aligned_length:]
        if len(continuation) < len(chunk):
            break
    if len(buffer) > 1:
        yield base64.urlsafe_b64decode(buffer + b"==")


def _decompress_streams(
    layer: Layer, charge_bytes: Callable[[int], None]
) -> Iterator[Layer]:
    """Decompress streams at any byte offset. Truncated or corrupt streams yield partial output."""
    data = _to_bytes(layer.text)
    search_offset = previous_offset = start = 0
    while magic := STREAM_START.search(data, search_offset):
        name, _, decompressor_factory = next(
            codec for codec in COMPRESSIONS if magic[0] in codec[1]
        )
        stream_offset = magic.start()
        search_offset = magic.start() + 1
        start = start + len(_to_text(data[previous_offset:stream_offset]))
        previous_offset = stream_offset
        if start in layer.own:
            stream = _Stream(
                decompressor_factory, memoryview(data)[stream_offset:], layer.rest
            )
            if stream.measure(charge_bytes):
                end = min(
                    start
                    + len(_to_text(data[stream_offset : stream_offset + stream.used])),
                    len(layer.text),
                )
                search_offset = (
                    stream_offset + stream.used if stream.is_whole else search_offset
                )
                yield from _build_chunked_layers(
                    stream.content, layer, name, (start, end)
                )


class _Stream:
    """A compressed stream that is decompressed again on every read."""

    def __init__(
        self,
        decompressor_factory: Callable,
        start: memoryview,
        rest: ChunkSource | None,
    ):
        self._decompressor = decompressor_factory
        self._start = start
        self._rest = rest
        self._damaged = None
        self.used = 0
        self.is_whole = False

    def measure(self, charge_bytes: Callable[[int], None]) -> int:
        """Return the decompressed size, setting ``used`` (bytes consumed) and ``is_whole`` (EOF seen).

        A decompressor returns nothing for a block it rejects, so that block is retried byte by byte.
        """
        decompressor, size, self.used = self._decompressor(), 0, 0
        try:
            for consumed, decompressed in self._steps(decompressor):
                self.used, size = self.used + consumed, size + len(decompressed)
                charge_bytes(consumed + len(decompressed))
        except (zlib.error, lzma.LZMAError, OSError):
            if self._damaged is None:
                self._damaged = self.used
                return self.measure(charge_bytes)
        self.used, self.is_whole = (
            self.used - len(decompressor.unused_data),
            decompressor.eof,
        )
        return size

    def content(self) -> Iterator[bytes]:
        try:
            yield from (
                decompressed for _, decompressed in self._steps(self._decompressor())
            )
        except (zlib.error, lzma.LZMAError, OSError):
            return

    def _steps(self, decompressor) -> Iterator[tuple[int, bytes]]:
        offset = 0
        for chunk in chain([self._start], self._rest() if self._rest else ()):
            chunk_start = offset
            while offset - chunk_start < len(chunk):
                is_intact = self._damaged is None or offset < self._damaged
                block = chunk[
                    offset
                    - chunk_start : offset
                    - chunk_start
                    + (FED_BYTES if is_intact else 1)
                ]
                decompressed = decompressor.decompress(block, CHUNK_BYTES)
                while decompressed and not decompressor.eof:
                    yield 0, decompressed
                    # Only zlib returns its unconsumed input to the caller.
                    unconsumed = getattr(decompressor, "unconsumed_tail", b"")
                    decompressed = decompressor.decompress(unconsumed, CHUNK_BYTES)
                yield len(block), decompressed
                offset += len(block)
                if decompressor.eof:
                    return


def _to_text(data: bytes) -> str:
    return data.decode(errors="surrogateescape")


def _to_bytes(text: str) -> bytes:
    return text.encode(errors="surrogateescape")
