"""Decode one layer of URL escapes, Unicode obfuscation, base64 or compression, tracking offsets into the source."""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate, chain
from urllib.parse import unquote_plus

import zstandard

Span = tuple[int, int]
# A replayable byte stream: each call yields chunks from the beginning.
ByteSource = Callable[[], Iterable[bytes]]

# Decompressed content is read in chunks of this size, each overlapping the end of the previous one.
CHUNK_BYTES = 1 << 22
CHUNK_OVERLAP = 1 << 19

_URL_ESCAPE = re.compile(
    r"%(?:[c-fC-F][0-9a-fA-F](?:%[89abAB][0-9a-fA-F]){1,3}|[0-9a-fA-F]{2})"
)
# Form encoding writes a space as "+", which is also a base64 digit. Spaces only matter next to ":" and "=".
_FORM_SEPARATOR = re.compile(r"\+(?<!\+\+)\+*+%3[AaDd]\+*|%3[AaDd]\++")
_UNICODE_ESCAPE = re.compile(
    r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}|%u[0-9a-fA-F]{4}"
    r"""|\\(?:u[0-9a-fA-F]{4}|U000[0-9a-fA-F]{5}|u\{[0-9a-fA-F]{1,5}\}|x[0-9a-fA-F]{2}|["'/\\nr])"""
    r"|&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z]{2,16});"
)
# Invisible characters, the no-break space, and the full-width and mathematical forms of ASCII.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_CONFUSABLE_CHARS = f"{_INVISIBLE_CHARS}\u00a0\uff01-\uff5e\U0001d400-\U0001d7ff"
_CONFUSABLE = re.compile(f"[{_CONFUSABLE_CHARS}]")
# In UTF-16 of either byte order, every second byte of ASCII text is zero.
_UTF16_PADDING = re.compile(r"\x00(?:(?=[\t-~]\x00)|(?<=\x00[\t-~]\x00))")
_ESCAPE_CANDIDATE = re.compile(rf"[%\\&\x00{_CONFUSABLE_CHARS}]")

# A gap is a space between two words that decoding cannot change or turn into a separator. It is a safe split point,
# because no secret or escape spans one.
_PLAIN_WORD = rf"[^\s%\\&+:=\x00{_CONFUSABLE_CHARS}]++"
_NEXT_GAP = re.compile(rf"(?<!\S){_PLAIN_WORD}(?P<gap> ){_PLAIN_WORD}\s", re.ASCII)
_LAST_GAP = re.compile(f"(?s:.*){_NEXT_GAP.pattern}", re.ASCII)

# The shortest secret is 16 bytes, or 22 base64 digits. Line-wrapped base64 has at least 60 digits per line.
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_BASE64 = re.compile(
    rf"(?<!{_BASE64_CHAR}){_BASE64_CHAR}{{22,}}(?:(?<={_BASE64_CHAR}{{60}})\r?\n[ \t]*{_BASE64_CHAR}+)*={{0,2}}"
)
_BASE64_CONTINUATION = re.compile(rf"(?:{_BASE64_CHAR}++|\r?\n?[ \t]*+)*+".encode())
_MAX_INDENT = 80
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n \t=")
_PRINTABLE_RUN = re.compile(
    rb"(?:[\t-\r -~]|[\xc2-\xf4][\x80-\xbf]{1,3}){16,}+|(?:[\t-\r -~]\x00){15,}+[\t-\r -~]?"
)

# Magic bytes for each supported compression format.
_COMPRESSION_MAGIC = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)|(?P<zip>PK\x03\x04[\x00-\xff]{4}\x08\x00)"
)
# Fixed size of a ZIP local file header, which ends with the lengths of the file name and extra field that follow it.
_ZIP_HEADER_BYTES = 30
# Bounds memory use: a deflate or Zstandard slice this small expands to a few megabytes at most.
_INPUT_SLICE_BYTES = 64


@dataclass(frozen=True, eq=False)
class Layer:
    """Decoded text and its mapping back to the ``outer`` layer. Invalid UTF-8 bytes appear as lone surrogates.

    If the text is one chunk of a longer input, ``following`` supplies the remaining bytes, so a stream that starts in
    this chunk can be read to its end.
    """

    text: str
    encoding: str = ""
    outer: "Layer | None" = None
    outer_span: Callable[[int, int], Span] | None = None
    following: ByteSource = tuple
    escapes_in: Callable[[int, int], list[str]] | None = None

    def original_span(self, start: int, end: int) -> Span:
        """Return the span of the outermost text that encodes ``text[start:end]``."""
        for layer in self._outwards():
            start, end = layer.outer_span(start, end)
        return start, end

    def encodings(self, start: int, end: int) -> list[str]:
        """Return the encodings applied to ``text[start:end]``, outermost first."""
        names = []
        for layer in self._outwards():
            names[:0] = (
                layer.escapes_in(start, end) if layer.escapes_in else [layer.encoding]
            )
            start, end = layer.outer_span(start, end)
        return names

    def _outwards(self) -> Iterator["Layer"]:
        layer = self
        while layer.outer:
            yield layer
            layer = layer.outer


def iter_nested_layers(layer: Layer) -> Iterator[Layer]:
    """Lazily yield each layer nested directly inside ``layer``."""
    if _ESCAPE_CANDIDATE.search(layer.text):
        yield from _decode_escaped_passages(layer)
    for blob in _BASE64.finditer(layer.text):
        yield from _extract_base64_layers(layer, blob)
    if layer.outer:
        yield from _decompress(layer)


def _to_text(data: bytes) -> str:
    return data.decode(errors="surrogateescape")


def _to_bytes(text: str) -> bytes:
    return text.encode(errors="surrogateescape")


def _unescape(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if len(escape) == 2:
        return {"n": "\n", "r": "\r"}.get(escape[1], escape[1])
    if escape.count("u") == 2:
        return bytes.fromhex(escape.replace("\\u", "")).decode("utf-16-be")
    code = int(escape[2:].strip("{}"), 16)
    if escape[1] == "x":
        return _to_text(bytes([code]))
    return "\ufffd" if 0xD800 <= code < 0xE000 else chr(code)


def _normalise_character(character: str) -> str:
    return (
        ""
        if character in _INVISIBLE_CHARS
        else unicodedata.normalize("NFKC", character)
    )


_unquote = partial(unquote_plus, errors="surrogateescape")
# Escapes that are decoded in place, as (encoding name, pattern, decoder).
_ESCAPES = (
    ("url", _FORM_SEPARATOR, _unquote),
    ("url", _URL_ESCAPE, _unquote),
    ("unicode", _UNICODE_ESCAPE, _unescape),
    ("unicode", _CONFUSABLE, _normalise_character),
    ("utf16", _UTF16_PADDING, lambda _: ""),
)
_ANY_ESCAPE = re.compile(
    rf"(?=\+|{_ESCAPE_CANDIDATE.pattern})(?:{'|'.join(f'({pattern.pattern})' for _, pattern, _ in _ESCAPES)})"
)


def _decode_escaped_passages(layer: Layer) -> Iterator[Layer]:
    """Decode one level of escapes and yield a layer for each gap-delimited passage that changes.

    All escape types are decoded in one pass, because trying them in every order would multiply the number of layers.
    The rest of the layer is not copied or rescanned, so the cost of deep nesting is independent of the text length.
    """
    text, end = layer.text, 0
    while match := _ANY_ESCAPE.search(text, end):
        prev_gap = _LAST_GAP.match(text, end, match.start())
        next_gap = _NEXT_GAP.search(text, match.end())
        start = prev_gap.end("gap") if prev_gap else end
        end = next_gap.start("gap") if next_gap else len(text)
        inner = _decode_passage(layer, (start, end))
        if inner.text and inner.text != text[start:end]:
            yield inner


def _decode_passage(layer: Layer, passage: Span) -> Layer:
    offset, stop = passage
    starts = [0]
    ends = [0]
    source_spans = [(offset, offset)]
    encodings = [""]

    def decode_match(match: re.Match) -> str:
        encoding, _, decode = _ESCAPES[match.lastindex - 1]
        decoded = decode(match[0])
        encodings.append(encoding)
        starts.append(ends[-1] + offset + match.start() - source_spans[-1][1])
        ends.append(starts[-1] + len(decoded))
        source_spans.append((offset + match.start(), offset + match.end()))
        return decoded

    def to_source_span(position: int) -> Span:
        escape_index = bisect_right(starts, position) - 1
        source_position = source_spans[escape_index][1] + position - ends[escape_index]
        return (
            source_spans[escape_index]
            if position < ends[escape_index]
            else (source_position, source_position + 1)
        )

    def outer_span(start: int, end: int) -> Span:
        return to_source_span(start)[0], to_source_span(end - 1)[1]

    def escapes_in(start: int, end: int) -> list[str]:
        return sorted(
            set(encodings[bisect_right(ends, start) : bisect_left(starts, end)])
        )

    text = _ANY_ESCAPE.sub(decode_match, layer.text[offset:stop])
    return Layer(text, "escapes", layer, outer_span, escapes_in=escapes_in)


def _extract_base64_layers(layer: Layer, blob: re.Match) -> Iterator[Layer]:
    """Yield layers for the printable runs and compressed streams in ``blob``, skipping binary data such as images.

    The match may begin with unrelated text, so all four base64 alignments are tried.
    """
    digits = blob[0].translate(_TO_STANDARD_BASE64)
    line_spans = [line.span() for line in re.finditer(r"\S+", blob[0])]
    line_offsets = list(
        accumulate((end - start for start, end in line_spans), initial=0)
    )

    def to_source_position(digit_index: int) -> int:
        line = bisect_right(line_offsets, digit_index) - 1
        return blob.start() + line_spans[line][0] + digit_index - line_offsets[line]

    def make_layer(
        data: bytes,
        alignment: int,
        offset: int,
        stop: int,
        following: ByteSource = tuple,
    ) -> Layer:
        """Build a layer for ``data[offset:stop]``. Spans map to their digits, plus any padding if they end the data."""
        text = _to_text(data[offset:stop])
        byte_offsets = cache(
            lambda: array(
                "q", accumulate(map(len, map(_to_bytes, text)), initial=offset)
            )
        )

        def outer_span(start: int, end: int) -> Span:
            byte_start = byte_offsets()[start]
            byte_end = byte_offsets()[end]
            source_end = (
                blob.end()
                if byte_end == len(data)
                else to_source_position(alignment + (4 * byte_end - 1) // 3) + 1
            )
            return to_source_position(alignment + 4 * byte_start // 3), source_end

        return Layer(text, "base64", layer, outer_span, following)

    may_be_truncated = not layer.text[blob.end() : blob.end() + _MAX_INDENT].strip()
    for alignment in range(4):
        data = _decode_base64(digits[alignment:])
        for printable_run in _PRINTABLE_RUN.finditer(data):
            yield make_layer(data, alignment, *printable_run.span())
        decoded_source = partial(
            _decode_base64_stream,
            digits[alignment:],
            layer.following if may_be_truncated else tuple,
        )
        if magic := _COMPRESSION_MAGIC.search(data):
            yield from _decompress(
                make_layer(
                    data,
                    alignment,
                    magic.start(),
                    len(data),
                    _skip_bytes(decoded_source, len(data)),
                )
            )
        if not alignment and _is_raw_deflate(decoded_source):
            blob_layer = make_layer(data, 0, 0, len(data))
            yield from _iter_decompressed_chunks(
                blob_layer, (0, len(blob_layer.text)), "deflate", decoded_source
            )


def _decode_base64(digits: str) -> bytes:
    return binascii.a2b_base64(digits[: len(digits) - (len(digits) % 4 == 1)] + "==")


def _decode_base64_stream(digits: str, following: ByteSource) -> Iterator[bytes]:
    """Incrementally decode ``digits``, continuing into ``following`` for as long as it contains base64."""
    for chunk in following():
        continuation = _BASE64_CONTINUATION.match(chunk)[0]
        digits += continuation.decode().translate(_TO_STANDARD_BASE64)
        if len(continuation) < len(chunk):
            break
        aligned_length = len(digits) // 4 * 4
        yield _decode_base64(digits[:aligned_length])
        digits = digits[aligned_length:]
    yield _decode_base64(digits)


def _skip_bytes(source: ByteSource, n_bytes: int) -> ByteSource:
    def iter_remaining() -> Iterator[bytes]:
        to_skip = n_bytes
        for chunk in source():
            if to_skip < len(chunk):
                yield memoryview(chunk)[to_skip:]
            to_skip = max(to_skip - len(chunk), 0)

    return iter_remaining


def _decompress(layer: Layer) -> Iterator[Layer]:
    """Yield the decompressed content of each compressed stream that starts in ``layer``."""
    data = _to_bytes(layer.text)
    prev_byte_start = 0
    char_start = 0
    for magic in _COMPRESSION_MAGIC.finditer(data):
        codec, byte_start = magic.lastgroup, magic.start()
        header_size = (
            _zip_content_offset(memoryview(data)[byte_start:]) if codec == "zip" else 0
        )
        source = _skip_bytes(
            lambda: chain([data], layer.following()), byte_start + header_size
        )
        if any(chunk for chunk, _ in _decompress_stream(codec, source)):
            stream_size = header_size + sum(
                consumed for _, consumed in _decompress_stream(codec, source)
            )
            prev_byte_start, char_start = byte_start, char_start + len(
                _to_text(data[prev_byte_start:byte_start])
            )
            yield from _iter_decompressed_chunks(
                layer,
                (
                    char_start,
                    char_start
                    + len(_to_text(data[byte_start : byte_start + stream_size])),
                ),
                codec,
                source,
            )


def _iter_decompressed_chunks(
    layer: Layer, stream_span: Span, codec: str, source: ByteSource
) -> Iterator[Layer]:
    """Yield a stream's decompressed content in overlapping chunks. Any span in a chunk maps to the whole stream."""

    def iter_content() -> Iterator[bytes]:
        return (chunk for chunk, _ in _decompress_stream(codec, source))

    buffer, end = bytearray(), CHUNK_BYTES
    for chunk in iter_content():
        buffer += chunk
        while len(buffer) > CHUNK_BYTES:
            yield Layer(
                _to_text(buffer[:CHUNK_BYTES]),
                codec,
                layer,
                lambda *_: stream_span,
                _skip_bytes(iter_content, end),
            )
            del buffer[: CHUNK_BYTES - CHUNK_OVERLAP]
            end += CHUNK_BYTES - CHUNK_OVERLAP
    if buffer:
        yield Layer(_to_text(buffer), codec, layer, lambda *_: stream_span)


def _is_raw_deflate(source: ByteSource) -> bool:
    """Detect raw deflate, which has no header, by checking that the stream ends exactly where the input does."""
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    try:
        for input_slice in _iter_input_slices(source):
            decompressor.decompress(input_slice)
            if decompressor.unused_data:
                return False
    except zlib.error:
        return False
    return decompressor.eof


def _iter_input_slices(source: ByteSource) -> Iterator[bytes]:
    return (
        chunk[start : start + _INPUT_SLICE_BYTES]
        for chunk in source()
        for start in range(0, len(chunk), _INPUT_SLICE_BYTES)
    )


def _decompress_stream(codec: str, source: ByteSource) -> Iterator[tuple[bytes, int]]:
    """Yield bounded-size output chunks, each with the number of input bytes consumed. Stop silently at corrupt data."""
    decompressor = {
        "gzip": lambda: zlib.decompressobj(16 + zlib.MAX_WBITS),
        "zlib": zlib.decompressobj,
        "zip": lambda: zlib.decompressobj(-zlib.MAX_WBITS),
        "deflate": lambda: zlib.decompressobj(-zlib.MAX_WBITS),
        "bzip2": bz2.BZ2Decompressor,
        "xz": lambda: lzma.LZMADecompressor(memlimit=1 << 27),
        "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
    }[codec]()
    max_length_args = [CHUNK_BYTES] if codec in ("bzip2", "xz") else []
    with suppress(zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
        for input_slice in _iter_input_slices(source):
            chunk = decompressor.decompress(input_slice, *max_length_args)
            while (
                max_length_args
                and not decompressor.eof
                and not decompressor.needs_input
            ):
                yield chunk, 0
                chunk = decompressor.decompress(b"", *max_length_args)
            yield chunk, len(input_slice) - len(decompressor.unused_data)
            if decompressor.eof:
                break


def _zip_content_offset(member: memoryview) -> int:
    lengths = member[_ZIP_HEADER_BYTES - 4 : _ZIP_HEADER_BYTES]
    return (
        _ZIP_HEADER_BYTES
        + int.from_bytes(lengths[:2], "little")
        + int.from_bytes(lengths[2:], "little")
    )
