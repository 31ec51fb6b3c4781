"""Detects credentials in text, including inside nested encodings and compressed data."""

import hashlib
import math
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from sigmatide.llm.layers import Layer, iter_nested_layers
from sigmatide.llm.support.texts import map_blocks, select_texts, decode_texts

_ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
# Secret kind -> (pattern, capture group to check, minimum length of that group).
SECRET_KINDS = {
    "assign": (re.compile(_ASSIGNMENT, re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f][0-9a-f]{15,}"), 0, 16),
}
UNDECODED_KIND = "unopened"
_KIND_ORDER = [*SECRET_KINDS, UNDECODED_KIND]

# The total length of a text's decoded layers is capped at the scan budget plus this multiple of the text's length.
EXPANSION_FACTOR = 64


def scan_secrets(documents: DataFrame, scan_budget: float = math.inf) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, each with ``kind``, ``start``, ``end`` and ``encodings``.

    Positions are code point offsets into the original text, ``end`` is exclusive, and spans are sorted by start, kind
    and end. ``encodings`` lists the layers enclosing the secret, outermost first, and is empty for plaintext secrets.
    Compressed streams are scanned in full, chunk by chunk. To guard against decompression bombs, set ``scan_budget``
    (in characters) to limit the decoded content scanned per text; anything exceeding it is reported as ``unopened``.

    Requires no shuffle. Null or empty texts have no spans, and texts are never truncated. Duplicate rows are scanned
    independently, a null ``doc_id`` is passed through, extra columns are ignored, and empty input produces empty output.
    """

    def scan_partition(blocks):
        for block in blocks:
            spans = [
                find_secrets(text, scan_budget) for text in decode_texts(block["text"])
            ]
            yield {"doc_id": block["doc_id"], "spans": spans}

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
    return map_blocks(select_texts(documents, "doc_id"), scan_partition, schema)


def find_secrets(
    text: str, scan_budget: float = math.inf
) -> list[tuple[str, int, int, list[str]]]:
    """Scan ``text`` and every layer that can be recursively decoded from it.

    The traversal is depth-first, so only the current layer and its ancestors are in memory. A layer is skipped if the
    same source span already produced the same content at an equal or lower depth, which avoids cycles and duplicate
    work. Each secret is reported with the shortest encoding chain that reveals it.
    """
    findings = {match: [] for match in _iter_secret_matches(text)}
    visited_depths = {}
    stack = [iter(iter_nested_layers(Layer(text)))]
    scan_budget += EXPANSION_FACTOR * len(text)
    while stack:
        if (layer := next(stack[-1], None)) is None:
            stack.pop()
            continue
        span, depth = layer.original_span(0, len(layer.text)), len(stack)
        if len(layer.text) > scan_budget:
            findings.setdefault(
                (UNDECODED_KIND, *span), layer.encodings(0, len(layer.text))
            )
            continue
        scan_budget -= len(layer.text)
        layer_key = (
            span,
            hashlib.blake2b(layer.text.encode(errors="surrogatepass")).digest(),
        )
        if visited_depths.get(layer_key, math.inf) <= depth:
            continue
        visited_depths[layer_key] = depth
        for kind, start, end in _iter_secret_matches(layer.text):
            secret = (kind, *layer.original_span(start, end))
            encodings = layer.encodings(start, end)
            findings[secret] = min(findings.get(secret, encodings), encodings, key=len)
        stack.append(iter(iter_nested_layers(layer)))
    sorted_spans = sorted(
        findings, key=lambda span: (span[1], _KIND_ORDER.index(span[0]), span[2])
    )
    return [(*span, findings[span]) for span in sorted_spans]


def _iter_secret_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, min_length) in SECRET_KINDS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield kind, *match.span()
