"""Rejects documents that are too short, too repetitive, or outside the perplexity band of their language."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmatide.llm import kneser_ney
from sigmatide.llm.support.arrays import (
    GOLDEN_GAMMA,
    splitmix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from sigmatide.llm.support.frames import skew_aware_left_join, store
from sigmatide.llm.support.texts import (
    is_space,
    concat_text_bytes,
    map_blocks,
    select_texts,
    iter_word_chunks,
)
from sigmatide.validation import require_columns

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_MARKUP_SYMBOLS = b"#*$%&|<>"
_IS_ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_REPEAT_WINDOW = 3
# Assumed word length in bytes, used to estimate the word count of text without spaces.
_BYTES_PER_UNSPACED_WORD = 16


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``evaluate_quality``. Band limits are multiples of a language's median bits per word."""

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 4
    lower_band: float = 0.5
    upper_band: float = 1.25


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    train_filter: Column | None = None,
) -> DataFrame:
    """Return one row per document with ``METRIC_COLUMNS``, ``base_failed``, ``kept`` and its perplexity statistics.

    ``base_failed`` flags documents with too few words, or too many words in repeated trigrams. Any other document is
    kept if its ``bits_per_word`` (log2 perplexity) is between ``min_bits`` and ``max_bits``, inclusive: noise scores
    above that band and boilerplate below it. Only words containing a letter or digit count toward the denominator, so
    separators cannot lower the score. The model is trained on all documents, or on those matching ``train_filter``.
    Each language's band is derived from the exact median, at 0.01-bit precision, of its documents that pass the base
    rules. The model uses byte n-grams, so it scores spelling and largely ignores word order: shuffled text passes.

    Null or empty texts have no words and fail. A null ``lang`` is treated as a separate language. Texts are never
    truncated. Rows with a duplicate ``doc_id`` all contribute to the model but produce a single output row. Rows with
    a null ``doc_id`` are dropped, extra columns are ignored, and empty input produces empty output.
    """
    require_columns(documents, "doc_id", "text", "lang")
    documents = documents.dropna(subset="doc_id")
    code_lengths = kneser_ney.compute_code_lengths(
        documents, rules.order, F.lit(True) if train_filter is None else train_filter
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    bits_per_word = F.try_divide(
        "bits", F.greatest("n_spelled", F.col("n_bytes") / _BYTES_PER_UNSPACED_WORD)
    )
    scored = compute_text_metrics(documents).join(code_lengths, "doc_id")
    scored = store(
        scored.withColumns({"base_failed": base_failed, "bits_per_word": bits_per_word})
    )

    median = F.median(F.round("bits_per_word", 2))
    bounds = (median * rules.lower_band).alias("min_bits"), (
        median * rules.upper_band
    ).alias("max_bits")
    bands = store(
        scored.filter(~F.col("base_failed"))
        .groupBy("language")
        .agg(F.count("*").alias("n"), *bounds)
    )
    passes = ~F.col("base_failed") & F.col("bits_per_word").between(
        F.col("min_bits"), F.col("max_bits")
    )
    kept_col = F.coalesce(passes, F.lit(False)).alias("kept")
    with_bands = skew_aware_left_join(scored, bands, "language", scatter_by="doc_id")
    return with_bands.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        kept_col,
        "bits_per_word",
        "min_bits",
        "max_bits",
    )


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Compute a hashed ``language`` key, ``n_bytes``, ``n_spelled`` and the ``METRIC_COLUMNS`` for each ``doc_id``.

    ``n_spelled`` counts words containing a letter or digit. The metrics count words, code points in words, markup
    symbols, non-blank lines that duplicate an earlier line, and words in a trigram that occurs more than once.
    """
    columns = ("doc_id", "language", "n_bytes", "n_spelled", *METRIC_COLUMNS)

    def compute_metrics(blocks):
        for block in blocks:
            yield dict(
                zip(
                    columns,
                    (
                        block["doc_id"],
                        block["language"],
                        *_compute_block_metrics(block["text"]),
                    ),
                    strict=True,
                )
            )

    schema = ", ".join(f"{name} long" for name in columns)
    texts = select_texts(documents, "doc_id", F.xxhash64("lang").alias("language"))
    return map_blocks(texts, compute_metrics, schema).dropDuplicates(["doc_id"])


def _compute_block_metrics(texts: pa.Array) -> tuple:
    n_symbols, n_dup_lines = zip(
        *map(_count_symbols_and_duplicate_lines, texts.to_pylist())
    )
    n_spelled, n_words, word_chars = np.zeros((3, len(texts)), np.int64)
    window_hashes, word_hashes = [], np.zeros(_REPEAT_WINDOW - 1, np.uint64)
    for words in iter_word_chunks(*concat_text_bytes(texts)):
        data = words.data
        byte_offsets = np.append(words.starts, len(words.data))[words.offsets]
        n_spelled += segment_sums(
            np.logical_or.reduceat(_IS_ALPHANUMERIC[data], words.starts), words.offsets
        )
        n_words += np.diff(words.offsets)
        word_chars += segment_sums(
            (data & 0xC0 != 0x80) & ~is_space(data), byte_offsets
        )
        # Salt each word hash with its text's index, so that windows only match within the same text.
        word_hashes = np.append(
            word_hashes[1 - _REPEAT_WINDOW :],
            words.hashes() + splitmix64(offsets_to_segment_ids(words.offsets)),
        )
        shifted = (
            word_hashes[shift : shift + len(words.starts)]
            for shift in range(_REPEAT_WINDOW)
        )
        window_hashes.append(
            reduce(lambda acc, word_hash: acc * GOLDEN_GAMMA + word_hash, shifted)
        )
    n_repeat_words = segment_sums(
        _flag_repeated_words(window_hashes), lengths_to_offsets(n_words)
    )
    return (
        pc.binary_length(texts),
        n_spelled,
        n_words,
        word_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
    )


def _count_symbols_and_duplicate_lines(text: bytes) -> tuple[int, int]:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(text) - len(text.translate(None, _MARKUP_SYMBOLS)), len(lines) - len(
        set(lines)
    )


def _flag_repeated_words(window_hashes: list[np.ndarray]) -> np.ndarray:
    """Return a mask of the words in a repeated window, given the hash of the window ending at each word."""
    sorted_hashes = np.concatenate(window_hashes)
    sorted_hashes.sort()
    duplicates = np.append(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], np.uint64(2**64 - 1)
    )
    is_repeat_end = np.concatenate(
        [
            duplicates[np.searchsorted(duplicates, chunk)] == chunk
            for chunk in window_hashes
        ]
    )
    return reduce(
        np.logical_or,
        (np.roll(is_repeat_end, -shift) for shift in range(_REPEAT_WINDOW)),
    )
