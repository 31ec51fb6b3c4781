"""Tests for quality rules and language model scores against naive reference implementations."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sigmatide.llm import kneser_ney, quality
from sigmatide.llm.lm_scoring import score_bytes, score_words
from sigmatide.llm.quality import METRIC_COLUMNS, evaluate_quality, compute_text_metrics
from sigmatide.llm.support.texts import byte_grams
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    generate_text,
    split_words,
)

TEXTS = [*(generate_text(seed, 60 + 5 * seed) for seed in range(30)), *EDGE_CASE_TEXTS]


def extract_ngrams(text: str | None, order: int, lower: bool = False) -> list[bytes]:
    data = b"\xff" * (order - 1) + (text or "").encode() + b"\xff"
    return [
        (data.lower() if lower else data)[i : i + order]
        for i in range(len(data) - order + 1)
    ]


def count_training_ngrams(order: int, lower: bool = False) -> Counter:
    return Counter(
        ngram
        for doc_id, text in enumerate(TEXTS)
        if doc_id % 3
        for ngram in extract_ngrams(text, order, lower)
    )


def reference_kneser_ney(ngram_counts: Counter, order: int):
    counts = {order: ngram_counts}
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])

    @cache
    def probability(ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        table = counts[len(ngram)]
        count_of_counts = Counter(table.values())
        context_counts = [n for other, n in table.items() if other[:-1] == ngram[:-1]]
        discounts = [
            0,
            *kneser_ney.estimate_discounts([count_of_counts[k] for k in range(1, 5)]),
        ]
        if not context_counts:
            return probability(ngram[1:])
        backoff_mass = sum(discounts[min(n, 3)] for n in context_counts)
        return (
            table[ngram]
            - discounts[min(table[ngram], 3)]
            + backoff_mass * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


def test_discounts_are_estimated_from_count_of_counts():
    assert kneser_ney.estimate_discounts([100, 50, 30, 20]) == pytest.approx(
        (0.5, 1.1, 5 / 3)
    )
    assert (
        kneser_ney.estimate_discounts([3, 0, 1, 1])
        == kneser_ney.estimate_discounts([9, 1, 50, 1])
        == (0.5, 1.0, 1.5)
    )


def test_kneser_ney_matches_reference_on_seen_and_unseen_texts(
    spark, large_corpus_plans
):
    probability = reference_kneser_ney(count_training_ngrams(4), 4)
    assert sum(
        probability(b" ka" + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)
    actual = kneser_ney.compute_code_lengths(
        documents(spark, TEXTS), 4, F.col("doc_id") % 3 != 0
    ).collect()
    expected = [
        -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text, 4))
        for text in TEXTS
    ]
    assert [row.bits for row in sorted(actual)] == pytest.approx(expected)


def plain_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_rules(spark):
    rng = random.Random(0)
    distinct_words = list(dict.fromkeys(generate_text(99, 400).split()))
    # Synthetic, deliberately corrupted texts.
    noise = [
        " ".join("".join(rng.choices("bcdfgjpqwxyz", k=8)) for _ in range(80))
        for _ in range(4)
    ]
    filler = " ".join(
        rng.choice(["lo", "mi", "tu", "sa", "ka", "ni", "or"]) for _ in range(60)
    )
    half_repeated = distinct_words[:45] + distinct_words[:15]
    cases = [
        *noise,
        filler,
        *map(
            " ".join,
            (
                distinct_words[:49],
                distinct_words[:50],
                half_repeated,
                distinct_words[:40] * 2,
            ),
        ),
    ]
    texts = cases + TEXTS
    langs = ["en", None, None, None, None] + ["en"] * (len(TEXTS) + 4)
    rows = collect_by_id(
        evaluate_quality(with_edge_cases(documents(spark, texts, langs)))
    )

    metrics = [
        tuple(rows[doc_id][name] for name in METRIC_COLUMNS) for doc_id in sorted(rows)
    ]
    assert metrics == list(map(plain_measures, texts))
    assert [rows[doc_id].base_failed for doc_id in range(9)] == [False] * 5 + [
        True,
        False,
        False,
        True,
    ]
    assert (
        rows[0].bits_per_word > rows[0].max_bits
        and rows[4].bits_per_word < rows[4].min_bits
    )
    assert [rows[doc_id].kept for doc_id in range(5)] == [
        False,
        True,
        True,
        True,
        False,
    ]
    assert [rows[doc_id].kept for doc_id in range(9, len(texts))] == [True] * 30 + [
        False
    ] * len(EDGE_CASE_TEXTS)


def test_text_metrics_are_correct_across_chunk_boundaries(spark, large_corpus_plans):
    rows = sorted(
        compute_text_metrics(documents(spark, TEXTS))
        .select("doc_id", *METRIC_COLUMNS)
        .collect()
    )
    assert [row[1:] for row in rows] == list(map(plain_measures, TEXTS))


def test_metrics_and_ngrams_of_long_text_stay_within_memory_limit():
    text = "\n".join(generate_text(seed, 1000) for seed in range(10)) * 500
    texts = pa.array([text], pa.binary())
    tracemalloc.start()
    n_words = quality._compute_block_metrics(texts)[2]
    n_ngrams = sum(len(ngrams) for ngrams, _ in byte_grams(texts, 4))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (n_words, n_ngrams) == (
        5_000_000 - 499,
        len(text) + 1,
    ) and peak_bytes < 8 * len(text)


def reference_context_tree(ngram_counts: Counter, depth: int):
    """Return a function giving the code length in bits of an n-gram's last byte.

    The code length is the negative log ratio of the weighted probabilities with and without that byte.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)

    def get_bit_decisions(ngram: bytes):
        bits = f"{ngram[-1]:08b}"
        return [(bits[:i], int(bits[i])) for i in range(8)]

    for ngram, n in ngram_counts.items():
        for prefix, bit in get_bit_decisions(ngram):
            for start in range(depth + 1):
                counts[prefix, ngram[start:-1]][bit] += n
                children[prefix, ngram[start + 1 : -1]] |= {ngram[start:-1]} - {b""}

    @cache
    def log_weighted(
        prefix: str, context: bytes, observation: tuple[bytes, int] | None
    ) -> float:
        zeros, ones = (
            n + (bool(observation) and observation[1] == bit)
            for bit, n in enumerate(counts[prefix, context])
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(context) == depth:
            return log_kt
        path = {observation[0][-len(context) - 1 :]} if observation else set()
        log_children = sum(
            log_weighted(prefix, c, observation if c in path else None)
            for c in children[prefix, context] | path
        )
        return max(log_kt, log_children) + math.log(
            (1 + math.exp(-abs(log_kt - log_children))) / 2
        )

    @cache
    def code_length(ngram: bytes) -> float:
        log_ratios = (
            log_weighted(p, b"", None) - log_weighted(p, b"", (ngram[:-1], bit))
            for p, bit in get_bit_decisions(ngram)
        )
        return sum(log_ratios) / math.log(2)

    return code_length


def test_context_tree_weighting_matches_reference(spark, large_corpus_plans):
    code_length = reference_context_tree(count_training_ngrams(4, lower=True), depth=3)
    actual = sorted(
        score_bytes(
            documents(spark, TEXTS), F.col("doc_id") % 3 != 0, depth=3
        ).collect()
    )
    expected = [
        -math.log10(2) * sum(map(code_length, extract_ngrams(text, 4, lower=True)))
        for text in TEXTS
    ]
    assert [row.score for row in actual] == pytest.approx(expected)
    assert max(row.bits_per_byte for row in actual[:30:3]) < 2


def test_scores_with_empty_training_set(spark):
    edge_case_df = with_edge_cases(documents(spark, EDGE_CASE_TEXTS))
    null_filter = F.lit(None).cast("boolean")
    rows = score_bytes(edge_case_df, null_filter).collect()
    assert [row.bits_per_byte for row in rows] == pytest.approx(
        [8] * len(EDGE_CASE_TEXTS)
    )
    expected = [
        (doc_id, len(split_words(text)) + 1, 0, 0, 0.0)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert sorted(score_words(edge_case_df, null_filter).collect()) == expected


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert evaluate_quality(empty_df).isEmpty()
    assert (
        score_bytes(empty_df, F.lit(True)).isEmpty()
        and score_words(empty_df, F.lit(True)).isEmpty()
    )
