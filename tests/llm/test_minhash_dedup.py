"""Tests for circulant MinHash signatures, and for duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from sigmatide.llm import minhash_dedup
from sigmatide.llm.circulant import LshBanding, CirculantMinHasher
from sigmatide.llm.minhash_dedup import group_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    documents,
    replace_random_words,
    generate_text,
    connected_components,
    split_words,
)


def test_signature_values_use_circular_shifts_of_second_permutation():
    hasher = CirculantMinHasher(LshBanding(bands=5, rows=3, universe_bits=12))
    shingles = np.random.default_rng(0).integers(0, 2**63, 1400).astype(np.uint64)
    offsets = np.array([0, 1, 1, 40, 1400])
    for signature, doc_shingles in zip(
        hasher.signatures(shingles, offsets),
        np.split(shingles, offsets[1:-1]),
        strict=True,
    ):
        slots = hasher.scatter[doc_shingles % 4096]
        assert signature.tolist() == [
            np.roll(hasher.ranks, -shift)[slots].min(initial=4096)
            for shift in range(15)
        ]


def test_band_collision_rate_matches_theoretical_probability():
    unions = np.random.default_rng(0).integers(0, 2**63, (3000, 200)).astype(np.uint64)
    hasher = CirculantMinHasher(LshBanding())
    offsets = np.arange(3001) * 185
    collisions = hasher.buckets(unions[:, :185].ravel(), offsets) == hasher.buckets(
        unions[:, 15:].ravel(), offsets
    )
    assert collisions.mean() == pytest.approx(0.85**6, abs=0.01)
    assert collisions.sum(axis=1).var() == pytest.approx(
        32 * 0.85**6 * (1 - 0.85**6), rel=0.1
    )
    assert collisions.any(axis=1).all() and LshBanding().miss_chance(0.85) < 3e-7


def reference_duplicate_groups(texts: list) -> list[tuple]:
    words = [split_words(text, lower=True) for text in texts]
    shingles = {
        d: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for d, w in enumerate(words)
    }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])
    ]
    return [
        (d, len(shingles[d]), root, d == root)
        for d, root in connected_components(shingles, edges).items()
    ]


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def make_near_duplicates() -> list:
    long_text = generate_text("long", 30_000)
    chain = [make_numbered_words("w", start, start + 104) for start in range(0, 200, 7)]
    threshold_cases = [
        make_numbered_words("u", 0, 104),
        make_numbered_words("u", 0, 89),
        make_numbered_words("v", 0, 104),
        make_numbered_words("v", 0, 88),
    ]
    dense_cluster = [
        replace_random_words(
            replace_random_words(generate_text("crowd", 150), seed % 9, 2),
            seed,
            seed % 4,
        )
        for seed in range(90)
    ]
    shared_prefix_texts = [
        f"{generate_text('banner', 80)} {generate_text(seed, seed)}"
        for seed in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "ONE",
        "a b",
        "b a",
        "À b",
        "à b",
        *chain,
        *threshold_cases,
        *dense_cluster,
        *shared_prefix_texts,
    ]
    texts += [long_text, replace_random_words(long_text, 0, 100)]
    return random.Random(0).sample(texts, len(texts))


def test_groups_match_all_pairs_reference(spark):
    texts = make_near_duplicates()
    assert sorted(
        group_near_duplicates(with_edge_cases(documents(spark, texts))).collect()
    ) == reference_duplicate_groups(texts)


def test_tiling_large_candidate_groups_preserves_duplicate_groups(
    spark, large_corpus_plans, monkeypatch
):
    monkeypatch.setattr(minhash_dedup, "SETS_PER_TILE", 1)
    texts = make_near_duplicates()
    assert sorted(
        group_near_duplicates(documents(spark, texts)).collect()
    ) == reference_duplicate_groups(texts)


def test_shingle_set_replication_is_bounded_for_large_duplicate_and_templated_groups(
    spark, monkeypatch
):
    verified_counts = []
    original_verify = minhash_dedup._verify
    monkeypatch.setattr(minhash_dedup, "SETS_PER_TILE", 16)
    monkeypatch.setattr(
        minhash_dedup,
        "_verify",
        lambda sets, threshold: verified_counts.append(sets.count())
        or original_verify(sets, threshold),
    )
    near_duplicates = [
        f"{make_numbered_words('c', 0, 100)} own{number}" for number in range(1000)
    ]
    templated = [
        f"{make_numbered_words('t', 0, 100)} {make_numbered_words(f'{number}_', 0, 12)}"
        for number in range(1000)
    ]
    deduplicated_df = group_near_duplicates(
        documents(spark, near_duplicates + templated)
    ).filter("kept")
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        *range(1000, 2000),
    ]
    assert sum(verified_counts) < 4 * 2000


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
