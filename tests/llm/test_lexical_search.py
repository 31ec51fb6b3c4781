"""Tests for ranked search against brute-force scoring of every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from sigmatide.llm import lexical_search
from sigmatide.llm.ball_tree import BallTree, TopKResults, SparseRows
from sigmatide.llm.lexical_search import Bm25Params, rank_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, with_edge_cases, documents, generate_text


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, columns = np.nonzero(matrix)
    return SparseRows(
        np.searchsorted(rows, np.arange(len(matrix) + 1)),
        columns,
        matrix[rows, columns],
    )


def search(vectors: np.ndarray, queries: np.ndarray, top_k: int, leaf_size: int) -> int:
    """Check ball tree results against brute-force inner products and return the number of vectors scored."""
    ids = np.random.default_rng(0).permutation(len(vectors)) - 5
    results = TopKResults(len(queries), top_k)
    tree = BallTree(ids, to_sparse_rows(vectors), vectors.shape[1], leaf_size)
    n_scored = tree.search(to_sparse_rows(queries), np.arange(len(queries)), results)
    for products, actual_ids, actual_scores in zip(
        queries @ vectors.T, results.ids, results.scores
    ):
        expected = sorted(
            (-score, doc_id) for score, doc_id in zip(products, ids) if score > 0
        )[:top_k]
        assert [
            (-score, doc_id)
            for score, doc_id in zip(actual_scores, actual_ids)
            if score
        ] == expected
    return n_scored


@pytest.mark.parametrize("highest", [2, 4, 1_000_000])
@pytest.mark.parametrize("rows", [1, 2, 7, 33, 400])
def test_ball_tree_finds_top_k_inner_products_and_breaks_ties_by_id(rows, highest):
    rng = np.random.default_rng(rows)
    for n_dims, leaf_size in ((1, 1), (3, 2), (40, 5)):
        vectors, queries = (
            rng.integers(0, highest, (n, n_dims)) * (rng.random((n, n_dims)) < 0.4)
            for n in (rows, 30)
        )
        search(vectors, queries, 4, leaf_size)


def test_ball_tree_prunes_subtrees_of_unrelated_topics():
    rng = np.random.default_rng(0)
    topics = np.kron(np.eye(16, dtype=int), np.ones(8, int))
    vectors = np.repeat(topics, 128, axis=0) * 1000 + rng.integers(1, 30, (2048, 128))
    assert (
        search(vectors, topics * rng.integers(1, 9, topics.shape), 10, 16)
        < 0.15 * 16 * 2048
    )


def reference_bm25_ranking(
    texts: list, queries: list, top_k: int = 10, k1: int = 8, b: int = 90
) -> list[tuple]:
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    doc_terms = {
        doc_id: Counter(tokenize(text))
        for doc_id, text in enumerate(texts)
        if tokenize(text)
    }
    doc_freqs = Counter(term for tf in doc_terms.values() for term in tf)
    total_terms = sum(map(Counter.total, doc_terms.values()))

    def score(tf, term):
        idf = math.floor(
            1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 100 - b + b * tf.total() * len(doc_terms) // total_terms
        return idf * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))

    ranking = []
    for item_id, query_terms in enumerate(set(tokenize(query)) for query in queries):
        scores = sorted(
            (-sum(score(tf, term) for term in query_terms & set(tf)), d)
            for d, tf in doc_terms.items()
        )
        ranking += [
            (item_id, rank, d, -neg_score)
            for rank, (neg_score, d) in enumerate(scores[:top_k], 1)
            if neg_score
        ]
    return ranking


TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, seed) for seed in range(120)),
    *["one same copy"] * 14,
    generate_text("long", 200_000),
]
QUERIES = [
    *EDGE_CASE_TEXTS,
    "?!",
    "unheard",
    "SAME same copy",
    "ÀÉÎ àéî straße",
    *(generate_text(-seed, 6) for seed in range(9)),
]


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_rankings_match_brute_force_bm25(spark):
    ranking = rank_documents(
        with_edge_cases(documents(spark, TEXTS)), with_edge_cases(items(spark, QUERIES))
    )
    assert ranking.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(ranking.collect()) == reference_bm25_ranking(TEXTS, QUERIES)


def test_rankings_match_reference_with_multiple_query_blocks_and_small_trees(
    spark, monkeypatch
):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", 1000)
    monkeypatch.setattr(lexical_search, "TREE_ENTRIES", 50)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 4)
    ranking = rank_documents(
        documents(spark, TEXTS), items(spark, QUERIES), 3, Bm25Params(12, 75)
    )
    assert sorted(ranking.collect()) == reference_bm25_ranking(
        TEXTS, QUERIES, 3, 12, 75
    )


def test_duplicate_ids_keep_longest_text(spark):
    texts = spark.createDataFrame(
        [(0, "b"), (0, "a a"), (1, "b")], "doc_id int, text string"
    )
    queries = spark.createDataFrame([(0, "b"), (0, "a a")], "item_id int, text string")
    assert rank_documents(texts, queries).collect() == reference_bm25_ranking(
        ["a a", "b"], ["a a"]
    )


@pytest.mark.parametrize(
    "texts, queries",
    [([], ["one"]), (["one"], []), ([None], ["one"]), (["one"], [None, "?"])],
)
def test_empty_documents_or_queries_return_no_rows(spark, texts, queries):
    assert rank_documents(documents(spark, texts), items(spark, queries)).isEmpty()
