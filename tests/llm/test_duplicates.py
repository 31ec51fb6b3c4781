"""Tests for the Jaccard join and line deduplication against all-pairs reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest

from sigmatide.llm import line_dedup
from sigmatide.llm.jaccard_join import cluster_similar_documents
from sigmatide.llm.line_dedup import (
    LineSimilarity,
    drop_similar_lines,
    find_redundant_lines,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    connected_components,
    split_words,
)


def find_similar_pairs(shingles: dict) -> list[tuple]:
    pairs = combinations([key for key in shingles if shingles[key]], 2)
    return [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]


def reference_similarity_join(texts: list) -> list[tuple]:
    words = [split_words(text, lower=True) for text in texts]
    shingles = {
        doc_id: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for doc_id, w in enumerate(words)
    }
    edges = find_similar_pairs(shingles)
    components = connected_components(shingles, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingles
    ]


def make_near_duplicates() -> list:
    unique_words = [f"w{i}" for i in range(200)]
    long_text = generate_text("long", 30_000)
    chain = [" ".join(unique_words[start : start + 94]) for start in range(0, 100, 10)]
    threshold_cases = [
        " ".join(f"v{i}" for i in range(count)) for count in (43, 54, 54, 44)
    ]
    large_cluster = [
        replace_random_words(generate_text("crowd", 120), seed, seed % 4)
        for seed in range(70)
    ]
    shared_prefix_texts = [
        f"{generate_text('banner', 60)} {generate_text(seed, seed)}"
        for seed in range(30)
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
        *large_cluster,
        *shared_prefix_texts,
    ]
    texts += [long_text, replace_random_words(long_text, 0, 100)]
    return random.Random(0).sample(texts, len(texts))


def test_similarity_join_matches_reference(spark):
    texts = make_near_duplicates()
    assert sorted(
        cluster_similar_documents(with_edge_cases(documents(spark, texts))).collect()
    ) == reference_similarity_join(texts)


def test_small_tiles_and_hot_shingles_do_not_affect_results(spark, large_corpus_plans):
    texts = make_near_duplicates()
    clusters_df = cluster_similar_documents(
        documents(spark, texts), rows_per_tile=9, hot_documents=10
    )
    assert sorted(clusters_df.collect()) == reference_similarity_join(texts)


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_documents(documents(spark, [])).isEmpty()
    assert drop_similar_lines(documents(spark, [])).isEmpty()


def reference_redundant_lines(texts: list) -> set[tuple]:
    lines = {
        (doc_id, i): line
        for doc_id, text in enumerate(texts)
        for i, line in enumerate((text or "").split("\n"))
    }
    non_blank = {key: line for key, line in lines.items() if split_words(line)}
    shingles = {
        key: {line[i : i + 10] for i in range(max(len(line) - 9, 1))}
        for key, line in non_blank.items()
    }
    return {
        key
        for key, root in connected_components(
            shingles, find_similar_pairs(shingles)
        ).items()
        if key != root
    }


def test_keeps_one_line_per_component(spark):
    line = generate_text("line", 80)
    emoji_line = "".join(map(chr, range(0x1F300, 0x1F364)))
    long_line = generate_text("long", 20_000)
    texts = [*EDGE_CASE_TEXTS, "one\n\n \nother\n", f"{line}\n{emoji_line}"]
    texts += [
        f"{replace_random_words(line, 1, 1)}\nkept\n{emoji_line[:-3]}\n{emoji_line[:70]}",
        long_line,
        replace_random_words(long_line, 0, 50),
        line,
    ]
    redundant = reference_redundant_lines(texts)
    rows = collect_by_id(drop_similar_lines(with_edge_cases(documents(spark, texts))))
    assert len(redundant) == 6 and len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        expected_lines = [
            doc_line
            for i, doc_line in enumerate((text or "").split("\n"))
            if (doc_id, i) not in redundant
        ]
        assert rows[doc_id].text == (text and "\n".join(expected_lines))
        assert (rows[doc_id].n_removed, rows[doc_id].line) == (
            sum(key[0] == doc_id for key in redundant),
            "mine",
        )


@pytest.mark.parametrize("strays", [1, 1000])
def test_links_lines_similar_to_each_other_but_not_to_pivot(
    spark, large_corpus_plans, monkeypatch, strays
):
    monkeypatch.setattr(line_dedup, "MAX_PLAIN_STRAYS", strays)
    monkeypatch.setattr(line_dedup, "MEMBERS_PER_TILE", 8)
    pivot = generate_text("pivot", 50)
    variants = [
        replace_random_words(replace_random_words(pivot, group_seed, 5), seed, 1)
        for group_seed in range(12)
        for seed in range(4)
    ]
    texts = [pivot] * 3 + variants
    assert set(
        find_redundant_lines(
            documents(spark, texts), LineSimilarity(bands=8, rows=1)
        ).collect()
    ) == (reference_redundant_lines(texts))


def test_prunes_candidate_pairs_for_templated_lines(spark, monkeypatch):
    rng = random.Random(0)
    template = (
        "Your order {} has left our warehouse and is on its way to you, thank you"
    )
    order_ids = [rng.randbytes(8).hex() for _ in range(700)]
    texts = list(
        map(template.format, order_ids + [f"{order_ids[i][:-1]}_" for i in range(20)])
    )
    all_pairs_result = set(
        find_redundant_lines(
            documents(spark, texts), LineSimilarity(percent=75)
        ).collect()
    )
    assert (
        all_pairs_result <= {(doc_id, 0) for doc_id in range(700, 720)}
        and len(all_pairs_result) > 15
    )

    compared_rows = []
    original_compare = line_dedup._compare_in_tiles
    monkeypatch.setattr(line_dedup, "MAX_PLAIN_STRAYS", 10)
    monkeypatch.setattr(
        line_dedup,
        "_compare_in_tiles",
        lambda a, b: compared_rows.extend(a.collect()) or original_compare(a, b),
    )
    assert (
        set(
            find_redundant_lines(
                documents(spark, texts), LineSimilarity(percent=75)
            ).collect()
        )
        == all_pairs_result
    )
    assert sum(row.strays for row in compared_rows) < 20 * len(texts)


def test_recall_at_similarity_threshold(spark):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=109)) for _ in range(2000)
    ]
    texts = [f"{line}\n{line[: 89 - i % 2]}" for i, line in enumerate(lines)]
    flagged_ids = {
        row.doc_id for row in find_redundant_lines(documents(spark, texts)).collect()
    }
    assert flagged_ids <= set(range(0, 2000, 2)) and len(flagged_ids) >= 990


def test_handles_invalid_utf8_lines(spark):
    # Synthetic text that is deliberately invalid UTF-8.
    corrupted_df = spark.range(2).selectExpr(
        "id AS doc_id", "CAST(X'61FF62EDA080' AS string) AS text"
    )
    assert find_redundant_lines(corrupted_df).collect() == [(1, 0)]
