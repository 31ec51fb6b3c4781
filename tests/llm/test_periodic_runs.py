"""Tests for the recompression grammar and periodic run detection against word-by-word comparison."""

import random
from itertools import groupby, permutations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sigmatide.llm import periodic_runs
from sigmatide.llm.jobs import summarise_runs
from sigmatide.llm.periodic_runs import find_runs, find_maximal_runs
from sigmatide.llm.recompression import Grammar
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    documents,
    generate_text,
    split_words,
)

REPETITIVE_SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 7)), max_size=6
).map(lambda parts: [symbol for unit, repeats in parts for symbol in unit * repeats])


def reference_periodic_runs(
    words: list, min_words: int = 24, min_repeats: int = 3
) -> list[tuple]:
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            count = len(list(group))
            span = words[start : start + count + period]
            if is_match and len(span) >= max(min_words, min_repeats * period):
                if all(span[shift:] != span[:-shift] for shift in range(1, period)):
                    runs.append((start, len(span), period))
            start += count
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapse_runs(words: list, runs: list[tuple]) -> str:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def fibonacci_word(length: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@settings(deadline=None, max_examples=150)
@given(REPETITIVE_SEQUENCES)
def test_grammar_round_trips_and_computes_longest_common_extensions(symbols):
    sequence = [3, *symbols, 4]
    grammar, (left, right) = (
        Grammar(np.array(sequence)),
        np.array(list(permutations(range(len(sequence)), 2))).T,
    )
    assert grammar.expand(grammar.root) == sequence
    for extension, step in ((grammar.common_ahead, 1), (grammar.common_behind, -1)):
        expected = [
            len(commonprefix([sequence[i::step], sequence[j::step]]))
            for i, j in zip(left, right)
        ]
        assert extension(left, right).tolist() == expected


@pytest.mark.parametrize(
    "sequence", [[0] * 100_000, [0, 1, 2] * 30_000, fibonacci_word(100_000)]
)
def test_repetitive_sequence_compresses_to_few_rules(sequence):
    assert Grammar(np.array(sequence)).size < 200


@settings(deadline=None, max_examples=400)
@given(
    st.lists(REPETITIVE_SEQUENCES, min_size=1, max_size=3),
    st.integers(2, 25),
    st.integers(2, 4),
)
def test_runs_match_brute_force_search(texts, min_words, min_repeats):
    offsets = np.cumsum([0, *map(len, texts)])
    expected = [
        [offset + start, length, period]
        for offset, text in zip(offsets, texts)
        for start, length, period in reference_periodic_runs(
            text, min_words, min_repeats
        )
    ]
    assert (
        find_maximal_runs(
            np.array(sum(texts, []), np.int32), offsets, min_words, min_repeats
        ).T.tolist()
        == expected
    )


def test_collapses_each_run_to_one_period(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "CANDIDATES_AT_ONCE", 50)
    nested = ("ha " * 30 + "é\n") * 4
    noise = " ".join(random.Random(0).choices("ab", weights=[9, 1], k=900))
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 23,
        "a " * 24,
        "a A " * 12,
        f"x {generate_text(0, 9)}\t" * 3,
        nested,
        noise,
    ]
    texts.append(" ".join(map(str, fibonacci_word(700))))
    rows = find_runs(with_edge_cases(documents(spark, texts))).collect()
    assert len(rows) == 3 * len(texts)
    for row in (row for row in rows if row.doc_id is not None):
        words = split_words(texts[row.doc_id])
        assert row[1:] == (
            len(words),
            reference_periodic_runs(words),
            reference_collapse_runs(words, reference_periodic_runs(words)),
        )
    assert find_runs(documents(spark, [])).isEmpty()


def test_long_texts_are_searched_without_truncation(spark):
    unit = " ".join(map(str, range(100_000)))
    rows = find_runs(
        documents(spark, [f"start {unit} {unit} {unit} 0 1 end", "la " * 500_000])
    ).collect()
    assert [row.runs for row in rows] == [[(1, 300_002, 100_000)], [(0, 500_000, 1)]]
    assert [row.collapsed for row in rows] == [f"start {unit} end", "la"]


def test_summary_reports_first_run_with_most_repeats(spark):
    texts = [
        None,
        "a b c " * 9 + "a d e " + "f g " * 13 + "f " + "h i j k " * 13 + "h i",
    ]
    without_runs, with_runs = summarise_runs(
        find_runs(documents(spark, texts))
    ).collect()
    assert (
        without_runs[:6] == (0, 0, None, None, None, None)
        and without_runs.runs_sha256 == without_runs.collapsed_sha256
    )
    assert with_runs[:6] == (1, 3, 30, 27, 2, 13_500)
