"""Finds periodic runs of words, which are common in generated and scraped text, and collapses each to one period."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmatide.llm.recompression import Grammar, concat_with_sentinels
from sigmatide.llm.support.arrays import lengths_to_offsets, concat_ranges, runs
from sigmatide.llm.support.texts import (
    concat_text_bytes,
    map_blocks,
    select_texts,
    split_words,
)
from sigmatide.validation import require_in_range

CANDIDATES_AT_ONCE = 1 << 20
RUN_FIELDS = ("start", "length", "period")


def find_runs(
    documents: DataFrame, min_words: int = 24, min_turns: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the ``runs`` and the ``collapsed`` text for each row.

    A run is a maximal repeating span of words, reported with its smallest ``period``. It has a zero-based word index
    ``start`` and a ``length`` of at least ``min_words`` words and ``min_turns`` periods. Runs may overlap and are
    sorted by start, then period. ``collapsed`` drops every word past the first period of any run and joins the rest
    with single spaces. Words are compared by value rather than by hash, so the result is exact.

    No shuffle is needed. A null or empty text has no runs and collapses to an empty string. Texts are never truncated,
    duplicate rows are processed independently, a null ``doc_id`` is passed through, other columns are ignored, and
    empty input produces empty output.
    """
    require_in_range("min_words", min_words, 2)
    require_in_range("min_turns", min_turns, 2)

    def search_blocks(blocks):
        for block in blocks:
            words = split_words(*concat_text_bytes(block["text"]))
            word_values = words.values()
            offsets = words.offsets
            word_ids = word_values.dictionary_encode().indices.to_numpy()
            starts, lengths, periods = find_maximal_runs(
                word_ids, offsets, min_words, min_turns
            )
            run_offsets = np.searchsorted(starts, offsets)
            field_arrays = [
                starts - np.repeat(offsets[:-1], np.diff(run_offsets)),
                lengths,
                periods,
            ]
            yield {
                "doc_id": block["doc_id"],
                "n_words": np.diff(offsets),
                "runs": pa.ListArray.from_arrays(
                    run_offsets, pa.StructArray.from_arrays(field_arrays, RUN_FIELDS)
                ),
                "collapsed": _join_words_excluding(
                    word_values, offsets, starts + periods, starts + lengths
                ),
            }

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    result = map_blocks(select_texts(documents, "doc_id"), search_blocks, schema)
    return result.withColumn("collapsed", F.col("collapsed").cast("string"))


def most_repeated_run(runs_col: Column) -> Column:
    """Return the run with the most repetitions, compared exactly. Ties go to the first; an empty array gives null."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs_col, F.get(runs_col, 0), pick_more_repeated)


def find_maximal_runs(
    word_ids: np.ndarray, offsets: np.ndarray, min_words: int, min_turns: int
) -> np.ndarray:
    """Return the starts, lengths and periods of the runs in each segment of ``word_ids``, by start and then period."""
    sequence, segment_starts = concat_with_sentinels(word_ids, offsets)
    grammar = Grammar(sequence)
    maximal_runs = np.empty((3, 0), np.int64)
    for anchors, periods in _iter_harmonic_grid(
        segment_starts, np.diff(offsets), min_words, min_turns
    ):
        matching = np.flatnonzero(sequence[anchors] == sequence[anchors + periods])
        anchors = anchors[matching]
        periods = periods[matching]
        left_extensions = grammar.common_behind(anchors - 1, anchors + periods - 1)
        lengths = (
            left_extensions + periods + grammar.common_ahead(anchors, anchors + periods)
        )
        is_long_enough = lengths >= np.maximum(min_words, min_turns * periods)
        maximal_runs = np.hstack(
            [
                maximal_runs,
                np.stack([anchors - left_extensions, lengths, periods])[
                    :, is_long_enough
                ],
            ]
        )
        # Every multiple of a run's period finds the same span, so deduplicate and keep the smallest period.
        maximal_runs = maximal_runs[:, np.lexsort(maximal_runs[::-1])]
        maximal_runs = maximal_runs[:, runs(maximal_runs[0], maximal_runs[1])[:-1]]
    maximal_runs[0] -= np.searchsorted(segment_starts, maximal_runs[0], side="right")
    return maximal_runs[:, np.lexsort((maximal_runs[2], maximal_runs[0]))]


def _iter_harmonic_grid(
    segment_starts: np.ndarray, sizes: np.ndarray, min_words: int, min_turns: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of anchor positions and periods such that every run is detected at one of them.

    Every word of a run, except in its last period, recurs one period later. Anchors spaced no further apart than the
    minimum number of such words cannot miss a run, and there are about n log n of them across all periods.
    """
    max_periods = np.where(sizes >= min_words, sizes // min_turns, 0)
    periods, segment_starts, sizes = (
        concat_ranges(1, max_periods),
        np.repeat(segment_starts, max_periods),
        np.repeat(sizes, max_periods),
    )
    strides = np.maximum(min_words, min_turns * periods) - periods
    counts = (sizes - periods) // strides
    for start, end in pairwise(
        runs(lengths_to_offsets(counts)[:-1] // CANDIDATES_AT_ONCE)
    ):
        segment_start, stride, period = (
            np.repeat(values[start:end], counts[start:end])
            for values in (segment_starts, strides, periods)
        )
        yield segment_start + stride * concat_ranges(1, counts[start:end]) - 1, period


def _join_words_excluding(
    words: pa.Array, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Join each text's words with single spaces, excluding those in any half-open range from ``starts`` to ``ends``."""
    max_end_by_start = np.zeros(len(words), np.int64)
    np.maximum.at(max_end_by_start, starts, ends)
    retained_indices = np.flatnonzero(
        np.maximum.accumulate(max_end_by_start) <= np.arange(len(words))
    )
    words_by_text = pa.LargeListArray.from_arrays(
        np.searchsorted(retained_indices, offsets), words.take(retained_indices)
    )
    return pc.binary_join(words_by_text, pa.scalar(b" ", words.type)).cast(pa.binary())
