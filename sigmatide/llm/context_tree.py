"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over bytes, fitted from n-gram counts.

A byte is decomposed into eight binary decisions, and each of the 255 possible decisions has a tree of byte contexts.
Every node averages its own Krichevsky-Trofimov (KT) estimate with the product of its children's weighted probabilities.
The result depends only on counts, not on observation order, so the trees can be built in parallel: the subtrees are
partitioned by two-byte context, and only the top two levels, at most 257 nodes per decision, are collected to the
driver.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatide.llm.support.arrays import offsets_to_segment_ids, runs, segment_sums
from sigmatide.llm.support.frames import store
from sigmatide.runtime import get_task_count
from sigmatide.validation import require_in_range

GRAMS_PER_TASK = 1 << 18
_SUBTREE_DEPTH = 2
_LOG_GAMMA_TABLE_SIZE = 1 << 13
_LOG_GAMMA_TABLE = np.array(
    [math.lgamma(value / 2) for value in range(1, _LOG_GAMMA_TABLE_SIZE + 1)]
)


class _Level(NamedTuple):
    """The nodes at one depth, sorted by key. A key is the decision followed by the context, most recent byte first."""

    keys: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    def blend(
        self, nodes: np.ndarray, bits: np.ndarray, child_probability: np.ndarray
    ) -> np.ndarray:
        """Return each bit's probability at its node, mixing the node's KT estimate with ``child_probability``."""
        kt_estimate = (self.counts[nodes, bits] + 0.5) / (
            self.counts.sum(axis=1)[nodes] + 1
        )
        return child_probability + self.own_share[nodes] * (
            kt_estimate - child_probability
        )


def fit(ngrams: DataFrame, depth: int) -> DataFrame:
    """Fit the model and return a materialised table of ``key``, ``n`` and ``bits``.

    ``ngrams`` is the materialised output of ``count_keys`` for n-grams of ``depth + 1`` bytes. ``bits`` is the code
    length of an n-gram's last byte given its context and all training counts.
    """
    require_in_range("depth", depth, _SUBTREE_DEPTH, 6)
    num_partitions = max(
        get_task_count(ngrams.sparkSession), ngrams.count() // GRAMS_PER_TASK
    )
    subtree_key = (
        F.shiftright("key", 8 * (depth - _SUBTREE_DEPTH)) % 256**_SUBTREE_DEPTH
    )
    grouped = ngrams.withColumn(
        "forest", F.pmod(F.xxhash64(subtree_key), num_partitions)
    ).groupBy("forest")

    def summarise_subtrees(partition: pa.Table) -> pa.Table:
        subtree_roots = [
            level for level, *_ in _compute_subtree_weights(partition, depth)
        ]
        keys, counts, log_weighted, _ = map(np.concatenate, zip(*subtree_roots))
        return pa.table(
            {
                "key": keys >> 8,
                "zeros": counts[:, 0],
                "ones": counts[:, 1],
                "below": log_weighted,
            }
        )

    stats = grouped.applyInArrow(
        summarise_subtrees, "key long, zeros long, ones long, below double"
    ).groupBy("key")
    keys, zeros, ones, log_children = (
        c.to_numpy()
        for c in stats.sum("zeros", "ones", "below").toArrow().sort_by("key")
    )
    level_one = _build_level(keys, np.column_stack([zeros, ones]), log_children)
    top_levels = ngrams.sparkSession.sparkContext.broadcast(
        (tuple(level_one), tuple(_build_parent_level(level_one)[0]))
    )

    def compute_code_lengths(partition: pa.Table) -> pa.Table:
        code_lengths = np.zeros(len(partition))
        for level, nodes, bits, probability in _compute_subtree_weights(
            partition, depth
        ):
            for parent_level in map(_Level._make, top_levels.value):
                level, nodes = (
                    parent_level,
                    np.searchsorted(parent_level.keys, level.keys >> 8)[nodes],
                )
                probability = level.blend(nodes, bits, probability)
            code_lengths -= np.log2(probability)
        return partition.select(["key", "n"]).append_column(
            "bits", pa.array(code_lengths)
        )

    return store(
        grouped.applyInArrow(compute_code_lengths, "key long, n long, bits double")
    )


def _compute_subtree_weights(
    partition: pa.Table, depth: int
) -> Iterator[tuple[_Level, np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit position, yield the subtrees' root level and each n-gram's root node, bit and bit probability."""
    ngrams = partition["key"].to_numpy()
    weights = partition["n_train"].to_numpy()
    symbols, contexts = np.divmod(ngrams, 256**depth)
    for remaining_bits in range(8, 0, -1):
        # A leading 1 bit distinguishes bit prefixes of different lengths.
        decisions = (symbols + 256) >> remaining_bits
        bits = symbols >> (remaining_bits - 1) & 1
        keys, nodes = np.unique(decisions << 8 * depth | contexts, return_inverse=True)
        counts = np.bincount(2 * nodes + bits, weights, 2 * len(keys)).astype(np.int64)
        level = _build_level(keys, counts.reshape(-1, 2))
        probability = level.blend(nodes, bits, np.zeros(len(ngrams)))
        for _ in range(depth - _SUBTREE_DEPTH):
            level, parents = _build_parent_level(level)
            nodes = parents[nodes]
            probability = level.blend(nodes, bits, probability)
        yield level, nodes, bits, probability


def _build_parent_level(level: _Level) -> tuple[_Level, np.ndarray]:
    """Return the parent level, whose contexts drop the oldest byte, and the index of each node's parent."""
    keys = level.keys >> 8
    child_offsets = runs(keys)
    counts = segment_sums(level.counts, child_offsets)
    log_children = segment_sums(level.log_weighted, child_offsets)
    return _build_level(
        keys[child_offsets[:-1]], counts, log_children
    ), offsets_to_segment_ids(child_offsets)


def _build_level(
    keys: np.ndarray, counts: np.ndarray, log_children: np.ndarray | None = None
) -> _Level:
    """Build a level from per-node counts of zeros and ones. Omit ``log_children`` for leaves."""
    log_kt = _log_gamma_of_half(2 * counts + 1).sum(axis=1) - _log_gamma_of_half(
        2 * counts.sum(axis=1) + 2
    )
    log_kt -= math.log(math.pi)
    if log_children is None:
        return _Level(keys, counts, log_kt, np.ones(len(keys)))
    log_sum = np.logaddexp(log_kt, log_children)
    return _Level(keys, counts, log_sum - math.log(2), np.exp(log_kt - log_sum))


def _log_gamma_of_half(values: np.ndarray) -> np.ndarray:
    result = _LOG_GAMMA_TABLE[np.minimum(values, _LOG_GAMMA_TABLE_SIZE) - 1]
    exceeds_table = values > _LOG_GAMMA_TABLE_SIZE
    result[exceeds_table] = [
        math.lgamma(value / 2) for value in values[exceeds_table].tolist()
    ]
    return result
