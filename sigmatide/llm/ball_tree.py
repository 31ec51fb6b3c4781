"""Exact maximum inner product search over sparse non-negative integer vectors, using a ball tree (Ram and Gray 2012).

Scores within a ball are bounded by ``dot(query, centre) + radius * norm(query)``. Centres are rounded to integers
before the radii are computed, and both square roots are rounded up, so rounding can loosen a bound but never
invalidate it.
"""

from typing import NamedTuple

import numpy as np

from sigmatide.llm.support.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    runs,
    segment_sums,
)

LEAF_ROWS = 32
POWER_ITERATIONS = 4


class SparseRows(NamedTuple):
    """Sparse vectors in CSR format: ``offsets`` delimits each row's entries in ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[entries], self.values[entries]
        )


class TopKResults:
    """Running top-k ``ids`` and ``scores`` per query, ordered by descending score, then id. Empty slots score 0."""

    def __init__(self, num_queries: int, count: int):
        self.ids, self.scores = np.zeros((2, num_queries, count), np.int64)

    def to_reach(self, query_idx: np.ndarray) -> np.ndarray:
        """Return the minimum score that could still enter each query's top k."""
        return np.maximum(self.scores[query_idx, -1], 1)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge a row of candidate ``ids`` and ``scores`` into each query's top k. ``query_idx`` must be distinct."""
        mask = scores.max(axis=1) >= self.to_reach(query_idx)
        query_idx = query_idx[mask]
        ids, scores = np.hstack([self.ids[query_idx], ids[mask]]), np.hstack(
            [self.scores[query_idx], scores[mask]]
        )
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_idx], self.scores[query_idx] = (
            np.take_along_axis(merged, top_k, 1) for merged in (ids, scores)
        )


class _Level:
    """One level of the tree. Entries are grouped into cells, one per (ball, column) pair."""

    def __init__(
        self,
        ball_of_row: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
    ):
        self.ball_of_row = ball_of_row
        self.sizes = np.bincount(ball_of_row)
        order = np.argsort(
            ball_of_row.astype(np.min_scalar_type(len(self.sizes)))[rows], kind="stable"
        )
        self.rows = rows[order]
        self.values = values[order]
        self.cells = runs(ball_of_row[self.rows], columns[order])
        self.balls, self.columns = (
            ball_of_row[self.rows[self.cells[:-1]]],
            columns[order[self.cells[:-1]]],
        )
        self.centres = segment_sums(self.values, self.cells) // self.sizes[self.balls]
        self.from_centre = self._squared_distances(self.centres)

    def radii(self) -> np.ndarray:
        return _ceil_sqrt(self.from_centre[self._highest(self.from_centre)])

    def halves(self) -> np.ndarray:
        """Assign each row to a child ball by splitting each ball at the median along its principal component.

        The component is estimated by a few steps of power iteration, initialised with the row farthest from the centre.
        """
        projection = np.bincount(
            self._highest(self.from_centre), minlength=len(self.ball_of_row)
        ).astype(float)
        for _ in range(POWER_ITERATIONS):
            projection -= (np.bincount(self.ball_of_row, projection) / self.sizes)[
                self.ball_of_row
            ]
            direction = np.repeat(
                segment_sums(self.values * projection[self.rows], self.cells),
                np.diff(self.cells),
            )
            projection = np.bincount(
                self.rows, self.values * direction, len(projection)
            ).astype(float)
        return 2 * self.ball_of_row + (
            2 * self.places(projection) >= self.sizes[self.ball_of_row]
        )

    def places(self, key: np.ndarray) -> np.ndarray:
        """Return each row's rank within its ball, by ascending ``key``."""
        return (
            np.argsort(np.lexsort((key, self.ball_of_row)))
            - lengths_to_offsets(self.sizes)[self.ball_of_row]
        )

    def _highest(self, key: np.ndarray) -> np.ndarray:
        return np.lexsort((key, self.ball_of_row))[np.cumsum(self.sizes) - 1]

    def _squared_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each row to its ball's point. ``points`` has one value per cell."""
        cell_offsets = np.searchsorted(self.balls, np.arange(len(self.sizes) + 1))
        distances = segment_sums(points * points, cell_offsets)[self.ball_of_row]
        np.add.at(
            distances,
            self.rows,
            self.values * (self.values - 2 * np.repeat(points, np.diff(self.cells))),
        )
        return distances


class BallTree:
    """A balanced ball tree over one or more sparse ``vectors``. Node ``i`` has children ``2i`` and ``2i + 1``.

    Squared norms and inner products must fit in 63 bits.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: SparseRows,
        num_columns: int,
        leaf_size: int = LEAF_ROWS,
    ):
        order = np.argsort(vectors.columns, kind="stable")
        entries = (
            offsets_to_segment_ids(vectors.offsets)[order],
            vectors.columns[order],
            vectors.values[order],
        )
        level = _Level(np.zeros(len(ids), np.int64), *entries)
        keys = []
        centres = []
        radii = [[0]]
        while True:
            keys.append((len(level.sizes) + level.balls) * num_columns + level.columns)
            centres.append(level.centres)
            radii.append(level.radii())
            if level.sizes.min() <= leaf_size:
                break
            level = _Level(level.halves(), *entries)
        self._width = num_columns
        self._leaves = level
        self._first_leaf = len(level.sizes)
        self._keys = np.concatenate([*keys, [np.iinfo(np.int64).max]])
        self._centres = np.concatenate(centres)
        self._radii = np.concatenate(radii)
        self._slots = level.places(ids)
        self._ids = np.zeros((len(level.sizes), level.sizes.max()), np.int64)
        self._ids[level.ball_of_row, self._slots] = ids

    def search(
        self, queries: SparseRows, query_idx: np.ndarray, top_k: TopKResults
    ) -> int:
        """Update ``top_k`` for the queries selected by ``query_idx`` and return the number of vectors scored.

        Runs a best-first search for all queries in lockstep. At each step a query expands the frontier node with the
        highest upper bound, and it stops once that bound is too low to enter its top k.
        """
        frontier = np.zeros((len(query_idx), len(self._radii)), np.int64)
        active = np.arange(len(query_idx))
        n_scored = 0
        frontier[:, 1] = self.bounds(
            queries.take(query_idx), np.ones(len(query_idx), np.int64)
        )
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            can_improve = frontier[active, nodes] >= top_k.to_reach(query_idx[active])
            active = active[can_improve]
            nodes = nodes[can_improve]
            frontier[active, nodes] = 0
            is_internal = nodes < self._first_leaf
            internal_queries = queries.take(query_idx[active[is_internal]])
            for children in (2 * nodes[is_internal], 2 * nodes[is_internal] + 1):
                frontier[active[is_internal], children] = self.bounds(
                    internal_queries, children
                )
            at_leaf = query_idx[active[~is_internal]]
            leaves = nodes[~is_internal]
            top_k.offer(
                at_leaf,
                self._ids[leaves - self._first_leaf],
                self._scores(queries.take(at_leaf), leaves),
            )
            n_scored += int(self._leaves.sizes[leaves - self._first_leaf].sum())
        return n_scored

    def bounds(self, queries: SparseRows, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score in its node. Query norms skip columns absent from the node."""
        offsets, cells, weights = self._meet(queries, nodes)
        norms = _ceil_sqrt(segment_sums(weights * weights, offsets))
        return (
            segment_sums(weights * self._centres[cells], offsets)
            + self._radii[nodes] * norms
        )

    def _scores(self, queries: SparseRows, leaves: np.ndarray) -> np.ndarray:
        """Return each query's exact inner product with the vector in every slot of its leaf."""
        offsets, cells, weights = self._meet(queries, leaves)
        cells -= len(self._centres) - len(self._leaves.centres)
        lengths = self._leaves.cells[cells + 1] - self._leaves.cells[cells]
        entries = concat_ranges(self._leaves.cells[cells], lengths)
        n_slots = self._ids.shape[1]
        targets = (
            np.repeat(offsets_to_segment_ids(offsets) * n_slots, lengths)
            + self._slots[self._leaves.rows[entries]]
        )
        scores = np.zeros(len(leaves) * n_slots, np.int64)
        np.add.at(
            scores, targets, np.repeat(weights, lengths) * self._leaves.values[entries]
        )
        return scores.reshape(-1, n_slots)

    def _meet(self, queries: SparseRows, nodes: np.ndarray) -> SparseRows:
        """Restrict each query to the columns present in its node, replacing column indices with cell indices."""
        lookup_keys = (
            np.repeat(nodes * self._width, np.diff(queries.offsets)) + queries.columns
        )
        cells = np.searchsorted(self._keys, lookup_keys)
        matched = np.flatnonzero(self._keys[cells] == lookup_keys)
        return SparseRows(
            np.searchsorted(matched, queries.offsets),
            cells[matched],
            queries.values[matched],
        )


def _ceil_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = np.sqrt(squares).astype(np.int64)
    return roots + (roots * roots < squares)
