"""Lower bounds on unconstrained DTW distances, computed from a few segments per series (after Sakurai et al. 2005).

A warping path incurs a cost for every value of either series, and that cost is at least the gap between the value
ranges of the two aligned segments. So each segment costs at least its length times its smallest gap along the path.
"""

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Pairs are processed in batches of about this many bytes per array, so that a batch fits in a core's cache.
GROUP_BYTES = 131_072
# Minimum relative margin subtracted from each bound. It far exceeds any floating-point rounding error.
_BOUND_TOLERANCE = 1e-9


class Segments(NamedTuple):
    """Per-segment minimum, maximum and value count, shaped (segments, series). Counts omit a series' first value."""

    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        series: Sequence[np.ndarray],
        sizes: Sequence[int],
        known_starts: Sequence[np.ndarray] | None = None,
    ) -> list["Segments"]:
        """Segment the series once per segment count in ``sizes``. Short series repeat their last segment at zero cost.

        Pass ``known_starts`` to avoid recomputing ``find_segment_starts`` for each series.
        """
        levels = [np.zeros((3, size, len(series))) for size in sizes]
        for column, values in enumerate(series):
            all_starts = (
                find_segment_starts(values, max(sizes))
                if known_starts is None
                else known_starts[column]
            )
            for lows, highs, counts in (level[:, :, column] for level in levels):
                starts = np.sort(all_starts[: len(counts)])
                padded_idx = np.minimum(np.arange(len(counts)), len(starts) - 1)
                lows[:], highs[:] = (
                    ufunc.reduceat(values, starts)[padded_idx]
                    for ufunc in (np.minimum, np.maximum)
                )
                counts[: len(starts)] = np.diff(starts, append=len(values)) - (
                    starts == 0
                )
        return [cls(*level) for level in levels]

    def in_single_precision(self) -> "Segments":
        """Cast to float32, halving memory and bound computation time. Ranges are rounded outward, so no gap grows."""
        lows, highs, counts = (field.astype(np.float32) for field in self)
        lows = np.where(lows > self.lows, np.nextafter(lows, -np.inf), lows)
        return Segments(
            lows,
            np.where(highs < self.highs, np.nextafter(highs, np.inf), highs),
            counts,
        )

    def bounds(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        """Return a lower bound on the DTW distance for each pair of series indices."""
        size = len(self.counts)
        flipped = [field[::-1].copy() for field in self]
        bounds = np.empty(len(left_idx))
        batch_size = max(GROUP_BYTES // (size * self.counts.itemsize), 1)
        for start in range(0, len(left_idx), batch_size):
            batch = slice(start, start + batch_size)
            rows = Segments(*(field.take(left_idx[batch], 1) for field in self))
            bounds[batch] = _min_cost_path(
                rows, Segments(*(field.take(right_idx[batch], 1) for field in flipped))
            )
        # A path sums two non-negative terms per segment, which limits the rounding error.
        return bounds * (
            1 - max(_BOUND_TOLERANCE, 4 * size * float(np.finfo(self.counts.dtype).eps))
        )


def find_segment_starts(values: np.ndarray, max_segments: int) -> list[int]:
    """Return up to ``max_segments`` start indices, splitting greedily to minimise the sum of length times range."""

    def push_best_split(start: int, end: int) -> None:
        if end - start > 1:
            both_directions = np.stack([values[start:end], values[start:end][::-1]])
            ranges = np.maximum.accumulate(
                both_directions, axis=1
            ) - np.minimum.accumulate(both_directions, axis=1)
            prefix_areas, suffix_areas = ranges * np.arange(1, end - start + 1)
            areas = prefix_areas[:-1] + suffix_areas[-2::-1]
            split = int(areas.argmin())
            heapq.heappush(
                split_heap,
                (areas[split] - prefix_areas[-1], start, start + split + 1, end),
            )

    starts, split_heap = [0], []
    push_best_split(0, len(values))
    while split_heap and len(starts) < max_segments:
        _, start, split, end = heapq.heappop(split_heap)
        starts.append(split)
        push_best_split(start, split)
        push_best_split(split, end)
    return starts


def _min_cost_path(rows: Segments, reversed_cols: Segments) -> np.ndarray:
    """Return the minimum cost of a path through the segment grid that charges each row and column in one of its cells.

    A path can move down once the current row is charged, and right once the current column is. The dynamic programming
    table is filled by anti-diagonals, each indexed by row after one leading padding cell.
    """
    size, num_pairs = rows.counts.shape
    row_charged, col_charged, both_charged = np.full(
        (3, size + 1, num_pairs), np.inf, rows.counts.dtype
    )
    buffers = np.empty((3, size, num_pairs), rows.counts.dtype)
    col_charged[1] = 0
    for diagonal in range(2 * size - 1):
        top = max(0, diagonal - size + 1)
        bottom = min(size, diagonal + 1)
        shift = size - 1 - diagonal
        above = slice(top, bottom)
        left = slice(top + 1, bottom + 1)
        cols = slice(top + shift, bottom + shift)
        scratch, row_cost, col_cost = buffers[:, : bottom - top]
        gap = np.maximum(rows.lows[above], reversed_cols.lows[cols], out=col_cost)
        np.minimum(rows.highs[above], reversed_cols.highs[cols], out=scratch)
        gap -= np.minimum(scratch, gap, out=scratch)
        np.multiply(gap, rows.counts[above], out=row_cost)
        np.multiply(gap, reversed_cols.counts[cols], out=col_cost)
        base = np.minimum(row_charged[above], col_charged[left], out=scratch)
        with_row = np.add(base, row_cost, out=row_charged[left])
        with_col = np.add(base, col_cost, out=col_charged[left])
        col_cost += np.minimum(with_row, both_charged[left], out=with_row)
        row_cost += np.minimum(with_col, both_charged[above], out=with_col)
        np.minimum(row_cost, col_cost, out=both_charged[left])
    return both_charged[size]
