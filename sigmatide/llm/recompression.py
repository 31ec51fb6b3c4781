"""Run-length grammar construction by recompression (Jeż 2015), with exact longest common extensions (I 2017).

Equal substrings are parsed identically except near their boundaries, so a longest common extension (LCE) query skips
whole symbols and takes about log n steps, regardless of the match length.
"""

from itertools import count

import numpy as np

from sigmatide.llm.support.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
)


class _DirectionalView:
    """Parse tree index for traversal in one direction: forward if ``step`` is 1, backward if it is -1.

    ``widest`` is the longest symbol that begins at each position in that direction, and ``in_a_row`` is the number of
    its repetitions remaining in its block. ``child`` is each symbol's first child in traversal order.
    """

    def __init__(self, sequence: np.ndarray, capacity: int, step: int):
        self.step = step
        self.widest = sequence.astype(np.int32)
        self.in_a_row = np.ones(len(sequence), np.int32)
        self.child = np.zeros(capacity, np.int32)


class Grammar:
    """Compresses a non-empty ``sequence`` of non-negative integers into a single start symbol, ``root``.

    Two phases alternate. Block compression replaces each maximal run of a symbol with a nonterminal. Pair compression
    hash-partitions the symbols into left and right sets, and replaces each adjacent left-right pair with a nonterminal.
    """

    def __init__(self, sequence: np.ndarray):
        self._terminals = self._named = int(sequence.max()) + 1
        capacity = self._terminals + len(sequence)
        self._lengths, self._powers = np.ones((2, capacity), np.int32)
        self._forward = _DirectionalView(sequence, capacity, 1)
        self._backward = _DirectionalView(sequence, capacity, -1)
        symbols = sequence.astype(np.int32)
        starts = np.arange(len(sequence), dtype=np.int32)
        for level in count():
            if len(symbols) == 1:
                break
            symbols, starts = self._compress_pairs(
                *self._compress_blocks(symbols, starts), level
            )
        self.root = int(symbols[0])

    @property
    def size(self) -> int:
        """The number of production rules."""
        return self._named - self._terminals

    def expand(self, symbol: int) -> list[int]:
        """Return the terminals that ``symbol`` expands to."""
        if symbol < self._terminals:
            return [symbol]
        prefix = self.expand(self._forward.child[symbol])
        power = self._powers[symbol]
        return (
            prefix * power
            if power > 1
            else prefix + self.expand(self._backward.child[symbol])
        )

    def common_ahead(
        self, positions_a: np.ndarray, positions_b: np.ndarray
    ) -> np.ndarray:
        """Return the forward LCE of each pair of distinct positions. The sequence's last value must be unique."""
        return self._extend(self._forward, positions_a, positions_b)

    def common_behind(
        self, positions_a: np.ndarray, positions_b: np.ndarray
    ) -> np.ndarray:
        """Return the backward LCE of each pair of distinct positions. The sequence's first value must be unique."""
        return self._extend(self._backward, positions_a, positions_b)

    def _extend(
        self, view: _DirectionalView, *start_positions: np.ndarray
    ) -> np.ndarray:
        """Compute LCEs by skipping equal symbols and expanding the longer of unequal ones, until terminals differ."""
        match_lengths, positions = np.zeros(
            len(start_positions[0]), np.int64
        ), np.stack(start_positions)
        pending, symbols, repeats = (
            np.arange(len(match_lengths)),
            view.widest[positions],
            view.in_a_row[positions],
        )
        while len(pending):
            lengths, is_equal = self._lengths[symbols], symbols[0] == symbols[1]
            active = np.flatnonzero(is_equal | (lengths[0] + lengths[1] > 2))
            pending = pending[active]
            is_equal = is_equal[active]
            positions, symbols, repeats, lengths = (
                array[:, active] for array in (positions, symbols, repeats, lengths)
            )
            skip_lengths = is_equal * lengths[0] * np.minimum(*repeats)
            match_lengths[pending] += skip_lengths
            positions += view.step * skip_lengths
            should_expand = lengths >= lengths[::-1]
            repeats = np.where(
                is_equal,
                view.in_a_row[positions],
                np.where(should_expand, self._powers[symbols], repeats),
            )
            symbols = np.where(
                is_equal,
                view.widest[positions],
                np.where(should_expand, view.child[symbols], symbols),
            )
        return match_lengths

    def _compress_blocks(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        repeated = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        if not len(repeated):
            return symbols, starts
        block_offsets = runs(repeated - np.arange(len(repeated)))
        heads = repeated[block_offsets[:-1]] - 1
        tail_lengths = np.diff(block_offsets)
        index_in_block = concat_ranges(1, tail_lengths)
        self._forward.in_a_row[starts[repeated]] = (
            np.repeat(tail_lengths + 1, tail_lengths) - index_in_block
        )
        self._backward.in_a_row[starts[repeated] - 1] = index_in_block
        symbols[heads] = self._name(
            starts[heads], symbols[heads], tail_lengths + 1, are_blocks=True
        )
        return np.delete(symbols, repeated), np.delete(starts, repeated)

    def _compress_pairs(
        self, symbols: np.ndarray, starts: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        is_left = splitmix64(symbols + np.int64(level << 32)).view(np.int64) < 0
        left_idx = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        symbols[left_idx] = self._name(
            starts[left_idx], symbols[left_idx], symbols[left_idx + 1], are_blocks=False
        )
        keep_idx = np.flatnonzero(
            np.bincount(left_idx + 1, minlength=len(symbols)) == 0
        )
        return symbols[keep_idx], starts[keep_idx]

    def _name(
        self,
        starts: np.ndarray,
        lefts: np.ndarray,
        rights: np.ndarray,
        are_blocks: bool,
    ) -> np.ndarray:
        """Assign one nonterminal per distinct node at ``starts``. ``rights`` holds run lengths or right symbols."""
        rules, rule_ids = np.unique(
            lefts.astype(np.int64) << 32 | rights, return_inverse=True
        )
        new_ids = slice(self._named, self._named + len(rules))
        left = rules >> 32
        right = rules & 0xFFFFFFFF
        self._forward.child[new_ids], self._backward.child[new_ids] = left, (
            left if are_blocks else right
        )
        if are_blocks:
            self._powers[new_ids], self._lengths[new_ids] = (
                right,
                self._lengths[left] * right,
            )
        else:
            self._lengths[new_ids] = self._lengths[left] + self._lengths[right]
        nonterminals, self._named = rule_ids + new_ids.start, new_ids.stop
        self._forward.widest[starts] = self._backward.widest[
            starts + self._lengths[nonterminals] - 1
        ] = nonterminals
        return nonterminals


def concat_with_sentinels(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a unique sentinel at every sequence boundary, and return the result and each sequence's new start."""
    sentinels = values.max(initial=-1) + 1 + np.arange(len(offsets))
    return (
        np.insert(values, offsets, sentinels),
        lengths_to_offsets(np.diff(offsets) + 1)[:-1] + 1,
    )
