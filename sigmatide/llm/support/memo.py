"""Memoizes expansions of short byte strings, so that cost scales roughly with a corpus's distinct word count."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

from sigmatide.llm.support.arrays import lengths_to_offsets, concat_ranges, segment_sums
from sigmatide.llm.support.texts import ByteSlices


class ExpansionCache:
    """A fixed-size, direct-mapped cache for ``expand``, which maps a string to a sequence of integers.

    Strings are keyed by a 64-bit hash. A new entry evicts the one in its slot, and the whole cache is cleared when
    its value pool is nearly full.
    """

    def __init__(
        self,
        expand: Callable[[str], Sequence[int]],
        kind,
        slot_bits: int = 22,
        pool_bytes: int = 1 << 25,
    ):
        self._expand, self._shift = expand, 64 - slot_bits
        # Each slot holds a hash and a packed location: the pool offset of its values times 2³², plus their count.
        self._slots = np.zeros((1 << slot_bits, 2), np.uint64)
        self._pool = np.empty(pool_bytes // np.dtype(kind).itemsize, kind)
        self._used = 0

    def __call__(self, slices: ByteSlices) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated expansions of all slices, in order, and the per-text offsets."""
        if self._used > len(self._pool) * 7 // 8:
            self._slots[:], self._used = 0, 0
        hashes = slices.hashes()
        entries = self._slots.take((hashes >> self._shift).view(np.int64), axis=0)
        locations = entries[:, 1].astype(np.int64)
        misses = np.flatnonzero(entries[:, 0] != hashes)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        locations[misses] = self._learn(new_hashes, slices, misses[first_idx])[inverse]
        lengths = locations & 0xFFFFFFFF
        return self._pool[concat_ranges(locations >> 32, lengths)], lengths_to_offsets(
            segment_sums(lengths, slices.offsets)
        )

    def _learn(
        self, hashes: np.ndarray, slices: ByteSlices, indices: np.ndarray
    ) -> np.ndarray:
        data = slices.data.tobytes()
        bounds = zip(slices.starts[indices].tolist(), slices.ends[indices].tolist())
        expansions = [
            self._expand(data[start:end].decode(errors="replace"))
            for start, end in bounds
        ]
        offsets = self._used + lengths_to_offsets(list(map(len, expansions)))
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1])
        self._pool[self._used : offsets[-1]] = np.fromiter(
            chain.from_iterable(expansions), self._pool.dtype
        )
        self._used = int(offsets[-1])
        locations = offsets[:-1] << 32 | np.diff(offsets)
        slots, first_per_slot = np.unique(
            (hashes >> self._shift).view(np.int64), return_index=True
        )
        self._slots[slots] = np.column_stack([hashes, locations.view(np.uint64)])[
            first_per_slot
        ]
        return locations
