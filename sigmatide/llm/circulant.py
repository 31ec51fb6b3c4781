"""Circulant MinHash (Li and Li 2022), which derives a full signature from only two permutations."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from sigmatide.defaults import SEED
from sigmatide.llm.support.arrays import splitmix64
from sigmatide.validation import require_in_range

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters: ``bands`` bands of ``rows`` hash values each, over a universe of size 2 ** ``universe_bits``."""

    bands: int = 32
    rows: int = 6
    universe_bits: int = 20
    seed: int = SEED

    def __post_init__(self):
        require_in_range(
            "The number of bands and of rows", min(self.bands, self.rows), 1
        )
        require_in_range(
            "universe_bits",
            self.universe_bits,
            (self.bands * self.rows).bit_length(),
            26,
        )

    def miss_chance(self, similarity: float) -> float:
        """Estimate the false negative rate: the probability that two sets of this Jaccard similarity share no band."""
        return (1 - similarity**self.rows) ** self.bands


class CirculantMinHasher:
    """Computes MinHash signatures from two permutations.

    The first shuffles a set's elements. Hash value k is their minimum under the second, circularly shifted by k. An
    element's values for all shifts are contiguous in the second permutation, so a single read fetches them all.
    """

    def __init__(self, banding: LshBanding):
        rng = np.random.default_rng(banding.seed)
        self._bands = banding.bands
        self.scatter, self.ranks = (
            rng.permutation(1 << banding.universe_bits).astype(np.int32)
            for _ in range(2)
        )
        n_hashes = banding.bands * banding.rows
        self._shifted = np.lib.stride_tricks.sliding_window_view(
            np.append(self.ranks, self.ranks[:n_hashes]), n_hashes
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature per set of shingle hashes. An empty set's signature is filled with the universe size."""
        permuted = self.scatter[shingles.view(np.int64) & len(self.scatter) - 1]
        signatures = np.full(
            (len(offsets) - 1, self._shifted.shape[1]), len(self.ranks), np.int32
        )
        for signature, (start, end) in zip(signatures, pairwise(offsets.tolist())):
            for batch_start in range(start, end, _SHINGLE_BATCH_SIZE):
                batch = permuted[
                    batch_start : min(batch_start + _SHINGLE_BATCH_SIZE, end)
                ]
                np.minimum(signature, self._shifted[batch].min(axis=0), out=signature)
        return signatures

    def buckets(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's LSH bucket keys: one hash per band, covering the band's values and its index."""
        indexed_hashes = (
            self.signatures(shingles, offsets).astype(np.int64)
            | np.arange(self._shifted.shape[1]) << 32
        )
        return (
            splitmix64(indexed_hashes)
            .reshape(len(indexed_hashes), self._bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )
