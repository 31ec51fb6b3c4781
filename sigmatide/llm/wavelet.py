"""A wavelet matrix for one shard's token ids: a succinct sequence that supports access, rank and select queries."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from sigmatide.llm.support.arrays import lengths_to_offsets

_BLOCK_BITS = 512
# Partitioning this many codes at a time keeps the index arrays in the CPU cache.
_CHUNK_SIZE = 1 << 15


class BitPlane:
    """A bit vector with a cumulative popcount every 512 bits, supporting vectorised rank and select queries."""

    def __init__(self, packed: bytes, length: int):
        padded = packed.ljust((length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0")
        self._blocks = np.frombuffer(padded, "<u8").reshape(-1, _BLOCK_BITS // 64)
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1)
        )
        self.zeros = length - int(self._ones_before[-1])

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks.ravel()[positions >> 6] >> (positions & 63).astype(np.uint64)
            & 1
        ).astype(bool)

    def rank(self, bit, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block_idx, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - np.arange(0, _BLOCK_BITS, 64), 0, 64
        ).astype(np.uint64)
        prefix_bits = np.where(
            prefix_lengths > 0, self._blocks[block_idx] << (64 - prefix_lengths) % 64, 0
        )
        n_ones = self._ones_before[block_idx] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bit, n_ones, positions - n_ones)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * _BLOCK_BITS - self._ones_before
        )
        positions = (
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bit, positions: np.ndarray) -> np.ndarray:
        """Map the positions of codes with this ``bit`` to the next plane, which orders all zeros before all ones."""
        return self.rank(bit, positions) + self.zeros * bit


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of token ids stored as bit-planes of their codes, most significant bit first.

    An id's code is its index in ``alphabet``, which is sorted by descending frequency. The upper planes are therefore
    sparse and compress well.
    """

    length: int
    alphabet: np.ndarray
    planes: list[bytes]

    @classmethod
    def build(cls, token_ids: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(token_ids)
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype(token_ids.dtype)
        code_by_id = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        code_by_id[alphabet] = np.arange(len(alphabet))
        codes, planes = code_by_id[token_ids], []
        for shift in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            bits = (codes & (1 << shift)) != 0
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            if shift:
                partitioned = np.empty_like(codes)
                for chunk, indices, target in _stable_partition_steps(bits):
                    codes[chunk].take(indices, out=partitioned[target], mode="clip")
                codes = partitioned
        return cls(len(token_ids), alphabet, planes)

    def decode(self) -> np.ndarray:
        """Reconstruct the full sequence by inverting each plane's stable partition."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(
                np.frombuffer(plane, np.uint8), count=self.length, bitorder="little"
            )
            if shift:
                partitioned, codes = codes, np.empty_like(codes)
                for chunk, indices, source in _stable_partition_steps(bits.view(bool)):
                    codes[chunk][indices] = partitioned[source]
            codes |= bits.astype(codes.dtype) << shift
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions``."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._indexed:
            bits = plane.bits(positions)
            codes = 2 * codes + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        if token not in self.alphabet:
            return np.zeros(len(positions), np.int64)
        leaf_positions = self._descend(token, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        if token not in self.alphabet:
            return np.zeros(0, np.int64)
        positions = np.arange(*self._descend(token, np.array([0, self.length])))
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions

    @cached_property
    def _indexed(self) -> list[BitPlane]:
        return [BitPlane(plane, self.length) for plane in self.planes]

    def _path(self, token: int) -> list[tuple[BitPlane, bool]]:
        code = int(np.argmax(self.alphabet == token))
        max_shift = len(self.planes) - 1
        return [
            (plane, bool(code >> (max_shift - level) & 1))
            for level, plane in enumerate(self._indexed)
        ]

    def _descend(self, token: int, positions: np.ndarray) -> np.ndarray:
        for plane, bit in self._path(token):
            positions = plane.descend(bit, positions)
        return positions


def _stable_partition_steps(bits: np.ndarray):
    """Yield the steps of a zeros-first stable partition as (input slice, indices within it, output slice)."""
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        for bit, mask in enumerate((~bits[chunk], bits[chunk])):
            (indices,) = mask.nonzero()
            yield chunk, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)
