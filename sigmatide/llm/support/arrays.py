"""NumPy helpers for hashing and for ragged arrays, represented as flat values plus segment offsets."""

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64. It is a bijection, so distinct values never collide."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def runs(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 starting at each byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte string ``data[start:end]``."""
    chunks = sliding_uint64(data)
    lengths = ends - starts
    hashes = splitmix64(
        (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_idx = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_idx] - 1) >> 3
    slice_idx = np.repeat(long_idx, n_tail_chunks)
    byte_offsets = concat_ranges(1, n_tail_chunks) << 3
    tail_chunks = (
        chunks[starts[slice_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[slice_idx] - byte_offsets, 8)]
    )
    hashes[long_idx] += np.add.reduceat(
        splitmix64(tail_chunks - byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(n_tail_chunks)[:-1],
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values. The result is indexed by window start."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows].copy()
    for shift in range(1, width):
        windows *= GOLDEN_GAMMA
        windows += hashes[shift : shift + n_windows]
    return splitmix64(windows)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment as a binary value, which Spark transfers much faster than a numeric array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def from_binary(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Unpack a column produced by ``to_binary`` into one flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


class SortedHashIndex:
    """Lookup index over a sorted array of distinct hashes, bucketed by their leading bits."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = len(hashes).bit_length() + 1
        self._shift = 64 - prefix_bits
        bucket_sizes = np.bincount(
            (hashes >> self._shift).view(np.int64), minlength=1 << prefix_bits
        )
        self._first = lengths_to_offsets(bucket_sizes).astype(np.int32)
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the position of each query hash, or the length of the indexed array if it is not found."""
        positions = self._first[(queries >> self._shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self._hashes[positions] != queries)
        while len(pending):
            candidates = self._hashes[positions[pending]]
            targets = queries[pending]
            positions[pending[candidates > targets]] = len(self._hashes) - 1
            pending = pending[candidates < targets]
            positions[pending] += 1
        return positions
