"""Packs tokenised documents into training sequences using best-fit decreasing bin packing."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sigmatide.llm.support.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    runs,
    to_binary,
)
from sigmatide.llm.support.encoding import TOKEN_ID_DTYPE, make_encoder_provider
from sigmatide.llm.support.frames import CheckpointManager, store, exclusive_prefix_sum
from sigmatide.llm.support.texts import map_blocks, select_texts
from sigmatide.validation import require_columns, require_in_range

PIECES_PER_POOL = 1 << 14


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, window: int, end_id: int
) -> DataFrame:
    """Encode each document, append ``end_id``, and split it into full windows and one remainder.

    Each piece has ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens`` and ``ids``, which are
    little-endian unsigned 32-bit integers. A null or empty text produces one piece containing only the end id. Rows
    with a null ``doc_id`` are dropped, and other columns are ignored.
    """
    require_in_range("window", window, 1)
    get_encoder = make_encoder_provider(documents.sparkSession, tokenizer_file)

    def split_into_pieces(blocks):
        for block in blocks:
            ids, offsets = get_encoder().encode(block["text"], end_id)
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // window)
            doc_indices = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
            starts = concat_ranges(0, piece_counts) * window
            lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
            piece_cols = {
                "start": starts,
                "length": lengths,
                "ids": to_binary(ids, lengths_to_offsets(lengths)),
            }
            yield {
                "doc_id": block["doc_id"].take(doc_indices),
                "doc_tokens": doc_lengths[doc_indices],
                **piece_cols,
            }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_blocks(
        select_texts(documents, "doc_id").dropna(), split_into_pieces, schema
    )


def pack_pieces(
    pieces: DataFrame, window: int, pieces_per_pool: int = PIECES_PER_POOL
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence; sequences have no gaps.

    Pieces are hash-partitioned into pools, each a representative sample of the lengths, and each pool is packed
    independently. Ties in length are broken by ``doc_id`` and ``start``, so the result does not depend on input order
    or partitioning. Pieces are deduplicated on those two columns. Other columns are preserved, but an existing
    ``sequence_id`` or ``offset`` is overwritten. Empty input produces empty output.
    """
    require_columns(pieces, "doc_id", "start", "length")
    pieces = pieces.drop("sequence_id", "offset")
    nested = pieces.select(
        "doc_id", "start", "length", F.struct(*pieces.columns).alias("piece")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        pool = pool.take(runs(pool["doc_id"].to_numpy(), pool["start"].to_numpy())[:-1])
        sequence_ids, offsets = pack_best_fit(pool["length"].to_pylist(), window)
        return pa.table(
            {
                "piece": pool["piece"],
                "pool": pool["pool"],
                "sequence": sequence_ids,
                "offset": offsets,
            }
        )

    with CheckpointManager(pieces.sparkSession) as checkpoints:
        nested = checkpoints.spill(nested)
        pool_count = max(1, -(-nested.count() // pieces_per_pool))
        schema = StructType(
            [
                nested.schema["piece"],
                *StructType.fromDDL("pool long, sequence long, offset long"),
            ]
        )
        pooled = nested.withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "start"), pool_count)
        )
        packed = store(pooled.groupBy("pool").applyInArrow(pack_pool, schema))
    sequence_counts = packed.groupBy("pool").agg(
        (F.max("sequence") + 1).alias("sequences")
    )
    with_pool_offsets = packed.join(
        exclusive_prefix_sum(sequence_counts, "pool", "sequences"), "pool"
    )
    return with_pool_offsets.select(
        "piece.*", (F.col("before") + F.col("sequence")).alias("sequence_id"), "offset"
    )


def assemble_sequences(packed_pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens`` before padding, and ``piece_offsets``.

    A sequence is padded to ``window`` unless its length is a power of two, in which case it can be batched as is.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(
        F.bit_count("n_tokens") == 1, F.col("n_tokens").cast("int")
    ).otherwise(window)
    padded_ids = F.rpad(
        ids,
        padded_length * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    offsets = F.col("pieces.offset").alias("piece_offsets")
    return sequences.select("sequence_id", padded_ids.alias("ids"), "n_tokens", offsets)


def pack_best_fit(lengths: Sequence[int], window: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the tightest-fitting bin of size ``window``; return the bin ids and offsets."""
    open_bins = _CapacitySegmentTree(window)
    bin_count = 0
    bin_ids, offsets = [], []
    for length in lengths:
        require_in_range("A piece's length", length, 1, window)
        if best_fit := open_bins.take_tightest(length):
            bin_id, capacity = best_fit
        else:
            bin_id = bin_count
            capacity = window
            bin_count = bin_count + 1
        bin_ids.append(bin_id)
        offsets.append(window - capacity)
        if capacity > length:
            open_bins.add(bin_id, capacity - length)
    return bin_ids, offsets


class _CapacitySegmentTree:
    """A segment tree with one leaf per remaining capacity. Each node holds the largest open capacity in its subtree."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._numbers = defaultdict(list)

    def add(self, bin_id: int, capacity: int) -> None:
        self._numbers[capacity].append(bin_id)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove a bin with the smallest remaining capacity that fits ``length``, and return its id and capacity."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        bin_id = self._numbers[capacity].pop()
        self._refresh(capacity)
        return bin_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        value = capacity if self._numbers[capacity] else 0
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])
