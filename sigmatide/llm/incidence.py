"""Builds the document-by-shingle incidence matrix, keeping only the entries that can contribute to an overlap.

Word shingles that occur in a single document are dropped. Shingles with identical posting lists are merged into one
weighted column, so the hundreds shared by two near-duplicates become one cell per document. Shingles are identified by
64-bit hashes.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatide.llm.support.arrays import (
    SortedHashIndex,
    from_binary,
    hash_windows,
    splitmix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    runs,
    to_binary,
)
from sigmatide.llm.support.frames import collect_most_frequent
from sigmatide.llm.support.texts import (
    concat_text_bytes,
    map_blocks,
    select_texts,
    split_words,
)
from sigmatide.runtime import repartition_round_robin, get_task_count

ENTRIES_PER_BUCKET = 1 << 19
# A shingle in at least this many documents is a hot key. It is bucketed by document instead of by shingle to avoid skew.
HOT_SHINGLE_MIN_DOCS = 1000
MAX_HOT_SHINGLES = 1 << 20

_BLOCK_BYTES = 1 << 22
_MIN_BLOCK_FREQUENCY = 3


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, along with the per-text offsets.

    A non-empty text with fewer than ``shingle_size`` words yields a single shingle.
    """
    words = split_words(*concat_text_bytes(texts, lower=True))
    counts = np.diff(words.offsets)
    counts = np.where(counts > 0, np.maximum(counts - shingle_size + 1, 1), 0)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], shingle_size - 1), 0
    )
    starts = words.offsets[:-1] + (shingle_size - 1) * np.arange(len(texts))
    shingles = hash_windows(padded_hashes, shingle_size)[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = runs(shingles, offsets_to_segment_ids(offsets))[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def summarise_shingle_sets(documents_df: DataFrame, shingle_size: int) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and the ``digest`` of its shingle set.

    The first row of each block of texts also lists the shingles that are ``frequent`` in the block, with their counts.
    """

    def summarise_blocks(blocks):
        for block in blocks:
            shingles, offsets = shingle_sets(block["text"], shingle_size)
            digests = [
                hashlib.blake2b(shingles[start:end], digest_size=16).digest()
                for start, end in pairwise(offsets.tolist())
            ]
            distinct_shingles, counts = np.unique(
                shingles.view(np.int64), return_counts=True
            )
            is_frequent = counts >= _MIN_BLOCK_FREQUENCY
            frequent_counts = pa.StructArray.from_arrays(
                [distinct_shingles[is_frequent], counts[is_frequent]], ["key", "n"]
            )
            frequent = pa.ListArray.from_arrays(
                [0] + [len(frequent_counts)] * len(block), frequent_counts
            )
            yield {
                "doc_id": block["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": digests,
                "frequent": frequent,
            }

    schema = "doc_id long, n_shingles long, digest binary, frequent array<struct<key: long, n: long>>"
    return map_blocks(
        select_texts(documents_df, "doc_id"), summarise_blocks, schema, _BLOCK_BYTES
    )


def find_hot_shingles(
    summary_df: DataFrame, min_docs: int = HOT_SHINGLE_MIN_DOCS
) -> DataFrame:
    """Return each hot shingle's ``key`` and a lower bound ``n`` on its document frequency.

    ``summary_df`` is the output of ``summarise_shingle_sets``.
    """
    return (
        summary_df.select(F.inline("frequent"))
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_docs)
    )


def build_incidence_cells(
    documents_df: DataFrame,
    shingle_size: int,
    num_entries: int,
    hot_shingles_df: DataFrame,
) -> DataFrame:
    """Return the matrix cells as ``doc_id``, ``column``, ``spread`` (document frequency) and a partial ``weight``.

    ``num_entries`` is the total size of all shingle sets and ``hot_shingles_df`` is the materialised output of
    ``find_hot_shingles``; both only tune how the work is partitioned. The matrix is transposed in a single shuffle of
    packed arrays, with one message per block of texts and bucket.
    """
    num_buckets = max(
        get_task_count(documents_df.sparkSession), num_entries // ENTRIES_PER_BUCKET
    )
    top_shingles, _ = collect_most_frequent(hot_shingles_df, MAX_HOT_SHINGLES)
    keys = top_shingles["key"].to_numpy().view(np.uint64)
    hot_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        (np.sort(keys), top_shingles["n"].to_numpy()[np.argsort(keys)])
    )

    def pack_by_bucket(blocks):
        hot_keys, _ = hot_broadcast.value
        hot_index = SortedHashIndex(hot_keys)
        for block in blocks:
            shingles, offsets = shingle_sets(block["text"], shingle_size)
            doc_ids = np.repeat(
                block["doc_id"].to_numpy().astype(np.int64), np.diff(offsets)
            )
            bucket_ids = np.where(
                hot_index.find(shingles) < len(hot_keys), splitmix64(doc_ids), shingles
            ) % np.uint64(num_buckets)
            order = np.argsort(
                bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
            )
            bucket_offsets = runs(bucket_ids[order])
            packed = {
                "doc_ids": to_binary(doc_ids[order], bucket_offsets),
                "shingles": to_binary(shingles[order], bucket_offsets),
            }
            yield {
                "bucket": bucket_ids[order[bucket_offsets[:-1]]].view(np.int64),
                **packed,
            }

    def transpose_bucket(messages: pa.Table) -> pa.Table:
        doc_ids = from_binary(messages["doc_ids"], np.int64)
        shingles = from_binary(messages["shingles"], np.uint64)
        return _merge_columns(doc_ids, shingles, *hot_broadcast.value)

    texts_df = select_texts(documents_df, "doc_id")
    messages_df = map_blocks(
        texts_df,
        pack_by_bucket,
        "bucket long, doc_ids binary, shingles binary",
        _BLOCK_BYTES,
    )
    grouped_by_bucket = repartition_round_robin(messages_df, F.col("bucket")).groupBy(
        "task", "bucket"
    )
    return grouped_by_bucket.applyInArrow(
        transpose_bucket, "doc_id long, column long, spread long, weight long"
    )


def _merge_columns(
    doc_ids: np.ndarray,
    shingles: np.ndarray,
    hot_keys: np.ndarray,
    hot_counts: np.ndarray,
) -> pa.Table:
    """Build the cells of one bucket, merging shingles with identical posting lists into weighted columns.

    Each hot shingle keeps its own column, because the bucket holds only some of its documents.
    """
    order = np.lexsort((doc_ids, shingles))
    order = order[runs(shingles[order], doc_ids[order])[:-1]]
    doc_ids = doc_ids[order]
    posting_offsets = runs(shingles[order])
    starts, lengths = posting_offsets[:-1], np.diff(posting_offsets)
    distinct_shingles = shingles[order[starts]]
    hot_doc_freqs = np.append(hot_counts, 0)[
        SortedHashIndex(hot_keys).find(distinct_shingles)
    ]
    doc_freqs = np.where(hot_doc_freqs > 0, hot_doc_freqs, lengths)
    column_ids = np.where(
        hot_doc_freqs > 0,
        distinct_shingles,
        np.add.reduceat(splitmix64(doc_ids), starts),
    ).view(np.int64)
    shared_indices = np.flatnonzero(doc_freqs > 1)
    columns, first_indices, weights = np.unique(
        column_ids[shared_indices], return_index=True, return_counts=True
    )
    starts, lengths, doc_freqs = (
        values[shared_indices[first_indices]] for values in (starts, lengths, doc_freqs)
    )
    per_column = {"column": columns, "spread": doc_freqs, "weight": weights}
    cells = {name: np.repeat(values, lengths) for name, values in per_column.items()}
    return pa.table({"doc_id": doc_ids[concat_ranges(starts, lengths)], **cells})
