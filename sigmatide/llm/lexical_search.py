"""Exact top-k BM25 search over a corpus, using integer arithmetic and ball trees.

Queries are processed in blocks of bounded size. For each block, every document is reduced to its term frequencies over
the block's vocabulary. Each task builds trees over its own partition and emits only its local top k for each query.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatide.llm.ball_tree import BallTree, TopKResults, SparseRows
from sigmatide.llm.support.arrays import (
    from_binary,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_binary,
)
from sigmatide.llm.support.frames import CheckpointManager, store, exclusive_prefix_sum
from sigmatide.llm.support.texts import (
    ByteSlices,
    concat_text_bytes,
    map_blocks,
    select_texts,
    split_words,
)
from sigmatide.operators.dedup import top_per_key
from sigmatide.runtime import spread
from sigmatide.validation import require_in_range

# Maximum amount of query text per block. A block may exceed it by one query.
QUERY_BLOCK_BYTES = 1 << 22
# Target tree size, counted as documents plus their non-zero entries.
TREE_ENTRIES = 1 << 18
QUERIES_AT_ONCE = 256

_IS_SEPARATOR = np.array(
    [
        code < 128 and chr(code) not in string.ascii_letters + string.digits
        for code in range(256)
    ]
)
_HITS_SCHEMA = "item_id long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: term frequency saturation (k1, in tenths) and length normalisation (b, in percent)."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        require_in_range("k1_tenths", self.k1_tenths, 0)
        require_in_range("b_percent", self.b_percent, 0, 100)

    def weights(self, doc_freqs: np.ndarray, n_documents: int) -> np.ndarray:
        """Return inverse document frequencies, in thousandths."""
        ratios = (
            (2 * n_documents + 2) / (2 * count + 1) for count in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def impacts(
        self, counts: SparseRows, doc_lengths: list[int], n_documents: int, terms: int
    ) -> SparseRows:
        """Return saturated, length-normalised term frequencies, in millionths."""
        norms = np.array(
            [
                100 - self.b_percent + self.b_percent * length * n_documents // terms
                for length in doc_lengths
            ]
        )
        damping = np.repeat(self.k1_tenths * norms, np.diff(counts.offsets))
        return counts._replace(
            values=1_000_000_000 * counts.values // (1000 * counts.values + damping)
        )


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    count: int = 10,
    params: Bm25Params = Bm25Params(),
) -> DataFrame:
    """Return the top ``count`` documents for each ``item_id`` in ``queries``, as ``rank``, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Repeated query terms count once.
    Only positive scores are returned, and ties are broken by ascending ``doc_id``.

    Null or empty text has no terms: such a query matches nothing, and such a document is excluded from the results and
    the corpus statistics. Texts are never truncated. Rows are deduplicated by id, keeping the longest text. Rows with a
    null id are dropped and other columns are ignored. The result is empty if either input is empty.
    """
    require_in_range("count", count, 1)
    texts = select_texts(documents, "doc_id").dropna()
    longest = F.max(F.struct(F.length("text").alias("size"), "text")).alias("longest")
    query_df = (
        select_texts(queries, "item_id")
        .dropna()
        .groupBy("item_id")
        .agg(longest)
        .select("item_id", "longest.*")
    )
    with CheckpointManager(documents.sparkSession) as checkpoints:
        block_col = F.expr(f"before div {QUERY_BLOCK_BYTES}").alias("block")
        query_df = checkpoints.spill(
            query_df.join(
                exclusive_prefix_sum(query_df, "item_id", "size"), "item_id"
            ).select("*", block_col)
        )
        block_ids = [
            block_id for (block_id,) in query_df.select("block").distinct().collect()
        ]
        blocks = (
            query_df.filter(F.col("block") == block_id)
            .select("item_id", "text")
            .toArrow()
            for block_id in block_ids
        )
        rankings = [_rank_query_block(block, texts, count, params) for block in blocks]
    return reduce(
        DataFrame.union,
        rankings
        or [
            _select_top_hits(
                documents.sparkSession.createDataFrame([], _HITS_SCHEMA), count
            )
        ],
    )


def split_terms(texts: pa.Array) -> ByteSlices:
    """Split each text into terms, keeping duplicates."""
    return split_words(*concat_text_bytes(texts, lower=True), _IS_SEPARATOR.take)


def _rank_query_block(
    block: pa.Table, texts: DataFrame, count: int, params: Bm25Params
) -> DataFrame:
    """Compute and materialise the ranking for one block of queries."""
    spark = texts.sparkSession
    terms = split_terms(block["text"])
    vocabulary = spark.sparkContext.broadcast(terms.values().unique())
    with CheckpointManager(spark) as checkpoints:
        counts = checkpoints.spill(_count_terms(texts, vocabulary))
        corpus_stats = tuple(counts.agg(F.count("*"), F.sum("length")).first())
        vocab_size = len(vocabulary.value)
        query_terms = _compute_term_frequencies(terms, vocabulary.value)
        idf = params.weights(
            _compute_document_frequencies(counts, vocab_size), corpus_stats[0]
        )
        item_ids = block["item_id"].to_numpy().astype(np.int64)
        broadcast_queries = spark.sparkContext.broadcast(
            (
                item_ids,
                query_terms.offsets,
                query_terms.columns,
                idf[query_terms.columns],
            )
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_ids, *query_vectors = broadcast_queries.value
            top_k = TopKResults(len(query_ids), count)
            for shard in _shards(batches):
                impacts = params.impacts(
                    _unpack_sparse_rows(shard),
                    shard["length"].to_pylist(),
                    *corpus_stats,
                )
                tree = BallTree(shard["doc_id"].to_numpy(), impacts, vocab_size)
                for query_batch in np.array_split(
                    np.arange(len(query_ids)),
                    math.ceil(len(query_ids) / QUERIES_AT_ONCE),
                ):
                    tree.search(SparseRows(*query_vectors), query_batch, top_k)
            hit_indices = np.nonzero(top_k.scores)
            hits = {
                "item_id": query_ids[hit_indices[0]],
                "doc_id": top_k.ids[hit_indices],
                "score": top_k.scores[hit_indices],
            }
            yield pa.record_batch(hits)

        ranking = store(
            _select_top_hits(
                spread(counts.filter(F.length("terms") > 0), "doc_id").mapInArrow(
                    search_partition, _HITS_SCHEMA
                ),
                count,
            )
        )
    vocabulary.destroy()
    broadcast_queries.destroy()
    return ranking


def _compute_term_frequencies(terms: ByteSlices, vocabulary: pa.Array) -> SparseRows:
    """Count the occurrences of each vocabulary term in each text."""
    term_ids = pc.index_in(terms.values(), vocabulary).fill_null(-1).to_numpy()
    in_vocab = np.flatnonzero(term_ids >= 0)
    packed_keys, counts = np.unique(
        offsets_to_segment_ids(np.searchsorted(in_vocab, terms.offsets)) << 32
        | term_ids[in_vocab],
        return_counts=True,
    )
    return SparseRows(
        np.searchsorted(packed_keys >> 32, np.arange(len(terms.offsets))),
        packed_keys.astype(np.int32),
        counts,
    )


def _count_terms(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return one row per ``doc_id`` that has terms: its ``length`` in terms and the ``counts`` of vocabulary ``terms``."""

    def count_blocks(blocks):
        for block in blocks:
            terms = split_terms(block["text"])
            offsets, term_ids, counts = _compute_term_frequencies(
                terms, vocabulary.value
            )
            packed = {
                "terms": to_binary(term_ids, offsets),
                "counts": to_binary(counts.astype(np.int32), offsets),
            }
            yield {
                "doc_id": block["doc_id"],
                "length": np.diff(terms.offsets),
                **packed,
            }

    term_counts = map_blocks(
        texts, count_blocks, "doc_id long, length long, terms binary, counts binary"
    ).filter("length > 0")
    longest = F.max(F.struct("length", "terms", "counts")).alias("longest")
    return term_counts.groupBy("doc_id").agg(longest).select("doc_id", "longest.*")


def _compute_document_frequencies(counts: DataFrame, vocab_size: int) -> np.ndarray:
    """Return the number of documents containing each of the ``vocab_size`` terms."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size, np.int64)
        for batch in batches:
            totals += np.bincount(
                from_binary(batch["terms"], np.int32), minlength=vocab_size
            )
        yield pa.record_batch({"term": np.flatnonzero(totals), "n": totals[totals > 0]})

    term_totals = (
        counts.select("terms")
        .mapInArrow(count_partition, "term long, n long")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    doc_freqs = np.zeros(vocab_size, np.int64)
    doc_freqs[term_totals[0].to_numpy()] = term_totals[1].to_numpy()
    return doc_freqs


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of ``_count_terms`` rows into shards sized for one tree each."""
    for batch in batches:
        row_offsets = lengths_to_offsets(np.diff(_entry_offsets(batch)) + 1)[:-1]
        _, starts, sizes = np.unique(
            row_offsets // TREE_ENTRIES, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, sizes)


def _entry_offsets(rows: pa.RecordBatch) -> np.ndarray:
    return lengths_to_offsets(
        pc.binary_length(rows["terms"]).to_numpy() // np.int32().itemsize
    )


def _unpack_sparse_rows(rows: pa.RecordBatch) -> SparseRows:
    terms, counts = (from_binary(rows[name], np.int32) for name in ("terms", "counts"))
    return SparseRows(_entry_offsets(rows), terms, counts.astype(np.int64))


def _select_top_hits(hits: DataFrame, count: int) -> DataFrame:
    top_hits = top_per_key(
        hits, ["item_id"], [F.desc("score"), "doc_id"], count, "rank"
    )
    return top_hits.select("item_id", "rank", "doc_id", "score")
