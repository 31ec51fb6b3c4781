"""Stores a tokenised corpus as wavelet matrices, which can be read in full or queried without decoding.

A shard is a single-row, Zstandard-compressed Parquet file holding consecutive documents in ascending ``doc_id`` order,
their token offsets, and the matrix. Spark writes the files, so any storage it supports works, and failed tasks leave
no partial output.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmatide.llm.support.arrays import lengths_to_offsets, runs, to_binary
from sigmatide.llm.support.encoding import TOKEN_ID_DTYPE, make_encoder_provider
from sigmatide.llm.support.frames import exclusive_prefix_sum
from sigmatide.llm.support.texts import (
    BLOCK_BYTES,
    ddl_to_arrow_schema,
    map_blocks,
    select_texts,
)
from sigmatide.llm.wavelet import WaveletMatrix
from sigmatide.validation import require_in_range

SHARD_TOKENS = 1 << 21
_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "compression": "zstd",
    "parquet.enable.dictionary": False,
}
_SHARD_SCHEMA = (
    "first_doc_id long, last_doc_id long, n_tokens long, doc_ids array<long>, offsets array<long>,"
    " alphabet binary, planes array<binary>"
)


def write_shards(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode each document, append ``end_id``, and write shards of about ``shard_tokens`` tokens to a new ``path``.

    File names sort in document order. Documents are never split across shards, and a null or empty text encodes to
    just ``end_id``. Rows are deduplicated by ``doc_id``, assuming duplicates are identical, and rows with a null
    ``doc_id`` are dropped. Other columns are ignored, and empty input produces no shards.
    """
    require_in_range("shard_tokens", shard_tokens, 1)
    get_encoder = make_encoder_provider(documents.sparkSession, tokenizer_path)

    def build_shards(blocks):
        parts = []
        for block in _deduplicate_sorted_blocks(blocks):
            token_ids, offsets = get_encoder().encode(block["text"], end_id)
            parts.append((block["doc_id"].to_numpy(), np.diff(offsets), token_ids))
            if sum(len(part[2]) for part in parts) >= shard_tokens:
                yield _build_shard(parts)
                parts = []
        if parts:
            yield _build_shard(parts)

    sorted_df = select_texts(documents, "doc_id").dropna().orderBy("doc_id")
    shards = map_blocks(
        sorted_df, build_shards, _SHARD_SCHEMA, min(BLOCK_BYTES, shard_tokens)
    )
    shards.write.options(**_WRITE_OPTIONS).parquet(path)


def _deduplicate_sorted_blocks(blocks):
    """Drop duplicate ``doc_id`` rows within and across blocks, which must be sorted by ``doc_id``."""
    last_doc_id = None
    for block in blocks:
        doc_ids = block["doc_id"].to_numpy()
        unique_idx = runs(doc_ids)[int(doc_ids[0] == last_doc_id) : -1]
        last_doc_id = doc_ids[-1]
        if len(unique_idx):
            yield block if len(unique_idx) == len(block) else block.take(unique_idx)


def _build_shard(parts: list[tuple[np.ndarray, ...]]) -> dict:
    doc_ids, lengths, token_ids = map(np.concatenate, zip(*parts))
    matrix = WaveletMatrix.build(token_ids)
    row = {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_tokens": len(token_ids),
    }
    row |= {"doc_ids": doc_ids.astype(np.int64), "offsets": lengths_to_offsets(lengths)}
    row |= {"alphabet": matrix.alphabet.tobytes(), "planes": matrix.planes}
    return {name: [value] for name, value in row.items()}


class TokenShards:
    """Reads and queries the shards in a directory. Each query is a Spark job that processes shards on the executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)

    def index(self) -> DataFrame:
        """Return each ``doc_id`` with its global token offset ``start`` and ``n_tokens``. Reads no bit-planes."""
        shard_offsets = exclusive_prefix_sum(self._shards, "first_doc_id", "n_tokens")
        shards = self._shards.select("first_doc_id", "doc_ids", "offsets").join(
            shard_offsets, "first_doc_id"
        )
        exploded_df = shards.select(
            "before", "offsets", F.posexplode("doc_ids").alias("place", "doc_id")
        )
        start, end = (F.get("offsets", F.col("place") + step) for step in (0, 1))
        return exploded_df.select(
            "doc_id",
            (F.col("before") + start).alias("start"),
            (end - start).alias("n_tokens"),
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its token ``ids``, packed as little-endian unsigned 32-bit integers."""

        def decode_shard(matrix, doc_ids, offsets):
            return {"doc_id": doc_ids, "ids": to_binary(matrix.decode(), offsets)}

        return _map_shards(self._shards, decode_shard, "doc_id long, ids binary")

    def span(self, doc_id: int, start: int, stop: int) -> DataFrame:
        """Return a document's ``token`` at each ``position`` in ``[start, stop)``. Reads one shard."""

        def read_span(matrix, doc_ids, offsets):
            doc_idx = np.searchsorted(doc_ids, doc_id)
            positions = np.arange(
                max(start, 0), min(stop, offsets[doc_idx + 1] - offsets[doc_idx])
            )
            return {
                "position": positions,
                "token": matrix.access(offsets[doc_idx] + positions),
            }

        in_range = (F.col("first_doc_id") <= doc_id) & (F.col("last_doc_id") >= doc_id)
        matching_shard = self._shards.filter(
            in_range & F.array_contains("doc_ids", doc_id)
        )
        return _map_shards(matching_shard, read_span, "position long, token long")

    def count(self, token: int) -> DataFrame:
        """Return each ``doc_id`` that contains ``token``, with its occurrence count ``n``."""

        def count_occurrences(matrix, doc_ids, offsets):
            counts = np.diff(matrix.rank(token, offsets))
            return {"doc_id": doc_ids[counts > 0], "n": counts[counts > 0]}

        return _map_shards(self._shards, count_occurrences, "doc_id long, n long")

    def occurrences(self, token: int) -> DataFrame:
        """Return every occurrence of ``token`` as a ``doc_id`` and a ``position`` within that document."""

        def find_occurrences(matrix, doc_ids, offsets):
            positions = matrix.occurrences(token)
            doc_idx = np.searchsorted(offsets, positions, side="right") - 1
            return {
                "doc_id": doc_ids[doc_idx],
                "position": positions - offsets[doc_idx],
            }

        return _map_shards(self._shards, find_occurrences, "doc_id long, position long")


def _map_shards(
    shards: DataFrame,
    shard_fn: Callable[[WaveletMatrix, np.ndarray, np.ndarray], dict],
    schema: str,
):
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches) -> Iterator:
        for batch in batches:
            for row_idx in range(len(batch)):
                (shard,) = batch.slice(row_idx, 1).to_pylist()
                matrix = WaveletMatrix(
                    shard["n_tokens"],
                    np.frombuffer(shard["alphabet"], TOKEN_ID_DTYPE),
                    shard["planes"],
                )
                columns = shard_fn(
                    matrix, np.array(shard["doc_ids"]), np.array(shard["offsets"])
                )
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return shards.mapInArrow(process_batches, schema)
