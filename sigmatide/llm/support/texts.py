"""Processes texts in size-bounded blocks, and extracts their words and byte n-grams."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sigmatide.llm.support.arrays import (
    sliding_uint64,
    hash_slices,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from sigmatide.validation import require_columns

BLOCK_BYTES = 1 << 20
# Words and n-grams use many times the memory of their source text, so long texts are processed in chunks of this size.
STRETCH_BYTES = 1 << 21
# This byte never occurs in UTF-8, so it can safely mark the start and end of a text.
TEXT_BOUNDARY = b"\xff"


def select_texts(
    df: DataFrame, *columns: str | Column, text: str = "text"
) -> DataFrame:
    """Select ``columns`` and ``text``, casting the text to UTF-8 bytes and replacing null texts with empty ones."""
    require_columns(
        df, text, *(column for column in columns if isinstance(column, str))
    )
    return df.select(*columns, F.coalesce(text, F.lit("")).cast("binary").alias("text"))


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``block_bytes`` of text. Individual texts are never split."""
    for batch in batches:
        text_starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(runs(text_starts // block_bytes)):
            yield batch.slice(start, end - start)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_blocks(
    texts: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition of a ``select_texts`` result. It takes blocks and yields dicts of columns."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(batches):
        for columns in func(split_into_blocks(batches, block_bytes)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return texts.mapInArrow(process_partition, schema)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def concat_text_bytes(
    texts: pa.Array, terminator: bytes = b"\n", lower: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each followed by ``terminator``, and return the bytes and offsets. ``lower`` is ASCII-only."""
    items = texts.to_pylist()
    data = terminator.join([*items, b""])
    offsets = lengths_to_offsets([len(item) + len(terminator) for item in items])
    return np.frombuffer(data.lower() if lower else data, np.uint8), offsets


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: 9 to 13, and 32."""
    return (data == 32) | (data - 9 < 5)


class ByteSlices(NamedTuple):
    """Byte strings ``data[start:end]`` in text order; ``offsets`` delimits the slices belonging to each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)

    def values(self) -> pa.Array:
        """Return the slices as an Arrow binary array, for exact comparisons that cannot risk hash collisions."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).take(
            np.arange(0, len(bounds) - 1, 2)
        )


def split_words(
    data: np.ndarray,
    text_offsets: np.ndarray,
    is_separator: Callable[[np.ndarray], np.ndarray] = is_space,
) -> ByteSlices:
    """Split the output of ``concat_text_bytes`` into words on separator bytes, ASCII whitespace by default."""
    bounds = np.flatnonzero(np.diff(is_separator(data), prepend=True))
    starts = bounds[::2].copy()
    ends = bounds[1::2].copy()
    return ByteSlices(data, starts, ends, np.searchsorted(starts, text_offsets))


def iter_word_chunks(
    data: np.ndarray, text_offsets: np.ndarray
) -> Iterator[ByteSlices]:
    """Apply ``split_words`` chunk by chunk. Each chunk ends on a word boundary and has offsets for all texts."""
    start = 0
    while start < len(data):
        end = (
            re.compile(rb"\s")
            .search(data, min(start + STRETCH_BYTES, len(data)) - 1)
            .end()
        )
        yield split_words(data[start:end], text_offsets - start)
        start = end


def byte_grams(
    texts: pa.Array, order: int, lower: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, chunk by chunk, the n-grams ending at each byte and end-of-text marker, and the per-text offsets.

    Each n-gram is packed into an integer with its earliest byte lowest. Texts are left-padded with boundary bytes.
    """
    data, offsets = concat_text_bytes(texts, TEXT_BOUNDARY * order, lower)
    padding_idx = concat_ranges(
        offsets[1:] - (order - 1), np.full(len(texts), order - 1)
    )
    offsets = offsets - (order - 1) * np.arange(len(offsets))
    for start in range(0, len(data), STRETCH_BYTES):
        chunk = np.append(
            data[np.arange(start - order + 1, start)],
            data[start : start + STRETCH_BYTES],
        )
        ngrams = sliding_uint64(chunk)[:-order] & np.uint64((1 << 8 * order) - 1)
        ngrams = np.delete(
            ngrams,
            padding_idx[padding_idx // STRETCH_BYTES == start // STRETCH_BYTES] - start,
        )
        yield ngrams.view(np.int64), offsets.clip(0, len(ngrams))
        offsets = offsets - len(ngrams)
