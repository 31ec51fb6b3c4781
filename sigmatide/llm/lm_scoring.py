"""Scores documents with a byte-level context-tree model, and with a word unigram model as a baseline."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmatide.llm import context_tree
from sigmatide.llm.support.counts import count_keys, sum_by_document
from sigmatide.llm.support.frames import CheckpointManager, store
from sigmatide.llm.support.texts import byte_grams, concat_text_bytes, iter_word_chunks
from sigmatide.validation import require_columns, require_in_range

_END_TOKEN = 0


def score_bytes(
    documents: DataFrame, train_filter: Column, depth: int = 4
) -> DataFrame:
    """Return each ``doc_id`` with ``score``, its text's log10 probability, and its code length in ``bits_per_byte``.

    The model weights all contexts of up to ``depth`` bytes, with ASCII letters lowercased. It is trained on the
    documents where ``train_filter`` is true and then frozen. End of text is encoded as one extra byte, so a null or
    empty text also gets a score, and with no training data every byte costs 8 bits. Texts are never truncated. Rows
    with the same ``doc_id`` all contribute to training but produce one row, rows with a null ``doc_id`` are dropped,
    other columns are ignored, and empty input produces empty output.
    """
    require_columns(documents, "doc_id", "text")
    require_in_range("depth", depth, 2, 6)
    documents = documents.dropna(subset="doc_id")
    extract_ngrams = partial(byte_grams, order=depth + 1, lower=True)
    with CheckpointManager(documents.sparkSession) as checkpoints:
        model = context_tree.fit(
            checkpoints.spill(count_keys(documents, extract_ngrams, train_filter)),
            depth,
        )
    bits = F.col("bits")
    score_cols = (-math.log10(2) * bits).alias("score"), (bits / F.col("n_keys")).alias(
        "bits_per_byte"
    )
    return sum_by_document(documents, extract_ngrams, model).select(
        "doc_id", *score_cols
    )


def score_words(
    documents: DataFrame, train_filter: Column, smoothing: float = 0.1
) -> DataFrame:
    """Return each ``doc_id`` with ``base_score``, its log10 probability under a unigram model with additive smoothing.

    Tokens are the words, with ASCII letters lowercased, plus one end token. The result also includes the document's
    token count ``n_tokens``, the number seen in training ``n_known``, and the training set size ``train_tokens``. Null
    values and duplicate rows are handled as in ``score_bytes``.
    """
    require_columns(documents, "doc_id", "text")
    documents = documents.dropna(subset="doc_id")
    counts = store(count_keys(documents, _iter_word_keys, train_filter))
    is_known = F.col("n_train") > 0
    train_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("n_train"), F.lit(0)), F.count_if(is_known)
    ).first()
    probability = (F.col("n_train") + smoothing) / (
        train_tokens + smoothing * (vocab_size + 1)
    )
    model = counts.select(
        "key",
        "n",
        is_known.cast("double").alias("known"),
        F.log10(probability).alias("base_score"),
    )
    count_cols = F.col("n_keys").alias("n_tokens"), F.col("known").cast("long").alias(
        "n_known"
    )
    doc_totals = sum_by_document(documents, _iter_word_keys, model)
    return doc_totals.select(
        "doc_id",
        *count_cols,
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score"
    )


def _iter_word_keys(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for words in iter_word_chunks(*concat_text_bytes(texts, lower=True)):
        yield words.hashes().view(np.int64), words.offsets
    yield np.full(len(texts), _END_TOKEN), np.arange(len(texts) + 1)
