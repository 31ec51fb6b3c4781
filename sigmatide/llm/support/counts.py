"""Counts 64-bit keys, such as words or n-grams, over a corpus, and sums a model's values for them per document."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmatide.llm.support.arrays import (
    SortedHashIndex,
    splitmix64,
    lengths_to_offsets,
    runs,
    segment_sums,
)
from sigmatide.llm.support.frames import collect_most_frequent, store
from sigmatide.llm.support.texts import map_blocks, select_texts

# Takes a block's texts and yields (keys, per-text offsets) in chunks of bounded size.
KeyExtractor = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]

MAX_KEYS_IN_TASK = 1 << 20
MAX_BROADCAST_KEYS = 1 << 21


def count_keys(
    documents: DataFrame, extract_keys: KeyExtractor, train_filter: Column
) -> DataFrame:
    """Count each ``key`` across all documents (``n``) and across those matching ``train_filter`` (``n_train``)."""

    def count_partition(blocks):
        partials = []
        for block, (keys, offsets) in (
            (block, chunk) for block in blocks for chunk in extract_keys(block["text"])
        ):
            is_train = np.repeat(
                block["learn"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            for train_weight, key_subset in ((1, keys[is_train]), (0, keys[~is_train])):
                unique_keys, counts = np.unique(key_subset, return_counts=True)
                partials.append((unique_keys, counts, train_weight * counts))
            if sum(len(partial[0]) for partial in partials[1:]) > MAX_KEYS_IN_TASK // 2:
                partials = [_merge_counts(partials)]
                if len(partials[0][0]) > MAX_KEYS_IN_TASK:
                    yield dict(zip(("key", "n", "n_train"), partials.pop()))
        if partials:
            yield dict(zip(("key", "n", "n_train"), _merge_counts(partials)))

    texts = select_texts(
        documents, F.coalesce(train_filter, F.lit(False)).alias("learn")
    )
    partial_counts = map_blocks(
        texts, count_partition, "key long, n long, n_train long"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("n_train").alias("n_train")
    )


def _merge_counts(partials: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    keys, *counts = map(np.concatenate, zip(*partials))
    order = np.argsort(keys, kind="stable")
    group_starts = runs(keys[order])[:-1]
    return keys[order[group_starts]], *(
        np.add.reduceat(count[order], group_starts) for count in counts
    )


def sum_by_document(
    documents: DataFrame, extract_keys: KeyExtractor, model: DataFrame
) -> DataFrame:
    """Return one row per ``doc_id`` with its key count, ``n_keys``, and each ``model`` value summed over its keys.

    ``model`` is a checkpointed table with every ``key`` in the documents, its count ``n`` and any number of value
    columns. The most frequent keys are broadcast as a sorted array of hashes. The remaining keys are looked up with a
    join, and are each too rare to cause skew.
    """
    value_cols = [column for column in model.columns if column not in ("key", "n")]
    frequent_keys, min_count = collect_most_frequent(model, MAX_BROADCAST_KEYS)
    hashes = splitmix64(frequent_keys["key"].to_numpy())
    order = np.argsort(hashes)
    padded_values = {
        name: np.append(frequent_keys[name].to_numpy()[order], 0.0)
        for name in value_cols
    }
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (hashes[order], padded_values)
    )

    def sum_partition(blocks):
        frequent_hashes, values = broadcast_model.value
        index = SortedHashIndex(frequent_hashes)
        for block in blocks:
            sums = dict.fromkeys(["n_keys", "n_rare", *value_cols], 0)
            rare_keys = []
            for keys, offsets in extract_keys(block["text"]):
                positions = index.find(splitmix64(keys))
                missing = np.flatnonzero(positions == len(frequent_hashes))
                rare_keys.append(keys[missing])
                sums["n_keys"] += np.diff(offsets)
                sums["n_rare"] += np.diff(np.searchsorted(missing, offsets))
                for name in value_cols:
                    sums[name] += segment_sums(values[name][positions], offsets)
            rare_keys_by_doc = pa.ListArray.from_arrays(
                lengths_to_offsets(sums.pop("n_rare")), np.concatenate(rare_keys)
            )
            yield {"doc_id": block["doc_id"], "rare": rare_keys_by_doc, **sums}

    schema = "doc_id long, n_keys long, rare array<long>, " + ", ".join(
        f"{name} double" for name in value_cols
    )
    sums = map_blocks(
        select_texts(documents, "doc_id"), sum_partition, schema
    ).dropDuplicates(["doc_id"])
    return (
        _add_rare_key_sums(sums, model.filter(F.col("n") < min_count), value_cols)
        if min_count > 1
        else sums.drop("rare")
    )


def _add_rare_key_sums(
    sums: DataFrame, rare_model: DataFrame, value_cols: list[str]
) -> DataFrame:
    sums = store(sums)
    rare_values = (
        sums.select("doc_id", F.explode("rare").alias("key"))
        .join(rare_model, "key")
        .select("doc_id", *value_cols)
    )
    combined = sums.drop("rare").unionByName(rare_values, allowMissingColumns=True)
    return combined.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ["n_keys", *value_cols])
    )
