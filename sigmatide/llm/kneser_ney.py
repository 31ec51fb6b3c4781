"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) over byte n-grams, estimated with Spark.

A byte-level model needs no vocabulary, so no word is out of vocabulary or pruned and one model covers every script.
Scoring tasks hold the model as a sorted array of hashes; see ``support.counts`` for how it is partitioned when it is
too large to broadcast.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmatide.llm.support.counts import count_keys, sum_by_document
from sigmatide.llm.support.frames import CheckpointManager, store
from sigmatide.llm.support.texts import byte_grams
from sigmatide.validation import require_in_range

_ALPHABET_SIZE = 256
# Fallback discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


def compute_code_lengths(
    documents: DataFrame, order: int, train_filter: Column
) -> DataFrame:
    """Return the code length in ``bits`` per ``doc_id``, under a model trained on the rows matching ``train_filter``."""
    require_in_range("order", order, 2, 7)
    extract_ngrams = partial(byte_grams, order=order)
    with CheckpointManager(documents.sparkSession) as checkpoints:
        model = fit_ngram_model(
            checkpoints.spill(count_keys(documents, extract_ngrams, train_filter)),
            order,
        )
    return sum_by_document(documents, extract_ngrams, model).select("doc_id", "bits")


def fit_ngram_model(ngrams: DataFrame, order: int) -> DataFrame:
    """Fit the model to byte n-gram counts, given as the materialised output of ``count_keys``.

    Return a materialised table of ``key``, ``n`` and ``bits``, the code length of the n-gram's last byte.
    """
    with CheckpointManager(ngrams.sparkSession) as checkpoints:
        counts = checkpoints.spill(_compute_adjusted_counts(ngrams, order))
        weights = checkpoints.spill(_apply_discounts(counts, order))
        model = weights.filter(F.col("size") == 1).withColumn(
            "lower", F.lit(1 / _ALPHABET_SIZE)
        )
        probability = F.col("kept") + F.col("freed") * F.col("lower")
        for size in range(2, order + 1):
            lower_order = model.select(
                F.col("key").alias("suffix"), probability.alias("lower")
            )
            current_order = weights.filter(F.col("size") == size).withColumn(
                "suffix", F.shiftright("key", 8)
            )
            model = current_order.join(lower_order, "suffix")
        return store(model.select("key", "n", (-F.log2(probability)).alias("bits")))


def estimate_discounts(count_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the three discounts for one order from the number of its n-grams with counts 1 to 4."""
    if not all(count_of_counts):
        return _DEFAULT_DISCOUNTS
    n1, n2 = count_of_counts[:2]
    base_discount = n1 / (n1 + 2 * n2)
    discounts = tuple(
        k - (k + 1) * base_discount * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def _compute_adjusted_counts(ngrams: DataFrame, order: int) -> DataFrame:
    """Return the n-grams of every ``size`` with their adjusted ``count``.

    Below the highest order this is the continuation count: the number of distinct bytes seen before the n-gram.
    """
    key = F.col("key")
    seen = (F.col("n_train") > 0).cast("long").alias("seen")
    suffixes = (
        F.struct(
            F.lit(size).alias("size"),
            F.shiftright(key, 8 * (order - size)).alias("key"),
        )
        for size in range(2, order + 1)
    )
    distinct = (
        ngrams.select(F.inline(F.array(*suffixes)), seen)
        .groupBy("size", "key")
        .agg(F.max("seen").alias("seen"))
    )
    lower_orders = distinct.groupBy(
        (F.col("size") - 1).alias("size"), F.shiftright(key, 8).alias("key")
    )
    highest_order = ngrams.select(
        F.lit(order).alias("size"), "key", F.col("n_train").alias("count"), "n"
    )
    return highest_order.unionByName(
        lower_orders.agg(F.sum("seen").alias("count")), allowMissingColumns=True
    )


def _apply_discounts(counts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's discounted probability (``kept``) and its context's backoff weight (``freed``)."""
    count = F.col("count")
    low_count_rows = (
        counts.filter(count.between(1, 4))
        .groupBy("size", "count")
        .agg(F.count("*"))
        .collect()
    )
    count_of_counts = {(size, k): n_ngrams for size, k, n_ngrams in low_count_rows}
    discount_table = [
        [
            0.0,
            *estimate_discounts(
                [count_of_counts.get((size, k), 0) for k in range(1, 5)]
            ),
        ]
        for size in range(order + 1)
    ]
    discount = F.lit(discount_table)[F.col("size")][
        F.least(count, F.lit(3)).cast("int")
    ]
    context = (
        F.col("key")
        % F.lit([_ALPHABET_SIZE**size for size in range(order)])[F.col("size") - 1]
    )
    context_window = Window.partitionBy("size", "context")
    total = F.sum(count).over(context_window)
    discounted_prob = F.coalesce(F.try_divide(count - discount, total), F.lit(0.0))
    backoff_weight = F.coalesce(
        F.try_divide(F.sum(discount).over(context_window), total), F.lit(1.0)
    )
    return counts.withColumn("context", context).select(
        "size", "key", "n", discounted_prob.alias("kept"), backoff_weight.alias("freed")
    )
