"""Detect benchmark items in documents, whether copied verbatim or with different numbers, names and units."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigmatide.llm.support.arrays import (
    hash_windows,
    splitmix64,
    concat_ranges,
    segment_sums,
)
from sigmatide.llm.support.frames import (
    CheckpointManager,
    skew_aware_left_join,
    cache_per_worker,
    store,
)
from sigmatide.llm.support.memo import ExpansionCache
from sigmatide.llm.support.texts import map_blocks, select_texts
from sigmatide.llm.templates import (
    PRONOUN,
    TYPE_BITS,
    TokenizedBlock,
    iter_tokenizations,
    token_reader,
)
from sigmatide.operators.joins import join_in_shards
from sigmatide.validation import require_columns

# The Bloom filter that prunes most windows before the join grows with the benchmark, up to 32 MB.
MAX_FILTER_BITS = 28
# A window shared by more documents than this is a hot key, and its join is split across several tasks.
WINDOWS_PER_SHARD = 10_000
_WINDOW_SCHEMA = (
    "id long, template boolean, position long, hash long, slots array<long>"
)
_WINDOW_JOIN_KEYS = ["hash", "template"]


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a benchmark item has leaked.

    Only an item's distinctive windows of ``window`` tokens are matched: those found in at most ``max_sharing_items``
    items, which excludes common instructions, or its least shared windows if it has none. Matches must cover
    ``enough_tokens`` of their tokens or the fraction ``enough_share``, whichever is smaller. A template window needs
    at least ``min_fixed_words`` tokens that are not placeholders.

    An item shorter than ``window`` must match in full, and one shorter than ``min_template_tokens`` must match
    verbatim. Such a short item is treated as a common phrase rather than a leak if it occurs in more than
    ``common_share`` of all documents and in more than ``common_documents`` documents.
    """

    window: int = 8
    enough_tokens: int = 13
    enough_share: float = 0.8
    max_sharing_items: int = 20
    min_template_tokens: int = 5
    min_fixed_words: int = 2
    min_consistency: float = 0.8
    common_share: float = 0.01
    common_documents: int = 20


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per ``doc_id`` and leaked ``item_id``, with the item's ``coverage`` and a ``verbatim`` flag.

    Both inputs are tokenized literally and as templates, and their windows are joined on a hash. Aligned template
    windows count only if their slots are consistent: in at least ``min_consistency`` of the slots, values that are
    equal in the item must be equal in the document, and distinct values must stay distinct. Items that tokenize
    identically are deduplicated to the smallest id. Rows with a null id or no tokens match nothing.
    """
    require_columns(documents, "doc_id", "text")
    require_columns(benchmark, "item_id", "text")
    get_cache = cache_per_worker(documents.sparkSession, token_reader)
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("id")).dropna()
    with CheckpointManager(documents.sparkSession) as checkpoints:
        item_windows = checkpoints.spill(_extract_item_windows(items, get_cache, rules))
        target_windows = checkpoints.spill(
            _select_distinctive_windows(item_windows, rules, checkpoints)
        )
        count, widths = target_windows.agg(
            F.count("*"), F.collect_set(F.size("slots"))
        ).first()
        item_words = item_windows.filter("template").select(
            F.explode("symbols").alias("hash")
        )
        filters = _build_bloom_filter(target_windows, count), _build_bloom_filter(
            item_words, count
        )
        texts = select_texts(documents, F.col("doc_id").alias("id")).dropna()
        doc_windows = checkpoints.spill(
            _extract_candidate_windows(texts, filters, widths, get_cache, rules)
        )
        if min(widths, default=rules.window) < rules.window:
            target_windows = target_windows.join(
                _find_common_phrases(doc_windows, texts, rules),
                _WINDOW_JOIN_KEYS,
                "left_anti",
            )
        return store(_leaks(_join_matching_windows(doc_windows, target_windows), rules))


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag, plus ``n_items`` and max ``coverage`` from ``find_leaks``.

    Null or empty texts are never flagged, and nothing is flagged if the benchmark is empty. Texts of any length are
    searched in full. Rows with the same ``doc_id`` produce one result, rows with a null ``doc_id`` are dropped, other
    columns are ignored, and empty input produces empty output.
    """
    leaks_by_doc = find_leaks(documents, benchmark, rules).groupBy("doc_id")
    leak_stats = leaks_by_doc.agg(
        F.count("*").alias("n_items"), F.max("coverage").alias("coverage")
    )
    all_docs = (
        documents.select("doc_id")
        .dropna()
        .distinct()
        .join(leak_stats, "doc_id", "left")
        .fillna(0)
    )
    return all_docs.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "coverage"
    )


def _extract_item_windows(
    items: DataFrame, get_cache: Callable[[], ExpansionCache], rules: LeakRules
) -> DataFrame:
    """Return every item window with its ``symbols`` and ``whole``, a hash of the item's full token sequence."""

    def generate_windows(blocks):
        for block in blocks:
            for tokens in iter_tokenizations(block["text"], get_cache()):
                lengths = np.diff(tokens.offsets)
                widths = np.minimum(lengths, rules.window)
                min_length = rules.min_template_tokens * tokens.is_template
                item_hashes = segment_sums(
                    splitmix64(
                        tokens.symbols + splitmix64(concat_ranges(0, lengths))
                    ).view(np.int64),
                    tokens.offsets,
                )
                for width in np.unique(widths[lengths >= max(min_length, 1)]).tolist():
                    starts = concat_ranges(
                        tokens.offsets[:-1],
                        np.where(widths == width, lengths - width + 1, 0),
                    )
                    text_idx, starts = _find_valid_windows(tokens, width, starts, rules)
                    columns = _build_window_columns(
                        block["id"],
                        tokens,
                        width,
                        text_idx,
                        starts,
                        hash_windows(tokens.symbols, width),
                    )
                    yield columns | {
                        "whole": item_hashes[text_idx],
                        "symbols": _windows_to_list_array(
                            tokens.symbols, starts, width
                        ),
                    }

    return map_blocks(
        select_texts(items, "id"),
        generate_windows,
        f"{_WINDOW_SCHEMA}, whole long, symbols array<long>",
    )


def _select_distinctive_windows(
    item_windows: DataFrame, rules: LeakRules, checkpoints: CheckpointManager
) -> DataFrame:
    """Deduplicate items and return each one's distinctive windows, with the number of ``tokens`` they cover."""
    item_keys = ["id", "whole", "template"]
    canonical_items = item_windows.groupBy("whole", "template").agg(
        F.min("id").alias("id")
    )
    deduped = item_windows.drop("symbols").join(canonical_items, item_keys).distinct()
    item_counts = checkpoints.spill(
        deduped.groupBy("hash").agg(F.count_distinct("id").alias("n"))
    )
    by_item = Window.partitionBy(*item_keys)
    with_counts = skew_aware_left_join(
        deduped, item_counts, "hash", scatter_by="id"
    ).withColumn("least", F.min("n").over(by_item))
    distinctive = with_counts.filter(
        F.col("n") <= F.greatest("least", F.lit(rules.max_sharing_items))
    )
    new_tokens = F.least(
        F.size("slots"),
        F.col("position") - F.lag("position").over(by_item.orderBy("position")),
    )
    return distinctive.select(
        *_WINDOW_JOIN_KEYS,
        "id",
        "position",
        "slots",
        F.sum(new_tokens).over(by_item).alias("tokens"),
    )


def _extract_candidate_windows(
    texts: DataFrame,
    filters: tuple[np.ndarray, ...],
    widths: list[int],
    get_cache: Callable[[], ExpansionCache],
    rules: LeakRules,
) -> DataFrame:
    """Return the document windows that may match an item, using Bloom filters of the items' windows and words."""
    broadcast_filters = texts.sparkSession.sparkContext.broadcast(filters)

    def generate_windows(blocks):
        window_filter, word_filter = broadcast_filters.value
        for block in blocks:
            for tokens in iter_tokenizations(
                block["text"],
                get_cache(),
                lambda codes: _is_bloom_bit_set(word_filter, codes >> 32),
            ):
                for width in widths:
                    hashes = hash_windows(tokens.symbols, width)
                    starts = np.flatnonzero(_is_bloom_bit_set(window_filter, hashes))
                    starts = starts[
                        _is_bloom_bit_set(window_filter, hashes[starts] >> 32)
                    ]
                    yield _build_window_columns(
                        block["id"],
                        tokens,
                        width,
                        *_find_valid_windows(tokens, width, starts, rules),
                        hashes,
                    )

    return map_blocks(texts, generate_windows, _WINDOW_SCHEMA)


def _find_common_phrases(
    doc_windows: DataFrame, texts: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return the short items whose document frequency is too high for a match to indicate contamination."""
    max_doc_freq = max(
        rules.common_documents,
        rules.common_share * texts.select("id").distinct().count(),
    )
    doc_freqs = (
        doc_windows.filter(F.size("slots") < rules.window)
        .groupBy(*_WINDOW_JOIN_KEYS)
        .agg(F.count_distinct("id").alias("n"))
    )
    return doc_freqs.filter(F.col("n") > max_doc_freq)


def _find_valid_windows(
    tokens: TokenizedBlock, width: int, starts: np.ndarray, rules: LeakRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and starts of windows that lie within one text and have enough non-placeholder tokens."""
    text_idx = np.searchsorted(tokens.offsets, starts, side="right") - 1
    fixed_counts = (tokens.slots[starts[:, None] + np.arange(width)] == 0).sum(axis=1)
    is_valid = (starts + width <= tokens.offsets[text_idx + 1]) & (
        fixed_counts >= min(rules.min_fixed_words, width)
    )
    return text_idx[is_valid], starts[is_valid]


def _build_window_columns(
    ids: pa.Array,
    tokens: TokenizedBlock,
    width: int,
    text: np.ndarray,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> dict:
    return {
        "id": ids.take(text),
        "template": np.full(len(text), tokens.is_template),
        "position": starts - tokens.offsets[text],
        "hash": hashes[starts].view(np.int64),
        "slots": _windows_to_list_array(tokens.slots, starts, width),
    }


def _windows_to_list_array(
    values: np.ndarray, starts: np.ndarray, width: int
) -> pa.ListArray:
    flat = values[starts[:, None] + np.arange(width)].ravel().view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(0, len(flat) + 1, width, dtype=np.int32), flat
    )


def _build_bloom_filter(windows: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter as a byte array, setting one bit for each 32-bit half of every window's hash."""
    num_bits = 1 << min(count.bit_length() + 8, MAX_FILTER_BITS)
    halves = F.array("hash", F.shiftright("hash", 32))
    bits = windows.select(F.explode(halves).alias("half")).select(
        F.pmod("half", num_bits).cast("int").alias("bit")
    )
    bitmasks = (
        bits.groupBy(F.shiftright("bit", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bitset.view(np.uint8)


def _is_bloom_bit_set(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (
        bloom[hashes.view(np.int64) >> 3 & len(bloom) - 1]
        >> (hashes.astype(np.uint8) & 7)
        & 1
    ).view(bool)


def _join_matching_windows(
    doc_windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Join each ``doc`` window to every equal ``item`` window, sharding hot keys to handle skew."""
    docs = doc_windows.select(
        *_WINDOW_JOIN_KEYS, "id", F.struct("id", "position", "slots").alias("doc")
    )
    items = item_windows.select(
        *_WINDOW_JOIN_KEYS, F.struct("id", "position", "slots", "tokens").alias("item")
    )
    return join_in_shards(docs, items, _WINDOW_JOIN_KEYS, "id", WINDOWS_PER_SHARD)


def _leaks(matches: DataFrame, rules: LeakRules) -> DataFrame:
    """Align matching windows, check slot consistency, and return the document-item pairs with enough coverage."""
    pair_keys = "doc_id", "item_id", "template", "tokens"
    aligned = matches.select(
        F.col("doc.id").alias("doc_id"),
        F.col("item.id").alias("item_id"),
        "template",
        "item.tokens",
        "item.position",
        (F.col("doc.position") - F.col("item.position")).alias("shift"),
        "doc.slots",
        F.col("item.slots").alias("item_slots"),
    )
    # Repartition before exploding windows into tokens. All aggregations below reuse this single shuffle.
    aligned = aligned.repartition("doc_id", "item_id").select(
        "*", F.posexplode("item_slots").alias("step", "asked")
    )
    token_pos = (F.col("position") + F.col("step")).alias("token")
    doc_slot = F.get("slots", "step").alias("given")
    tokens = aligned.select(
        *pair_keys, "shift", token_pos, "asked", doc_slot
    ).distinct()

    is_slot = (F.col("asked") != 0) & (F.pmod("asked", 1 << TYPE_BITS) != PRONOUN)
    slot_cols = F.col("asked"), F.col("given"), F.xxhash64("asked", "given")
    n_item_values, n_doc_values, n_value_pairs = (
        F.size(F.collect_set(F.when(is_slot, col))) for col in slot_cols
    )
    consistency = 1 - F.try_divide(
        n_value_pairs - F.least(n_item_values, n_doc_values), F.count_if(is_slot)
    )
    alignments = tokens.groupBy(*pair_keys, "shift").agg(
        F.collect_list("token").alias("covered"),
        F.coalesce(consistency, F.lit(1.0)).alias("consistency"),
    )
    consistent = alignments.filter(
        F.col("consistency") >= rules.min_consistency
    ).groupBy(*pair_keys)
    overlaps = consistent.agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("covered")
    )
    is_leak = F.col("covered") >= F.least(
        F.lit(rules.enough_tokens), rules.enough_share * F.col("tokens")
    )
    coverage = F.max(F.col("covered") / F.col("tokens"))
    verbatim = F.bool_or(~F.col("template"))
    return (
        overlaps.filter(is_leak)
        .groupBy("doc_id", "item_id")
        .agg(coverage.alias("coverage"), verbatim.alias("verbatim"))
    )
