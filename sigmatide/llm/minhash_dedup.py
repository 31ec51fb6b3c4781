"""Clusters near-duplicate documents using circulant MinHash, LSH banding and exact verification of full shingle sets.

Documents with identical shingle sets share one representative. Each LSH bucket picks its most central member as its
pivot, and all buckets with the same pivot form one candidate group, so a set is shuffled about once rather than once
per band. Groups are verified in tiles of bounded size, each returning a spanning forest instead of all matching pairs.

A large group spans many tiles, with the pivot replicated to each. That alone connects a large cluster of
near-duplicates in linear time. For members that remain disconnected, an exact bound prunes the documents that cannot
have another match, and only the remaining outliers are compared with the other tiles.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmatide.llm.circulant import LshBanding, CirculantMinHasher
from sigmatide.llm.incidence import shingle_sets
from sigmatide.llm.support.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    runs,
)
from sigmatide.llm.support.components import find_roots
from sigmatide.llm.support.frames import (
    CheckpointManager,
    skew_aware_left_join,
    cache_per_worker,
    store,
)
from sigmatide.llm.support.texts import map_blocks, select_texts
from sigmatide.runtime import spread
from sigmatide.validation import require_in_range

SETS_PER_TILE = 256
SHINGLES_PER_TILE = 1 << 19

_PANEL_COLUMNS = 2048


def group_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 85,
    banding: LshBanding = LshBanding(),
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, ``component_id`` and ``kept``, true for a component's smallest id.

    A document's set holds its distinct shingles of ``width`` words, with ASCII letters lowercased; a shorter text is
    one shingle. Two documents match when their Jaccard similarity is at least ``percent``. There are no false
    positives. A match is missed with probability at most ``banding.miss_chance``, by default 3 in 10 million at 85%.

    A null text, or one without words, has an empty set, matches nothing and is kept. Texts are never truncated. Rows
    with the same ``doc_id`` are treated as duplicates and produce one row, rows with a null ``doc_id`` are dropped,
    other columns are ignored, and empty input produces empty output.
    """
    require_in_range("width", width, 1)
    require_in_range("percent", percent, 1, 100)
    texts = select_texts(documents, "doc_id").dropna()
    with CheckpointManager(documents.sparkSession) as checkpoints:
        signatures = checkpoints.spill(_compute_signatures(texts, width, banding))
        distinct_sets = signatures.filter(F.col("n_shingles") > 0).groupBy(
            "digest", "n_shingles", "buckets"
        )
        distinct_sets = checkpoints.spill(
            distinct_sets.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
        )
        members = checkpoints.spill(
            _attach_shingle_sets(
                _build_candidate_groups(distinct_sets, checkpoints), texts, width
            )
        )

        is_pivot = F.col("doc_id") == F.col("pivot")
        tile_ids = F.when(is_pivot, _tile_indices(F.col("tiles"))).otherwise(
            F.array(_hash_to_tile(F.col("tiles")))
        )
        group_members = members.select("doc_id", "shingles", F.inline("circles"))
        roots = find_roots(
            _verify(group_members.withColumn("tile", F.explode(tile_ids)), percent)
        )
        roots = _link_across_tiles(
            group_members.filter(F.col("tiles") > 1), roots, percent, checkpoints
        )

        labels = _attach_roots(distinct_sets, roots).filter(
            (F.col("n") > 1) | (F.col("root") != F.col("doc_id"))
        )
        doc_digests = signatures.select("doc_id", "n_shingles", "digest").distinct()
        labelled = skew_aware_left_join(
            doc_digests,
            checkpoints.spill(labels.select("digest", "n", "root")),
            "digest",
            scatter_by="doc_id",
        )
        components = labelled.select(
            "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
        )
        return store(
            components.withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def _compute_signatures(texts: DataFrame, width: int, banding: LshBanding) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, shingle set ``digest`` and LSH ``buckets``."""
    get_hasher = cache_per_worker(
        texts.sparkSession, lambda: CirculantMinHasher(banding)
    )

    def hash_blocks(blocks):
        for block in blocks:
            shingles, offsets = shingle_sets(block["text"], width)
            digests = [
                hashlib.blake2b(shingles[a:b], digest_size=16).digest()
                for a, b in pairwise(offsets.tolist())
            ]
            buckets = get_hasher().buckets(shingles, offsets)
            bucket_lists = pa.ListArray.from_arrays(
                np.arange(len(offsets)) * banding.bands, buckets.ravel()
            )
            yield {
                "doc_id": block["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": digests,
                "buckets": bucket_lists,
            }

    return map_blocks(
        texts,
        hash_blocks,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _build_candidate_groups(
    distinct_sets: DataFrame, checkpoints: CheckpointManager
) -> DataFrame:
    """Return each ``doc_id`` that shares a bucket, with each of its groups' ``pivot`` and tile count in ``circles``."""
    entries = distinct_sets.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = checkpoints.spill(
        entries.groupBy("bucket").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    )
    collisions = skew_aware_left_join(
        entries, bucket_sizes, "bucket", scatter_by="doc_id"
    ).dropna(subset="n")
    collisions = checkpoints.spill(
        collisions.withColumn(
            "company", F.sum("n").over(Window.partitionBy("doc_id"))
        ).drop("n")
    )

    most_central_doc = F.max(F.struct("company", "doc_id"))["doc_id"].alias("pivot")
    pivots = checkpoints.spill(
        collisions.groupBy("bucket").agg(F.count("*").alias("n"), most_central_doc)
    )
    members = skew_aware_left_join(
        collisions, pivots, "bucket", scatter_by="doc_id"
    ).select("pivot", "doc_id", "n_shingles")
    members = checkpoints.spill(members.distinct())

    tile_counts = members.groupBy("pivot").agg(
        F.count("*").alias("n"),
        _required_tile_count(F.col("n_shingles")).alias("tiles"),
    )
    with_tile_counts = skew_aware_left_join(
        members, checkpoints.spill(tile_counts), "pivot", scatter_by="doc_id"
    )
    return with_tile_counts.groupBy("doc_id").agg(
        F.collect_list(F.struct("pivot", "tiles")).alias("circles")
    )


def _attach_shingle_sets(members: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Add each member's ``shingles``. They are larger than the text, so they are built only for candidate documents."""

    def shingle_blocks(blocks):
        for block in blocks:
            shingles, offsets = shingle_sets(block["text"], width)
            sets = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
            yield {
                "doc_id": block["doc_id"],
                "circles": block["circles"],
                "shingles": sets,
            }

    schema = "doc_id long, circles array<struct<pivot: long, tiles: long>>, shingles array<long>"
    return map_blocks(
        texts.dropDuplicates(["doc_id"]).join(members, "doc_id"), shingle_blocks, schema
    )


def _link_across_tiles(
    multi_tile_members: DataFrame,
    roots: DataFrame,
    percent: int,
    checkpoints: CheckpointManager,
) -> DataFrame:
    """Return ``roots`` updated with the matches between different tiles of the same group."""
    members = checkpoints.spill(
        _attach_roots(multi_tile_members.select("pivot", "doc_id"), roots)
    )
    members = checkpoints.spill(_filter_unresolved_groups(members, checkpoints))
    if members.isEmpty():
        return roots
    sets = multi_tile_members.select(
        "doc_id", F.size("shingles").cast("long").alias("n_shingles"), "shingles"
    )
    sets = checkpoints.spill(
        sets.dropDuplicates(["doc_id"]).join(
            members.select("doc_id", "root").distinct(), "doc_id"
        )
    )
    candidates = members.drop("is_stray").join(
        _filter_linkable_sets(sets, percent, checkpoints), "doc_id"
    )
    members = checkpoints.spill(
        _filter_unresolved_groups(checkpoints.spill(candidates), checkpoints)
    )
    if members.isEmpty():
        return roots

    is_outlier = F.col("is_stray")
    size = F.col("n_shingles")
    tile_count_cols = _required_tile_count(F.when(is_outlier, size)).alias(
        "strays"
    ), _required_tile_count(F.when(~is_outlier, size)).alias("others")
    tile_counts = checkpoints.spill(
        members.groupBy("pivot").agg(F.count("*").alias("n"), *tile_count_cols)
    )
    outlier_tiles = F.col("strays")
    main_tiles = F.col("others")
    own_tile = F.when(is_outlier, _hash_to_tile(outlier_tiles)).otherwise(
        outlier_tiles + _hash_to_tile(main_tiles)
    )
    member_sets = skew_aware_left_join(
        members, tile_counts, "pivot", scatter_by="doc_id"
    ).join(sets.select("doc_id", "shingles"), "doc_id")
    replicated = member_sets.withColumn(
        "met",
        F.explode(
            _tile_indices(outlier_tiles + F.when(is_outlier, main_tiles).otherwise(0))
        ),
    )
    edges = _verify(
        replicated.withColumn(
            "tile", F.struct(F.least(own_tile, "met"), F.greatest(own_tile, "met"))
        ),
        percent,
    )
    return find_roots(roots.union(edges))


def _filter_unresolved_groups(
    members: DataFrame, checkpoints: CheckpointManager
) -> DataFrame:
    """Return the members of groups with multiple roots; ``is_stray`` flags those outside the largest component."""
    component_sizes = members.groupBy("pivot", "root").count()
    largest_root = F.max(F.struct("count", "root"))["root"].alias("largest")
    group_stats = component_sizes.groupBy("pivot").agg(
        F.sum("count").alias("n"), F.count("*").alias("parts"), largest_root
    )
    unresolved = skew_aware_left_join(
        members, checkpoints.spill(group_stats), "pivot", scatter_by="doc_id"
    ).filter(F.col("parts") > 1)
    return unresolved.select(
        *members.columns, (F.col("root") != F.col("largest")).alias("is_stray")
    )


def _filter_linkable_sets(
    sets: DataFrame, percent: int, checkpoints: CheckpointManager
) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` of the sets that could still match a set in another component.

    The overlap of two sets is limited to their rarest shared shingle and the more frequent ones. For each shingle that
    could be that rarest one, this gives an upper bound, ``reach``, on the size of a matching set (Xiao et al. 2008).
    """
    postings = sets.select(
        "doc_id", "root", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shingle_counts = checkpoints.spill(
        postings.groupBy("shingle").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    )
    shared_shingles = skew_aware_left_join(
        postings, shingle_counts, "shingle", scatter_by="doc_id"
    ).dropna(subset="n")
    max_overlap = (
        F.row_number()
        .over(Window.partitionBy("doc_id").orderBy(F.desc("n"), "shingle"))
        .cast("long")
    )
    prefix_shingles = shared_shingles.withColumn("overlap", max_overlap).filter(
        100 * F.col("overlap") >= percent * F.col("n_shingles")
    )
    max_match_size = F.expr(f"{100 + percent} * overlap div {percent} - n_shingles")
    prefix_shingles = checkpoints.spill(
        prefix_shingles.select(*postings.columns, max_match_size.alias("reach"))
    )
    shingle_stats = prefix_shingles.groupBy("shingle").agg(
        F.count("*").alias("n"),
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("farthest"),
        (F.min("root") < F.max("root")).alias("is_divided"),
    )
    with_stats = skew_aware_left_join(
        prefix_shingles,
        checkpoints.spill(shingle_stats),
        "shingle",
        scatter_by="doc_id",
    )
    linkable = with_stats.filter(
        "is_divided AND smallest <= reach AND n_shingles <= farthest"
    )
    return linkable.select("doc_id", "n_shingles").distinct()


def _verify(placed: DataFrame, percent: int) -> DataFrame:
    """Map each ``doc_id`` to a smaller ``leader`` connected to it by verified matches within a pivot's ``tile``."""

    def find_tile_components(tile: pa.Table) -> pa.Table:
        doc_ids = tile["doc_id"].to_numpy()
        intersections = pairwise_intersection_sizes(tile["shingles"].combine_chunks())
        sizes = intersections.diagonal()
        adjacency = 100 * intersections >= percent * (
            sizes[:, None] + sizes - intersections
        )
        labels = doc_ids
        while (
            (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
            < labels
        ).any():
            labels = min_labels
        return pa.table(
            {"doc_id": doc_ids[labels < doc_ids], "leader": labels[labels < doc_ids]}
        )

    tiles = spread(
        placed.select("pivot", "tile", "doc_id", "shingles"), "pivot", "tile"
    ).groupBy("pivot", "tile")
    return tiles.applyInArrow(find_tile_components, "doc_id long, leader long")


def pairwise_intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, with each set's own size on the diagonal."""
    sizes = sets.value_lengths().to_numpy()
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles, kind="stable")
    set_ids = offsets_to_segment_ids(lengths_to_offsets(sizes))[order]
    run_offsets = runs(shingles[order])
    shared_runs = np.flatnonzero(np.diff(run_offsets) > 1)
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(shared_runs), _PANEL_COLUMNS):
        panel_runs = shared_runs[start : start + _PANEL_COLUMNS]
        counts = run_offsets[panel_runs + 1] - run_offsets[panel_runs]
        panel = np.zeros((len(sets), len(panel_runs)), np.float32)
        panel[
            set_ids[concat_ranges(run_offsets[panel_runs], counts)],
            offsets_to_segment_ids(lengths_to_offsets(counts)),
        ] = 1
        intersections += (panel @ panel.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections


def _attach_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("root", F.coalesce("root", "doc_id"))


def _required_tile_count(size: Column) -> Column:
    """Return an aggregate expression for the number of tiles needed by sets of these sizes, ignoring nulls."""
    tile_count = F.ceil(
        F.greatest(F.count(size) / SETS_PER_TILE, F.sum(size) / SHINGLES_PER_TILE)
    )
    return F.least(tile_count, F.count(size))


def _hash_to_tile(tile_count: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), tile_count)


def _tile_indices(tile_count: Column) -> Column:
    return F.sequence(F.lit(0), tile_count - 1)
