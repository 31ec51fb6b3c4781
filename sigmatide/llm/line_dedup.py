"""Removes exact and near-duplicate lines across a corpus, using only DataFrame operations.

Lines whose MinHash signatures match in a band share an LSH bucket. Every bucket member is verified against the bucket's
pivot, its most frequent line, and union-find merges the matches. Members still in different components are then
verified pairwise, so no match within a bucket is missed, while a cluster of near-duplicates takes only linear work.
"""

import random
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmatide.llm.support.components import find_roots
from sigmatide.llm.support.frames import (
    HOT_KEY_ROWS,
    CheckpointManager,
    skew_aware_left_join,
    deduplicate_by_doc_id,
    store,
)
from sigmatide.runtime import spread
from sigmatide.validation import require_columns, require_in_range

MEMBERS_PER_TILE = 128
# Up to this many outliers per pivot are compared directly with all its members, which bounds the comparisons per line.
MAX_PLAIN_STRAYS = 1024

# UTF-32 is fixed-width, so a shingle can be sliced by offset without scanning the line.
_BYTES_PER_CHAR = 4
# Hashing several shingles per row avoids most aggregation buffer updates.
_SHINGLES_PER_ROW = 16


@dataclass(frozen=True)
class LineSimilarity:
    """Lines match when their sets of ``shingle``-character substrings have a Jaccard similarity of ``percent`` or more.

    Eight bands of three rows give 99.7% recall at 80% similarity, and 99.95% at 85%.
    """

    shingle: int = 10
    percent: int = 80
    bands: int = 8
    rows: int = 3

    def __post_init__(self):
        require_in_range("shingle", self.shingle, 1)
        require_in_range("percent", self.percent, 1, 100)
        require_in_range("bands", self.bands, 1, 63)
        require_in_range("rows", self.rows, 1)

    def holds(
        self, intersection_size: Column, size: Column, other_size: Column
    ) -> Column:
        return (100 + self.percent) * intersection_size.cast("long") >= self.percent * (
            size.cast("long") + other_size
        )


def drop_similar_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove the lines found by ``find_redundant_lines`` from ``text`` and add their count as ``n_removed``.

    A null text stays null, and a text with all its lines removed becomes empty. Lines and texts are never truncated.
    Rows with the same ``doc_id`` are treated as one document: they are not matched against each other and produce one
    row. Rows with a null ``doc_id`` are dropped. Other columns are preserved, but an existing ``n_removed`` is
    overwritten. Empty input produces empty output.
    """
    redundant_lines = find_redundant_lines(documents, similarity)
    removed_positions = store(
        redundant_lines.groupBy("doc_id").agg(F.collect_list("position").alias("gone"))
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "gone"
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    joined = deduplicate_by_doc_id(documents).join(removed_positions, "doc_id", "left")
    text = F.when(
        F.col("gone").isNotNull(),
        _bind_once(F.split("document.text", "\n"), join_remaining_lines),
    )
    document = F.col("document").withField("text", F.coalesce(text, "document.text"))
    document = document.withField(
        "n_removed", F.coalesce(F.array_size("gone"), F.lit(0)).cast("long")
    )
    return joined.select(document.alias("document")).select("document.*")


def find_redundant_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return the ``doc_id`` and zero-based ``position`` of all but the first line in each component of similar lines.

    Lines are ordered by ``doc_id``, then position. A line shorter than a shingle counts as one shingle, whitespace-only
    lines are never redundant, and lines and shingles are identified by 64-bit hashes.
    """
    require_columns(documents, "doc_id", "text")
    all_lines = documents.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("position", "text")
    ).dropna()
    has_content = (F.ascii("text") > ord(" ")) | F.col("text").rlike(r"\S")
    lines = all_lines.filter(has_content).withColumn("line", F.xxhash64("text"))
    with CheckpointManager(documents.sparkSession) as checkpoints:
        signatures = checkpoints.spill(_compute_band_keys(lines, similarity))
        band_keys = signatures.drop("doc_id", "position")
        distinct_lines = checkpoints.spill(
            band_keys.groupBy(*band_keys.columns).agg(F.count("*").alias("n"))
        )
        roots = _find_line_components(lines, distinct_lines, similarity, checkpoints)

        line_roots = roots.select(
            F.explode(F.array("node", "root")).alias("line"), "root"
        )
        duplicates = line_roots.unionByName(
            distinct_lines.select("line", "n").filter(F.col("n") > 1),
            allowMissingColumns=True,
        )
        group_id = F.coalesce(F.min("root"), "line").alias("group")
        groups = checkpoints.spill(
            duplicates.groupBy("line").agg(F.max("n").alias("n"), group_id)
        )
        occurrences = skew_aware_left_join(
            signatures.select("doc_id", "position", "line"),
            groups,
            "line",
            scatter_by="doc_id",
        )
        occurrences = store(
            occurrences.filter(F.col("group").isNotNull()).select(
                "group", "doc_id", "position"
            )
        )
    location = F.struct("doc_id", "position")
    first_occurrences = store(
        occurrences.groupBy("group").agg(
            F.count("*").alias("n"), F.min(location).alias("first")
        )
    )
    redundant = skew_aware_left_join(
        occurrences, first_occurrences, "group", scatter_by="doc_id"
    ).filter(location != F.col("first"))
    return redundant.select("doc_id", "position")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated once. Inside a lambda, Spark would copy or recompute it per element."""
    return F.transform(F.array(value), func)[0]


def _encode_utf32(text: str) -> Column:
    return F.encode(text, "UTF-32")


def _last_shingle_position(
    encoded_text: Column | str, similarity: LineSimilarity
) -> Column:
    """Return the one-based byte position at which a line's last shingle starts."""
    return F.greatest(
        F.length(encoded_text) - _BYTES_PER_CHAR * similarity.shingle + 1, F.lit(1)
    )


def _compute_band_keys(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each line's location and hash, with one bucket key column per LSH band."""
    key_cols = ("doc_id", "position", "line")
    shingle_bytes = _BYTES_PER_CHAR * similarity.shingle
    stride = _BYTES_PER_CHAR * _SHINGLES_PER_ROW
    encoded = lines.select(*key_cols, _encode_utf32("text").alias("characters"))
    encoded = encoded.withColumn(
        "last", _last_shingle_position("characters", similarity)
    )
    chunks = encoded.withColumn(
        "start", F.explode_outer(F.sequence(F.lit(1), "last", F.lit(stride)))
    )
    starts = (
        F.least(F.col("start") + offset, "last")
        for offset in range(0, stride, _BYTES_PER_CHAR)
    )
    hashes = {
        f"hash_{i}": F.hash(F.substring("characters", start, shingle_bytes))
        for i, start in enumerate(starts)
    }

    # XOR with a mask permutes the hashes, so each mask yields its own MinHash value.
    masks = random.Random(0).sample(
        range(-(2**31), 2**31), similarity.bands * similarity.rows
    )
    minhashes = [
        F.expr(f"min(least({', '.join(f'{name} ^ {mask}' for name in hashes)}))")
        for mask in masks
    ]
    band_keys = (
        F.xxhash64(F.lit(band), *minhashes[band :: similarity.bands])
        for band in range(similarity.bands)
    )
    band_cols = (bucket.alias(f"band_{band}") for band, bucket in enumerate(band_keys))
    return chunks.withColumns(hashes).groupBy(*key_cols).agg(*band_cols)


def _find_candidate_pairs(
    distinct_lines: DataFrame,
    similarity: LineSimilarity,
    checkpoints: CheckpointManager,
) -> DataFrame:
    """Pair each ``line`` with the ``pivot`` of each of its buckets; ``bands`` is a bitmask of their shared buckets."""
    buckets = F.array(*(f"band_{band}" for band in range(similarity.bands)))
    members = distinct_lines.select(
        "line",
        F.col("n").alias("copies"),
        F.posexplode(buckets).alias("band", "bucket"),
    )
    # Nearly all buckets hold a single line, so shuffle only the bucket keys to find those with more.
    shared_buckets = checkpoints.spill(
        members.groupBy("bucket").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    )
    members = checkpoints.spill(
        skew_aware_left_join(
            members, shared_buckets, "bucket", scatter_by="line"
        ).filter(F.col("n").isNotNull())
    )
    most_frequent_line = F.max_by(
        "line", F.col("copies") + F.col("line") / 2.0**65
    ).alias("pivot")
    pivots = checkpoints.spill(members.groupBy("bucket", "n").agg(most_frequent_line))
    pairs = skew_aware_left_join(members.drop("n"), pivots, "bucket", scatter_by="line")
    pairs = pairs.filter(F.col("line") != F.col("pivot")).groupBy("pivot", "line")
    return checkpoints.spill(
        pairs.agg(F.bit_or(F.expr("shiftleft(1L, band)")).alias("bands"))
    )


def _find_line_components(
    lines: DataFrame,
    distinct_lines: DataFrame,
    similarity: LineSimilarity,
    checkpoints: CheckpointManager,
) -> DataFrame:
    """Verify the lines that share a bucket and return their connected components, as given by ``find_roots``."""
    candidates = _find_candidate_pairs(distinct_lines, similarity, checkpoints)
    endpoints = candidates.select(
        F.posexplode(F.array("line", "pivot")).alias("is_pivot", "line")
    )
    hot_lines = distinct_lines.select("line", "n").filter(F.col("n") >= HOT_KEY_ROWS)
    line_stats = endpoints.unionByName(hot_lines, allowMissingColumns=True).groupBy(
        "line"
    )
    line_stats = checkpoints.spill(
        line_stats.agg(F.sum("is_pivot").alias("members"), F.max("n").alias("n"))
    )
    lines_with_stats = skew_aware_left_join(
        lines.select("doc_id", "line", "text"), line_stats, "line", scatter_by="doc_id"
    )
    texts = checkpoints.spill(
        lines_with_stats.filter(F.col("members").isNotNull())
        .select("line", "text", "members")
        .distinct()
    )

    multi_tile_pivots = (
        line_stats.filter(F.col("members") > MEMBERS_PER_TILE)
        .select("line", "members")
        .toDF("pivot", "n")
    )
    members = checkpoints.spill(
        _diff_against_pivots(
            skew_aware_left_join(
                candidates, multi_tile_pivots, "pivot", scatter_by="line"
            ),
            texts,
            similarity,
        )
    )
    matches_pivot = similarity.holds(
        F.col("pivot_size") - F.size("lacking"), F.col("size"), F.col("pivot_size")
    )
    roots = find_roots(members.filter(matches_pivot).select("pivot", "line"))
    extra_edges = checkpoints.spill(
        _link_bucket_members(members, roots, similarity, checkpoints)
    )
    return roots if extra_edges.isEmpty() else find_roots(roots.union(extra_edges))


def _diff_against_pivots(
    candidates: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Diff each candidate against its pivot: ``lacking`` holds pivot-only shingles, ``extra`` candidate-only ones.

    A pivot is shingled once per tile of its members. If they span more than one tile, ``candidates`` must carry the
    pivot's member count as ``n``.
    """

    def hash_shingles(encoded_text: Column) -> Column:
        starts = F.sequence(
            F.lit(1),
            _last_shingle_position(encoded_text, similarity),
            F.lit(_BYTES_PER_CHAR),
        )
        shingle_bytes = _BYTES_PER_CHAR * similarity.shingle
        return F.transform(
            starts,
            lambda start: F.xxhash64(F.substring(encoded_text, start, shingle_bytes)),
        )

    def extract_shingles(text: str) -> Column:
        return _bind_once(_encode_utf32(text), hash_shingles)

    tile_count = F.ceil(F.coalesce("n", F.lit(1)) / MEMBERS_PER_TILE)
    members = candidates.withColumn("tile", F.pmod("line", tile_count)).join(
        texts.drop("members"), "line"
    )
    pivots = texts.filter(F.col("members") > 0).toDF("pivot", "text", "n")
    pivots = spread(
        pivots.withColumn("tile", F.explode(F.sequence(F.lit(0), tile_count - 1))),
        "pivot",
        "tile",
    )
    pivot_shingles = pivots.select(
        "pivot", "tile", F.array_distinct(extract_shingles("text")).alias("base")
    )
    shingled = (
        members.hint("merge")
        .join(pivot_shingles, ["pivot", "tile"])
        .withColumn("own", extract_shingles("text"))
    )
    diff_cols = {
        "lacking": F.array_except("base", "own"),
        "extra": F.array_except("own", "base"),
    }
    diffs = shingled.withColumns({"pivot_size": F.size("base"), **diff_cols})
    size = F.col("pivot_size") - F.size("lacking") + F.size("extra")
    return diffs.select(
        "pivot", "line", "bands", "pivot_size", size.alias("size"), "lacking", "extra"
    )


def _link_bucket_members(
    members: DataFrame,
    roots: DataFrame,
    similarity: LineSimilarity,
    checkpoints: CheckpointManager,
) -> DataFrame:
    """Return the edges between components of lines that share a bucket, computed exactly from their pivot diffs.

    Only outliers (``strays``), the members outside a pivot's largest component, need to be searched for matches. When
    there are many, as with templated lines, the members are first regrouped by shingles that a match would have to share.
    """
    labels = roots.select(F.col("node").alias("line"), "root", F.lit(1).alias("n"))
    labelled = skew_aware_left_join(members, labels, "line", scatter_by="pivot").drop(
        "n"
    )
    labelled = labelled.withColumns(
        {"root": F.coalesce("root", "line"), "circle": F.col("pivot")}
    )
    unresolved, group_stats = _filter_unresolved_groups(labelled, checkpoints)
    is_oversized = F.col("strays") > MAX_PLAIN_STRAYS
    if not group_stats.filter(is_oversized).isEmpty():
        oversized = checkpoints.spill(
            unresolved.filter(is_oversized).select(*members.columns, "root")
        )
        regrouped, _ = _filter_unresolved_groups(
            _group_by_extra_shingles(oversized, similarity, checkpoints), checkpoints
        )
        unresolved = unresolved.filter(~is_oversized).unionByName(
            regrouped.join(oversized, ["pivot", "line", "root"])
        )
    return _compare_in_tiles(unresolved, similarity)


def _filter_unresolved_groups(
    members: DataFrame, checkpoints: CheckpointManager
) -> tuple[DataFrame, DataFrame]:
    """Return the members of groups (``circle``) with outliers, with size ``n`` and ``main`` root, and the group stats."""
    count_cols = F.sum("count").alias("n"), (F.sum("count") - F.max("count")).alias(
        "strays"
    )
    component_sizes = members.groupBy("circle", "root").count()
    group_stats = component_sizes.groupBy("circle").agg(
        *count_cols, F.max_by("root", "count").alias("main")
    )
    group_stats = checkpoints.spill(
        group_stats.filter((F.col("strays") > 0) | (F.col("n") >= HOT_KEY_ROWS))
    )
    return (
        skew_aware_left_join(members, group_stats, "circle", scatter_by="line").filter(
            F.col("strays") > 0
        ),
        group_stats,
    )


def _group_by_extra_shingles(
    members: DataFrame, similarity: LineSimilarity, checkpoints: CheckpointManager
) -> DataFrame:
    """Assign each ``line`` of a ``pivot`` to smaller groups (``circle``) such that any two similar lines share one.

    This is prefix filtering. A line's missing shingles and the sizes of the other lines give the minimum number k of its
    extra shingles that a match must share. At least one of those is not among its k - 1 most frequent, so the remaining,
    rarer shingles serve as its group keys. Lines that need no such overlap share one additional group.
    """
    pivot_stats = members.groupBy("pivot").agg(
        F.count("*").alias("n"), F.min("size").alias("smallest")
    )
    with_stats = skew_aware_left_join(
        members, checkpoints.spill(pivot_stats), "pivot", scatter_by="line"
    )
    percent = similarity.percent
    min_match_size = F.greatest(
        "smallest", F.ceil(percent * F.col("size").cast("long") / 100)
    )
    min_overlap = (
        F.ceil(percent * (min_match_size + F.col("size")) / (100 + percent))
        - F.col("pivot_size")
        + F.size("lacking")
    )
    key_cols = ["pivot", "line", "root"]
    with_min_overlap = with_stats.withColumn("needed", min_overlap)

    extra_shingles = with_min_overlap.filter(F.col("needed") <= F.size("extra")).select(
        *key_cols, "needed", F.explode("extra").alias("own")
    )
    extra_shingles = extra_shingles.select(
        *key_cols, "needed", F.xxhash64("pivot", "own").alias("circle")
    )
    shingle_counts = checkpoints.spill(
        extra_shingles.groupBy("circle")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    shared_shingles = skew_aware_left_join(
        extra_shingles, shingle_counts, "circle", scatter_by="line"
    ).dropna(subset="n")
    frequency_rank = F.row_number().over(
        Window.partitionBy("pivot", "line").orderBy(F.desc("n"), "circle")
    )
    prefix_shingles = (
        shared_shingles.withColumn("place", frequency_rank)
        .filter("place >= needed")
        .select(*key_cols, "circle")
    )
    return checkpoints.spill(
        prefix_shingles.union(
            with_min_overlap.filter("needed <= 0").select(
                *key_cols, F.xxhash64("pivot")
            )
        )
    )


def _compare_in_tiles(unsettled: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compare each group's outliers with its members in tiles of bounded size; two cheap bounds prune most pairs."""
    row_count, column_count = (
        F.ceil(F.col(name) / MEMBERS_PER_TILE) for name in ("n", "strays")
    )
    all_rows, all_columns = (
        F.explode(F.sequence(F.lit(0), count - 1))
        for count in (row_count, column_count)
    )
    members = unsettled.withColumns(
        {"row": F.pmod("line", row_count), "column": all_columns}
    )
    outliers = unsettled.filter("root != main").withColumns(
        {"row": all_rows, "column": F.pmod("line", column_count)}
    )
    tile_keys = ["circle", "row", "column"]
    pairs = (
        spread(outliers, *tile_keys)
        .alias("guest")
        .hint("merge")
        .join(members.alias("host"), tile_keys)
    )

    matches = pairs.filter(
        "(guest.root < host.root OR host.root = host.main) AND guest.bands & host.bands != 0"
    )
    for missing_sql, shared_extra_sql in (
        (
            "greatest(size(guest.lacking), size(host.lacking))",
            "least(size(guest.extra), size(host.extra))",
        ),
        (
            "greatest(size(guest.lacking), size(host.lacking))",
            "size(array_intersect(guest.extra, host.extra))",
        ),
        (
            "size(array_union(guest.lacking, host.lacking))",
            "size(array_intersect(guest.extra, host.extra))",
        ),
    ):
        intersection_size = F.expr(
            f"host.pivot_size - {missing_sql} + {shared_extra_sql}"
        )
        matches = matches.filter(
            similarity.holds(intersection_size, F.col("guest.size"), F.col("host.size"))
        )
    return matches.select(
        F.col("guest.root").alias("one"), F.col("host.root").alias("other")
    ).distinct()
