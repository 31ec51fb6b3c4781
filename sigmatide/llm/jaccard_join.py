"""An exact Jaccard self-join on word shingles, as a blocked sparse product of the incidence matrix with itself.

Documents with identical shingle sets are deduplicated before the join. The remaining rows are partitioned into tiles of
bounded size that co-locate likely matches, and each task multiplies two tiles. Size and prefix filters prune at every
level: documents that overlap too little with the whole corpus, tile pairs and rows within them that share no rare
column, and finally pairs whose overlap is below the threshold. Tasks return link counts and a spanning forest rather
than the matching pairs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigmatide.llm import incidence
from sigmatide.llm.support.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from sigmatide.llm.support.components import find_roots
from sigmatide.llm.support.frames import CheckpointManager, skew_aware_left_join, store
from sigmatide.runtime import spread
from sigmatide.validation import require_columns, require_in_range

ROWS_PER_TILE = 1024
CELLS_PER_TILE = 1 << 18

# A column that yields more products than this is cheaper to multiply as part of a dense panel.
_SPARSE_PRODUCTS = 256
_PANEL_COLUMNS = 1024


def cluster_similar_documents(
    documents_df: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 80,
    rows_per_tile: int = ROWS_PER_TILE,
    hot_documents: int = incidence.HOT_SHINGLE_MIN_DOCS,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Each document is represented by its distinct shingles of ``shingle_size`` words, with ASCII letters lowercased; a
    shorter text is one shingle. Two documents are linked when their Jaccard similarity is at least ``threshold_pct``
    percent. ``n_links`` is the number of similar documents and ``component_id`` is the smallest ID in the connected
    component. ``rows_per_tile`` and ``hot_documents`` only affect performance.

    A null text, or one without words, has an empty shingle set and no links. Texts are never truncated. Rows with the
    same ``doc_id`` are assumed to be duplicates and yield one result. Rows with a null ``doc_id`` are dropped, other
    columns are ignored, and empty input yields an empty DataFrame.
    """
    require_columns(documents_df, "doc_id", "text")
    require_in_range("width", shingle_size, 1)
    require_in_range("percent", threshold_pct, 1, 100)
    documents_df = documents_df.dropna(subset="doc_id")
    with CheckpointManager(documents_df.sparkSession) as checkpoints:
        summary_df = checkpoints.spill(
            incidence.summarise_shingle_sets(documents_df, shingle_size)
        )
        doc_sets_df = summary_df.select("doc_id", "n_shingles", "digest").distinct()
        dedup_aggs = F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
        distinct_sets_df = checkpoints.spill(
            doc_sets_df.groupBy("digest", "n_shingles").agg(*dedup_aggs)
        )

        num_entries = summary_df.agg(F.sum("n_shingles")).first()[0] or 0
        hot_shingles_df = checkpoints.spill(
            incidence.find_hot_shingles(summary_df, hot_documents)
        )
        rows_df = checkpoints.spill(
            _build_sparse_rows(
                incidence.build_incidence_cells(
                    documents_df, shingle_size, num_entries, hot_shingles_df
                ),
                distinct_sets_df,
                threshold_pct,
            )
        )
        rows_df = checkpoints.spill(_assign_tiles(rows_df, rows_per_tile, checkpoints))
        matches_df = checkpoints.spill(
            _multiply_tile_pairs(
                rows_df,
                checkpoints.spill(_find_candidate_tile_pairs(rows_df, threshold_pct)),
                threshold_pct,
            )
        )

        labels_df = checkpoints.spill(
            _label_distinct_sets(distinct_sets_df, matches_df)
        )
        output_cols = F.coalesce("root", "doc_id").alias("component_id"), F.coalesce(
            "n_links", F.lit(0)
        ).alias("n_links")
        return store(
            skew_aware_left_join(
                doc_sets_df, labels_df, "digest", scatter_by="doc_id"
            ).select("doc_id", "n_shingles", *output_cols)
        )


def _label_distinct_sets(
    distinct_sets_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Return ``root`` and ``n_links`` for each shingle set with duplicates or links. Both are null for the empty set."""
    roots_df = find_roots(matches_df.select("doc_id", "leader")).withColumnRenamed(
        "node", "doc_id"
    )
    link_counts_df = matches_df.groupBy("doc_id").agg(F.sum("links").alias("links"))
    labelled_df = distinct_sets_df.join(roots_df, "doc_id", "left").join(
        link_counts_df, "doc_id", "left"
    )
    label_exprs = {
        "root": F.coalesce("root", "doc_id"),
        "n_links": F.col("n") - 1 + F.zeroifnull("links"),
    }
    label_cols = (
        F.when(F.col("n_shingles") > 0, expr).alias(name)
        for name, expr in label_exprs.items()
    )
    return labelled_df.filter((F.col("n") > 1) | F.col("links").isNotNull()).select(
        "digest", "n", *label_cols
    )


def _build_sparse_rows(
    cells_df: DataFrame, distinct_sets_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Build one sparse row per distinct set that could match, with its ``prefix`` and an ``anchor`` to partition by.

    This is prefix filtering: with columns sorted rarest first, the first column that two linked rows share has at least
    ``threshold_pct`` percent of either set's size at or after it. The columns that meet this bound form the prefix. The
    anchor is the rarest of the prefix's most frequent columns, so most near-duplicates in a group get the same anchor.
    """
    weighted_df = (
        cells_df.groupBy("doc_id", "column", "spread")
        .agg(F.sum("weight").alias("weight"))
        .join(distinct_sets_df, "doc_id")
    )
    freq_desc_window = Window.partitionBy("doc_id").orderBy(
        F.desc("spread"), F.desc("column")
    )
    in_prefix = 100 * F.sum("weight").over(freq_desc_window) >= threshold_pct * F.col(
        "n_shingles"
    )
    rows = weighted_df.withColumn(
        "lead", F.when(in_prefix, F.struct("spread", "column"))
    ).groupBy("doc_id", "n_shingles", "n")
    rows = rows.agg(
        F.collect_list(F.struct("column", "weight")).alias("cells"),
        F.sort_array(F.collect_list("lead")).alias("leads"),
    )
    anchor = F.filter(
        "leads",
        lambda entry: 2 * entry.spread > F.try_element_at("leads", F.lit(-1)).spread,
    )[0].column
    anchored_df = rows.filter(F.size("leads") > 0).withColumns(
        {"prefix": F.col("leads.column"), "anchor": anchor}
    )
    return anchored_df.drop("leads")


def _assign_tiles(
    rows_df: DataFrame, rows_per_tile: int, checkpoints: CheckpointManager
) -> DataFrame:
    """Assign each row a ``tile`` by anchor, salting anchors that have too many rows or cells for a single tile."""
    tiles_needed = F.greatest(
        F.count("*") / rows_per_tile, F.sum(F.size("cells")) / CELLS_PER_TILE
    )
    anchors_df = rows_df.groupBy("anchor").agg(
        F.count("*").alias("n"), F.ceil(tiles_needed).alias("parts")
    )
    skewed_anchors_df = checkpoints.spill(anchors_df.filter(F.col("parts") > 1))
    joined_df = skew_aware_left_join(
        rows_df.withColumnRenamed("n", "copies"),
        skewed_anchors_df,
        "anchor",
        scatter_by="doc_id",
    )
    tile_id = F.xxhash64(
        "anchor", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    )
    return joined_df.select(
        tile_id.alias("tile"), "doc_id", "n_shingles", "copies", "cells", "prefix"
    )


def _find_candidate_tile_pairs(rows_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each ``tile`` with every ``other`` tile it may match, including itself, and list ``common`` prefix columns."""
    set_size = F.col("n_shingles")
    prefix_index = rows_df.select(
        "tile", set_size, F.explode("prefix").alias("column")
    ).groupBy("column", "tile")
    prefix_index = prefix_index.agg(
        F.count("*").alias("rows"),
        F.min(set_size).alias("smallest"),
        F.max(set_size).alias("largest"),
    )
    other_tiles_df = prefix_index.select(
        "column", F.struct("tile", "smallest", "largest").alias("other")
    )
    size_filter = (
        100 * F.col("largest") >= threshold_pct * F.col("other.smallest")
    ) & (100 * F.col("other.largest") >= threshold_pct * F.col("smallest"))
    candidates_df = (
        prefix_index.join(other_tiles_df, "column")
        .filter(size_filter)
        .filter("tile != other.tile OR rows > 1")
    )
    return candidates_df.groupBy("tile", F.col("other.tile").alias("other")).agg(
        F.collect_list("column").alias("common")
    )


def _multiply_tile_pairs(
    rows_df: DataFrame, tile_pairs_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Multiply each tile pair, returning every linked ``doc_id`` with its ``links`` count and local root ``leader``."""

    def find_block_links(block: pa.Table) -> pa.Table:
        low_rows, high_rows = (
            np.flatnonzero(pc.equal(block["tile"], block[side]).to_numpy())
            for side in ("low", "high")
        )
        doc_ids, sizes, copies = (
            block[name].to_numpy() for name in ("doc_id", "n_shingles", "copies")
        )
        overlaps = compute_overlaps(
            block["cells"].take(low_rows).combine_chunks(),
            block["cells"].take(high_rows).combine_chunks(),
        )
        src, dst = np.nonzero(
            (100 + threshold_pct) * overlaps
            >= threshold_pct * (sizes[low_rows, None] + sizes[high_rows])
        )
        src, dst = low_rows[src], high_rows[dst]
        if block["low"][0] == block["high"][0]:
            src, dst = src[src < dst], dst[src < dst]
        link_counts = np.bincount(src, copies[dst], len(block)) + np.bincount(
            dst, copies[src], len(block)
        )
        result = {
            "doc_id": doc_ids,
            "links": link_counts.astype(np.int64),
            "leader": doc_ids[_find_local_roots(src, dst, doc_ids)],
        }
        return pa.table(result).filter(link_counts > 0)

    candidate_rows_df = rows_df.join(tile_pairs_df.hint("merge"), "tile").filter(
        F.arrays_overlap("prefix", "common")
    )
    pair_key_cols = F.least("tile", "other").alias("low"), F.greatest(
        "tile", "other"
    ).alias("high")
    blocks_df = spread(
        candidate_rows_df.select(
            *pair_key_cols, "tile", "doc_id", "n_shingles", "copies", "cells"
        ),
        "low",
        "high",
    )
    return blocks_df.groupBy("low", "high").applyInArrow(
        find_block_links, "doc_id long, links long, leader long"
    )


def compute_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of weighted overlaps between each sparse row in ``left`` and each one in ``right``."""
    cells = pa.concat_arrays([left.flatten(), right.flatten()])
    _, first_indices, columns = np.unique(
        cells.field("column").to_numpy(), return_index=True, return_inverse=True
    )
    weights = cells.field("weight").to_numpy()[first_indices]
    csc_matrices = []
    for rows, side_columns in zip(
        (left, right), np.split(columns, [len(left.flatten())])
    ):
        counts = np.bincount(side_columns, minlength=len(weights))
        row_indices = offsets_to_segment_ids(
            lengths_to_offsets(rows.value_lengths().to_numpy())
        )[np.argsort(side_columns)]
        csc_matrices.append((row_indices, lengths_to_offsets(counts)[:-1], counts))
    (left_rows, left_starts, left_counts), (right_rows, right_starts, right_counts) = (
        csc_matrices
    )
    product_counts = left_counts * right_counts

    sparse_columns = np.flatnonzero(product_counts <= _SPARSE_PRODUCTS)
    pair_columns = np.repeat(sparse_columns, product_counts[sparse_columns])
    i, j = np.divmod(
        concat_ranges(0, product_counts[sparse_columns]), right_counts[pair_columns]
    )
    pair_indices = (
        left_rows[left_starts[pair_columns] + i] * len(right)
        + right_rows[right_starts[pair_columns] + j]
    )
    overlaps = (
        np.bincount(pair_indices, weights[pair_columns], len(left) * len(right))
        .astype(float)
        .reshape(len(left), len(right))
    )

    dense_columns = np.flatnonzero(product_counts > _SPARSE_PRODUCTS)
    for start in range(0, len(dense_columns), _PANEL_COLUMNS):
        panel_columns = dense_columns[start : start + _PANEL_COLUMNS]
        overlaps += (
            _build_dense_panel(len(left), panel_columns, *csc_matrices[0])
            * weights[panel_columns]
        ) @ _build_dense_panel(len(right), panel_columns, *csc_matrices[1]).T
    return overlaps


def _build_dense_panel(
    num_rows: int,
    columns: np.ndarray,
    row_indices: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return the given ``columns`` of a sparse matrix as a dense 0/1 matrix."""
    panel = np.zeros((num_rows, len(columns)))
    panel[
        row_indices[concat_ranges(starts[columns], counts[columns])],
        offsets_to_segment_ids(lengths_to_offsets(counts[columns])),
    ] = 1
    return panel


def _find_local_roots(
    src: np.ndarray, dst: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """For each row of a block, return the index of the row with the smallest ID in its connected component."""
    id_order = np.argsort(doc_ids)
    ranks = np.argsort(id_order)
    parents = np.arange(len(doc_ids))
    src, dst = ranks[src], ranks[dst]
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    return id_order[parents[ranks]]
