"""Approximate average-linkage clustering and silhouette scores using dynamic time warping (DTW) distance.

Intended for markets too large for a full pairwise distance matrix. Each ticker is compared with a fixed number of
representative shapes and assigned to the nearest one's group, so the cost is linear in the number of tickers. A
ticker's mean distance to a group is estimated as its distance to that group's representative, plus an offset equal to
the error of that estimate for its own representative. Groups are merged by average linkage, weighted by group size
(following Breunig et al. 2001). Linkage and silhouette scores are exact when every distinct shape is a representative.

Only the representatives and their pairwise aggregates are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sigmatide.defaults import EPSILON, NUM_REPRESENTATIVES, SEED
from sigmatide.kernels.linkage import merge_down
from sigmatide.operators.shapes import landmark_distances
from sigmatide.runtime import ScratchSpace, checkpoint, spread
from sigmatide.validation import require_in_range

MAX_REPRESENTATIVES = 1024
# Number of sampling rounds. Each round favours shapes far from the representatives already selected.
WAVES = 3

# ``offsets`` has one value per group, and ``clusters`` holds this group's cluster ID for k = 2, 3 and so on.
_REPRESENTATIVES_SCHEMA = (
    "number int, ticker string, shape array<double>, digest long, members long, offsets array<double>, "
    "clusters array<int>"
)
_LABELS_SCHEMA = (
    "k int, ticker string, cluster_id int, silhouette double, representative string"
)


@dataclass(frozen=True)
class Segmentation:
    """Cluster ``labels`` and the ``representatives`` that ``assign_to_segments`` uses to label new data."""

    labels: DataFrame
    representatives: DataFrame


def segment_by_representatives(
    shapes: DataFrame,
    max_clusters: int,
    count: int = NUM_REPRESENTATIVES,
    seed: int = SEED,
) -> Segmentation:
    """Cluster the shapes of a single scope for each ``k`` from 2 to ``max_clusters`` that is below the group count.

    Uses ``count`` groups, capped at the number of distinct shapes. The labels contain ``k``, ``ticker``,
    ``cluster_id`` (0-based, ordered by each cluster's smallest ticker), ``silhouette`` and ``representative``.
    """
    require_in_range("The largest number of clusters", max_clusters, 2)
    require_in_range("The number of representatives", count, 3, MAX_REPRESENTATIVES)
    with ScratchSpace(shapes.sparkSession) as scratch:
        profiles = shapes.select(
            "ticker", "shape", F.array().cast("array<double>").alias("profile")
        )
        selected = []
        for round_num in range(1, WAVES + 1):
            sampled = _sample_representatives(
                profiles,
                selected,
                math.ceil(count * round_num / WAVES) - len(selected),
                seed,
            )
            if not sampled:
                break
            selected += sampled
            profiles = scratch.spill(
                spread(profiles).withColumn(
                    "profile", F.concat("profile", _distances_to(sampled))
                )
            )
        representatives = (
            _cluster_groups(profiles, selected, max_clusters) if selected else []
        )
        representatives_df = shapes.sparkSession.createDataFrame(
            representatives, _REPRESENTATIVES_SCHEMA
        )
        return Segmentation(
            checkpoint(_assign_labels(profiles, representatives)), representatives_df
        )


def assign_to_segments(shapes: DataFrame, representatives: DataFrame) -> DataFrame:
    """Label shapes using the ``representatives`` of an existing segmentation, preserving its cluster IDs."""
    require_in_range(
        "The number of representatives", representatives.count(), 0, MAX_REPRESENTATIVES
    )
    representative_rows = sorted(representatives.collect(), key=lambda row: row.number)
    if not representative_rows:
        return shapes.sparkSession.createDataFrame([], _LABELS_SCHEMA)
    return _assign_labels(
        spread(shapes).withColumn("profile", _distances_to(representative_rows)),
        representative_rows,
    )


def _sample_representatives(
    profiles: DataFrame, selected: list[Row], count: int, seed: int
) -> list[Row]:
    """Sample up to ``count`` new distinct shapes, weighting tickers by distance to the nearest ``selected`` shape."""
    uniform = (
        F.shiftrightunsigned(
            F.xxhash64("ticker", F.lit(seed), F.lit(len(selected))), 11
        )
        + 1
    ) / 2.0**53
    sampling_key = -F.log(uniform) / (F.zeroifnull(F.array_min("profile")) + EPSILON)
    by_shape = profiles.filter(_exact_match_position(selected) == 0).groupBy("shape")
    ranked = by_shape.agg(
        F.min("ticker").alias("ticker"), F.min(sampling_key).alias("time")
    ).orderBy("time", "ticker")
    return (
        ranked.limit(count)
        .select("ticker", "shape", F.xxhash64("shape").alias("digest"))
        .collect()
    )


def _distances_to(representatives: list[Row]) -> Column:
    return landmark_distances(
        "shape", {row.ticker: np.array(row.shape) for row in representatives}
    )


def _exact_match_position(representatives: list[Row]) -> Column:
    """Return the 1-based position of the representative with an identical shape, or 0 if there is none."""
    return F.array_position(
        F.lit(np.array([row.digest for row in representatives], np.int64)),
        F.xxhash64("shape"),
    )


def _nearest_representative(representatives: list[Row]) -> Column:
    """Return the nearest representative's index. Prefer an exact match, as different shapes can be at distance 0."""
    nearest = F.array_position("profile", F.array_min("profile"))
    return (
        F.coalesce(F.nullifzero(_exact_match_position(representatives)), nearest) - 1
    ).alias("group")


def _cluster_groups(
    profiles: DataFrame, representatives: list[Row], max_clusters: int
) -> list[Row]:
    """Cluster the groups and return each representative with its group size, distance offsets and cluster IDs."""
    is_representative = F.col("ticker").isin([row.ticker for row in representatives])
    assigned = profiles.select(
        "ticker",
        "profile",
        is_representative.alias("leads"),
        _nearest_representative(representatives),
    )
    by_pair = assigned.select(
        "*", F.posexplode("profile").alias("toward", "distance")
    ).groupBy("group", "toward")
    pair_stats = by_pair.agg(
        F.count("*"), F.min("ticker"), F.sum("distance"), F.max_by("distance", "leads")
    )
    table = pair_stats.toArrow().sort_by(
        [("group", "ascending"), ("toward", "ascending")]
    )
    sizes, min_tickers, totals, rep_distances = (
        column.to_numpy().reshape(len(representatives), -1)
        for column in table.columns[2:]
    )

    means = totals / sizes
    order = min_tickers[:, 0].argsort()
    offsets = (
        totals / np.maximum(sizes - np.eye(len(representatives)), 1)
    ).T - rep_distances
    group_distances = (means + means.T - rep_distances).clip(0)[np.ix_(order, order)]
    labels_by_k = merge_down(
        group_distances,
        sizes[order, 0],
        range(2, min(max_clusters + 1, len(representatives))),
    )
    clusters = [
        [int(labels_by_k[k][rank]) for k in sorted(labels_by_k)]
        for rank in order.argsort()
    ]
    return [
        Row(
            number=i,
            **row.asDict(),
            members=int(sizes[i, 0]),
            offsets=offsets[i].tolist(),
            clusters=clusters[i]
        )
        for i, row in enumerate(representatives)
    ]


def _assign_labels(profiles: DataFrame, representatives: list[Row]) -> DataFrame:
    rep_tickers = pa.array([row.ticker for row in representatives], pa.string())
    sizes, offsets, clusters = (
        np.array([row[name] for row in representatives])
        for name in ("members", "offsets", "clusters")
    )

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["group"].to_numpy()
            distances = batch["profile"].flatten().to_numpy().reshape(len(batch), -1)
            is_own_group = groups[:, None] == np.arange(len(sizes))
            # Within a group, distance and offset both measure its spread, so take the max to avoid double counting.
            group_distances = np.where(
                is_own_group,
                np.maximum(distances, offsets[groups]),
                distances + offsets[groups],
            ).clip(0)
            for k, cluster_ids in enumerate(clusters.astype(np.int32).T, 2):
                columns = {
                    "k": np.full(len(batch), k, np.int32),
                    "ticker": batch["ticker"],
                    "cluster_id": cluster_ids[groups],
                    "silhouette": _compute_silhouettes(
                        group_distances, sizes - is_own_group, groups, cluster_ids
                    ),
                    "representative": rep_tickers.take(groups),
                }
                yield pa.record_batch(columns)

    return profiles.select(
        "ticker", "profile", _nearest_representative(representatives)
    ).mapInArrow(label_batches, _LABELS_SCHEMA)


def _compute_silhouettes(
    group_distances: np.ndarray,
    peer_counts: np.ndarray,
    groups: np.ndarray,
    cluster_ids: np.ndarray,
) -> np.ndarray:
    """Compute silhouette scores from each ticker's mean distance to every group.

    ``peer_counts`` holds the group sizes excluding the ticker itself. Tickers in singleton clusters score 0.
    """
    membership = np.eye(cluster_ids.max() + 1)[cluster_ids]
    counts = peer_counts @ membership
    is_own_cluster = membership[groups] > 0
    means = (group_distances * peer_counts) @ membership / np.maximum(counts, 1)
    intra_dist = means[is_own_cluster]
    inter_dist = np.where(is_own_cluster, np.inf, means).min(axis=1)
    max_dist = np.maximum(intra_dist, inter_dist)
    return np.divide(
        inter_dist - intra_dist,
        max_dist,
        out=np.zeros(len(groups)),
        where=(counts[is_own_cluster] > 0) & (max_dist > 0),
    )
