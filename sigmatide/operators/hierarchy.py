"""Hierarchical clustering by bisecting k-means (Steinbach, Karypis and Kumar 2000), without pairwise ticker distances.

The driver holds only the tree, with one mean per node. In each pass, tasks route their shapes through the tree and
aggregate them by leaf, which advances all pending splits at once and shuffles only the partial aggregates. Shapes are
rounded to fixed point and summed as integers, so the result does not depend on row order or partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatide.runtime import checkpoint
from sigmatide.validation import require_in_range

MAX_LEVELS = 1000
# Freeze a split's decision boundary if it has not converged after this many iterations.
MAX_SPLIT_STEPS = 100

_FIXED_POINT_UNIT = 2.0**-32
# Per-batch aggregates for a node: sums over its members, their smallest ticker, and the member farthest from the mean.
_NODE_SUMS_SCHEMA = "node long, size long, scatter long, first string, gap double, outlier string, total array<long>, far array<long>"


@dataclass(frozen=True)
class Hierarchy:
    """``members`` has each ticker's ``distance`` to every ``node`` containing it; ``levels`` lists nodes by ``k``."""

    members: DataFrame
    levels: DataFrame

    def labels(self) -> DataFrame:
        """Return one row per ``k`` and ticker, with its ``cluster_id``, ``parent_id`` at ``k - 1``, and distance."""
        # Safe to broadcast: there are at most MAX_LEVELS levels, each with at most MAX_LEVELS clusters.
        joined = self.members.join(F.broadcast(self.levels), "node")
        return joined.select("k", "ticker", "cluster_id", "parent_id", "distance")


@dataclass
class _Node:
    """A cluster containing the parent's members that are closer to its center (``pole``) than to its sibling's."""

    parent: int | None
    pole: np.ndarray
    mean: np.ndarray
    children: list[int] = field(default_factory=list)
    steps: int = 0
    is_settled: bool = False
    scatter: int = 0
    first: str = ""
    farthest: np.ndarray | None = None


def bisect_shapes(shapes: DataFrame, max_clusters: int = 10) -> Hierarchy:
    """Cluster the shapes of a single scope from one cluster up to ``max_clusters``, or until none can be split.

    Shapes are zero-padded to the maximum length. Each level uses 2-means to split the cluster with the largest sum of
    squared distances to its mean. Clusters are numbered from 0 by their smallest ticker, which also breaks ties.
    """
    require_in_range("The largest number of clusters", max_clusters, 1, MAX_LEVELS)
    shapes = shapes.select("ticker", "shape")
    origin = np.zeros(shapes.agg(F.max(F.size("shape"))).first()[0] or 0)
    nodes, pending_groups = [_Node(None, origin, origin)], [[0]] if len(origin) else []
    while pending_groups:
        stats = _sum_by_node(
            shapes,
            nodes,
            {node_id for siblings in pending_groups for node_id in siblings},
        )
        for siblings in pending_groups:
            _run_kmeans_step(
                [nodes[node_id] for node_id in siblings],
                [stats[node_id] for node_id in siblings],
            )
        split_ids = _select_nodes_to_split(nodes, max_clusters - 1)
        for node_id in split_ids:
            _start_split(nodes, node_id)
        required_groups = [[0], *(nodes[node_id].children for node_id in split_ids)]
        pending_groups = [
            siblings
            for siblings in required_groups
            if not nodes[siblings[0]].is_settled
        ]
    levels = list(_levels(nodes, _select_nodes_to_split(nodes, max_clusters - 1)))
    return Hierarchy(
        checkpoint(
            _compute_node_distances(
                shapes, nodes, {node_id for _, node_id, _, _ in levels}
            )
        ),
        shapes.sparkSession.createDataFrame(
            levels, "k int, node long, cluster_id int, parent_id int"
        ),
    )


def _select_nodes_to_split(nodes: list[_Node], max_splits: int) -> list[int]:
    """Return the ids of the nodes to split, in level order, from the tree built so far.

    A node found later can only displace others from this list, so all listed splits can run in parallel.
    """
    leaves, split_ids = [0], []
    while len(split_ids) < max_splits:
        splittable = [
            n
            for n in leaves
            if nodes[n].is_settled and (nodes[n].farthest != nodes[n].mean).any()
        ]
        if not splittable:
            break
        split_ids.append(
            min(
                splittable,
                key=lambda node_id: (-nodes[node_id].scatter, nodes[node_id].first),
            )
        )
        leaves = [node_id for node_id in leaves if node_id != split_ids[-1]] + nodes[
            split_ids[-1]
        ].children
    return split_ids


def _start_split(nodes: list[_Node], number: int) -> None:
    """Initialize the two children of node ``number`` if it has none.

    The boundary passes through the mean, perpendicular to the line to the farthest member. Neither side can be empty.
    """
    node = nodes[number]
    if not node.children:
        node.children = [len(nodes), len(nodes) + 1]
        nodes += [
            _Node(number, center, center)
            for center in (node.farthest, 2 * node.mean - node.farthest)
        ]


def _run_kmeans_step(siblings: list[_Node], sibling_stats: list[pa.Table]) -> None:
    """Run one k-means iteration. A split converges when no mean changes, since its distances then use the true means."""
    means = [stats["mean"].to_numpy() for stats in sibling_stats]
    has_converged = all(
        np.array_equal(node.mean, mean) for node, mean in zip(siblings, means)
    )
    for node, mean, stats in zip(siblings, means, sibling_stats):
        node.mean, node.steps, node.is_settled = mean, node.steps + 1, has_converged
        node.scatter, node.first = (
            int(stats["scatter"][0].as_py()),
            stats["first"][0].as_py(),
        )
        node.farthest = stats["farthest"].to_numpy().astype(float)
        if node.steps < MAX_SPLIT_STEPS:
            node.pole = mean


def _descend(
    batch: pa.RecordBatch, nodes: list[_Node], node_ids: set[int]
) -> Iterator[tuple]:
    """Yield the id, sorted tickers, points and squared distances of each requested node with members in the batch."""
    batch = batch.sort_by("ticker")
    value_mask = (
        np.arange(len(nodes[0].mean))
        < pc.list_value_length(batch["shape"]).to_numpy()[:, None]
    )
    padded = np.zeros(value_mask.shape)
    padded[value_mask] = np.rint(
        batch["shape"].flatten().to_numpy() / _FIXED_POINT_UNIT
    )
    stack = [(0, batch["ticker"], padded)]
    while stack:
        node_id, tickers, points = stack.pop()
        if node_id in node_ids and len(points):
            yield node_id, tickers, points, ((points - nodes[node_id].mean) ** 2).sum(
                axis=1
            )
        if children := nodes[node_id].children:
            left_sq_dists, right_sq_dists = (
                ((points - nodes[child].pole) ** 2).sum(axis=1) for child in children
            )
            masks = left_sq_dists < right_sq_dists, left_sq_dists >= right_sq_dists
            stack += [
                (child, tickers.filter(mask), points[mask])
                for child, mask in zip(children, masks)
            ]


def _sum_by_node(
    shapes: DataFrame, nodes: list[_Node], node_ids: set[int]
) -> dict[int, pa.Table]:
    """Return each requested node's statistics, with one row per coordinate of its ``mean`` and ``farthest`` member."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node_id, tickers, points, sq_dists in _descend(batch, nodes, node_ids):
                int_points = points.astype(np.int64)
                farthest_idx = int(sq_dists.argmax())
                stats = {
                    "node": node_id,
                    "size": len(int_points),
                    "scatter": (sq_dists * _FIXED_POINT_UNIT).astype(np.int64).sum(),
                }
                stats |= {
                    "first": tickers[0].as_py(),
                    "gap": sq_dists[farthest_idx],
                    "outlier": tickers[farthest_idx].as_py(),
                }
                yield pa.RecordBatch.from_pylist(
                    [
                        stats
                        | {
                            "total": int_points.sum(axis=0),
                            "far": int_points[farthest_idx],
                        }
                    ]
                )

    coordinates = F.posexplode(F.arrays_zip("total", "far")).alias("axis", "part")
    total, scatter = (
        F.sum(F.col(name).cast("decimal(19, 0)")) for name in ("part.total", "scatter")
    )
    by_axis = (
        shapes.mapInArrow(aggregate_batches, _NODE_SUMS_SCHEMA)
        .select("*", coordinates)
        .groupBy("node", "axis")
    )
    aggregates = by_axis.agg(
        (total / F.sum("size")).cast("double").alias("mean"),
        scatter.alias("scatter"),
        F.min("first").alias("first"),
        F.min_by("part.far", F.struct(-F.col("gap"), "outlier")).alias("farthest"),
    ).toArrow()
    return {
        node_id: aggregates.filter(pc.field("node") == node_id).sort_by("axis")
        for node_id in node_ids
    }


def _compute_node_distances(
    shapes: DataFrame, nodes: list[_Node], node_ids: set[int]
) -> DataFrame:
    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node_id, tickers, _, sq_dists in _descend(batch, nodes, node_ids):
                distances = np.sqrt(sq_dists) * _FIXED_POINT_UNIT
                yield pa.record_batch(
                    {
                        "ticker": tickers,
                        "node": np.full(len(tickers), node_id),
                        "distance": distances,
                    }
                )

    return shapes.mapInArrow(
        compute_distances, "ticker string, node long, distance double"
    )


def _levels(nodes: list[_Node], split_ids: list[int]) -> Iterator[tuple]:
    """Yield ``(k, node, cluster_id, parent_id)`` for each node of each level; ``parent_id`` refers to level k - 1."""
    cluster_ids = {0: 0}
    yield 1, 0, 0, None
    for k, split_id in enumerate(split_ids, 2):
        parent_ids = {
            node_id: cluster_id
            for node_id, cluster_id in cluster_ids.items()
            if node_id != split_id
        }
        parent_ids |= dict.fromkeys(nodes[split_id].children, cluster_ids[split_id])
        cluster_ids = {
            node_id: rank
            for rank, node_id in enumerate(
                sorted(parent_ids, key=lambda n: nodes[n].first)
            )
        }
        yield from (
            (k, node_id, cluster_id, parent_ids[node_id])
            for node_id, cluster_id in cluster_ids.items()
        )
