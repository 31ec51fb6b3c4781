"""Connected components by distributed union-find, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatide.llm.support.frames import CheckpointManager, skew_aware_left_join, store


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its connected component.

    The result is checkpointed and has no rows for the roots themselves. Each edge is directed from its larger id to
    its smaller one. Path compression and union then alternate until every node points only to its root. This takes
    O(log² n) iterations even on chains and never increases the edge count (the large-star and small-star steps of
    Kiveris et al., 2014).
    """
    src, dst = edges.columns
    pointers = edges.select(
        F.greatest(src, dst).alias("child"), F.least(src, dst).alias("parent")
    )
    pointers = pointers.filter(F.col("child") != F.col("parent"))
    with CheckpointManager(edges.sparkSession) as checkpoints:
        use_compression, previous_dfs = False, ()
        while True:
            pointers = checkpoints.spill(pointers)
            nodes = checkpoints.spill(_compute_node_stats(pointers))
            checkpoints.release(*previous_dfs)
            previous_dfs, children = (pointers, nodes), nodes.filter(
                F.col("lowest").isNotNull()
            )
            has_chains, has_multiple_parents = children.agg(
                F.bool_or("is_parent"), F.bool_or("is_forked")
            ).first()
            if not has_chains and not has_multiple_parents:
                return store(children.select("node", F.col("lowest").alias("root")))
            use_compression = has_chains and not (
                use_compression and has_multiple_parents
            )
            pointers = (_compress_paths if use_compression else _union_parents)(
                pointers, nodes.select("node", "n", "lowest")
            )


def _compute_node_stats(pointers: DataFrame) -> DataFrame:
    """Compute each node's degree ``n``, its ``lowest`` parent, and whether it has multiple parents or any children."""
    child_endpoints = pointers.select(F.col("child").alias("node"), "parent")
    endpoints = child_endpoints.unionByName(
        pointers.select(F.col("parent").alias("node")), allowMissingColumns=True
    )
    return endpoints.groupBy("node").agg(
        F.count("*").alias("n"),
        F.min("parent").alias("lowest"),
        (F.min("parent") < F.max("parent")).alias("is_forked"),
        F.bool_or(F.isnull("parent")).alias("is_parent"),
    )


def _compress_paths(pointers: DataFrame, nodes: DataFrame) -> DataFrame:
    """Redirect each pointer to its parent's smallest parent, if there is one."""
    joined = skew_aware_left_join(
        pointers,
        nodes.withColumnRenamed("node", "parent"),
        "parent",
        scatter_by="child",
    )
    return joined.select("child", F.coalesce("lowest", "parent").alias("parent"))


def _union_parents(pointers: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep only each child's smallest parent, and attach its other parents to that one."""
    joined = skew_aware_left_join(
        pointers, nodes.withColumnRenamed("node", "child"), "child", scatter_by="parent"
    )
    new_child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    return joined.select(new_child.alias("child"), F.col("lowest").alias("parent"))
