"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatide.runtime import spread

# Tens of megabytes, assuming a key and a few numeric columns per row.
MAX_BROADCAST_ROWS = 500_000
# Only this many of the most frequent keys are sharded. The rest each hold too small a share of the rows to need it.
MAX_SHARDED_KEYS = 50_000


def join_in_shards(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    id_column: str,
    per_shard: int,
    how: str = "inner",
) -> DataFrame:
    """Run a salted join of ``left``, such as requests or models, to ``right``, whose size per key is bounded.

    Hot keys are split into shards of about ``per_shard`` left rows, with the right rows replicated to each shard. The
    result has the column ``<id_column>_shard`` and is partitioned by key and shard. Neither side is ever broadcast:
    rows that hold arrays are far larger than Spark estimates.
    """
    join_keys = list(join_keys)
    shard_column = f"{id_column}_shard"
    shard_counts = (
        left.groupBy(*join_keys)
        .agg(F.ceil(F.count("*") / per_shard).alias("shards"))
        .filter(F.col("shards") > 1)
    )
    hot_keys = F.broadcast(
        shard_counts.orderBy(F.desc("shards"), *join_keys).limit(MAX_SHARDED_KEYS)
    )
    n_shards = F.coalesce("shards", F.lit(1))
    salted = left.join(hot_keys, join_keys, "left").withColumn(
        shard_column, F.pmod(F.xxhash64(id_column), n_shards)
    )
    replicated = right.join(hot_keys, join_keys, "left").withColumn(
        shard_column, F.explode(F.sequence(F.lit(0), n_shards - 1))
    )
    return (
        spread(salted.drop("shards"), *join_keys, shard_column)
        .hint("merge")
        .join(replicated.drop("shards"), [*join_keys, shard_column], how)
    )


def join_statistics(
    rows: DataFrame,
    statistics: DataFrame,
    join_keys: Sequence[str],
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``rows`` to ``statistics``, which has one narrow row per key with that key's row count in ``n``.

    Up to ``max_broadcast`` keys are broadcast. Above that, only the most frequent keys are broadcast, and the remaining
    rows use a shuffle join in which no key exceeds 1/``max_broadcast`` of the table. ``statistics`` is counted
    before the join, so checkpoint it first.
    """
    join_keys = list(join_keys)
    if statistics.count() <= max_broadcast:
        return rows.join(F.broadcast(statistics), join_keys)
    hot_key_stats = statistics.orderBy(F.desc("n"), *join_keys).limit(max_broadcast)
    remaining_rows = rows.join(
        F.broadcast(hot_key_stats.select(*join_keys)), join_keys, "left_anti"
    )
    return rows.join(F.broadcast(hot_key_stats), join_keys).unionByName(
        remaining_rows.join(statistics, join_keys)
    )
