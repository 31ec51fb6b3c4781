"""Scalable, skew-tolerant DataFrame helpers for checkpointing, lookup joins and prefix sums."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigmatide.operators.joins import MAX_BROADCAST_ROWS, MAX_SHARDED_KEYS
from sigmatide.runtime import ScratchSpace

Built = TypeVar("Built")

# Shuffle files are never reread after a checkpoint is written. Spark exposes their cleanup only as a session config.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keys with fewer rows than this do not cause significant skew.
HOT_KEY_ROWS = 200


class CheckpointManager(ScratchSpace):
    """Checkpoints the intermediate results of a long job, minimizing disk usage and write time.

    Shuffle file cleanup is enabled during each write, unless the session already sets that config explicitly.
    """

    # Checkpoints hold mostly hashes, so Parquet would build dictionaries only to fall back to plain encoding.
    write_options = {"parquet.enable.dictionary": "false"}

    def spill(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
            return super().spill(df)
        try:
            conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            return super().spill(df)
        finally:
            conf.unset(_SHUFFLE_CLEANUP_CONF)


_active_checkpoint_manager: ContextVar[CheckpointManager | None] = ContextVar(
    "keeper", default=None
)


def store(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that a lazy result depends on. Outside ``releasing_stored`` it stays in shared storage."""
    return (
        _active_checkpoint_manager.get() or CheckpointManager(df.sparkSession)
    ).spill(df)


@contextmanager
def releasing_stored(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all checkpoints ``store`` wrote in this context. Consume dependent results before exiting."""
    with CheckpointManager(spark) as checkpoints:
        token = _active_checkpoint_manager.set(checkpoints)
        try:
            yield
        finally:
            _active_checkpoint_manager.reset(token)


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Keep one arbitrary row per non-null ``doc_id``, nested in a ``document`` struct to avoid name collisions."""
    nested = documents.dropna(subset="doc_id").select(
        "doc_id", F.struct("*").alias("document")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return (
        nested.repartition("doc_id")
        .withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
        .drop("copy")
    )


def skew_aware_left_join(
    rows: DataFrame, table: DataFrame, key: str, scatter_by: str
) -> DataFrame:
    """Left-join ``rows`` to a checkpointed lookup ``table`` with one narrow row per ``key`` and its frequency ``n``.

    A small table is broadcast in full. For a large table only the hot keys are broadcast, and the rows matching them
    are salted by the ``scatter_by`` column in the shuffle join, so that no hot key ends up in a single partition.
    This requires the table to have a row for every hot key.
    """
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), key, "left")
    value_cols = [column for column in table.columns if column != key]
    hot_keys = (
        table.filter(F.col("n") >= HOT_KEY_ROWS)
        .orderBy(F.desc("n"), key)
        .limit(MAX_SHARDED_KEYS)
    )
    with_hot_values = rows.join(
        F.broadcast(hot_keys.select(key, F.struct(*value_cols).alias("_hot"))),
        key,
        "left",
    )
    salt = F.xxhash64(scatter_by).cast("string").cast(table.schema[key].dataType)
    salted = with_hot_values.withColumn(
        "_route", F.when(F.isnull("_hot"), F.col(key)).otherwise(salt)
    )
    joined = salted.join(
        table.select(F.col(key).alias("_route"), F.struct(*value_cols).alias("_cold")),
        "_route",
        "left",
    )
    return joined.select(
        *rows.columns,
        *(F.coalesce("_hot", "_cold")[name].alias(name) for name in value_cols)
    )


def collect_most_frequent(table: DataFrame, limit: int) -> tuple[pa.Table, int]:
    """Collect the rows of a checkpointed table whose ``n`` meets a threshold, and return them with that threshold.

    The threshold is the smallest power of two that selects at most ``limit`` rows. Each remaining row accounts for
    less than ``2 / limit`` of the sum of ``n``.
    """
    histogram = table.groupBy(F.length(F.bin("n"))).count().collect()
    cumulative_rows, min_count = 0, 1
    for bit_length, n_rows in sorted(histogram, reverse=True):
        cumulative_rows += n_rows
        if cumulative_rows > limit:
            min_count = 1 << bit_length
            break
    return table.filter(F.col("n") >= min_count).toArrow(), min_count


def exclusive_prefix_sum(df: DataFrame, key: str, size: str) -> DataFrame:
    """Return each distinct ``key`` with ``before``, the sum of ``size`` over all smaller keys.

    Running sums are computed within range partitions; only the per-partition totals go through a single task.
    """
    partitioned = store(
        df.select(key, size)
        .repartitionByRange(key)
        .withColumn("part", F.spark_partition_id())
    )
    partition_totals = partitioned.groupBy("part").agg(F.sum(size).alias("total"))
    partition_offsets = partition_totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"),
    )
    local_offset = F.sum(size).over(Window.partitionBy("part").orderBy(key)) - F.col(
        size
    )
    return partitioned.join(F.broadcast(partition_offsets), "part").select(
        key, (F.col("base") + local_offset).alias("before")
    )


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Built], *arguments
) -> Callable[[], Built]:
    """Return a function that tasks call to get ``build(*arguments)``, built lazily and cached per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = build(*state["arguments"])
        return state["built"]

    return get_or_build
