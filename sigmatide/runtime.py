"""Spark session setup, shared scratch storage, and partitioning helpers for compute-heavy stages."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")

_STATE_STORE = "spark.sql.streaming.stateStore"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Per-ticker window functions are expensive for their input size, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams never drop late rows, so their state is unbounded and should be stored on disk.
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Reuse generated code: a feature job overflows the default codegen cache, and isolated streams cannot share it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing each expression's Python call site and rendering full query plans are both slow for wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. On a cluster, ``spark-submit`` supplies the master."""
    builder = SparkSession.builder.appName("sigmatide").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder, since there all tasks share one disk.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="sigmatide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_work_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder, so it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location`` via the JVM, as PySpark does not expose them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class ScratchSpace:
    """Manages intermediate tables in the shared folder. As a context manager, it deletes its tables on exit."""

    write_options: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def spill(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` to Parquet and read it back, as an alternative to ``checkpoint``.

        A checkpoint inherits its plan's size estimate, which is far too low for a table larger than its input, so
        Spark might broadcast it. Reading from files gives the planner the actual size.
        """
        folder = new_work_path(self._spark, "spill")
        frame.write.options(**self.write_options).parquet(folder)
        spilled_df = self._spark.read.schema(frame.schema).parquet(folder)
        self._folders[spilled_df] = folder
        return spilled_df

    def release(self, *spilled_dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by ``spill``. They must not be read afterwards."""
        for frame in spilled_dfs:
            file_system, path = resolve_hadoop_path(
                self._spark, self._folders.pop(frame)
            )
            file_system.delete(path, True)


def spill(frame: DataFrame) -> DataFrame:
    """Spill ``frame`` to the shared folder without cleanup, for tables that a lazy result still depends on."""
    return ScratchSpace(frame.sparkSession).spill(frame)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for reuse across writes and unpersist it on exit. Lost blocks are recomputed from lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def get_task_count(spark: SparkSession, waves: int = 1) -> int:
    """Return a stage's task count: the configured shuffle partition count, with at least ``waves`` tasks per core."""
    n_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    n_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", n_partitions
    )
    return max(int(n_partitions), waves * spark.sparkContext.defaultParallelism)


def spread(frame: DataFrame, *keys: str, waves: int = 1) -> DataFrame:
    """Repartition for a compute-bound stage, by ``keys`` or evenly if none are given.

    Adaptive query execution sizes partitions by bytes and would coalesce such a stage into a few long tasks, but it
    respects an explicit partition count. Increase ``waves`` to reduce skew from groups of unequal cost.
    """
    return frame.repartition(get_task_count(frame.sparkSession, waves), *keys)


def repartition_round_robin(
    frame: DataFrame, number: Column, waves: int = 1
) -> DataFrame:
    """Assign groups to partitions round-robin by ``number``, and store the partition ID in the ``task`` column.

    With only a few expensive groups per task, hash partitioning would cause significant skew.
    """
    n_tasks = get_task_count(frame.sparkSession, waves)
    return frame.withColumn(
        "task", F.pmod(number, n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result], at_most: int | None = None
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order. ``at_most`` limits concurrency."""
    with ThreadPoolExecutor(at_most or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
