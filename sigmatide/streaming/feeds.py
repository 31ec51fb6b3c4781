"""Streaming sources for market tables, and helpers shared by all streaming jobs."""

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sigmatide.runtime import resolve_hadoop_path, get_task_count
from sigmatide.sources.market import read_table, table_path
from sigmatide.sources.schemas import SCHEMAS, to_ddl
from sigmatide.sources.tables import OutputFolder
from sigmatide.validation import require_in_range

CATCH_UP_BATCHES = 3
# Each staged file is read by a single task, so large batches need many files for parallelism.
MAX_ROWS_PER_FILE = 100_000
# Cap on micro-batch input per task in a stage, regardless of the backlog size.
MAX_BATCH_BYTES_PER_TASK = 64 << 20


def read_folder_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the declared schema of the table ``name``."""
    return (
        spark.readStream.schema(to_ddl(SCHEMAS[name]))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_table(
    data_dir: str, name: str, output: OutputFolder, num_batches: int = CATCH_UP_BATCHES
) -> DataFrame:
    """Replay a stored table in about ``num_batches`` micro-batches, or more if they would exceed the size limit.

    A directory is streamed in place, and later runs pick up only new files. Spark cannot stream a single file or part
    of one, so a single-file table is first split into staging files under ``output``, and restaged whenever its size or
    modification time changes. Rows redelivered by restaging are harmless, since every stream ignores duplicates.
    """
    require_in_range("The number of batches", num_batches, 1)
    spark = output.spark
    df = read_table(spark, data_dir, name)
    folder = table_path(data_dir, name)
    file_system, path = resolve_hadoop_path(spark, folder)
    status = file_system.getFileStatus(path)
    reader = spark.readStream.schema(to_ddl(SCHEMAS[name]))
    if status.isFile():
        staging = output.folder(f"{name}_pieces")
        fingerprint = f"{status.getLen()}-{status.getModificationTime()}"
        if staging.last_label() != fingerprint:
            rows_per_file = min(
                math.ceil(df.count() / (2 * num_batches)), MAX_ROWS_PER_FILE
            )
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                staging.next_location(label=fingerprint)
            )
        df = spark.read.schema(df.schema).parquet(staging.last_location())
        file_system, path = resolve_hadoop_path(spark, staging.last_location())
        folder = staging.path
        reader = reader.option("recursiveFileLookup", True)
    # Allow half a file of headroom so that slightly uneven file sizes do not cause an extra batch.
    ratio = 1 / num_batches + 1 / (2 * len(df.inputFiles()))
    limit = min(
        file_system.getContentSummary(path).getLength() * ratio,
        MAX_BATCH_BYTES_PER_TASK * get_task_count(spark),
    )
    return reader.option("maxBytesPerTrigger", math.ceil(limit)).parquet(folder)


def deduplicate_within_chunks(
    stream: DataFrame, key_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Deduplicate each Arrow record batch by ``key_cols``, keeping one row with the lowest ``id_col``.

    Stateful operators shuffle every row, so without this step all duplicates of a hot key would reach a single task.
    """

    def deduplicate(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            min_ids = (
                pa.table(chunk)
                .group_by(list(key_cols), use_threads=False)
                .aggregate([(id_col, "min")])
            )
            yield chunk.take(
                pc.index_in(min_ids[f"{id_col}_min"], chunk[id_col]).combine_chunks()
            )

    return stream.mapInArrow(deduplicate, stream.schema)


def start_foreach_batch(
    stream: DataFrame,
    output: OutputFolder,
    name: str,
    batch_fn: Callable[[DataFrame], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` on each micro-batch of new or updated rows.

    The query triggers every ``interval``. Without one, it processes all available data and stops. Spark replays an
    uncommitted batch after a restart, so ``batch_fn`` must be idempotent.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: batch_fn(batch)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{output.path}/{name}_progress").start()
