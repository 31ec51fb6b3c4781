"""Parallel fitting of thousands of small models, one per series."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sigmatide.runtime import (
    checkpoint,
    repartition_round_robin,
    spread,
    get_task_count,
)
from sigmatide.sources.schemas import to_ddl

# Approximate number of compatible rows fitted in one call.
FIT_BATCH_SIZE = 16


def fit_per_row(
    df: DataFrame,
    input_columns: Sequence[str],
    fit_fn: Callable[..., dict],
    model_columns: dict[str, str],
) -> DataFrame:
    """Replace each row's ``input_columns`` with the ``model_columns`` that ``fit_fn`` returns for them.

    Rows are repartitioned evenly because fitting is expensive relative to their size. An ``ArithmeticError`` or
    ``ValueError`` is recorded in ``error`` without affecting other fits. Any other exception fails the task.
    """
    passthrough_columns = {
        name: dtype for name, dtype in df.dtypes if name not in input_columns
    }
    result_columns = model_columns | {"error": "string"}
    result_schema = to_arrow_schema(StructType.fromDDL(to_ddl(result_columns)))

    def fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, args in enumerate(
                zip(
                    *(
                        batch[name].to_numpy(zero_copy_only=False)
                        for name in input_columns
                    )
                )
            ):
                model = pa.RecordBatch.from_pylist(
                    [_try_fit(fit_fn, args)], result_schema
                )
                yield pa.record_batch(
                    batch.select(list(passthrough_columns)).take([index]).columns
                    + model.columns,
                    [*passthrough_columns, *result_columns],
                )

    return spread(df, waves=4).mapInArrow(
        fit_rows, to_ddl(passthrough_columns | result_columns)
    )


def fit_in_batches(
    df: DataFrame,
    input_columns: Sequence[str],
    group_keys: Sequence[str],
    fit_fn: Callable[..., list[dict]],
    model_columns: dict[str, str],
) -> DataFrame:
    """Fit like ``fit_per_row``, using a ``fit_fn`` that takes a batch of inputs and returns one model per row.

    Rows in a batch share the same ``group_keys``, which must be non-null and low-cardinality. Groups of any size
    are hashed into batches of about ``FIT_BATCH_SIZE`` rows. A failed batch is retried row by row.
    """
    passthrough_columns = {
        name: dtype for name, dtype in df.dtypes if name not in input_columns
    }
    result_columns = model_columns | {"error": "string"}
    result_schema = to_arrow_schema(StructType.fromDDL(to_ddl(result_columns)))

    def fit_single_row(*args) -> dict:
        return fit_fn(*([value] for value in args))[0]

    def fit_batch(batch: pa.Table) -> pa.Table:
        columns = [batch[name].to_numpy() for name in input_columns]
        try:
            models = fit_fn(*columns)
        except (ArithmeticError, ValueError):
            models = [_try_fit(fit_single_row, args) for args in zip(*columns)]
        models = pa.Table.from_pylist(models, result_schema)
        return pa.table(
            batch.select(list(passthrough_columns)).columns + models.columns,
            [*passthrough_columns, *result_columns],
        )

    batch_counts = df.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / FIT_BATCH_SIZE).alias("stacks")
    )
    batched = df.join(F.broadcast(batch_counts), list(group_keys)).withColumn(
        "stack", F.pmod(F.xxhash64(*passthrough_columns), "stacks")
    )
    repartitioned = repartition_round_robin(
        batched, F.hash(*group_keys) + F.col("stack"), waves=4
    )
    return repartitioned.groupBy("task", *group_keys, "stack").applyInArrow(
        fit_batch, to_ddl(passthrough_columns | result_columns)
    )


def _try_fit(fit_fn: Callable[..., dict], args: tuple) -> dict:
    try:
        return fit_fn(*args)
    except (ArithmeticError, ValueError) as error:
        return {"error": f"{type(error).__name__}: {error}"}


def materialize_fits(fit_results: DataFrame) -> DataFrame:
    """Checkpoint the fit results to avoid refitting, then coalesce them for storage."""
    return checkpoint(fit_results).coalesce(get_task_count(fit_results.sparkSession))


def drop_test_rows(packed: DataFrame) -> DataFrame:
    """Keep only the training rows of each packed series."""
    return packed.withColumn("rows", F.filter("rows", lambda row: ~row["is_test"]))


def filter_successful_fits(models: DataFrame) -> DataFrame:
    """Return the successful fits without the ``error`` column."""
    return models.where(F.isnull("error")).drop("error")


def get_training_status(candidates: DataFrame, fit_results: DataFrame) -> DataFrame:
    """Return a ``status`` and ``reason`` for each candidate, plus the remaining columns of ``fit_results``.

    Candidates without a fit result are reported as having insufficient data.
    """
    join_keys = candidates.columns
    joined = candidates.join(
        fit_results.withColumn("_attempted", F.lit(True)), join_keys, "left"
    )
    reason = F.when(F.isnull("_attempted"), "insufficient_data").otherwise(
        F.col("error")
    )
    detail_columns = [
        name for name in fit_results.columns if name not in (*join_keys, "error")
    ]
    status = F.when(reason.isNull(), "success").otherwise("failed")
    return joined.select(
        *join_keys, status.alias("status"), reason.alias("reason"), *detail_columns
    )
