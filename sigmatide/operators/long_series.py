"""Ordered operations on series too large for a single task, such as all trades of the most active ticker.

Rows get a global index through range partitioning on the full sort key, which also splits a skewed ticker or
timestamp. The index divides the table into equal-sized blocks. Window functions run per block, with a few overlap rows
copied from the previous block. Longer-range state is propagated through one summary row per block.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmatide.operators.series import Series
from sigmatide.runtime import checkpoint, spill, spread

MIN_BLOCK_ROWS = 8192

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def add_global_row_index(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a zero-based global row index as ``position`` and return the result with its row count.

    ``order`` must uniquely identify a row. Only one count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    checkpointed = checkpoint(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    sizes = dict(checkpointed.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [0, *(sizes.get(index, 0) for index in range(max(sizes, default=0) + 1))]
    )
    position = F.lit(offsets)[partition_id] + F.col("position").bitwiseAND(
        2**_ROW_BITS - 1
    )
    return checkpointed.withColumn("position", position), int(offsets[-1])


@dataclass(frozen=True)
class Blocks:
    """Series split into blocks of ``size`` rows, each prefixed with copies of the preceding ``overlap`` rows."""

    rows: DataFrame
    keys: tuple[str, ...]
    size: int
    overlap: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        overlap: int = 0,
        min_size: int = MIN_BLOCK_ROWS,
    ) -> "Blocks":
        """Split ``df`` into blocks. The ``keys`` columns must not contain nulls.

        Block size scales with the square root of the row count, keeping both the size and number of blocks small.
        """
        indexed, row_count = add_global_row_index(df, [*keys, *order])
        size = max(min_size, math.isqrt(row_count))
        block_ids = F.expr(
            f"sequence(position div {size}, (position + {overlap}) div {size})"
        )
        exploded = indexed.withColumn("block", F.explode(block_ids))
        # Filter up front: a join would add these null filters to one side only, preventing shuffle reuse.
        exploded = exploded.filter(
            " AND ".join(f"`{key}` IS NOT NULL" for key in (*keys, "block"))
        )
        return cls(spread(exploded, *keys, "block"), tuple(keys), size, overlap)

    @property
    def series(self) -> Series:
        """A series partitioned by block, for windows that look back at most ``overlap`` rows."""
        return Series((*self.keys, "block"), "position")

    def with_rows(self, df: DataFrame) -> "Blocks":
        """Return a copy with the same block layout, backed by ``df``: the same rows with added columns."""
        return replace(self, rows=df)

    def own_rows(self) -> DataFrame:
        """Return each row once, dropping the overlap copies."""
        return self.rows.filter(F.col("position") >= self._start())

    def filled(self, column: str, backfill: bool = True) -> "Blocks":
        """Forward-fill ``column`` across any number of blocks, then optionally backfill it.

        The rows and block summaries share one shuffle, provided that all columns of the rows are used downstream.
        """
        row = F.struct(*self.rows.columns)
        non_null_position = F.when(F.isnotnull(column), F.col("position"))
        # Carry forward the last non-null value as of the next block's first row, which is an overlap row.
        carry_position = F.when(
            F.col("position") <= self._start() + self.size - self.overlap,
            non_null_position,
        )
        boundary_values = self.rows.groupBy(*self.series.keys).agg(
            F.min_by(row, non_null_position)[column].alias("first"),
            F.max_by(row, carry_position)[column].alias("last"),
        )
        by_block = Series(self.keys, "block")
        fill_value = F.last("last", ignorenulls=True).over(
            by_block.ordered.rowsBetween(Window.unboundedPreceding, -1)
        )
        if backfill:
            fill_value = F.coalesce(
                fill_value, F.first("first", ignorenulls=True).over(by_block.whole)
            )
        block_fill_values = boundary_values.select(
            *self.series.keys, fill_value.alias("_carried")
        ).hint("shuffle_hash")
        locally_filled = self.rows.withColumn(
            column, self.series.forward_filled(column)
        )
        joined = locally_filled.join(block_fill_values, list(self.series.keys), "left")
        return self.with_rows(
            joined.withColumn(column, F.coalesce(column, "_carried")).drop("_carried")
        )

    def running_sums(self, *columns: str) -> DataFrame:
        """Replace each of ``columns`` with its cumulative sum over the series, dropping the overlap copies."""
        df, keys = self.own_rows(), list(self.series.keys)
        totals = df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in columns))
        preceding_blocks = Series(self.keys, "block").ordered.rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = F.struct(
            *(
                F.zeroifnull(F.sum(name).over(preceding_blocks)).alias(name)
                for name in columns
            )
        )
        local_sums = df.withColumns(
            {name: F.sum(name).over(self.series.so_far) for name in columns}
        )
        joined = local_sums.join(
            totals.select(*keys, offsets.alias("_carried")).hint("shuffle_hash"), keys
        )
        return joined.withColumns(
            {name: F.col(name) + F.col("_carried")[name] for name in columns}
        ).drop("_carried")

    def longest_runs(self, flagged: DataFrame) -> DataFrame:
        """Return each series' ``longest_run`` of consecutive rows in ``flagged``, a subset of ``own_rows()``."""
        local_runs = (
            flagged.withColumn("_stretch", F.col("position") - self.series.position())
            .groupBy(*self.series.keys, "_stretch")
            .agg(F.min("position").alias("position"), F.count("*").alias("length"))
        )
        start, length = F.col("position"), F.col("length")
        at_boundary = (start == self._start()) | (
            start + length == self._start() + self.size
        )
        by_length = Window.partitionBy(*self.series.keys).orderBy(length.desc())
        # At most three runs per block matter: the longest, and those that may continue into an adjacent block.
        candidates = local_runs.withColumn(
            "_place", F.row_number().over(by_length)
        ).filter(at_boundary | (F.col("_place") == 1))
        run_id = (
            start + length - F.sum(length).over(Series(self.keys, "position").so_far)
        )
        by_run = candidates.withColumn("_run", run_id).groupBy(*self.keys, "_run")
        runs = by_run.agg(F.sum(length).alias("length"))
        return runs.groupBy(*self.keys).agg(F.max("length").alias("longest_run"))

    def _start(self) -> Column:
        return F.col("block") * self.size


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    id_cols: Sequence[str],
) -> DataFrame:
    """Compute the non-null count ``n`` and exact, linearly interpolated ``quantiles`` for each key.

    Spark's built-in ``percentile`` buffers a group's distinct values in a single task. This uses a distributed sort
    and selects the two ranks around each quantile. ``id_cols`` break ties so that skewed values can be split too.
    """
    values = df.dropna(subset=value_col).select(
        *keys, value_col, F.struct(*id_cols).alias("_row")
    )
    indexed, _ = add_global_row_index(values, [*keys, value_col, "_row"])
    key_ranges = indexed.groupBy(*keys).agg(
        F.min("position").alias("_first"), F.count("*").alias("n")
    )
    interpolation_points = []
    for name, quantile in quantiles.items():
        rank = (F.col("n") - 1) * quantile
        lower_rank = F.floor(rank)
        for offset, weight in (
            (lower_rank, 1 - (rank - lower_rank)),
            (F.ceil(rank), rank - lower_rank),
        ):
            position = (F.col("_first") + offset).alias("position")
            interpolation_points.append(
                F.struct(F.lit(name).alias("_name"), position, weight.alias("_weight"))
            )
    # Materialize the lookup so Spark knows its size and, if it is small, can avoid shuffling the other side.
    lookup = spill(
        key_ranges.select(*keys, "n", F.inline(F.array(*interpolation_points)))
    )
    joined = lookup.join(indexed.select("position", value_col), "position")
    weighted_value = F.col(value_col) * F.col("_weight")
    return joined.groupBy(*keys, "n").agg(
        *(
            F.sum(F.when(F.col("_name") == name, weighted_value)).alias(name)
            for name in quantiles
        )
    )
