"""Deduplication by key. Duplicates are reduced before the shuffle, so skewed keys do not overload a task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmatide.sources.schemas import BAR_KEY


def deduplicate_daily_bars(bars: DataFrame) -> DataFrame:
    """Keep the first-ingested bar (lowest ``bar_id``) for each ticker and day.

    The result has at most one row per ticker and calendar day, regardless of input skew. This bound makes per-ticker
    windows and model fits safe at any table size.
    """
    value_columns = [name for name in bars.columns if name not in (*BAR_KEY, "bar_id")]
    first_values = [F.min_by(name, "bar_id").alias(name) for name in value_columns]
    return bars.groupBy(*BAR_KEY).agg(F.min("bar_id").alias("bar_id"), *first_values)


def to_daily_series(stored_bars: DataFrame) -> DataFrame:
    """Deduplicate to the first bar per day and repartition by ticker for downstream windows and aggregations."""
    return deduplicate_daily_bars(stored_bars).repartition("ticker")


def first_per_key(df: DataFrame, keys: Sequence[str], *order: Column) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based row number in ``rank_col``.

    Spark applies the limit on both sides of the shuffle, so each map task sends at most ``limit`` rows per key.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= limit)
