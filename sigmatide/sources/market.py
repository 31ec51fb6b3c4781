"""Readers for the market tables, which are stored in one folder as ``<name>.parquet`` files or directories."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmatide.sources.schemas import SCHEMAS, to_ddl
from sigmatide.validation import parse_date_range, require_choice, require_columns


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a market table with its declared schema.

    Spark would fill a declared column missing from the files with nulls, so a Parquet footer is checked first and a
    missing column raises ``ValueError``. Columns with a mismatched type, such as prices stored as strings, are cast
    to the declared type, and values that cannot be cast become null.
    """
    require_choice("table", name, SCHEMAS)
    path = table_path(data_dir, name)
    schema = SCHEMAS[name]
    raw_df = spark.read.parquet(path)
    require_columns(raw_df, *schema)
    # Time-zone-aware timestamps are stored in UTC and can be read as declared; a cast would apply the session time zone.
    mismatched_types = {
        column: dtype
        for column, dtype in raw_df.dtypes
        if dtype not in (schema.get(column, dtype), "timestamp")
    }
    df = spark.read.schema(to_ddl(schema | mismatched_types)).parquet(path)
    return df.withColumns(
        {column: F.col(column).try_cast(schema[column]) for column in mismatched_types}
    )


def read_bars(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] | None = None,
    start_date: date | str | None = None,
    end_date: date | str | None = None,
) -> DataFrame:
    """Read daily bars, optionally filtered by ``tickers``, ``start_date`` (inclusive) and ``end_date`` (exclusive)."""
    return filter_bars(
        read_table(spark, data_dir, "daily_bars"), tickers, start_date, end_date
    )


def filter_bars(
    bars: DataFrame,
    tickers: Sequence[str] | None,
    start_date: date | str | None,
    end_date: date | str | None,
) -> DataFrame:
    """Apply the ticker and date filters of ``read_bars`` in a form that allows predicate pushdown."""
    start_date, end_date = parse_date_range(start_date, end_date)
    if tickers is not None:
        bars = bars.filter(F.col("ticker").isin(list(tickers)))
    if start_date:
        bars = bars.filter(F.col("bar_date") >= start_date)
    if end_date:
        bars = bars.filter(F.col("bar_date") < end_date)
    return bars
