"""Helpers for building small inputs and comparing results."""

from contextlib import contextmanager
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from sigmatide.plans.common_sql import HISTORY_CTES
from sigmatide.sources.schemas import SCHEMAS
from sigmatide.sources.tables import Table

FIRST_DAY = date(2024, 1, 1)

_DOUBLES = pa.list_(pa.float64())
_NESTED_TYPES = {
    "layers": pa.list_(
        pa.struct({"kernel": _DOUBLES, "recurrent": _DOUBLES, "bias": _DOUBLES})
    ),
    "states": pa.list_(
        pa.struct(
            {
                "mean": pa.float64(),
                "variance": pa.float64(),
                "start_prob": pa.float64(),
                "transition": _DOUBLES,
            }
        )
    ),
    "confidence_interval": pa.struct({"lows": _DOUBLES, "highs": _DOUBLES}),
}
_PRIMITIVE_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": _DOUBLES,
}


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=int(offset))


def timestamp_at(days: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=float(days))


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table for the market table ``name`` from tuples in schema column order."""
    schema = pa.schema(
        {
            column: _NESTED_TYPES.get(column) or _PRIMITIVE_TYPES[dtype]
            for column, dtype in SCHEMAS[name].items()
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_market(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every market table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_bar_rows(
    ticker: str, closes, first_id: int = 0, first_day: int = 0
) -> list[tuple]:
    """Build raw bar rows for consecutive days, with open, high and low equal to each close."""
    return [
        (
            first_id + index,
            ticker,
            day(first_day + index),
            close,
            close,
            close,
            close,
            1.0,
            timestamp_at(first_day + index + 1),
        )
        for index, close in enumerate(closes)
    ]


def random_walk(length: int, seed: int, daily_volatility=0.02) -> list[float]:
    return (
        100
        * np.exp(
            np.cumsum(
                np.random.default_rng(seed).normal(size=length) * daily_volatility
            )
        )
    ).tolist()


def make_series_df(spark, ticker: str = "A", **columns):
    """Build a DataFrame for one ticker on consecutive days, with the given lists as columns."""
    length = len(next(iter(columns.values())))
    return spark.createDataFrame(
        pa.table(
            {
                "ticker": [ticker] * length,
                "bar_date": list(map(day, range(length))),
                **columns,
            }
        )
    )


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_pandas(df) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas. Fails on NaN or infinity, since missing values must be null."""
    table = df.toArrow()
    for column, values in zip(table.column_names, table.columns):
        if pa.types.is_floating(values.type):
            assert np.isfinite(
                values.drop_null().to_numpy()
            ).all(), f"{column} holds NaN or infinity"
    return table.to_pandas()


def to_sorted_pandas(df) -> pd.DataFrame:
    return to_pandas(df).sort_values(["ticker", "bar_date"], ignore_index=True)


def read_output_table(
    spark, output_dir, name: str, file_format: str = "parquet"
) -> pd.DataFrame:
    """Read a job's output through a new ``Table`` instance, as an independent reader would."""
    return to_pandas(
        Table(spark, f"{output_dir}/{name}", file_format=file_format).read()
    )


def query(sql: str, data_dir: str) -> pd.DataFrame:
    """Run DuckDB SQL over the market tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table().to_pandas()


@cache
def histories(data_dir: str) -> dict[str, pd.DataFrame]:
    """Compute each ticker's returns, volatility and z-scores with DuckDB, ordered by date."""
    rows = query(
        f"WITH {HISTORY_CTES} SELECT * FROM scored ORDER BY ticker, bar_date", data_dir
    )
    return {
        ticker: bars.reset_index(drop=True) for ticker, bars in rows.groupby("ticker")
    }


def volatilities_by_ticker(data_dir: str) -> dict[str, pd.Series]:
    """Return each ticker's non-null volatilities indexed by date, omitting tickers that have none."""
    series = {
        ticker: bars.set_index("bar_date")["volatility"].dropna()
        for ticker, bars in histories(data_dir).items()
    }
    return {ticker: values for ticker, values in series.items() if len(values)}


def assert_same_rows(
    actual: pd.DataFrame, expected, key: str, rtol: float = 1e-8, atol: float = 1e-10
) -> None:
    """Assert that the rows match, ignoring order. ``key`` lists the unique key columns, separated by spaces."""
    if not isinstance(expected, pd.DataFrame):
        expected = pd.DataFrame(expected, columns=actual.columns)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    assert not actual.duplicated(key.split()).any()
    actual, expected = (
        df.sort_values(key.split(), ignore_index=True) for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=rtol, atol=atol
    )
