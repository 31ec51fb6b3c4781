"""Returns and volatility estimators."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmatide.defaults import DAYS_PER_YEAR, VOL_WINDOW
from sigmatide.functions.numeric import finite_or_null, positive_or_null, safe_divide
from sigmatide.operators.cleaning import fill_gaps, nullify_invalid_values
from sigmatide.operators.dedup import to_daily_series
from sigmatide.operators.series import DAILY, Series
from sigmatide.sources.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS
from sigmatide.validation import require_columns, require_in_range

RANGE_ESTIMATORS = ("parkinson_vol", "gk_vol", "rs_vol")


def log_returns(price: str = "close_price", series: Series = DAILY) -> Column:
    """Compute ln(price / previous price); null unless both prices are finite and positive."""
    valid_price = positive_or_null(price)
    return finite_or_null(F.log(valid_price / series.previous(valid_price)))


def realized_volatility(
    window: int | Column = VOL_WINDOW,
    series: Series = DAILY,
    periods_per_year: float = DAYS_PER_YEAR,
    returns: str = "returns",
) -> Column:
    """Compute the annualised sample standard deviation of the last ``window`` returns; null until that many exist."""
    if not isinstance(window, Column):
        require_in_range("The volatility window", window, 2)
    return series.rolling(F.stddev_samp, returns, window) * math.sqrt(periods_per_year)


def add_returns(
    bars: DataFrame, price: str = "close_price", series: Series = DAILY
) -> DataFrame:
    """Add gap-filled log returns as ``returns``, so that one invalid price does not null out a whole window."""
    require_columns(bars, price)
    return fill_gaps(
        bars.withColumn("returns", log_returns(price, series)), ["returns"], series
    )


def add_volatility(
    rows: DataFrame,
    window: int | Column = VOL_WINDOW,
    series: Series = DAILY,
    periods_per_year: float = DAYS_PER_YEAR,
    returns: str = "returns",
) -> DataFrame:
    """Add ``volatility``, the realized volatility of the returns."""
    require_columns(rows, returns)
    return rows.withColumn(
        "volatility", realized_volatility(window, series, periods_per_year, returns)
    )


def add_range_volatility(
    bars: DataFrame,
    window: int | Column = VOL_WINDOW,
    series: Series = DAILY,
    periods_per_year: float = DAYS_PER_YEAR,
) -> DataFrame:
    """Add each range-based volatility estimator whose required price columns are present.

    The estimators are ``parkinson_vol`` (Parkinson 1980), ``gk_vol`` (Garman and Klass 1980), ``rs_vol_std`` (Rogers
    and Satchell 1991) and ``rs_vol``, a Rogers-Satchell variant using only the high-low range and open-to-close
    return. Inconsistent bars can produce a negative variance estimate, which yields null.
    """
    columns, variances = set(bars.columns), {}
    if {"high_price", "low_price"} <= columns:
        high = F.col("high_price")
        low = F.col("low_price")
        log_hl = F.log(high / low)
        variances["parkinson_vol"] = log_hl * log_hl / (4 * math.log(2))
        if {"open_price", "close_price"} <= columns:
            open_ = F.col("open_price")
            close = F.col("close_price")
            log_co = F.log(close / open_)
            variances["gk_vol"] = (
                log_hl * log_hl / 2 - (2 * math.log(2) - 1) * log_co * log_co
            )
            variances["rs_vol"] = log_hl * (log_hl - log_co) + 2 * log_co * log_co
            variances["rs_vol_std"] = F.log(high / close) * F.log(high / open_) + F.log(
                low / close
            ) * F.log(low / open_)
    means = bars.withColumns(variances).withColumns(
        {name: series.rolling(F.avg, name, window) for name in variances}
    )
    return means.withColumns(
        {
            name: finite_or_null(F.sqrt(F.col(name) * periods_per_year))
            for name in variances
        }
    )


def add_volatility_ratio(
    rows: DataFrame,
    short_window: int = 10,
    long_window: int = VOL_WINDOW,
    series: Series = DAILY,
) -> DataFrame:
    """Add ``short_vol``, ``long_vol`` and their ratio ``vol_ratio``, where values above 1 indicate rising volatility."""
    if "returns" not in rows.columns:
        rows = add_returns(rows, series=series)
    windows = {"short_vol": short_window, "long_vol": long_window}
    with_vols = rows.withColumns(
        {name: realized_volatility(window, series) for name, window in windows.items()}
    )
    return with_vols.withColumn("vol_ratio", safe_divide("short_vol", "long_vol"))


def volatility_history(
    stored_bars: DataFrame, window: int = VOL_WINDOW, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Convert stored bars to one row per ticker and day with close, returns, volatility and the ``keep`` columns."""
    daily_bars = to_daily_series(
        stored_bars.select(*BAR_KEY, "bar_id", "close_price", *keep)
    )
    return add_volatility(add_returns(daily_bars), window)


def build_analysis_frame(
    bars: DataFrame, window: int | Column = VOL_WINDOW, series: Series = DAILY
) -> DataFrame:
    """Fill gaps in the numeric columns of deduplicated bars, and add returns and all volatility estimators.

    Returns are computed before prices are filled, since a filled price would produce a spurious zero return.
    """
    cleaned = nullify_invalid_values(bars).withColumn(
        "returns", log_returns(series=series)
    )
    filled = fill_gaps(
        cleaned,
        [name for name in cleaned.columns if name in (*BAR_NUMERIC_COLUMNS, "returns")],
        series,
    )
    return add_range_volatility(add_volatility(filled, window, series), window, series)
