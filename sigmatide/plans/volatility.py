"""Jobs that measure and summarise the volatility of daily bars."""

from pyspark.sql import DataFrame, SparkSession

from sigmatide.defaults import VOL_WINDOW
from sigmatide.functions.numeric import positive_or_null
from sigmatide.operators.dedup import to_daily_series
from sigmatide.operators.series import DAILY
from sigmatide.operators.summaries import describe, overview, window_sweep
from sigmatide.operators.volatility import (
    RANGE_ESTIMATORS,
    add_volatility_ratio,
    build_analysis_frame,
    log_returns,
    volatility_history,
)
from sigmatide.sources.csv_export import read_ticker_files, write_ticker_files
from sigmatide.sources.market import read_bars
from sigmatide.sources.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS
from sigmatide.sources.tables import OutputFolder

ANALYSED_NUMERIC_COLUMNS = (*BAR_NUMERIC_COLUMNS, "returns", "volatility")


def realized_volatility(
    spark: SparkSession, data_dir: str, window: int = VOL_WINDOW
) -> DataFrame:
    """Compute raw and gap-filled log returns and annualised realized volatility per ticker and day."""
    history = volatility_history(read_bars(spark, data_dir), window)
    return history.select(
        *BAR_KEY, log_returns().alias("raw_returns"), "returns", "volatility"
    )


def range_volatility(
    spark: SparkSession, data_dir: str, window: int = VOL_WINDOW
) -> DataFrame:
    """Compute Parkinson, Garman-Klass and Rogers-Satchell volatility to capture intraday moves that close prices miss."""
    analysis_df = build_analysis_frame(
        to_daily_series(read_bars(spark, data_dir)), window
    )
    return analysis_df.select(*BAR_KEY, *RANGE_ESTIMATORS, "rs_vol_std")


def volatility_ratio(
    spark: SparkSession,
    data_dir: str,
    short_window: int = 10,
    long_window: int = VOL_WINDOW,
) -> DataFrame:
    """Compute the ratio of short-term to long-term volatility, which shows whether volatility is rising or falling."""
    ratio_df = add_volatility_ratio(
        to_daily_series(read_bars(spark, data_dir)), short_window, long_window
    )
    return ratio_df.select(*BAR_KEY, "short_vol", "long_vol", "vol_ratio")


def volatility_window_sweep(
    spark: SparkSession, data_dir: str, shortest: int = 5, longest: int = 60
) -> DataFrame:
    """Compare each ticker's current and historical volatility for every window size from ``shortest`` to ``longest``."""
    return window_sweep(
        volatility_history(read_bars(spark, data_dir)), shortest, longest
    )


def market_overview(
    spark: SparkSession, data_dir: str, window: int = VOL_WINDOW
) -> DataFrame:
    """Return each ticker's current price, plus its current and average volatility and their percentage difference."""
    return overview(volatility_history(read_bars(spark, data_dir), window))


def summary_statistics(
    spark: SparkSession, data_dir: str, window: int = VOL_WINDOW
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of each analysed column per ticker."""
    return describe(
        build_analysis_frame(to_daily_series(read_bars(spark, data_dir)), window),
        ["ticker"],
        ANALYSED_NUMERIC_COLUMNS,
    )


def latest_rows_preview(
    spark: SparkSession, data_dir: str, rows: int = 20
) -> DataFrame:
    """Return each ticker's latest bars, with metrics computed over its full history. ``recency`` is 1 for the latest."""
    history = volatility_history(read_bars(spark, data_dir))
    filled_df = history.withColumn(
        "close_price", DAILY.filled(positive_or_null("close_price"))
    )
    return DAILY.last_rows(filled_df, rows).select(
        *BAR_KEY, "recency", "close_price", "returns", "volatility"
    )


def export_analysis_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: int = VOL_WINDOW,
) -> DataFrame:
    """Export the analysed history to one CSV file per ticker under ``analysis_csv``, and return the rows read back."""
    analysis_df = build_analysis_frame(
        to_daily_series(read_bars(spark, data_dir)), window
    )
    rows = analysis_df.select(*BAR_KEY, *ANALYSED_NUMERIC_COLUMNS, *RANGE_ESTIMATORS)
    export_folder = OutputFolder(spark, output_dir, "export_analysis_csv").folder(
        "analysis_csv"
    )
    write_ticker_files(rows, export_folder)
    return read_ticker_files(export_folder, rows.schema)
