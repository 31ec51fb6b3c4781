"""Jobs that process trade-level data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmatide.defaults import (
    ANOMALY_THRESHOLD,
    HOURS_PER_YEAR,
    NUM_REGIME_STATES,
    VOL_WINDOW,
)
from sigmatide.operators import long_regimes, trades
from sigmatide.operators.anomalies import flag_by_zscore
from sigmatide.operators.fitting import get_training_status
from sigmatide.operators.regimes import unscale_state_parameters
from sigmatide.operators.series import INTRADAY
from sigmatide.operators.volatility import add_returns, add_volatility
from sigmatide.runtime import spread
from sigmatide.sources.market import read_table
from sigmatide.sources.tables import OutputFolder, Table


def bars_from_trades(
    spark: SparkSession, data_dir: str, intervals: Sequence[str] = ("1h", "1d")
) -> DataFrame:
    """Aggregate raw trades into OHLCV bars, hourly and daily by default."""
    return trades.to_bars_by_interval(read_table(spark, data_dir, "trades"), intervals)


def intraday_volatility_anomalies(
    spark: SparkSession,
    data_dir: str,
    window: int = VOL_WINDOW,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Resample raw trades to hourly closes and return the hours whose volatility is a z-score anomaly."""
    closes = spread(
        trades.to_closes(read_table(spark, data_dir, "trades"), "1h"), "ticker"
    )
    history = add_volatility(
        add_returns(closes, series=INTRADAY), window, INTRADAY, HOURS_PER_YEAR
    )
    flagged = flag_by_zscore(
        history, window=window, threshold=threshold, series=INTRADAY
    ).filter("is_anomaly")
    return flagged.select(
        "ticker", "bar_start", "close_price", "volatility", "z_score", "direction"
    )


def trade_level_volatility(
    spark: SparkSession, data_dir: str, window: int = VOL_WINDOW, span: int = 20
) -> DataFrame:
    """Compute returns, rolling volatility and its exponential moving average for each trade."""
    return trades.trade_volatility(read_table(spark, data_dir, "trades"), window, span)


def trade_level_regimes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    n_states: int = NUM_REGIME_STATES,
    window: int = VOL_WINDOW,
    max_iterations: int = long_regimes.MAX_ITERATIONS,
) -> DataFrame:
    """Fit a trade-level volatility regime model per ticker and label the full series by Viterbi decoding.

    Each row also includes its state's parameters. Writes the models and scalers to ``trade_regime_models``, and each
    ticker's status, log-likelihoods and convergence to ``trade_regime_results``. If the ``model_dir`` of an earlier run
    is given, nothing is trained or written.
    """
    raw_trades = read_table(spark, data_dir, "trades")
    chunks = long_regimes.pack_chunks(
        trades.volatility_in_blocks(raw_trades, window), "volatility", "trade_id"
    )
    if model_dir:
        models = Table(spark, f"{model_dir}/trade_regime_models").read()
    else:
        output = OutputFolder(spark, output_dir, "trade_level_regimes")
        fit_results = long_regimes.fit_chunks(chunks, n_states, max_iterations).hint(
            "rebalance"
        )
        models = output.table("trade_regime_models", ("ticker",)).upsert(fit_results)
        diagnostics = models.selectExpr(
            "ticker",
            "string(NULL) AS error",
            "log_likelihoods",
            "iterations",
            "converged",
        )
        training_status = get_training_status(
            raw_trades.select("ticker").distinct(), diagnostics
        )
        output.table("trade_regime_results", ("ticker",)).upsert(training_status)
    decoded = unscale_state_parameters(
        long_regimes.decode_chunks(chunks, models).select("*", "model.*")
    )
    state_arrays = {
        "regime": "regimes",
        "state_mean": "means",
        "state_std": "deviations",
        "start_prob": "states.start_prob",
        "transition": "states.transition",
    }
    exploded = decoded.select(
        "*",
        F.inline(F.arrays_zip("ids", "values", "path")).alias(
            "trade_id", "volatility", "state"
        ),
    )
    state_columns = (
        F.get(array_column, "state").alias(name)
        for name, array_column in state_arrays.items()
    )
    return exploded.select("trade_id", "ticker", "volatility", "state", *state_columns)


def trade_return_anomaly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's trade-to-trade returns outside its exact 5th to 95th percentiles, with their longest run."""
    return trades.extreme_return_statistics(read_table(spark, data_dir, "trades"))


def approx_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trade prices and sizes per ticker with exact moments, min and max, and approximate quartiles."""
    return trades.describe_trades(read_table(spark, data_dir, "trades"))


def approx_percentile_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unusually small and large trades by each ticker's approximate 5th and 95th percentiles of quantity."""
    return trades.flag_trade_sizes(read_table(spark, data_dir, "trades"))
