"""Streaming jobs that update alerts, regimes and forecasts as daily bars arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sigmatide.defaults import ANOMALY_THRESHOLD, HORIZON, NUM_LAGS, VOL_WINDOW
from sigmatide.operators.anomalies import flag_by_zscore
from sigmatide.operators.networks import forecast_networks, get_latest_models
from sigmatide.operators.regimes import current_regimes
from sigmatide.operators.samples import forecast_origins, validate_horizon
from sigmatide.operators.volatility import add_returns, add_volatility
from sigmatide.runtime import cached, spread
from sigmatide.sources.market import read_table
from sigmatide.sources.schemas import BAR_KEY
from sigmatide.sources.tables import OutputFolder
from sigmatide.streaming.close_history import stream_affected_closes
from sigmatide.streaming.feeds import replay_table, start_foreach_batch


def start_volatility_alerts(
    bars: DataFrame,
    output: OutputFolder,
    interval: str | None = None,
    threshold: float = ANOMALY_THRESHOLD,
) -> StreamingQuery:
    """Upsert z-score anomalies into ``alerts``, updating or deleting them when late bars change the history."""
    alerts = output.table("alerts", BAR_KEY)

    def upsert_alerts(history: DataFrame) -> None:
        scored = flag_by_zscore(history, threshold=threshold).filter("is_affected")
        updates = scored.select(*BAR_KEY, "volatility", "z_score", "direction")
        alerts.upsert(updates, delete=F.col("direction") == "Normal")

    return _start_monitor(
        bars, output, "alerts", VOL_WINDOW - 1, upsert_alerts, interval
    )


def stream_volatility_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise volatility alerts as bars arrive, and correct them when late bars invalidate them."""
    output = OutputFolder(spark, output_dir, "stream_volatility_alerts")
    start_volatility_alerts(
        replay_table(data_dir, "daily_bars", output), output
    ).awaitTermination()
    return output.table("alerts").read()


def start_current_regimes(
    bars: DataFrame,
    models: DataFrame,
    output: OutputFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row in ``live_regimes`` for each ticker with a regime model and a volatility value."""
    regimes = output.table("live_regimes", ("ticker",))

    def upsert_regimes(history: DataFrame) -> None:
        regimes.upsert(
            _left_join_batch_tickers(history, current_regimes(history, models)),
            delete=F.isnull("as_of"),
        )

    return _start_monitor(bars, output, "live_regimes", 0, upsert_regimes, interval)


def stream_current_regime(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each ticker's current regime from incoming bars using its saved model."""
    output = OutputFolder(spark, output_dir, "stream_current_regime")
    models = read_table(spark, data_dir, "regime_models")
    start_current_regimes(
        replay_table(data_dir, "daily_bars", output), models, output
    ).awaitTermination()
    return output.table("live_regimes").read()


def start_forecast_refresh(
    bars: DataFrame,
    models: DataFrame,
    output: OutputFolder,
    interval: str | None = None,
    horizon: int = HORIZON,
) -> StreamingQuery:
    """Upsert forecasts from each ticker's latest neural network into ``live_forecasts``."""
    validate_horizon(horizon)
    latest_models = get_latest_models(models, ["ticker"])
    forecasts = output.table("live_forecasts", ("ticker",))

    def upsert_forecasts(history: DataFrame) -> None:
        predictions = forecast_networks(
            latest_models, forecast_origins(history), horizon
        )
        predictions = predictions.select(
            "ticker", "step", "model_id", "forecast_date", "forecast"
        )
        forecasts.upsert(
            _left_join_batch_tickers(history, predictions), delete=F.isnull("step")
        )

    return _start_monitor(
        bars, output, "live_forecasts", NUM_LAGS - 1, upsert_forecasts, interval
    )


def stream_forecast_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh each ticker's forecast from its latest saved neural network whenever its bars change."""
    output = OutputFolder(spark, output_dir, "stream_forecast_refresh")
    models = read_table(spark, data_dir, "forecast_models")
    start_forecast_refresh(
        replay_table(data_dir, "daily_bars", output), models, output
    ).awaitTermination()
    return output.table("live_forecasts").read()


def _left_join_batch_tickers(history: DataFrame, results: DataFrame) -> DataFrame:
    """Left join the batch's tickers to ``results``. A ticker with no results after a correction gets a row of nulls."""
    return history.select("ticker").distinct().join(results, "ticker", "left")


def _start_monitor(
    bars: DataFrame,
    output: OutputFolder,
    name: str,
    context_rows: int,
    upsert_fn: Callable[[DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``upsert_fn`` with the tail of each volatility history changed by a micro-batch.

    Volatility values are valid for the ``is_affected`` rows and the ``context_rows`` rows preceding them.
    """

    def process_batch(batch: DataFrame) -> None:
        with cached(batch) as closes:
            # Materialize the batch: state commits only if it is fully read, and Spark skips joins with an empty side.
            closes.count()
            upsert_fn(add_volatility(add_returns(spread(closes, "ticker"))))

    return start_foreach_batch(
        stream_affected_closes(bars, VOL_WINDOW - 1 + context_rows),
        output,
        name,
        process_batch,
        interval,
    )
