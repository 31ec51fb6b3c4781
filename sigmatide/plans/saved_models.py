"""Jobs that apply saved networks from ``forecast_models`` or a ``model_dir`` without retraining them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmatide.defaults import HORIZON
from sigmatide.operators import networks
from sigmatide.operators.backtest import to_forecast_log_entries, score_forecast_log
from sigmatide.operators.metrics import score_predictions
from sigmatide.operators.samples import (
    forecast_origins,
    build_lag_samples,
    training_samples,
)
from sigmatide.operators.volatility import volatility_history
from sigmatide.runtime import checkpoint
from sigmatide.sources.market import read_bars, read_table
from sigmatide.sources.models import read_networks
from sigmatide.sources.tables import OutputFolder


def saved_model_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HORIZON,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast each ticker's volatility with every saved network, including older versions.

    The forecasts are upserted into ``predictions`` on ``model_id`` and ``as_of``, so reruns do not create duplicates.
    """
    origins = forecast_origins(volatility_history(read_bars(spark, data_dir)))
    forecasts = networks.forecast_networks(
        read_networks(spark, data_dir, model_dir), origins, horizon
    )
    table = OutputFolder(spark, output_dir, "saved_model_forecast").table(
        "predictions", ("model_id", "as_of")
    )
    return table.upsert(forecasts).drop("as_of", "last_volatility")


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HORIZON,
    confidence: float = 0.95,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast with every saved network, adding a prediction interval per step based on the model's past errors.

    The predictions and intervals are upserted into ``forecast_log``, in the schema that the backtest reads.
    """
    models = read_networks(spark, data_dir, model_dir)
    history = volatility_history(read_bars(spark, data_dir))
    forecasts = checkpoint(
        networks.forecast_with_intervals(models, history, horizon, confidence)
    )
    forecast_log = OutputFolder(spark, output_dir, "forecast_intervals").table(
        "forecast_log", ("prediction_id",)
    )
    forecast_log.upsert(to_forecast_log_entries(forecasts))
    return forecasts


def saved_model_evaluation(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate every saved network on the last 20% of its ticker's samples; ``is_best`` marks the lowest RMSE."""
    test_samples = training_samples(
        volatility_history(read_bars(spark, data_dir))
    ).filter("is_test")
    predictions = networks.predict_networks(
        read_networks(spark, data_dir, model_dir),
        test_samples,
        keep=("model_id", "model_type"),
    )
    scores = checkpoint(
        score_predictions(predictions, "model_id", "ticker", "model_type")
    )
    best_models = scores.groupBy("ticker").agg(
        F.min(F.struct("rmse", "model_id"))["model_id"].alias("winner")
    )
    return scores.join(best_models, "ticker").select(
        *scores.columns, F.expr("model_id = winner").alias("is_best")
    )


def saved_model_ensemble(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute a weighted ensemble of one-step predictions from the latest network of each type per ticker."""
    models = networks.get_latest_models(read_networks(spark, data_dir, model_dir))
    samples = build_lag_samples(volatility_history(read_bars(spark, data_dir)))
    return networks.blend_predictions(
        networks.predict_networks(models, samples, keep=("blend_weight",))
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score past forecasts against realized volatility, by ticker, model type and forecast step."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    models = read_table(spark, data_dir, "forecast_models")
    return score_forecast_log(
        forecast_log, models, volatility_history(read_bars(spark, data_dir))
    )
