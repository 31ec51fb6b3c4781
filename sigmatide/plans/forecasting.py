"""Jobs that train and cross-validate forecasting models and generate forecasts."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigmatide.defaults import NUM_FOLDS, HORIZON, NUM_LAGS, MAX_HORIZON
from sigmatide.operators import pooled
from sigmatide.operators.autoregression import (
    fit_autoregression,
    forecast_autoregression,
    predict_held_out,
)
from sigmatide.operators.fitting import get_training_status
from sigmatide.operators.metrics import (
    REGRESSION_METRICS,
    average_over_folds,
    score_predictions,
)
from sigmatide.operators.networks import forecast_networks
from sigmatide.operators.samples import (
    expanding_folds,
    forecast_origins,
    has_enough_samples,
    build_lag_samples,
    validate_horizon,
    training_samples,
)
from sigmatide.operators.volatility import volatility_history
from sigmatide.plans.training_steps import cross_validate_forecasters, train_forecasters
from sigmatide.runtime import cached, checkpoint, run_concurrently, spread
from sigmatide.sources.market import read_bars
from sigmatide.sources.schemas import BAR_KEY
from sigmatide.sources.tables import OutputFolder
from sigmatide.validation import require_choices


def autoregressive_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lags: int = NUM_LAGS,
) -> DataFrame:
    """Fit a linear autoregressive volatility model per ticker and return its coefficients and test metrics.

    Writes the models to ``autoregressive_models``, and each ticker's status and metrics to ``autoregressive_results``.
    """
    bars = read_bars(spark, data_dir)
    fits = checkpoint(
        fit_autoregression(training_samples(volatility_history(bars), lags), lags=lags)
    )
    fit_errors = fits.select(
        "ticker", F.when(F.isnull("coefficients"), "collinear_lags").alias("error")
    )
    training_status = get_training_status(bars.select("ticker").distinct(), fit_errors)
    metrics = score_predictions(predict_held_out(fits, lags), "ticker")
    tables = OutputFolder(spark, output_dir, "autoregressive_fit").publish_all(
        autoregressive_models=fits.dropna(subset="coefficients").drop("held_out"),
        autoregressive_results=training_status.join(metrics, "ticker", "left"),
    )
    models, results = tables.values()
    coefficients = (
        F.get("coefficients", index).alias(f"coef_{index + 1}") for index in range(lags)
    )
    return models.join(results, "ticker").select(
        "ticker", "n_train", "n_test", "intercept", *coefficients, *REGRESSION_METRICS
    )


def autoregressive_forecast(
    spark: SparkSession, data_dir: str, horizon: int = MAX_HORIZON, lags: int = NUM_LAGS
) -> DataFrame:
    """Generate recursive multi-step volatility forecasts per ticker with a linear autoregressive model."""
    history = volatility_history(read_bars(spark, data_dir))
    forecasts = forecast_autoregression(
        fit_autoregression(training_samples(history, lags), lags=lags), horizon, lags
    )
    return forecasts.select("ticker", "step", "forecast_date", "forecast")


def autoregressive_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = NUM_FOLDS,
    lags: int = NUM_LAGS,
) -> DataFrame:
    """Cross-validate the autoregressive model per ticker over expanding-window folds.

    Writes per-fold metrics to ``autoregressive_folds`` and per-ticker means to ``autoregressive_fold_averages``.
    """
    history = volatility_history(read_bars(spark, data_dir))
    fold_key = ("ticker", "fold")
    samples = expanding_folds(
        build_lag_samples(history, lags=lags).filter(has_enough_samples()), folds
    )
    predictions = predict_held_out(fit_autoregression(samples, fold_key, lags), lags)
    output = OutputFolder(spark, output_dir, "autoregressive_cross_validation")
    return _write_fold_metrics(
        score_predictions(predictions, *fold_key, "n_train"), output, "autoregressive"
    )


def network_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_type: str = "mlp",
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Cross-validate a neural network per ticker over expanding-window folds against a naive last-value baseline.

    Writes per-fold metrics to ``<model_type>_folds`` and per-ticker means to ``<model_type>_fold_averages``.
    """
    output = OutputFolder(spark, output_dir, "network_cross_validation")
    with cached(volatility_history(read_bars(spark, data_dir))) as history:
        metrics = _write_fold_metrics(
            cross_validate_forecasters(history, [model_type], folds), output, model_type
        )
    return metrics.select(
        "ticker", "fold", "n_train", "n_test", "naive_rmse", "mae", "rmse", "avg_rmse"
    )


def _write_fold_metrics(
    fold_metrics: DataFrame, output: OutputFolder, model_name: str
) -> DataFrame:
    saved_metrics = output.publish(f"{model_name}_folds", fold_metrics)
    output.publish(
        f"{model_name}_fold_averages", average_over_folds(saved_metrics, "ticker")
    )
    ticker_window = Window.partitionBy("ticker")
    return saved_metrics.withColumns(
        {f"avg_{name}": F.avg(name).over(ticker_window) for name in ("mae", "rmse")}
    )


def generate_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_type: str = "mlp",
    horizon: int = HORIZON,
) -> DataFrame:
    """Train, save and reload a neural network per ticker, then write its volatility forecasts to ``forecasts``."""
    validate_horizon(horizon)
    output = OutputFolder(spark, output_dir, "generate_forecast")
    with cached(volatility_history(read_bars(spark, data_dir))) as history:
        models = train_forecasters(history, [model_type], output).models
        forecasts = output.publish(
            "forecasts", forecast_networks(models, forecast_origins(history), horizon)
        )
    return forecasts.select(
        "ticker", "step", "forecast_date", "last_volatility", "forecast"
    )


def pooled_forecasters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kinds: Sequence[str] = pooled.POOLED_KINDS,
) -> DataFrame:
    """Train one pooled model of each kind across all tickers and return the test set predictions.

    Saves each model as ``pooled_<kind>``, and writes ``pooled_predictions`` and ``pooled_metrics``.
    """
    require_choices("model kind", kinds, pooled.POOLED_KINDS)
    output = OutputFolder(spark, output_dir, "pooled_forecasters")
    samples = training_samples(volatility_history(read_bars(spark, data_dir)))
    # Tree ensembles sample rows by position within a partition, so reruns need the same partitioning and row order.
    features_df = checkpoint(
        pooled.add_pooled_features(
            spread(samples, "ticker").sortWithinPartitions(*BAR_KEY)
        )
    )
    if features_df.isEmpty():
        return features_df.select(
            F.lit("").alias("model_kind"),
            *BAR_KEY,
            "actual",
            F.col("actual").alias("predicted"),
        )

    def train_and_predict(kind: str) -> DataFrame:
        model_folder = output.folder(f"pooled_{kind}")
        pooled.save_pooled(pooled.fit_pooled(features_df, kind), model_folder)
        test_predictions = pooled.predict_pooled(
            pooled.load_pooled(kind, model_folder), features_df.filter("is_test")
        )
        return test_predictions.select(
            F.lit(kind).alias("model_kind"), *BAR_KEY, "actual", "predicted"
        )

    prediction_dfs = run_concurrently(
        spark, *(partial(train_and_predict, kind) for kind in kinds)
    )
    predictions = output.publish(
        "pooled_predictions", reduce(DataFrame.unionByName, prediction_dfs)
    )
    output.publish(
        "pooled_metrics", score_predictions(predictions, "model_kind", "ticker")
    )
    return predictions
