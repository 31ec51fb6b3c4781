"""Train, save and evaluate each model family. Shared by the individual training jobs and the train-all job.

Models are upserted by ticker (and type), so reruns create no duplicates. Evaluation uses models reloaded from the store.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatide.defaults import NUM_REGIME_STATES, NUM_TREES
from sigmatide.kernels.networks import Training
from sigmatide.operators import detectors, networks
from sigmatide.operators.fitting import (
    filter_successful_fits,
    materialize_fits,
    get_training_status,
    drop_test_rows,
)
from sigmatide.operators.hidden_markov import fit_hidden_markov
from sigmatide.operators.metrics import (
    regression_metrics,
    score_detections,
    score_predictions,
)
from sigmatide.operators.networks import MODEL_KEY
from sigmatide.operators.samples import (
    expanding_folds,
    has_enough_samples,
    build_lag_samples,
    training_samples,
)
from sigmatide.operators.series import DAILY
from sigmatide.runtime import checkpoint
from sigmatide.sources.tables import OutputFolder


@dataclass(frozen=True)
class TrainingResult:
    """Output of a training run: saved models, per-ticker status and metrics, and optional test predictions."""

    models: DataFrame
    results: DataFrame
    predictions: DataFrame | None = None


def successful_fits(
    fits: DataFrame, keys: Sequence[str], output: OutputFolder
) -> DataFrame:
    """Return the successful fits without saving them, and write each failure's ``keys`` and ``error`` to ``failed_fits``."""
    fits = materialize_fits(fits)
    output.publish("failed_fits", fits.select(*keys, "error").dropna(subset="error"))
    return filter_successful_fits(fits)


def train_forecasters(
    history: DataFrame,
    model_types: Sequence[str],
    output: OutputFolder,
    configs: Mapping[str, Training] = networks.TRAINING_CONFIGS,
) -> TrainingResult:
    """Train a network per ticker and type. Writes ``forecasters``, ``forecaster_predictions`` and ``forecaster_results``."""
    samples = training_samples(history)
    fits = materialize_fits(
        networks.fit_networks(
            networks.explode_model_types(samples, model_types), training=configs
        )
    )
    models = output.table("forecasters", MODEL_KEY).upsert(filter_successful_fits(fits))
    test_predictions = networks.predict_networks(
        models, samples.filter("is_test"), keep=("model_type",)
    )
    predictions = output.publish(
        "forecaster_predictions", test_predictions.drop("lags")
    )
    candidates = networks.explode_model_types(_distinct_tickers(history), model_types)
    statuses = get_training_status(
        candidates, fits.select(*MODEL_KEY, "error", "epochs")
    )
    results = statuses.join(
        score_predictions(predictions, *MODEL_KEY), list(MODEL_KEY), "left"
    )
    return TrainingResult(
        models,
        output.table("forecaster_results", MODEL_KEY).upsert(results),
        predictions,
    )


def cross_validate_forecasters(
    history: DataFrame,
    model_types: Sequence[str],
    n_folds: int,
    configs: Mapping[str, Training] = networks.TRAINING_CONFIGS,
) -> DataFrame:
    """Train a new network per ticker, type and fold, and return its test metrics and the naive baseline RMSE.

    The baseline predicts the most recent lag. Folds that fail to train are returned with their ``error`` and null metrics.
    """
    fold_series = DAILY.within("fold")
    fold_key = [*MODEL_KEY, "fold"]
    samples = expanding_folds(
        build_lag_samples(history).filter(has_enough_samples()), n_folds
    )
    fits = materialize_fits(
        networks.fit_networks(
            networks.explode_model_types(samples, model_types), fold_series, configs
        )
    )
    predictions = networks.predict_networks(
        filter_successful_fits(fits),
        samples.filter("is_test"),
        ("model_type",),
        fold_series,
    )
    naive_error = F.col("actual") - F.get("lags", 0)
    metrics = predictions.groupBy(*fold_key).agg(
        F.count("*").alias("n_test"),
        F.sqrt(F.avg(naive_error * naive_error)).alias("naive_rmse"),
        *regression_metrics(),
    )
    return fits.select(*fold_key, "error", "n_train").join(metrics, fold_key, "left")


def train_regimes(
    history: DataFrame,
    output: OutputFolder,
    features: Sequence[str] = ("volatility",),
    n_states: int = NUM_REGIME_STATES,
    covariance_type: str = "diag",
) -> TrainingResult:
    """Train a hidden Markov model per ticker. Writes ``regime_models`` and ``regime_results``."""
    fits = materialize_fits(
        fit_hidden_markov(history, features, n_states, covariance_type)
    )
    models = output.table("regime_models", ("ticker",)).upsert(
        filter_successful_fits(fits)
    )
    diagnostics = fits.select(
        "ticker", "error", "log_likelihood", "iterations", "converged"
    )
    results = get_training_status(_distinct_tickers(history), diagnostics)
    return TrainingResult(
        models, output.table("regime_results", ("ticker",)).upsert(results)
    )


def train_detectors(
    history: DataFrame,
    output: OutputFolder,
    features: Sequence[str] = detectors.DETECTOR_FEATURES,
    n_trees: int = NUM_TREES,
) -> TrainingResult:
    """Train a random forest per ticker. Writes ``detectors``, ``detector_predictions`` and ``detector_results``."""
    split_bars = detectors.stratified_hold_out(detectors.labelled_bars(history))
    inputs = checkpoint(detectors.detector_inputs(split_bars, features))
    fits = materialize_fits(detectors.fit_detectors(drop_test_rows(inputs), n_trees))
    models = output.table("detectors", ("ticker",)).upsert(filter_successful_fits(fits))
    predictions = output.publish(
        "detector_predictions", detectors.apply_detectors(models, inputs)
    )
    metrics = score_detections(
        predictions.filter("is_test"), ["ticker"], "label", ["bar_date"]
    )
    statuses = get_training_status(
        _distinct_tickers(history), fits.select("ticker", "error")
    )
    results = statuses.join(metrics.withColumnRenamed("n", "n_test"), "ticker", "left")
    return TrainingResult(
        models,
        output.table("detector_results", ("ticker",)).upsert(results),
        predictions,
    )


def _distinct_tickers(history: DataFrame) -> DataFrame:
    return history.select("ticker").distinct()
