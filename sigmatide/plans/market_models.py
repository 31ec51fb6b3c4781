"""Training and inference jobs for market-wide Spark ML models."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmatide.defaults import NUM_FOLDS, MAX_HORIZON, NUM_TREES
from sigmatide.operators import market_detector
from sigmatide.operators.detectors import featured_bars
from sigmatide.operators.ensembles import forecast_ensemble
from sigmatide.operators.metrics import score_detections
from sigmatide.operators.model_selection import cross_validate
from sigmatide.operators.pipelines import (
    fit_forecaster,
    repartition_deterministically,
    load_pipeline,
    save_pipeline,
)
from sigmatide.operators.pooled import POOLED_KINDS, pooled_estimator
from sigmatide.operators.samples import (
    build_lag_samples,
    forecast_origins_from_samples,
    validate_horizon,
    training_samples,
)
from sigmatide.operators.volatility import volatility_history
from sigmatide.runtime import run_concurrently
from sigmatide.sources.market import read_bars, read_table
from sigmatide.sources.schemas import BAR_KEY
from sigmatide.sources.tables import OutputFolder
from sigmatide.validation import require_choices


def custom_model_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kinds: Sequence[str] = POOLED_KINDS,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Cross-validate market-wide linear, gradient-boosted tree and random forest models, and save the best one.

    Wraps ``choose_forecaster`` for the built-in model kinds; call it directly to evaluate custom estimators.
    """
    require_choices("model kind", kinds, POOLED_KINDS)
    candidates = {kind: pooled_estimator(kind) for kind in kinds}
    return choose_forecaster(
        read_bars(spark, data_dir), candidates, folds=folds, output_dir=output_dir
    )


def choose_forecaster(
    bars: DataFrame,
    candidates: Mapping[str, Estimator],
    hyperparams: Mapping[str, Mapping[str, object]] | None = None,
    folds: int = NUM_FOLDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Cross-validate unfitted Spark ML regressors as volatility forecasters over expanding-window date folds.

    Returns every test prediction with its candidate's ``avg_rmse`` and ``is_best``. Writes ``candidate_folds`` and
    ``candidate_averages``, and saves the best candidate's last fitted model with its scaler as ``best_forecaster``.
    """
    output = OutputFolder(bars.sparkSession, output_dir, "choose_forecaster")
    cv_result = cross_validate(
        build_lag_samples(volatility_history(bars)), candidates, hyperparams, folds
    )
    avg_metrics = cv_result.averages.withColumn(
        "is_best", F.col("model_kind") == cv_result.best
    )
    tables = output.publish_all(
        candidate_folds=cv_result.metrics, candidate_averages=avg_metrics
    )
    if cv_result.best_model:
        save_pipeline(cv_result.best_model, output.folder("best_forecaster"))
    candidate_scores = tables["candidate_averages"].select(
        "model_kind", F.col("rmse").alias("avg_rmse"), "is_best"
    )
    # Safe to broadcast: there is one row per candidate.
    return cv_result.predictions.join(F.broadcast(candidate_scores), "model_kind")


def mixed_ensemble_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    kinds: Sequence[str] = POOLED_KINDS,
    weights: Sequence[float] | None = None,
    horizon: int = MAX_HORIZON,
) -> DataFrame:
    """Forecast each ticker's volatility with an ensemble of market-wide models and the ticker's latest neural network.

    If ``model_dir`` is omitted, one model of each kind is first trained and saved as ``market_<kind>``. ``weights``
    holds one weight per kind, followed by one for the network. Writes ``ensemble_forecasts``.
    """
    require_choices("model kind", kinds, POOLED_KINDS)
    validate_horizon(horizon)
    model_weights = weights and dict(zip((*kinds, "network"), weights, strict=True))
    output = OutputFolder(spark, output_dir, "mixed_ensemble_forecast")
    samples = repartition_deterministically(
        training_samples(volatility_history(read_bars(spark, data_dir)))
    )

    def load_or_train_model(kind: str) -> PipelineModel:
        if model_dir:
            return load_pipeline(
                OutputFolder(spark, model_dir, "models").folder(f"market_{kind}")
            )
        model = fit_forecaster(samples.filter("NOT is_test"), pooled_estimator(kind))
        return save_pipeline(model, output.folder(f"market_{kind}"))

    networks = read_table(spark, data_dir, "forecast_models")
    if samples.isEmpty():
        models = dict.fromkeys(kinds, networks.limit(0))
    else:
        models = dict(
            zip(
                kinds,
                run_concurrently(
                    spark, *(partial(load_or_train_model, kind) for kind in kinds)
                ),
            )
        )
    forecasts = forecast_ensemble(
        forecast_origins_from_samples(samples),
        models | {"network": networks},
        model_weights,
        horizon,
    )
    return output.publish("ensemble_forecasts", forecasts)


def market_anomaly_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trees: int = NUM_TREES,
    max_depth: int = market_detector.FOREST_DEPTH,
) -> DataFrame:
    """Train and evaluate a market-wide random forest anomaly detector; return predictions for all bars with a z-score.

    Tickers with too little history for a per-ticker detector are scored but excluded from training. Saves the model
    with its scaler as ``market_detector``. Writes predictions to ``market_detector_predictions``, test metrics to
    ``market_detector_metrics``, and the five most important features to ``market_detector_features``.
    """
    output = OutputFolder(spark, output_dir, "market_anomaly_detector")
    bars = market_detector.split_market_train_test(
        featured_bars(volatility_history(read_bars(spark, data_dir)))
    )
    detector = market_detector.fit_market_detector(
        bars.filter("NOT is_test"), n_trees=n_trees, max_depth=max_depth
    )
    detector = detector and save_pipeline(detector, output.folder("market_detector"))
    scored_bars = market_detector.apply_market_detector(detector, bars)
    predictions = scored_bars.select(
        *BAR_KEY, "label", "is_test", "probability", "predicted"
    )
    predictions = output.publish("market_detector_predictions", predictions)
    output.publish_all(
        market_detector_metrics=score_detections(
            predictions.filter("is_test"), [], "label", BAR_KEY
        ).filter("n > 0"),
        market_detector_features=market_detector.top_feature_importances(
            spark, detector
        ),
    )
    return predictions


def score_with_market_detector(model_dir: str, bars: DataFrame) -> DataFrame:
    """Return the saved market detector's ``probability`` and ``predicted`` for any ticker's bars with a z-score."""
    detector = load_pipeline(
        OutputFolder(bars.sparkSession, model_dir, "models").folder("market_detector")
    )
    scored_bars = market_detector.apply_market_detector(
        detector, featured_bars(volatility_history(bars))
    )
    return scored_bars.select(
        *BAR_KEY, "volatility", "label", "probability", "predicted"
    )
