"""Batch scoring jobs that apply saved models to bars that arrived after training.

``score_with_models`` and ``score_with_detectors`` take only a model directory and bars. The two jobs that wrap them
first train models with each ticker's latest bars held out, unless a ``model_dir`` is given.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmatide.defaults import EPSILON, NUM_TREES
from sigmatide.operators import detectors, networks, options
from sigmatide.operators.hidden_markov import (
    MIN_OBSERVATIONS,
    decode,
    volatility_models,
)
from sigmatide.operators.regimes import state_statistics
from sigmatide.operators.samples import build_lag_samples
from sigmatide.operators.series import DAILY
from sigmatide.operators.volatility import volatility_history
from sigmatide.plans.training_steps import (
    train_detectors,
    train_forecasters,
    train_regimes,
)
from sigmatide.runtime import cached, checkpoint, run_concurrently
from sigmatide.sources.market import read_bars, read_table
from sigmatide.sources.schemas import BAR_KEY
from sigmatide.sources.tables import OutputFolder, Table
from sigmatide.validation import require_choice, require_in_range

NEW_BARS = 30


def score_with_models(
    model_dir: str, bars: DataFrame, new_bars: int = NEW_BARS
) -> DataFrame:
    """Predict volatility for each ticker's last ``new_bars`` bars with its saved networks and add each bar's regime.

    Returns one row per bar and ``model_type``. ``regime`` and ``state_mean`` come from Viterbi decoding of the full
    history, and are null for tickers without a saved regime model.
    """
    spark = bars.sparkSession
    history = checkpoint(
        volatility_history(bars).select(
            *BAR_KEY, "volatility", _is_new_bar(new_bars).alias("is_new")
        )
    )
    samples = build_lag_samples(history).filter(
        F.col("sample") > F.col("n_samples") - new_bars
    )
    predictions = networks.predict_networks(
        Table(spark, f"{model_dir}/forecasters").read(), samples, ("model_type",)
    )
    scored = predictions.select(
        *BAR_KEY, "model_type", F.col("actual").alias("volatility"), "predicted"
    )
    regime_table = Table(spark, f"{model_dir}/regime_models")
    if not regime_table.exists():
        return scored.selectExpr(
            "*", "CAST(NULL AS string) AS regime", "CAST(NULL AS double) AS state_mean"
        )
    models = regime_table.read().filter(F.col("features") == F.lit(["volatility"]))
    state_means = state_statistics(volatility_models(models)).select(
        "ticker", "state", "state_mean"
    )
    regimes = (
        decode(history.dropna(), models)
        .filter("is_new")
        .join(state_means, ["ticker", "state"])
    )
    return scored.join(
        regimes.select(*BAR_KEY, "regime", "state_mean"), list(BAR_KEY), "left"
    )


def score_with_detectors(
    model_dir: str,
    bars: DataFrame,
    new_bars: int = NEW_BARS,
    quotes: DataFrame | None = None,
) -> DataFrame:
    """Return each saved forest's ``probability`` and ``is_alert`` for its ticker's latest bars that have a z-score.

    Each forest uses the features it was trained on. ``quotes`` is required if any forest was trained on option data.
    """
    spark = bars.sparkSession
    history = volatility_history(bars)
    feature_sets = _load_feature_sets(spark, model_dir)
    if any(detectors.OPTION_FEATURE in features for features in feature_sets):
        if quotes is None:
            raise ValueError(
                f"Detectors in {model_dir} were trained with implied volatility; pass the option quotes"
            )
        history = options.compare_with_latest_iv(history, quotes)
    latest_bars = detectors.featured_bars(
        history.withColumn("is_new", _is_new_bar(new_bars))
    ).filter("is_new")
    inputs = (
        detectors.detector_inputs(latest_bars, features, keep=("volatility",))
        for features in feature_sets
    )
    scored = detectors.apply_detectors(
        Table(spark, f"{model_dir}/detectors").read(), reduce(DataFrame.union, inputs)
    )
    return scored.select(
        *BAR_KEY,
        "volatility",
        "label",
        "probability",
        F.col("predicted").alias("is_alert"),
    )


def trained_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    model_type: str = "mlp",
    layers: Sequence[int] | None = None,
    units: int | None = None,
    epochs: int | None = None,
    batch_size: int | None = None,
    new_bars: int = NEW_BARS,
) -> DataFrame:
    """Compute out-of-sample volatility predictions and regime labels for each ticker's latest bars.

    Without a ``model_dir``, first trains a network and a regime model on the earlier bars of each ticker, provided they
    have at least ``MIN_OBSERVATIONS`` volatility values that are not all equal. Writes ``scored_bars``. Tickers missing
    either model are written to ``unscored_tickers`` with the reason.
    """
    require_choice("network type", model_type, networks.NETWORK_TYPES)
    bars = read_bars(spark, data_dir)
    output = OutputFolder(spark, output_dir, "trained_model_scoring")
    if model_dir is None:
        model_dir = output.path
        training_configs = networks.build_training_configs(
            layers, units, epochs, batch_size
        )
        count, max_vol, min_vol = (
            agg_func("volatility").over(DAILY.whole)
            for agg_func in (F.count, F.max, F.min)
        )
        training_vol = F.when(
            (count >= MIN_OBSERVATIONS) & (max_vol - min_vol > EPSILON),
            F.col("volatility"),
        )
        with cached(
            _mask_new_volatility(bars, new_bars).withColumn("volatility", training_vol)
        ) as history:
            run_concurrently(
                spark,
                lambda: train_forecasters(
                    history, [model_type], output, training_configs
                ),
                lambda: train_regimes(history, output),
            )
    matches_model_type = F.col("model_type") == model_type
    scored = (
        score_with_models(model_dir, bars, new_bars)
        .filter(matches_model_type)
        .drop("model_type")
    )
    scored = output.publish("scored_bars", scored)
    results = (
        Table(spark, f"{model_dir}/forecaster_results")
        .read()
        .filter(matches_model_type)
        .select("ticker", "reason")
    )
    if (regime_results := Table(spark, f"{model_dir}/regime_results")).exists():
        results = results.union(regime_results.read().select("ticker", "reason"))
    output.publish(
        "unscored_tickers",
        _find_unscored_tickers(bars, scored.dropna(subset="regime"), results),
    )
    return scored


def saved_detector_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    n_trees: int = NUM_TREES,
    new_bars: int = NEW_BARS,
) -> DataFrame:
    """Generate out-of-sample anomaly alerts for each ticker's latest bars, using the ticker's forest detector.

    Without a ``model_dir``, first trains the forests on the earlier bars. Writes ``detector_alerts``. Tickers without
    a usable detector are written to ``unscored_tickers`` with the reason.
    """
    bars = read_bars(spark, data_dir)
    output = OutputFolder(spark, output_dir, "saved_detector_alerts")
    if model_dir is None:
        model_dir = output.path
        with cached(_mask_new_volatility(bars, new_bars)) as history:
            train_detectors(history, output, n_trees=n_trees)
    needs_quotes = any(
        detectors.OPTION_FEATURE in features
        for features in _load_feature_sets(spark, model_dir)
    )
    quotes = read_table(spark, data_dir, "option_quotes") if needs_quotes else None
    alerts = output.publish(
        "detector_alerts", score_with_detectors(model_dir, bars, new_bars, quotes)
    )
    output.publish(
        "unscored_tickers",
        _find_unscored_tickers(
            bars, alerts, Table(spark, f"{model_dir}/detector_results").read()
        ),
    )
    return alerts


def _load_feature_sets(spark: SparkSession, model_dir: str) -> list[Sequence[str]]:
    """Return the distinct feature sets of the saved detectors, or the default set if there are none."""
    distinct_features = (
        Table(spark, f"{model_dir}/detectors").read().select("features").distinct()
    )
    return [features for (features,) in distinct_features.collect()] or [
        detectors.DETECTOR_FEATURES
    ]


def _is_new_bar(new_bars: int) -> Column:
    require_in_range("The number of new bars", new_bars, 1)
    return DAILY.position() > F.count("*").over(DAILY.whole) - new_bars


def _mask_new_volatility(bars: DataFrame, new_bars: int) -> DataFrame:
    """Return the history with null volatility for new bars. Unlike a filter, this keeps tickers with only new bars."""
    masked_vol = F.when(~_is_new_bar(new_bars), F.col("volatility")).alias("volatility")
    return volatility_history(bars).select(*BAR_KEY, masked_vol)


def _find_unscored_tickers(
    bars: DataFrame, scored: DataFrame, training_results: DataFrame
) -> DataFrame:
    """Return unscored tickers with the ``reason`` recorded during training, defaulting to ``no_model``."""
    unscored = (
        bars.select("ticker")
        .distinct()
        .join(scored.select("ticker").distinct(), "ticker", "left_anti")
    )
    reasons = training_results.groupBy("ticker").agg(F.min("reason").alias("reason"))
    return unscored.join(reasons, "ticker", "left").fillna("no_model", "reason")
