"""Volatility regime jobs that either fit new models or apply saved ones.

Saved models are read from ``regime_models``, or from the ``model_dir`` written by a training job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmatide.defaults import HORIZON, NUM_REGIME_STATES
from sigmatide.operators import regimes
from sigmatide.operators.anomalies import flag_by_zscore
from sigmatide.operators.dedup import to_daily_series
from sigmatide.operators.hidden_markov import (
    available_features,
    decode,
    feature_models,
    volatility_models,
)
from sigmatide.operators.volatility import build_analysis_frame, volatility_history
from sigmatide.plans.training_steps import train_regimes
from sigmatide.runtime import cached
from sigmatide.sources.market import read_bars
from sigmatide.sources.models import read_regime_models
from sigmatide.sources.schemas import BAR_KEY
from sigmatide.sources.tables import OutputFolder


def regime_state_statistics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each saved model's state statistics in unscaled volatility units, with stationary probabilities."""
    return regimes.state_statistics(
        read_regime_models(spark, data_dir, model_dir)
    ).drop("start_prob", "transition")


def regime_outlook(
    spark: SparkSession,
    data_dir: str,
    steps: int = HORIZON,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast the probability of each regime after ``steps`` transitions, for every starting regime."""
    return regimes.forecast_state_probabilities(
        read_regime_models(spark, data_dir, model_dir), steps
    )


def regime_classification(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign each bar's volatility independently to the nearest regime of the ticker's saved model."""
    return regimes.classify_regimes(
        _load_volatilities(spark, data_dir),
        read_regime_models(spark, data_dir, model_dir),
    )


def current_regime(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the current volatility regime and model confidence for each ticker that has a model.

    Models from ``model_dir`` use their stationary distribution as the prior, because their start probabilities only
    describe the beginning of their training history.
    """
    models = read_regime_models(spark, data_dir, model_dir)
    models = regimes.with_stationary_start_probs(models) if model_dir else models
    return regimes.current_regimes(_load_volatilities(spark, data_dir), models)


def regime_decode(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Label every bar with its regime by Viterbi decoding with the ticker's saved model."""
    return decode(
        _load_volatilities(spark, data_dir),
        feature_models(read_regime_models(spark, data_dir, model_dir)),
    )


def regime_durations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the frequency and the mean, median, maximum and minimum duration of each regime per ticker."""
    return regimes.summarize_durations(regime_decode(spark, data_dir, model_dir))


def regime_transitions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare each ticker's observed transition probabilities with its saved model's, to detect model drift."""
    models = read_regime_models(spark, data_dir, model_dir)
    return regimes.summarize_transitions(
        decode(_load_volatilities(spark, data_dir).dropna(), feature_models(models)),
        models,
    )


def anomalies_by_regime(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute z-score anomaly counts and rates per ticker and regime, excluding bars with null volatility."""
    flagged = flag_by_zscore(_load_volatilities(spark, data_dir)).select(
        *BAR_KEY, "volatility", "direction"
    )
    models = feature_models(read_regime_models(spark, data_dir, model_dir))
    decoded = decode(flagged.dropna(subset="volatility"), models)
    high_count, low_count = (
        F.count_if(F.col("direction") == direction) for direction in ("High", "Low")
    )
    return decoded.groupBy("ticker", "state").agg(
        F.count("*").alias("n_bars"),
        high_count.alias("high_anomalies"),
        low_count.alias("low_anomalies"),
        ((high_count + low_count) * 100 / F.count("*")).alias("anomaly_percentage"),
    )


def regime_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_states: int = NUM_REGIME_STATES,
) -> DataFrame:
    """Fit a volatility regime model per ticker and label the ticker's full history.

    Writes the models, the labels to ``regime_history``, each state's mean, standard deviation and stationary
    probability to ``regime_states``, and each ticker's current regime to ``current_regimes``.
    """
    output = OutputFolder(spark, output_dir, "regime_analysis")
    with cached(_load_volatilities(spark, data_dir)) as history:
        models = train_regimes(history, output, n_states=n_states).models
        return output.publish_all(
            regime_history=decode(history, models),
            regime_states=regimes.state_statistics(volatility_models(models)),
            current_regimes=regimes.current_regimes(
                history, regimes.with_stationary_start_probs(volatility_models(models))
            ),
        )["regime_history"]


def multi_feature_regimes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = ("volatility", "returns"),
    n_states: int = NUM_REGIME_STATES,
    covariance_type: str = "diag",
) -> DataFrame:
    """Fit a multivariate regime model per ticker on analysis frame columns and label the ticker's history.

    Missing features are skipped, and regimes are ordered by the first available feature. The labels are written to
    ``regime_history``, alongside the models.
    """
    analysis_frame = build_analysis_frame(to_daily_series(read_bars(spark, data_dir)))
    feature_columns = available_features(analysis_frame, features)
    complete_rows = analysis_frame.select(
        *BAR_KEY, *(name for name in analysis_frame.columns if name in feature_columns)
    ).dropna()
    output = OutputFolder(spark, output_dir, "multi_feature_regimes")
    with cached(complete_rows) as history:
        models = train_regimes(
            history, output, feature_columns, n_states, covariance_type
        ).models
        return output.publish(
            "regime_history", decode(history, models, feature_columns)
        )


def _load_volatilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return volatility_history(read_bars(spark, data_dir)).select(*BAR_KEY, "volatility")
