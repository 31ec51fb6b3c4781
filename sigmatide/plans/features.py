"""Jobs that build feature and sample tables for models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmatide.defaults import FEATURE_WINDOWS, NUM_FOLDS, NUM_LAGS, VOL_WINDOW
from sigmatide.functions.numeric import finite_or_null
from sigmatide.operators.dedup import to_daily_series
from sigmatide.operators.features import (
    SCALINGS,
    add_anomaly_features,
    add_lags,
    add_moving_averages,
    add_volatility_features,
    normalize,
    prepare_for_modeling,
)
from sigmatide.operators.options import compare_with_latest_iv
from sigmatide.operators.samples import (
    expanding_folds,
    has_enough_samples,
    split_train_test,
    build_lag_samples,
)
from sigmatide.operators.series import DAILY
from sigmatide.operators.volatility import build_analysis_frame, volatility_history
from sigmatide.sources.market import read_bars, read_table
from sigmatide.sources.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS
from sigmatide.sources.tables import OutputFolder


def preprocess_tickers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
    window: int = VOL_WINDOW,
    lags: int = NUM_LAGS,
    implied_volatility: bool = False,
) -> DataFrame:
    """Build the full feature table: returns, four volatility estimators, lags and moving averages.

    Writes the ``processed`` table. ``end_date`` is exclusive, and bars outside the date range do not affect the result.
    ``implied_volatility`` adds the mean mark IV by option expiry, and its spread and ratio to realized volatility.
    """
    bars = to_daily_series(read_bars(spark, data_dir, tickers, start_date, end_date))
    analysis_df = build_analysis_frame(
        bars.select(*BAR_KEY, *BAR_NUMERIC_COLUMNS), window
    ).drop("rs_vol_std")
    if implied_volatility:
        analysis_df = compare_with_latest_iv(
            analysis_df, read_table(spark, data_dir, "option_quotes")
        )
    output = OutputFolder(spark, output_dir, "preprocess_tickers")
    return output.publish("processed", add_volatility_features(analysis_df, lags))


def anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build anomaly detection features: volatility rate of change, rolling moments and moving average distances."""
    features_df = add_anomaly_features(volatility_history(read_bars(spark, data_dir)))
    rolling_cols = (
        f"vol_{stat}_{n}"
        for stat in ("ma", "std", "skew", "kurt", "distance_ma")
        for n in FEATURE_WINDOWS
    )
    return features_df.select(
        *BAR_KEY, "volatility", "vol_roc", *rolling_cols, "vol_of_vol"
    )


def modeling_table(
    spark: SparkSession,
    data_dir: str,
    target: str = "volatility",
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Build a training table by dropping bars with a null target and filling missing feature values."""
    history = volatility_history(read_bars(spark, data_dir), keep=("volume",))
    base_df = history.select(
        *BAR_KEY,
        "volatility",
        "returns",
        DAILY.filled(finite_or_null("volume")).alias("volume"),
    )
    return prepare_for_modeling(
        add_moving_averages(add_lags(base_df)), target, features
    )


def normalized_features(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = ("returns", "volatility"),
    methods: Sequence[str] = SCALINGS,
) -> DataFrame:
    """Normalize features (returns and volatility by default) per ticker so they are comparable across tickers."""
    scaled_df = normalize(
        volatility_history(read_bars(spark, data_dir)), features, methods
    )
    return scaled_df.select(
        *BAR_KEY, *(f"{feature}_{method}" for feature in features for method in methods)
    )


def supervised_lag_table(
    spark: SparkSession, data_dir: str, lags: int = NUM_LAGS
) -> DataFrame:
    """Build forecasting samples with a target, lag columns, a lag array and a chronological train/test split."""
    samples = split_train_test(
        build_lag_samples(volatility_history(read_bars(spark, data_dir)), lags=lags)
    )
    return samples.select(
        *BAR_KEY,
        F.col("actual").alias("target"),
        *(F.get("lags", index).alias(f"lag_{index + 1}") for index in range(lags)),
        F.reverse("lags").alias("lag_sequence"),
        "is_test",
        has_enough_samples().alias("enough_data"),
    )


def time_series_folds(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign forecasting samples to expanding-window cross-validation folds to avoid look-ahead bias."""
    fold_samples = expanding_folds(
        build_lag_samples(volatility_history(read_bars(spark, data_dir))), folds
    )
    return fold_samples.select(
        "ticker", "fold", "bar_date", "is_test", F.col("actual").alias("target")
    )
