"""Supervised samples for forecasting models, and chronological splits that avoid look-ahead bias."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmatide.defaults import (
    NUM_FOLDS,
    HOLDOUT_PARTS,
    NUM_LAGS,
    MAX_HORIZON,
    MIN_SAMPLES,
)
from sigmatide.operators.series import DAILY, Series
from sigmatide.validation import require_columns, require_in_range


def build_lag_samples(
    df: DataFrame,
    target: str = "volatility",
    lags: int = NUM_LAGS,
    series: Series = DAILY,
) -> DataFrame:
    """Build one sample for each non-null target value that has at least ``lags`` preceding values.

    ``actual`` holds the target value and ``lags`` the array of lagged values, newest first. ``sample`` numbers the
    samples within each series from 1 to ``n_samples``.
    """
    require_columns(df, target)
    require_in_range("The number of lags", lags, 1)
    samples = df.dropna(subset=target).select(
        *series.keys,
        series.order,
        F.col(target).alias("actual"),
        F.array(*(series.previous(target, lag) for lag in range(1, lags + 1))).alias(
            "lags"
        ),
        (series.position() - lags).alias("sample"),
        (F.count("*").over(series.whole) - lags).alias("n_samples"),
    )
    return samples.filter(F.col("sample") > 0)


def has_enough_samples(min_samples: int = MIN_SAMPLES) -> Column:
    """Return whether the row's series has enough samples for training."""
    return F.col("n_samples") >= min_samples


def split_train_test(samples: DataFrame, num_parts: int = HOLDOUT_PARTS) -> DataFrame:
    """Add ``is_test``, true for the last ``ceil(n_samples / num_parts)`` samples of each series."""
    require_in_range("The number of parts", num_parts, 2)
    num_samples = F.col("n_samples")
    return samples.withColumn(
        "is_test", F.col("sample") > num_samples - F.ceil(num_samples / num_parts)
    )


def expanding_folds(samples: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Build expanding-window cross-validation folds: one row per sample and ``fold`` that uses it, with ``is_test``.

    The end of each series is split into equal-sized test windows, one per fold, and each fold trains on all samples
    before its test window. Series with ``num_folds`` or fewer samples are dropped.
    """
    require_in_range("The number of folds", num_folds, 2)
    test_size = F.floor(F.col("n_samples") / (num_folds + 1))
    test_fold = (
        num_folds
        - 1
        - F.floor(F.try_divide(F.col("n_samples") - F.col("sample"), test_size))
    ).cast("int")
    assigned = samples.filter(test_size > 0).withColumn("_testing_fold", test_fold)
    exploded = assigned.withColumn(
        "fold",
        F.explode(
            F.sequence(F.greatest("_testing_fold", F.lit(0)), F.lit(num_folds - 1))
        ),
    )
    return exploded.withColumn("is_test", F.col("fold") == F.col("_testing_fold")).drop(
        "_testing_fold"
    )


def training_samples(
    history: DataFrame, lags: int = NUM_LAGS, series: Series = DAILY
) -> DataFrame:
    """Build lag samples with a train/test split, dropping series that are too short for training."""
    return split_train_test(
        build_lag_samples(history, lags=lags, series=series).filter(
            has_enough_samples()
        )
    )


def forecast_origins(
    df: DataFrame,
    target: str = "volatility",
    lags: int = NUM_LAGS,
    series: Series = DAILY,
) -> DataFrame:
    """Return the latest time (``as_of``) and values (``lags``, newest first) of each series with enough values."""
    lagged = df.dropna(subset=target).select(
        *series.keys,
        F.col(series.order).alias("as_of"),
        F.array(
            target, *(series.previous(target, lag) for lag in range(1, lags))
        ).alias("lags"),
        F.lead(series.order).over(series.ordered).alias("_next"),
    )
    return lagged.filter(F.isnull("_next") & F.get("lags", lags - 1).isNotNull()).drop(
        "_next"
    )


def forecast_origins_from_samples(
    samples: DataFrame, series: Series = DAILY
) -> DataFrame:
    """Compute ``forecast_origins`` from the output of ``build_lag_samples``, using the last sample of each series."""
    lags = F.slice(F.array_prepend("lags", F.col("actual")), 1, F.size("lags")).alias(
        "lags"
    )
    return samples.filter("sample = n_samples").select(
        *series.keys, F.col(series.order).alias("as_of"), lags
    )


def validate_horizon(horizon: int) -> None:
    """Check that the horizon is in range. It is capped because errors compound in recursive forecasts."""
    require_in_range("The horizon", horizon, 1, MAX_HORIZON)


def explode_forecast_steps(origins: DataFrame, forecasts: Column) -> DataFrame:
    """Explode the ``forecasts`` array into rows with a 1-based ``step``, ``forecast_date`` and ``forecast``."""
    steps = origins.select(
        "*", F.posexplode(forecasts).alias("step", "forecast")
    ).withColumn("step", F.col("step") + 1)
    return steps.withColumn("forecast_date", F.date_add("as_of", F.col("step")))
