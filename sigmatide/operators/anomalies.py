"""Statistical anomaly detectors, ensemble voting, and anomaly reports."""

import math
import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmatide.defaults import ANOMALY_THRESHOLD, TAIL_QUANTILES, VOL_WINDOW
from sigmatide.functions.matrices import covariance_matrix, whitening_matrix
from sigmatide.functions.numeric import (
    all_not_null,
    classify_direction,
    holds,
    safe_divide,
    total,
)
from sigmatide.operators.series import DAILY, Series
from sigmatide.validation import require_columns, require_in_range

# A value must cross a percentile bound by this much, so interpolation rounding errors cause no false positives.
PERCENTILE_MARGIN = 1e-12
# Distances within this tolerance of the series maximum are treated as tied with it.
TOP_DISTANCE_MARGIN = 1e-4


def add_zscore(
    df: DataFrame,
    column: str = "volatility",
    window: int | Column = VOL_WINDOW,
    series: Series = DAILY,
) -> DataFrame:
    """Add the rolling ``<column>_mean``, ``<column>_std`` and ``z_score`` over the last ``window`` values."""
    require_columns(df, column)
    mean_col = f"{column}_mean"
    std_col = f"{column}_std"
    moments = {
        mean_col: series.rolling(F.avg, column, window),
        std_col: series.rolling(F.stddev_samp, column, window),
    }
    return df.withColumns(moments).withColumn(
        "z_score", safe_divide(F.col(column) - F.col(mean_col), std_col)
    )


def flag_by_zscore(
    df: DataFrame,
    column: str = "volatility",
    window: int | Column = VOL_WINDOW,
    threshold: float | Column = ANOMALY_THRESHOLD,
    series: Series = DAILY,
) -> DataFrame:
    """Add the rolling z-score, ``is_anomaly`` and ``direction``, flagging absolute z-scores above ``threshold``.

    If ``column`` is missing, warn and return the input unchanged.
    """
    if column not in df.columns:
        warnings.warn(f"No column {column!r} to look for anomalies in", stacklevel=2)
        return df
    return _add_anomaly_columns(
        add_zscore(df, column, window, series),
        classify_direction("z_score", -threshold, threshold),
    )


def flag_by_percentile(
    df: DataFrame,
    column: str = "volatility",
    shares: tuple[float, float] = TAIL_QUANTILES,
    series: Series = DAILY,
) -> DataFrame:
    """Add exact percentile bounds over the whole series, and ``is_anomaly`` and ``direction`` relative to them."""
    require_columns(df, column)
    require_in_range("The upper share", shares[1], 0, 1)
    require_in_range("The lower share", shares[0], 0, shares[1])
    bounds_df = df.withColumn(
        "_bounds", F.percentile(column, list(shares)).over(series.whole)
    )
    bounds_df = bounds_df.withColumns(
        {"lower_bound": F.get("_bounds", 0), "upper_bound": F.get("_bounds", 1)}
    )
    return _add_anomaly_columns(bounds_df.drop("_bounds"), tail_direction(column))


def tail_direction(column: str) -> Column:
    """Classify ``column`` relative to the row's ``lower_bound`` and ``upper_bound``."""
    return classify_direction(
        column,
        F.col("lower_bound") - PERCENTILE_MARGIN,
        F.col("upper_bound") + PERCENTILE_MARGIN,
    )


def _add_anomaly_columns(df: DataFrame, direction: Column) -> DataFrame:
    return df.withColumns({"is_anomaly": direction != "Normal", "direction": direction})


def flag_by_mahalanobis(
    df: DataFrame,
    features: Sequence[str],
    confidence: float = 0.95,
    series: Series = DAILY,
) -> DataFrame:
    """Add each row's Mahalanobis ``distance`` from its series mean, using only rows with no null ``features``.

    ``is_anomaly`` flags distances outside the ``confidence`` region of a normal distribution, and ``is_top`` flags the
    maximum distance per series. Directions with zero variance are ignored.
    """
    require_columns(df, *features)
    n_features = len(features)
    masked_features = [F.when(all_not_null(features), F.col(name)) for name in features]
    # Collect the rows alongside their series' moments to avoid recomputing the input for a join.
    moments_df = df.groupBy(*series.keys).agg(
        F.collect_list(F.struct(*df.columns)).alias("_rows"),
        F.when(
            F.count(masked_features[0]) > 1, F.array(*map(F.avg, masked_features))
        ).alias("_centre"),
        covariance_matrix(masked_features).alias("_covariance"),
    )
    exploded_df = moments_df.withColumn(
        "_whitening", whitening_matrix("_covariance")
    ).withColumn("_row", F.explode("_rows"))
    input_columns = (
        name if name in series.keys else f"_row.{name}" for name in df.columns
    )
    deviations = [
        F.col(name) - F.get("_centre", index) for index, name in enumerate(features)
    ]
    coordinates = [
        total(
            F.get("_whitening", axis * n_features + index) * deviation
            for index, deviation in enumerate(deviations)
        )
        for axis in range(n_features)
    ]
    distances_df = exploded_df.select(
        *input_columns, "_centre", "_whitening"
    ).withColumn(
        "distance", F.sqrt(total(coordinate * coordinate for coordinate in coordinates))
    )
    distance = F.col("distance")
    return distances_df.drop("_centre", "_whitening").withColumns(
        {
            "is_anomaly": holds(
                distance * distance > chi_square_quantile(confidence, n_features)
            ),
            "is_top": holds(
                distance > F.max(distance).over(series.whole) - TOP_DISTANCE_MARGIN
            ),
        }
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""
    require_in_range("The probability", probability, 1e-9, 1 - 1e-9)

    def survival_function(value: float) -> float:
        half, is_odd = value / 2, degrees_of_freedom % 2
        powers = (step + is_odd / 2 for step in range(degrees_of_freedom // 2))
        terms = (
            math.exp(power * math.log(half) - half - math.lgamma(power + 1))
            for power in powers
        )
        return is_odd * math.erfc(math.sqrt(half)) + sum(terms)

    low, high = 0.0, 100.0 + 2 * degrees_of_freedom
    while low < (mid := (low + high) / 2) < high:
        low, high = (
            (mid, high) if survival_function(mid) > 1 - probability else (low, mid)
        )
    return high


def add_ensemble_vote(
    df: DataFrame, votes: Sequence[str], quorum: float = 0.5
) -> DataFrame:
    """Add ``ensemble_score`` (the fraction of true ``votes``) and ``ensemble_anomaly`` (score >= ``quorum``)."""
    score = total(holds(F.col(vote)).cast("int") for vote in votes) / len(votes)
    return df.withColumns(
        {"ensemble_score": score, "ensemble_anomaly": score >= quorum}
    )


def anomaly_statistics(
    flagged_df: DataFrame,
    flag_col: str = "is_anomaly",
    series: Series = DAILY,
    n_recent: int = 0,
) -> DataFrame:
    """Summarise anomalies per series: count, rate, longest run, latest time, and counts by ``direction`` if present.

    If ``n_recent`` is set, ``recent_anomalies`` lists the times of up to that many of the latest anomalies.
    """
    require_columns(flagged_df, flag_col)
    is_anomaly = holds(F.col(flag_col))
    conditions = {"anomaly_count": is_anomaly}
    if "direction" in flagged_df.columns:
        conditions |= {
            f"{direction.lower()}_anomalies": is_anomaly
            & (F.col("direction") == direction)
            for direction in ("High", "Low")
        }
    anomaly_time = F.when(is_anomaly, F.col(series.order))
    recent_anomalies = F.reverse(
        F.slice(F.sort_array(F.collect_list(anomaly_time), asc=False), 1, n_recent)
    ).alias("recent_anomalies")
    return (
        flagged_df.withColumn("_streak", series.streak(is_anomaly))
        .groupBy(*series.keys)
        .agg(
            F.count("*").alias("total_points"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            (F.count_if(is_anomaly) * 100 / F.count("*")).alias("anomaly_percentage"),
            F.max("_streak").alias("consecutive_anomalies"),
            F.max(anomaly_time).alias("last_anomaly"),
            *([recent_anomalies] if n_recent else []),
        )
    )


def threshold_sweep(
    scored_df: DataFrame, min_tenths: int, max_tenths: int, series: Series = DAILY
) -> DataFrame:
    """Compute the anomaly count, rate and longest run per series for each z-score threshold, given in tenths.

    Each bar is exploded only to the thresholds it reaches. The first bar of each series is exploded to all of them,
    so thresholds with no anomalies still appear in the output.
    """
    require_in_range("The lowest threshold", min_tenths, 0, max_tenths)
    indexed_df = scored_df.select(
        *series.keys,
        F.abs("z_score").alias("size"),
        series.position().alias("position"),
        F.count("*").over(series.whole).alias("bars"),
    )
    abs_zscore = F.col("size")
    position = F.col("position")
    row_max_tenths = F.when(
        (position == 1) | (abs_zscore * 10 > max_tenths), max_tenths
    ).otherwise((abs_zscore * 10).cast("int"))
    thresholds = F.when(
        row_max_tenths >= min_tenths, F.sequence(F.lit(min_tenths), row_max_tenths)
    )
    flagged_df = indexed_df.withColumn(
        "threshold_tenths", F.explode(thresholds)
    ).withColumn("hit", holds(abs_zscore > F.col("threshold_tenths") / 10))
    threshold_series = Series((*series.keys, "threshold_tenths"), "position")
    runs_df = (
        flagged_df.withColumn(
            "run", position - F.count_if("hit").over(threshold_series.so_far)
        )
        .groupBy(*threshold_series.keys, "bars", "run")
        .agg(F.count_if("hit").alias("length"))
    )
    return runs_df.groupBy(*threshold_series.keys).agg(
        F.sum("length").alias("anomaly_count"),
        (F.sum("length") * 100 / F.max("bars")).alias("anomaly_percentage"),
        F.max("length").alias("consecutive_anomalies"),
    )
