"""Jobs that detect and report volatility anomalies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmatide.defaults import ANOMALY_THRESHOLD, TAIL_QUANTILES, NUM_TREES, VOL_WINDOW
from sigmatide.functions.numeric import finite_or_null, is_finite
from sigmatide.operators import anomalies, detectors
from sigmatide.operators.metrics import score_detections
from sigmatide.operators.series import DAILY
from sigmatide.operators.volatility import volatility_history
from sigmatide.plans.training_steps import successful_fits
from sigmatide.sources.market import read_bars, read_table
from sigmatide.sources.schemas import BAR_KEY
from sigmatide.sources.tables import OutputFolder

JOINT_FEATURES = ("returns", "volatility")


def zscore_anomalies(
    spark: SparkSession,
    data_dir: str,
    window: int = VOL_WINDOW,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Flag bars whose volatility is more than ``threshold`` standard deviations from its rolling mean."""
    history = volatility_history(read_bars(spark, data_dir), window).select(
        *BAR_KEY, "volatility"
    )
    return anomalies.flag_by_zscore(history, window=window, threshold=threshold)


def anomaly_report(
    spark: SparkSession,
    data_dir: str,
    window: int = VOL_WINDOW,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Report the count, rate, direction and longest run of z-score anomalies per ticker."""
    return anomalies.anomaly_statistics(
        zscore_anomalies(spark, data_dir, window, threshold)
    ).select(
        "ticker",
        "total_points",
        "anomaly_count",
        "anomaly_percentage",
        "consecutive_anomalies",
        "high_anomalies",
        "low_anomalies",
    )


def recent_anomalies(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each ticker's latest ``count`` z-score anomalies, ranked by ``recency`` (1 is the latest)."""
    latest = DAILY.last_rows(
        zscore_anomalies(spark, data_dir).filter("is_anomaly"), count
    )
    return latest.select(*BAR_KEY, "recency", "volatility", "z_score")


def anomaly_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    lowest_tenths: int = 10,
    highest_tenths: int = 40,
) -> DataFrame:
    """Compute per-ticker anomaly statistics over a range of z-score thresholds, for threshold tuning."""
    return anomalies.threshold_sweep(
        zscore_anomalies(spark, data_dir), lowest_tenths, highest_tenths
    )


def percentile_anomalies(
    spark: SparkSession,
    data_dir: str,
    lower_share: float = TAIL_QUANTILES[0],
    upper_share: float = TAIL_QUANTILES[1],
) -> DataFrame:
    """Flag bars whose volatility is outside the percentile bounds of the ticker's full history."""
    history = volatility_history(read_bars(spark, data_dir)).select(
        *BAR_KEY, "volatility"
    )
    return anomalies.flag_by_percentile(history, shares=(lower_share, upper_share))


def mahalanobis_anomalies(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Flag bars that are multivariate outliers in return and volatility, using Mahalanobis distance."""
    flagged = anomalies.flag_by_mahalanobis(
        volatility_history(read_bars(spark, data_dir)), JOINT_FEATURES, confidence
    )
    return flagged.select(*BAR_KEY, "distance", "is_anomaly", "is_top")


def isolation_forest_anomalies(
    spark: SparkSession,
    data_dir: str,
    contamination: float | None = None,
    n_trees: int = NUM_TREES,
) -> DataFrame:
    """Compute each bar's anomaly score from its return and volatility, using one isolation forest per ticker."""
    history = volatility_history(read_bars(spark, data_dir)).select(
        *BAR_KEY, *JOINT_FEATURES
    )
    return detectors.flag_by_isolation(history, JOINT_FEATURES, contamination, n_trees)


def ensemble_anomalies(
    spark: SparkSession,
    data_dir: str,
    voters: Sequence[str] = ("zscore", "percentile"),
    quorum: float = 0.5,
) -> DataFrame:
    """Run the dashboard's lightweight voting ensemble, by default the rolling z-score and percentile detectors."""
    history = volatility_history(read_bars(spark, data_dir), keep=("volume",))
    return detectors.vote_on_anomalies(
        history.withColumn("volume", DAILY.filled(finite_or_null("volume"))),
        voters,
        quorum,
    )


def ensemble_anomalies_with_forest(
    spark: SparkSession, data_dir: str, quorum: float = 0.5
) -> DataFrame:
    """Run the full ensemble, adding an isolation forest on volume and volatility's rolling mean and standard deviation."""
    return ensemble_anomalies(spark, data_dir, detectors.VOTERS, quorum)


def ensemble_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, rate, longest run and latest date of the default ensemble's anomalies per ticker."""
    return anomalies.anomaly_statistics(
        ensemble_anomalies(spark, data_dir), "ensemble_anomaly"
    )


def detector_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate past alerts against their review labels: accuracy, precision, recall, F1 and AUC per ticker."""
    reviews = read_table(spark, data_dir, "alert_reviews").drop("bar_date")
    labelled_reviews = reviews.filter(
        F.isnotnull("confirmed") & is_finite("probability")
    ).distinct()
    return score_detections(labelled_reviews, ["ticker"], "confirmed", ["review_id"])


def detector_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = 5,
    n_trees: int = NUM_TREES,
) -> DataFrame:
    """Return the most important features of a random forest trained on each ticker's z-score anomalies.

    Tickers whose model fails to fit are listed in ``failed_fits``.
    """
    inputs = detectors.detector_inputs(
        detectors.labelled_bars(volatility_history(read_bars(spark, data_dir)))
    )
    output = OutputFolder(spark, output_dir, "detector_feature_importance")
    return detectors.top_features(
        successful_fits(detectors.fit_detectors(inputs, n_trees), ["ticker"], output),
        count,
    )
