"""Evaluation metrics for forecasters and anomaly detectors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmatide.defaults import EPSILON
from sigmatide.functions.numeric import fraction_or_zero
from sigmatide.operators.long_series import add_global_row_index

REGRESSION_METRICS = ("mae", "mse", "rmse", "r2", "mape")
CLASSIFICATION_METRICS = (
    "accuracy",
    "precision_score",
    "recall_score",
    "f1_score",
    "auc",
)

# Probabilities above this threshold are classified as anomalies.
DECISION_THRESHOLD = 0.5


def regression_metrics(
    actual_col: str = "actual", predicted_col: str = "predicted"
) -> list[Column]:
    """Return aggregates for ``REGRESSION_METRICS``. r2 is 0 for constant actuals; mape skips actuals near zero."""
    actual = F.col(actual_col)
    abs_error = F.abs(actual - F.col(predicted_col))
    mse = F.avg(abs_error * abs_error)
    variance = F.var_pop(actual)
    return [
        F.avg(abs_error).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.when(variance < EPSILON**2, 0.0)
        .otherwise(1 - F.try_divide(mse, variance))
        .alias("r2"),
        (F.avg(abs_error / F.when(actual > EPSILON, actual)) * 100).alias("mape"),
    ]


def score_predictions(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute the prediction count ``n_test`` and the ``REGRESSION_METRICS`` for each key."""
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n_test"), *regression_metrics()
    )


def average_over_folds(fold_metrics: DataFrame, *keys: str) -> DataFrame:
    """Count the folds and average the ``REGRESSION_METRICS`` across them for each key."""
    means = [F.avg(name).alias(name) for name in REGRESSION_METRICS]
    return fold_metrics.groupBy(*keys).agg(F.count("*").alias("n_folds"), *means)


def score_detections(
    detections: DataFrame, keys: Sequence[str], label_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Compute ``CLASSIFICATION_METRICS`` of ``probability`` against ``label_col`` per key; undefined metrics are 0.

    The exact AUC is derived from the rank sum of the positive class (Mann and Whitney 1947). Ranks come from a
    distributed sort, which avoids materializing pairs or gathering a key's rows in one task. ``id_cols`` break ties.
    """
    scores = detections.select(*keys, "probability", *id_cols, label_col)
    indexed, _ = add_global_row_index(scores, [*keys, "probability", *id_cols])
    tie_groups = indexed.groupBy(*keys, "probability").agg(
        F.count("*").alias("cases"),
        F.count_if(label_col).alias("positives"),
        F.min("position").alias("first"),
    )
    group_size = F.col("cases")
    positives = F.col("positives")
    is_flagged = F.col("probability") > DECISION_THRESHOLD
    min_rank = F.col("first").cast("decimal(19, 0)")
    totals = tie_groups.groupBy(*keys).agg(
        F.sum(group_size).alias("n"),
        F.sum(positives).alias("n_positive"),
        F.sum(F.when(is_flagged, group_size).otherwise(0)).alias("alarms"),
        F.sum(F.when(is_flagged, positives).otherwise(0)).alias("hits"),
        # Positions are global, so use decimal arithmetic to subtract each key's offset without losing precision.
        (F.sum(positives * min_rank) - F.sum(positives) * F.min(min_rank))
        .cast("double")
        .alias("outranked"),
        F.sum(positives * (group_size / 2)).alias("tied"),
    )
    n, n_positive, n_flagged, tp = (
        F.col(name).cast("double") for name in ("n", "n_positive", "alarms", "hits")
    )
    u_statistic = F.col("outranked") + F.col("tied") - n_positive * n_positive / 2
    return totals.select(
        *keys,
        "n",
        "n_positive",
        ((n - n_positive - n_flagged + 2 * tp) / n).alias("accuracy"),
        fraction_or_zero(tp, n_flagged).alias("precision_score"),
        fraction_or_zero(tp, n_positive).alias("recall_score"),
        fraction_or_zero(2 * tp, n_flagged + n_positive).alias("f1_score"),
        fraction_or_zero(u_statistic, n_positive * (n - n_positive)).alias("auc"),
    )
