"""Spark ML forecasters trained on samples pooled across all tickers."""

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
    RegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatide.defaults import NUM_LAGS, SEED
from sigmatide.sources.tables import VersionedFolder
from sigmatide.validation import require_choice

_MODEL_CLASSES = {
    "linear": LinearRegressionModel,
    "gbt": GBTRegressionModel,
    "rf": RandomForestRegressionModel,
}
POOLED_KINDS = tuple(_MODEL_CLASSES)


def add_pooled_features(samples: DataFrame, n_lags: int = NUM_LAGS) -> DataFrame:
    """Add ``features`` (the latest lag and the lag differences) and ``label`` (the next change).

    Trees cannot extrapolate and levels vary widely across tickers, so the models predict changes instead of levels.
    The two are equivalent for the linear model.
    """
    lag_values = [F.get("lags", index) for index in range(n_lags)]
    diffs = [newer - older for newer, older in zip(lag_values, lag_values[1:])]
    return samples.withColumns(
        {
            "features": array_to_vector(F.array(lag_values[0], *diffs)),
            "label": F.col("actual") - lag_values[0],
        }
    )


def fit_pooled(samples: DataFrame, kind: str, seed: int = SEED) -> RegressionModel:
    """Fit one model of the given kind on all training samples."""
    return pooled_estimator(kind, seed).fit(
        samples.filter(~F.col("is_test")).select("features", "label")
    )


def predict_pooled(model: RegressionModel, samples: DataFrame) -> DataFrame:
    """Add the model's one-step-ahead prediction as ``predicted``."""
    return (
        model.transform(samples)
        .withColumn("predicted", F.get("lags", 0) + F.col("prediction"))
        .drop("prediction")
    )


def save_pooled(model: RegressionModel, folder: VersionedFolder) -> None:
    """Save the model as the folder's next version."""
    location = folder.next_location()
    model.save(location)
    folder.mark_finished(location)


def load_pooled(kind: str, folder: VersionedFolder) -> RegressionModel:
    """Load the latest fully saved model version."""
    require_choice("model kind", kind, POOLED_KINDS)
    return _MODEL_CLASSES[kind].load(folder.last_location())


def pooled_estimator(kind: str, seed: int = SEED) -> Estimator:
    """Create an unfitted regressor for one of the ``POOLED_KINDS``."""
    require_choice("model kind", kind, POOLED_KINDS)
    if kind == "linear":
        return LinearRegression(solver="normal")
    if kind == "gbt":
        return GBTRegressor(maxIter=20, maxDepth=5, minInstancesPerNode=20, seed=seed)
    return RandomForestRegressor(
        numTrees=20, maxDepth=5, minInstancesPerNode=20, seed=seed
    )
