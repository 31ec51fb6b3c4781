"""Market-wide Spark ML pipelines that bundle feature engineering, scaling and the model.

A forecasting pipeline reads ``lags`` (most recent first) and adds ``predicted``. It uses only built-in Spark stages,
so a saved pipeline can be loaded without this library installed.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from sigmatide.defaults import NUM_LAGS
from sigmatide.runtime import checkpoint
from sigmatide.sources.schemas import BAR_KEY
from sigmatide.sources.tables import VersionedFolder

# Target partition size is this factor times the square root of the row count, so small tables also use several cores.
PARTITION_FACTOR = 40
MAX_PARTITION_ROWS = 500_000


def repartition_deterministically(samples: DataFrame) -> DataFrame:
    """Checkpoint the samples with a partitioning and sort order that depend only on the data.

    Tree ensembles sample rows by position within a partition, so seeded fits need this to reproduce across clusters.
    """
    checkpointed = checkpoint(samples)
    row_count = max(checkpointed.count(), 1)
    n_partitions = math.ceil(
        row_count / min(PARTITION_FACTOR * math.sqrt(row_count), MAX_PARTITION_ROWS)
    )
    return checkpoint(
        checkpointed.repartition(n_partitions, *BAR_KEY).sortWithinPartitions(*BAR_KEY)
    )


def build_scaling_stages(expressions: Sequence[str]) -> list:
    """Build stages that assemble and standardize the SQL ``expressions`` into the ``features`` vector."""
    inputs = {
        f"_input_{index}": expression for index, expression in enumerate(expressions)
    }
    projection = ", ".join(
        f"{expression} AS {name}" for name, expression in inputs.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"),
        VectorAssembler(inputCols=list(inputs), outputCol="_unscaled"),
        StandardScaler(inputCol="_unscaled", outputCol="features", withMean=True),
    ]


def copy_with_params(estimator: Estimator, params: Mapping[str, object]) -> Estimator:
    """Return a copy of ``estimator`` with ``params`` applied. Raise ``ValueError`` for unknown parameter names."""
    if unknown := [name for name in params if not estimator.hasParam(name)]:
        raise ValueError(f"{type(estimator).__name__} has no settings {unknown}")
    copy = estimator.copy()
    for name, value in params.items():
        copy.set(copy.getParam(name), value)
    return copy


class ScaledSamples(NamedTuple):
    """Training ``rows`` with ``lags``, ``label`` and ``features``, and the ``scaling`` pipeline fitted on them."""

    scaling: PipelineModel
    rows: DataFrame


def scale_samples(samples: DataFrame, lags: int = NUM_LAGS) -> ScaledSamples:
    """Build the label and scaled features for ``fit_forecaster``. The result can be reused across regressors."""
    labelled = samples.selectExpr("lags", "actual - lags[0] AS label")
    stages = build_scaling_stages(
        ["lags[0]", *(f"lags[{lag - 1}] - lags[{lag}]" for lag in range(1, lags))]
    )
    scaling = Pipeline(stages=stages).fit(labelled)
    return ScaledSamples(
        scaling, scaling.transform(labelled).select("lags", "label", "features")
    )


def fit_forecaster(
    samples: DataFrame | ScaledSamples, estimator: Estimator, lags: int = NUM_LAGS
) -> PipelineModel:
    """Fit a scaler and a copy of any regressor on samples with ``lags`` and ``actual``.

    The regressor is trained on ``features`` and ``label`` and outputs ``prediction``. Trees cannot extrapolate and
    levels vary widely across tickers, so it predicts the next change from the latest lag and the lag differences.
    Pass the result of ``scale_samples`` to share preprocessing across regressors.
    """
    columns = {
        "featuresCol": "features",
        "labelCol": "label",
        "predictionCol": "prediction",
    }
    regressor = copy_with_params(
        estimator,
        {name: column for name, column in columns.items() if estimator.hasParam(name)},
    )
    scaling, train_df = (
        samples if isinstance(samples, ScaledSamples) else scale_samples(samples, lags)
    )
    inverse_diff = SQLTransformer(
        statement="SELECT *, lags[0] + prediction AS predicted FROM __THIS__"
    )
    return PipelineModel(
        [
            *scaling.stages,
            *Pipeline(stages=[regressor, inverse_diff]).fit(train_df).stages,
        ]
    )


def save_pipeline(model: PipelineModel, folder: VersionedFolder) -> PipelineModel:
    """Save the model as the folder's next version and return the reloaded model."""
    location = folder.next_location()
    model.save(location)
    folder.mark_finished(location)
    return PipelineModel.load(location)


def load_pipeline(folder: VersionedFolder) -> PipelineModel:
    """Load the latest fully saved model version."""
    return PipelineModel.load(folder.last_location())
