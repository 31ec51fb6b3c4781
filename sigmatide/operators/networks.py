"""Neural network forecasters, one per ticker and model type.

Each model is a row with the ``forecast_models`` table schema, so newly trained and saved models are
interchangeable. Models are joined to their data and are never collected or broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmatide.defaults import MAX_HORIZON, SEED
from sigmatide.kernels import networks
from sigmatide.kernels.networks import Training
from sigmatide.operators.dedup import first_per_key
from sigmatide.operators.fitting import fit_in_batches
from sigmatide.operators.joins import join_in_shards
from sigmatide.operators.samples import explode_forecast_steps, validate_horizon
from sigmatide.operators.series import DAILY, Series
from sigmatide.sources.schemas import NETWORK_LAYERS
from sigmatide.validation import require_choices, require_in_range

_RECURRENT_CONFIG = Training(
    units=(50,), max_epochs=100, batch_size=32, dropout=0.2, learning_rate=0.01
)
TRAINING_CONFIGS = {
    "mlp": Training(
        units=(100, 50), max_epochs=1000, batch_size=32, learning_rate=0.003
    ),
    "rnn": _RECURRENT_CONFIG,
    "lstm": _RECURRENT_CONFIG,
    "gru": _RECURRENT_CONFIG,
}
NETWORK_TYPES = tuple(TRAINING_CONFIGS)
MODEL_KEY = ("ticker", "model_type")
MODELS_PER_SHARD = 32

_WEIGHT_COLUMN_TYPES = {
    "scaler_mean": "array<double>",
    "scaler_scale": "array<double>",
    "layers": NETWORK_LAYERS,
}
_MODEL_FIELDS = ("model_type", *_WEIGHT_COLUMN_TYPES)


def build_training_configs(
    layers: Sequence[int] | None = None,
    units: int | None = None,
    epochs: int | None = None,
    batch_size: int | None = None,
) -> dict[str, Training]:
    """Return ``TRAINING_CONFIGS`` with overrides for MLP layer sizes, recurrent ``units``, epochs and batch size."""
    for size in (*(layers or ()), units, epochs, batch_size):
        if size is not None:
            require_in_range("A layer's size, the epochs and the batch size", size, 1)
    layer_sizes = {
        model_type: layers if model_type == "mlp" else units and [units]
        for model_type in TRAINING_CONFIGS
    }
    return {
        model_type: replace(
            default,
            units=tuple(layer_sizes[model_type] or default.units),
            max_epochs=epochs or default.max_epochs,
            batch_size=batch_size or default.batch_size,
        )
        for model_type, default in TRAINING_CONFIGS.items()
    }


def explode_model_types(df: DataFrame, model_types: Sequence[str]) -> DataFrame:
    """Replicate each row once per network type, adding a ``model_type`` column."""
    require_choices("network type", model_types, NETWORK_TYPES)
    return df.withColumn("model_type", F.explode(F.lit(list(model_types))))


def fit_networks(
    samples: DataFrame,
    series: Series = DAILY,
    training: Mapping[str, Training] = TRAINING_CONFIGS,
    seed: int = SEED,
) -> DataFrame:
    """Train a network for each series and ``model_type`` in ``samples``, excluding test samples.

    For reproducibility, ``created_at`` comes from the series' last sample rather than the clock. Networks with the same
    type and sample count are batched, which does not affect results. Sample counts are bounded by the number of dates.
    """

    def fit_batch(
        model_types: Sequence[str],
        lags: Sequence[np.ndarray],
        actuals: Sequence[np.ndarray],
    ) -> list[dict]:
        lag_matrices = [
            values.reshape(len(actual), -1) for values, actual in zip(lags, actuals)
        ]
        return networks.fit_alike(
            model_types[0], lag_matrices, actuals, training[model_types[0]], seed
        )

    per_model = series.within("model_type")
    is_train = ~F.col("is_test")
    # Count separately from collect_list so batches can be planned without collecting and sorting the samples twice.
    grouped = samples.groupBy(*per_model.keys).agg(
        F.max(series.order).cast("timestamp_ntz").alias("created_at"),
        F.count_if(is_train).alias("n_train"),
        F.sort_array(
            F.collect_list(F.when(is_train, F.struct(series.order, "lags", "actual")))
        ).alias("rows"),
    )
    train_sets = grouped.select(
        F.shiftrightunsigned(F.xxhash64(*per_model.keys, "created_at"), 1).alias(
            "model_id"
        ),
        *per_model.keys,
        "created_at",
        F.lit(None).cast("double").alias("blend_weight"),
        "n_train",
        F.col("model_type").alias("kind"),
        F.flatten("rows.lags").alias("lags"),
        F.col("rows.actual").alias("actual"),
    )
    return fit_in_batches(
        train_sets,
        ["kind", "lags", "actual"],
        ["kind", "n_train"],
        fit_batch,
        _WEIGHT_COLUMN_TYPES | {"epochs": "int"},
    )


def get_latest_models(models: DataFrame, keys: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Return the latest model for each key, breaking ties by the highest ``model_id``."""
    return first_per_key(models, keys, F.desc("created_at"), F.desc("model_id"))


def predict_networks(
    models: DataFrame, samples: DataFrame, keep: tuple[str, ...], series: Series = DAILY
) -> DataFrame:
    """Predict one step ahead with each model for every sample in its series, retaining the ``keep`` model columns."""

    @F.pandas_udf("array<double>")
    def predict(models_pdf: pd.DataFrame, lags: pd.Series) -> pd.Series:
        pairs = zip(models_pdf.to_dict("records"), lags)
        return pd.Series(
            [_forecast_recursively(model, values, 1).ravel() for model, values in pairs]
        )

    joined = _join_series_data(models, series.packed(samples, "lags", "actual"), series)
    predictions = predict(F.struct(*_MODEL_FIELDS), F.flatten("rows.lags"))
    return series.unpacked(joined, "predicted", predictions, keep)


def forecast_networks(
    models: DataFrame, origins: DataFrame, horizon: int | Column, series: Series = DAILY
) -> DataFrame:
    """Forecast ``horizon`` days from each series' forecast origin, returning one row per model and step.

    ``horizon`` may be a column of ``origins``, in which case it is clamped between 1 and ``MAX_HORIZON``.
    """
    if not isinstance(horizon, Column):
        validate_horizon(horizon)

    @F.pandas_udf("array<double>")
    def forecast(
        models_pdf: pd.DataFrame, lags: pd.Series, horizons: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                _forecast_recursively(*args).ravel()
                for args in zip(models_pdf.to_dict("records"), lags, horizons)
            ]
        )

    n_days = F.least(F.greatest(F.lit(horizon), F.lit(1)), F.lit(MAX_HORIZON))
    steps = explode_forecast_steps(
        _join_series_data(models, origins, series),
        forecast(F.struct(*_MODEL_FIELDS), "lags", n_days),
    )
    last_volatility = F.get("lags", 0).alias("last_volatility")
    return steps.select(
        "model_id",
        "step",
        *series.keys,
        "model_type",
        "as_of",
        "forecast_date",
        last_volatility,
        "forecast",
    )


def forecast_with_intervals(
    models: DataFrame, history: DataFrame, horizon: int, confidence: float
) -> DataFrame:
    """Forecast with conformal prediction intervals (Vovk, Gammerman and Shafer 2005).

    Each model is calibrated by backtesting from every earlier bar of its ticker. A step's margin is the ``confidence``
    quantile of that step's absolute errors, with the finite-sample correction. The method is distribution-free.
    The bounds are null if there are too few calibration errors.
    """
    validate_horizon(horizon)
    require_in_range("The confidence", confidence, 0.5, 0.999)

    @F.pandas_udf("array<struct<value: double, margin: double, n_calibration: int>>")
    def forecast(models_pdf: pd.DataFrame, histories: pd.Series) -> pd.Series:
        pairs = zip(models_pdf.to_dict("records"), histories)
        return pd.Series(
            [
                _forecast_with_margins(model, values, horizon, confidence)
                for model, values in pairs
            ]
        )

    origins = (
        _join_series_data(
            models,
            DAILY.packed(history.dropna(subset="volatility"), "volatility"),
            DAILY,
        )
        .where(F.size("rows") >= F.size("scaler_mean"))
        .withColumn("as_of", F.array_max("rows.bar_date"))
    )
    value = F.col("forecast.value")
    margin = F.col("forecast.margin")
    return explode_forecast_steps(
        origins, forecast(F.struct(*_MODEL_FIELDS), "rows.volatility")
    ).select(
        "model_id",
        "step",
        *MODEL_KEY,
        F.col("as_of").alias("prediction_date"),
        "forecast_date",
        value.alias("forecast"),
        # Volatility is non-negative, so clipping the lower bound at zero does not reduce coverage.
        F.when(value - margin < 0, F.least(value, F.lit(0.0)))
        .otherwise(value - margin)
        .alias("lower_bound"),
        (value + margin).alias("upper_bound"),
        F.lit(confidence).alias("confidence"),
        "forecast.n_calibration",
    )


def blend_predictions(
    predictions: DataFrame, weight_col: str = "blend_weight", series: Series = DAILY
) -> DataFrame:
    """Compute the weighted mean of the models' predictions for each sample. Null weights default to 1."""
    weight = F.coalesce(weight_col, F.lit(1.0))
    return predictions.groupBy(*series.keys, series.order).agg(
        F.first("actual").alias("actual"),
        F.try_divide(F.sum(weight * F.col("predicted")), F.sum(weight)).alias(
            "predicted"
        ),
        F.count("*").cast("int").alias("n_models"),
    )


def _join_series_data(
    models: DataFrame, series_df: DataFrame, series: Series
) -> DataFrame:
    """Join each model to the single row for its series in ``series_df``."""
    return join_in_shards(
        models, series_df, series.keys, "model_id", MODELS_PER_SHARD
    ).drop("model_id_shard")


def _forecast_recursively(model: dict, lags: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast ``horizon`` steps from each row of lags, feeding each prediction back as the most recent lag."""
    predict = networks.load(model)
    n_lags = len(model["scaler_mean"])
    history = lags.reshape(-1, n_lags)
    for _ in range(horizon):
        history = np.column_stack([predict(history[:, :n_lags]), history])
    return history[:, horizon - 1 :: -1]


def _forecast_with_margins(
    model: dict, values: np.ndarray, horizon: int, confidence: float
) -> list[dict]:
    """Forecast from the end of ``values``, calibrating each step's margin on forecasts from earlier origins."""
    n_lags = len(model["scaler_mean"])
    paths = _forecast_recursively(
        model,
        np.lib.stride_tricks.sliding_window_view(values, n_lags)[:, ::-1],
        horizon,
    )
    steps = []
    for step_index, forecasts in enumerate(paths.T):
        actuals = values[n_lags + step_index :]
        errors = np.sort(np.abs(actuals - forecasts[: len(actuals)]))
        rank = int(np.ceil(round((len(errors) + 1) * confidence, 9)))
        margin = errors[rank - 1] if rank <= len(errors) else None
        steps.append(
            {"value": forecasts[-1], "margin": margin, "n_calibration": len(errors)}
        )
    return steps
