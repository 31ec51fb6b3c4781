"""Multi-step forecasts from fitted models of any type, and their weighted ensemble.

A model is one of the following:

- a Spark ML transformer that adds ``predicted`` to rows with ``lags``, such as a pipeline from ``fit_forecaster``;
- a function that applies the same transformation to a DataFrame;
- a table of neural networks with the ``forecast_models`` schema, from which the latest per ticker is used;
- a table of linear models, with one ``intercept`` and its ``coefficients`` per ticker.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatide.defaults import HORIZON
from sigmatide.functions.numeric import array_sum, finite_or_null, total
from sigmatide.operators.networks import forecast_networks, get_latest_models
from sigmatide.operators.samples import explode_forecast_steps, validate_horizon
from sigmatide.runtime import checkpoint, run_concurrently
from sigmatide.validation import require_choice, require_columns, require_in_range

Model = Transformer | Callable[[DataFrame], DataFrame] | DataFrame

# Each step grows the query plan, and planning soon costs more than checkpointing one row per ticker.
STEPS_PER_CHECKPOINT = 3

_STEP_KEY = ("ticker", "step", "forecast_date")


def forecast_with(
    model: Model, origins: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Return a recursive ``forecast`` per ticker and ``step``, starting from the output of ``forecast_origins``.

    Each forecast is fed back in as the most recent lag. Tickers unknown to the model are omitted, and a forecast path
    is truncated at its first non-finite value.
    """
    validate_horizon(horizon)
    require_columns(origins, "ticker", "as_of", "lags")
    origins = origins.select("ticker", "as_of", "lags")
    if not isinstance(model, DataFrame):
        steps = _forecast_recursively(
            model.transform if isinstance(model, Transformer) else model,
            origins,
            horizon,
        )
    elif "layers" in model.columns:
        steps = forecast_networks(
            get_latest_models(model, ["ticker"]), origins, horizon
        )
    else:
        require_columns(model, "ticker", "intercept", "coefficients")
        prediction = F.col("intercept") + array_sum(
            F.transform("coefficients", lambda coef, i: coef * F.get("lags", i))
        )
        joined_df = origins.join(
            model.select("ticker", "intercept", "coefficients"), "ticker"
        )
        steps = _forecast_recursively(
            lambda df: df.withColumn("predicted", prediction), joined_df, horizon
        )
    return steps.select(
        *_STEP_KEY, finite_or_null("forecast").alias("forecast")
    ).dropna(subset="forecast")


def _forecast_recursively(
    predict: Callable[[DataFrame], DataFrame], origins: DataFrame, horizon: int
) -> DataFrame:
    """Forecast one step at a time for all tickers at once, without a shuffle."""
    df = origins.withColumn("path", F.array().cast("array<double>"))
    for step in range(horizon):
        is_active = f"size(path) = {step} AND abs(predicted) < double('inf')"
        update_exprs = {
            "lags": f"if({is_active}, slice(array_prepend(lags, predicted), 1, size(lags)), lags) AS lags",
            "path": f"if({is_active}, array_append(path, predicted), path) AS path",
        }
        df = predict(df).selectExpr(
            *(update_exprs.get(name, name) for name in (*origins.columns, "path"))
        )
        if (step + 1) % STEPS_PER_CHECKPOINT == 0:
            df = checkpoint(df)
    return explode_forecast_steps(df, F.col("path"))


def forecast_ensemble(
    origins: DataFrame,
    models: Mapping[str, Model],
    weights: Mapping[str, float] | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return one row per origin and step, with each model's ``<name>_forecast`` and the combined ``ensemble_forecast``.

    Each model forecasts recursively from its own predictions. The ensemble forecast is the weighted mean of the
    non-null forecasts, or null if their weights sum to zero. Weights default to 1.
    """
    require_in_range("The number of models", len(models), 1)
    for name, weight in (weights := weights or {}).items():
        require_choice("model", name, models)
        require_in_range("A weight", weight, 0)
    validate_horizon(horizon)
    origins = checkpoint(origins)
    forecast_dfs = run_concurrently(
        origins.sparkSession,
        *(partial(forecast_with, m, origins, horizon) for m in models.values()),
    )

    column_by_model = {name: f"{name}_forecast" for name in models}
    baseline_df = explode_forecast_steps(
        origins, F.array_repeat(F.get("lags", 0), horizon)
    ).select(*_STEP_KEY, "forecast")
    df_by_source = {"last_volatility": baseline_df} | dict(
        zip(column_by_model.values(), forecast_dfs)
    )
    unioned_df = reduce(
        DataFrame.union,
        (df.withColumn("source", F.lit(name)) for name, df in df_by_source.items()),
    )
    pivot_exprs = {
        name: F.max(F.when(F.col("source") == name, F.col("forecast")))
        for name in df_by_source
    }
    forecast_weight_pairs = [
        (pivot_exprs[column], float(weights.get(name, 1)))
        for name, column in column_by_model.items()
    ]
    weighted_mean = F.try_divide(
        total(
            F.zeroifnull(forecast * weight)
            for forecast, weight in forecast_weight_pairs
        ),
        total(
            forecast.isNotNull().cast("int") * weight
            for forecast, weight in forecast_weight_pairs
        ),
    )
    aliased_exprs = (expr.alias(name) for name, expr in pivot_exprs.items())
    return unioned_df.groupBy(*_STEP_KEY).agg(
        *aliased_exprs, weighted_mean.alias("ensemble_forecast")
    )
