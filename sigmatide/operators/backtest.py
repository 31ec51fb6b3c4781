"""Converts published forecasts to log entries and backtests them against actuals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmatide.functions.numeric import finite_or_null, is_finite
from sigmatide.operators.joins import join_in_shards
from sigmatide.operators.metrics import regression_metrics
from sigmatide.operators.series import Series

PREDICTIONS_PER_SHARD = 100_000


def to_forecast_log_entries(forecasts: DataFrame) -> DataFrame:
    """Convert per-step forecasts and their bounds to the ``forecast_log`` schema.

    ``prediction_id`` is a hash of the model id and prediction date, so republishing a prediction overwrites it.
    """
    series = Series(("model_id", "prediction_date"), "step")
    interval = F.struct(
        F.col("rows.lower_bound").alias("lows"),
        F.col("rows.upper_bound").alias("highs"),
    )
    return series.packed(forecasts, "forecast", "lower_bound", "upper_bound").select(
        F.shiftrightunsigned(F.xxhash64(*series.keys), 1).alias("prediction_id"),
        *series.keys,
        F.col("rows.forecast").alias("forecast_values"),
        interval.alias("confidence_interval"),
    )


def score_forecast_log(
    forecast_log: DataFrame, models: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute error metrics and interval coverage of logged forecasts per ticker, model type and step."""
    model_metadata = models.select("model_id", "ticker", "model_type")
    predictions = join_in_shards(
        forecast_log.distinct(),
        model_metadata,
        ["model_id"],
        "prediction_id",
        PREDICTIONS_PER_SHARD,
    )
    steps = predictions.select(
        "*", F.posexplode("forecast_values").alias("index", "predicted")
    ).select(
        "ticker",
        "model_type",
        (F.col("index") + 1).alias("step"),
        F.date_add("prediction_date", F.col("index") + 1).alias("bar_date"),
        "predicted",
        _interval_bound("lows").alias("low"),
        _interval_bound("highs").alias("high"),
    )
    actuals = history.select(
        "ticker", "bar_date", F.col("volatility").alias("actual")
    ).dropna()
    joined_df = steps.filter(is_finite("predicted")).join(
        actuals, ["ticker", "bar_date"]
    )
    in_interval = F.when(
        F.isnotnull("low") & F.isnotnull("high"),
        F.col("actual").between(F.col("low"), F.col("high")),
    )
    return joined_df.groupBy("ticker", "model_type", "step").agg(
        F.count("*").alias("n"),
        *regression_metrics(),
        F.avg(in_interval.cast("double")).alias("coverage"),
    )


def _interval_bound(field_name: str) -> Column:
    return finite_or_null(F.get(f"confidence_interval.{field_name}", "index"))
