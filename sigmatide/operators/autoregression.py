"""Linear autoregressive forecasters, one per series, fitted by least squares.

Spark aggregates each series to its means and covariances, so only one small matrix per model is passed to NumPy.
Prediction and forecasting use native column expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmatide.defaults import NUM_LAGS
from sigmatide.functions.matrices import covariance_matrix, solve_symmetric
from sigmatide.functions.numeric import total
from sigmatide.operators.samples import explode_forecast_steps, validate_horizon

# If the variance in any direction is below this, the lags are collinear and the coefficients are not identifiable.
MIN_LAG_VARIANCE = 1e-12


def fit_autoregression(
    samples: DataFrame, keys: Sequence[str] = ("ticker",), lags: int = NUM_LAGS
) -> DataFrame:
    """Fit one model per key, returning ``n_train``, ``intercept`` and ``coefficients`` (most recent lag first).

    The intercept and coefficients are null if the lags are collinear. Test samples are excluded from the fit and kept
    on the model's row as ``held_out``, in date order, so evaluation and forecasting need no second pass over the bars.
    """
    is_train = ~F.col("is_test")
    train_lags = [F.when(is_train, F.get("lags", index)) for index in range(lags)]
    moments_df = samples.groupBy(*keys).agg(
        F.count_if(is_train).alias("n_train"),
        F.avg(F.when(is_train, F.col("actual"))).alias("level"),
        F.array(*map(F.avg, train_lags)).alias("centre"),
        covariance_matrix(train_lags).alias("covariance"),
        F.array(*(F.covar_samp(lag, "actual") for lag in train_lags)).alias("reach"),
        F.sort_array(
            F.collect_list(F.when(~is_train, F.struct("bar_date", "actual", "lags")))
        ).alias("held_out"),
    )
    fitted_df = moments_df.withColumn(
        "coefficients", solve_symmetric("covariance", "reach", MIN_LAG_VARIANCE)
    )
    intercept = F.col("level") - _dot_coefficients(F.col("centre"), lags)
    return fitted_df.select(
        *keys, "n_train", intercept.alias("intercept"), "coefficients", "held_out"
    )


def predict_autoregression(samples: DataFrame, lags: int = NUM_LAGS) -> DataFrame:
    """Add the one-step-ahead prediction ``predicted`` to samples with ``intercept`` and ``coefficients`` columns."""
    return samples.withColumn(
        "predicted", F.col("intercept") + _dot_coefficients(F.col("lags"), lags)
    )


def predict_held_out(models: DataFrame, lags: int = NUM_LAGS) -> DataFrame:
    """Return one prediction row per fitted model and held-out sample."""
    samples = (
        models.dropna(subset="coefficients")
        .select("*", F.inline("held_out"))
        .drop("held_out")
    )
    return predict_autoregression(samples, lags)


def forecast_autoregression(
    models: DataFrame, horizon: int, lags: int = NUM_LAGS
) -> DataFrame:
    """Forecast ``horizon`` days past each model's last sample, feeding each forecast back in as the most recent lag."""
    validate_horizon(horizon)
    last_sample = F.try_element_at("held_out", F.lit(-1))
    values_newest_first = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)),
        F.array_prepend(last_sample["lags"], last_sample["actual"]),
        lambda acc, _: F.array_prepend(
            acc, F.col("intercept") + _dot_coefficients(acc, lags)
        ),
    )
    origins = models.dropna(subset="coefficients").withColumn(
        "as_of", last_sample["bar_date"]
    )
    return explode_forecast_steps(
        origins, F.reverse(F.slice(values_newest_first, 1, horizon))
    ).drop("held_out")


def _dot_coefficients(values: Column, lags: int) -> Column:
    return total(
        F.get("coefficients", index) * F.get(values, index) for index in range(lags)
    )
