"""Market-wide expanding-window cross-validation for Spark ML regressors."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from itertools import pairwise

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatide.defaults import NUM_FOLDS, NUM_LAGS
from sigmatide.functions.numeric import finite_or_null
from sigmatide.operators.metrics import average_over_folds, score_predictions
from sigmatide.operators.pipelines import (
    copy_with_params,
    fit_forecaster,
    repartition_deterministically,
    scale_samples,
)
from sigmatide.runtime import checkpoint, run_concurrently, spill
from sigmatide.sources.schemas import BAR_KEY
from sigmatide.validation import require_choice, require_columns, require_in_range

MAX_CONCURRENT_FITS = 16
# Tree ensembles cache about 250 bytes per sample and scan them on every pass, so the samples should fit in memory.
SAMPLES_PER_CORE = 1_500_000


@dataclass(frozen=True)
class CrossValidationResult:
    """Out-of-fold ``predictions``, ``metrics`` per candidate and fold, and metric ``averages`` per candidate.

    ``best`` is the candidate with the lowest average RMSE, with ties broken by name, and ``best_model`` is its model
    from the last fold. Both are None if there were too few dates to build the folds.
    """

    predictions: DataFrame
    metrics: DataFrame
    averages: DataFrame
    best: str | None
    best_model: PipelineModel | None


def date_folds(samples: DataFrame, folds: int = NUM_FOLDS) -> list[tuple[date, date]]:
    """Return each fold's last training date and last test date. Only distinct dates are collected to the driver.

    The most recent dates are split into equal test windows, one per fold. Using the same cutoffs for all tickers
    prevents look-ahead leakage between tickers in a pooled model.
    """
    require_in_range("The number of folds", folds, 2)
    dates = sorted(
        bar_date for (bar_date,) in samples.select("bar_date").distinct().collect()
    )
    test_size = len(dates) // (folds + 1)
    return (
        list(pairwise(dates[-1 - folds * test_size :: test_size])) if test_size else []
    )


def choose_fit_parallelism(n_samples: int, n_cores: int) -> int:
    """Return the number of concurrent fits: more for small data to use all cores, fewer for large to save memory."""
    return min(
        max(SAMPLES_PER_CORE * n_cores // max(n_samples, 1), 1), MAX_CONCURRENT_FITS
    )


def cross_validate(
    samples: DataFrame,
    candidates: Mapping[str, Estimator],
    params: Mapping[str, Mapping[str, object]] | None = None,
    folds: int = NUM_FOLDS,
    lags: int = NUM_LAGS,
) -> CrossValidationResult:
    """Cross-validate unfitted ``candidates``, each with its own ``params``, on the output of ``build_lag_samples``.

    Each fold fits a new scaler and a copy of every candidate on the samples before its test window. The candidates
    are not mutated. See ``pipelines.fit_forecaster`` for the features and label they receive.
    """
    require_columns(samples, *BAR_KEY, "lags", "actual")
    require_in_range("The number of candidates", len(candidates), 1)
    for name in (params := params or {}):
        require_choice("candidate", name, candidates)
    estimators = {
        name: copy_with_params(estimator, params.get(name, {}))
        for name, estimator in candidates.items()
    }
    samples, bar_date = repartition_deterministically(
        samples.select(*BAR_KEY, "lags", "actual")
    ), F.col("bar_date")

    def format_predictions(df: DataFrame, name: str, fold: int) -> DataFrame:
        id_cols = F.lit(name).alias("model_kind"), *BAR_KEY, F.lit(fold).alias("fold")
        return df.select(
            *id_cols, "actual", finite_or_null("predicted").alias("predicted")
        )

    def run_fold(
        fold: int, train_end: date, test_end: date
    ) -> tuple[dict[str, PipelineModel], list]:
        scaled = scale_samples(samples.filter(bar_date <= train_end), lags)
        # Each regressor scans the rows repeatedly. Checkpointing preserves their layout and leaves memory for training.
        scaled = scaled._replace(rows=checkpoint(scaled.rows))
        fit_tasks = (
            partial(fit_forecaster, scaled, estimator, lags)
            for estimator in estimators.values()
        )
        models = dict(
            zip(estimators, run_concurrently(spark, *fit_tasks, at_most=parallelism))
        )
        test_df = samples.filter((bar_date > train_end) & (bar_date <= test_end))
        return models, [
            format_predictions(model.transform(test_df), name, fold)
            for name, model in models.items()
        ]

    spark = samples.sparkSession
    parallelism = choose_fit_parallelism(
        samples.count(), spark.sparkContext.defaultParallelism
    )
    fold_tasks = (
        partial(run_fold, fold, *cutoffs)
        for fold, cutoffs in enumerate(date_folds(samples, folds))
    )
    fold_results = run_concurrently(
        spark, *fold_tasks, at_most=max(parallelism // len(estimators), 1)
    )
    empty_df = format_predictions(
        samples.limit(0).withColumn("predicted", F.col("actual")), "", 0
    )
    predictions = spill(
        reduce(
            DataFrame.union,
            (df for _, fold_dfs in fold_results for df in fold_dfs),
            empty_df,
        )
    )
    metrics = checkpoint(score_predictions(predictions, "model_kind", "fold"))
    averages = average_over_folds(metrics, "model_kind")
    best_row = averages.orderBy(F.asc_nulls_last("rmse"), "model_kind").first()
    best_name = best_row["model_kind"] if best_row else None
    last_fold_models = fold_results[-1][0] if fold_results else {}
    return CrossValidationResult(
        predictions, metrics, averages, best_name, last_fold_models.get(best_name)
    )
