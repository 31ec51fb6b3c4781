"""Tests for market-wide models: regressor cross-validation, recursive and ensemble forecasts, and anomaly detection."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import functions as F

from sigmatide.operators.ensembles import forecast_ensemble
from sigmatide.operators.market_detector import (
    apply_market_detector,
    fit_market_detector,
)
from sigmatide.operators.model_selection import (
    MAX_CONCURRENT_FITS,
    cross_validate,
    choose_fit_parallelism,
)
from sigmatide.operators.pipelines import (
    fit_forecaster,
    repartition_deterministically,
    load_pipeline,
)
from sigmatide.operators.pooled import pooled_estimator
from sigmatide.operators.samples import build_lag_samples
from sigmatide.plans import market_models
from sigmatide.sources.market import read_bars
from sigmatide.sources.tables import VersionedFolder
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_bar_rows,
    day,
    histories,
    read_input_rows,
    random_walk,
    make_series_df,
    read_output_table,
    to_pandas,
    volatilities_by_ticker,
    write_market,
)


def market_samples(market: str) -> pd.DataFrame:
    samples_by_ticker = {
        ticker: brute_force.make_lag_samples(values)
        for ticker, values in volatilities_by_ticker(market).items()
    }
    frames = (
        pd.DataFrame({"ticker": t, "actual": y, "lags": list(x)})
        for t, (x, y) in samples_by_ticker.items()
        if len(y)
    )
    return pd.concat(frames).reset_index()


def fit_pooled_least_squares(samples: pd.DataFrame):
    intercept, *coefficients = brute_force.least_squares(
        np.stack(samples["lags"]), samples["actual"]
    )
    return lambda lags: intercept + np.dot(lags, coefficients)


def load_row_predictor(spark, model_dir):
    """Return a function that applies a saved pipeline's scaler and regressor to one row of lags without a Spark job."""
    *_, scaler, regressor, _ = load_pipeline(
        VersionedFolder(spark, str(model_dir))
    ).stages
    mean = scaler.mean.toArray()
    std = scaler.std.toArray()
    return lambda lags: lags[0] + regressor.predict(
        Vectors.dense(([lags[0], *-np.diff(lags)] - mean) / std)
    )


def test_cross_validates_built_in_models(spark, sample_market, tmp_path):
    result = to_pandas(
        market_models.custom_model_cross_validation(spark, sample_market, tmp_path)
    )
    samples = market_samples(sample_market)
    days = sorted(set(samples["bar_date"]))
    scored = result.merge(samples.drop(columns="actual"))
    fold_size, metrics = len(days) // 6, []
    for (kind, fold), rows in scored.groupby(["model_kind", "fold"]):
        test_days = days[len(days) - (5 - fold) * fold_size :][:fold_size]
        expected = samples[samples["bar_date"].isin(test_days)].drop(columns="lags")
        assert_same_rows(rows[expected.columns], expected, "ticker bar_date")
        metrics.append(
            (
                kind,
                fold,
                len(rows),
                *brute_force.regression_metrics(rows["actual"], rows["predicted"]),
            )
        )
        if kind == "linear":
            predict = fit_pooled_least_squares(
                samples[samples["bar_date"] < test_days[0]]
            )
            assert rows["predicted"].tolist() == pytest.approx(
                predict(np.stack(rows["lags"])), abs=1e-8
            )
    folds = read_output_table(spark, tmp_path, "candidate_folds")
    assert_same_rows(folds, metrics, "model_kind fold")

    errors = scored.assign(
        own=scored["predicted"] - scored["actual"],
        naive=scored["lags"].str[0] - scored["actual"],
    )
    error_norms = (
        errors.groupby(["model_kind", "ticker", "fold"])[["own", "naive"]]
        .agg(np.linalg.norm)
        .query("naive > 0")
    )
    relative_rmse = (
        (error_norms["own"] / error_norms["naive"]).groupby("model_kind").median()
    )
    assert (
        list(relative_rmse.index) == ["gbt", "linear", "rf"]
        and (relative_rmse < [3, 1.2, 3]).all()
    )

    avg_rmse = folds.groupby("model_kind")["rmse"].mean()
    assert result["avg_rmse"].tolist() == pytest.approx(
        avg_rmse[result["model_kind"]].tolist()
    )
    assert result["is_best"].equals(result["model_kind"] == avg_rmse.idxmin())
    last_fold = scored.query("is_best and fold == 4").head(50)
    predict_best = load_row_predictor(spark, tmp_path / "best_forecaster")
    assert last_fold["predicted"].tolist() == pytest.approx(
        last_fold["lags"].map(predict_best).tolist()
    )


class MaxStepModel(Estimator):
    """Custom estimator that predicts the largest one-step change in its training data."""

    def _fit(self, train_df):
        max_step, feature_mean = train_df.agg(
            F.max("label"), F.avg(F.unwrap_udt("features")["values"][0])
        ).first()
        assert feature_mean == pytest.approx(
            0, abs=1e-9
        ), "the scaler has seen other samples than these"
        return SQLTransformer(
            statement=f"SELECT *, {max_step}D AS prediction FROM __THIS__"
        )


def test_custom_estimators_are_refit_per_fold_without_leakage(spark):
    samples_df = build_lag_samples(
        make_series_df(spark, volatility=[float(i * i) for i in range(12)]), lags=2
    )
    tree = DecisionTreeRegressor(featuresCol="mine", predictionCol="guess")
    candidates = {"own": MaxStepModel(), "twin": MaxStepModel(), "stump": tree}
    cv_result = cross_validate(
        samples_df, candidates, {"stump": {"maxDepth": 0}}, folds=2, lags=2
    )
    rows = to_pandas(cv_result.predictions).sort_values("bar_date")
    predicted_steps = (
        (rows["predicted"] - (np.sqrt(rows["actual"]) - 1) ** 2)
        .groupby(rows["model_kind"])
        .agg(list)
    )
    assert (
        predicted_steps["own"] == [9] * 3 + [15] * 3
        and predicted_steps["stump"] == [6] * 3 + [9] * 3
    )
    assert cv_result.best == "own" and (tree.getMaxDepth(), tree.getFeaturesCol()) == (
        5,
        "mine",
    )

    assert cross_validate(
        samples_df, candidates, folds=10, lags=2
    ).predictions.isEmpty()
    for invalid_params in ({"absent": {}}, {"stump": {"height": 2}}):
        with pytest.raises(ValueError):
            cross_validate(samples_df, candidates, invalid_params)


def test_candidates_share_materialised_training_data_per_fold(spark, plan_of):
    train_dfs = []

    class SpyEstimator(MaxStepModel):
        def _fit(self, train_df):
            train_dfs.append(train_df)
            return super()._fit(train_df)

    samples_df = build_lag_samples(make_series_df(spark, volatility=random_walk(20, 1)))
    cross_validate(
        samples_df, {"one": SpyEstimator(), "other": SpyEstimator()}, folds=2
    )
    assert len(train_dfs) == 4 and len(set(map(id, train_dfs))) == 2
    assert not any("UDF" in plan_of(df) for df in train_dfs)


def test_fit_parallelism_decreases_with_sample_count():
    assert [
        choose_fit_parallelism(num_samples, 12) for num_samples in (0, 6_000_000, 10**9)
    ] == [MAX_CONCURRENT_FITS, 3, 1]


def test_seeded_random_forest_does_not_depend_on_partitioning(spark):
    samples_df = build_lag_samples(
        make_series_df(spark, volatility=random_walk(400, 1))
    )
    forests = (
        fit_forecaster(
            repartition_deterministically(samples_df.repartition(n)),
            pooled_estimator("rf"),
        )
        for n in (1, 7)
    )
    baseline, repartitioned = (
        to_pandas(forest.transform(samples_df).select("bar_date", "predicted"))
        for forest in forests
    )
    assert_same_rows(baseline, repartitioned, "bar_date")


def test_zero_volatility_series_gives_zero_forecast(spark):
    samples_df = build_lag_samples(make_series_df(spark, volatility=[0.0] * 20))
    assert {
        row.predicted
        for row in fit_forecaster(samples_df, LinearRegression())
        .transform(samples_df)
        .collect()
    } == {0}


def test_30_step_ensemble_forecast_matches_recursive_reference(
    spark, awkward_market, tmp_path
):
    result = to_pandas(
        market_models.mixed_ensemble_forecast(spark, awkward_market, tmp_path)
    )
    samples_by_ticker = {
        ticker: rows
        for ticker, rows in market_samples(awkward_market).groupby("ticker")
        if len(rows) >= 50
    }
    models = [
        fit_pooled_least_squares(
            pd.concat(
                rows[: -math.ceil(len(rows) / 5)] for rows in samples_by_ticker.values()
            )
        )
    ]
    models += [
        load_row_predictor(spark, tmp_path / f"market_{kind}") for kind in ("gbt", "rf")
    ]
    saved_models = sorted(
        read_input_rows(awkward_market, "forecast_models"),
        key=lambda row: (row["created_at"], row["model_id"]),
    )
    networks = {
        row["ticker"]: partial(brute_force.network_output, row) for row in saved_models
    }
    expected = []
    for ticker in samples_by_ticker:
        volatility, network = volatilities_by_ticker(awkward_market)[
            ticker
        ], networks.get(ticker, lambda _: math.nan)
        forecast_paths = (
            brute_force.recursive_forecast(predict, volatility, 30)
            for predict in (*models, network)
        )
        for step, forecasts in enumerate(zip(*forecast_paths), 1):
            forecast_date = volatility.index[-1] + pd.Timedelta(days=step)
            expected.append(
                (
                    ticker,
                    step,
                    forecast_date,
                    volatility.iloc[-1],
                    *forecasts,
                    np.nanmean(forecasts),
                )
            )
    assert_same_rows(result, expected, "ticker step", rtol=1e-6, atol=1e-8)
    assert 0 < result["network_forecast"].count() < len(result)

    kwargs = {"model_dir": tmp_path, "kinds": ["gbt"], "weights": [1, 0], "horizon": 2}
    reloaded_result = to_pandas(
        market_models.mixed_ensemble_forecast(spark, awkward_market, **kwargs)
    )
    first_steps = result.query("step <= 2").assign(
        ensemble_forecast=lambda rows: rows["gbt_forecast"]
    )
    assert_same_rows(
        reloaded_result, first_steps[reloaded_result.columns], "ticker step"
    )


def test_ensemble_takes_weighted_average_of_callables_and_coefficient_tables(spark):
    origins_df = spark.createDataFrame(
        [(ticker, day(0), [2.0, 1.0]) for ticker in "AB"], ["ticker", "as_of", "lags"]
    )
    models = {
        "own": spark.createDataFrame(
            [("A", 1.0, [1.0, 2.0])], ["ticker", "intercept", "coefficients"]
        ),
        "wild": lambda df: df.selectExpr(
            "*", "if(lags[0] < 4, lags[0] + 7, double('inf')) AS predicted"
        ),
    }
    rows = sorted(
        forecast_ensemble(origins_df, models, {"own": 3}, horizon=2).collect()
    )
    assert rows == [
        ("A", 1, day(1), 2, 5, 9, 6),
        ("A", 2, day(2), 2, 10, None, 10),
        ("B", 1, day(1), 2, None, 9, 9),
        ("B", 2, day(2), 2, None, None, None),
    ]
    for invalid_kwargs in (
        {"weights": {"own": -1}},
        {"weights": {"absent": 1}},
        {"horizon": 31},
    ):
        with pytest.raises(ValueError):
            forecast_ensemble(origins_df, models, **invalid_kwargs)


def test_market_detector_scores_all_tickers_including_short_histories(
    spark, sample_market, awkward_market, tmp_path
):
    result = to_pandas(
        market_models.market_anomaly_detector(spark, sample_market, tmp_path)
    )
    z_scored_bars = pd.concat(histories(sample_market).values()).dropna(
        subset="z_score"
    )
    expected = z_scored_bars.assign(label=z_scored_bars["z_score"].abs() > 2)[
        result.columns[:3]
    ]
    assert_same_rows(result.iloc[:, :3], expected, "ticker bar_date")
    has_short_history = result.groupby("ticker")["label"].transform("size") <= 100
    assert result["is_test"][has_short_history].all() and result["predicted"].equals(
        result["probability"] > 0.5
    )
    for _, is_test in result[~has_short_history].groupby("label")["is_test"]:
        assert is_test.sum() == math.ceil(len(is_test) / 5)

    held_out, (metrics,) = (
        result.query("is_test"),
        read_output_table(spark, tmp_path, "market_detector_metrics").itertuples(),
    )
    assert metrics.auc == pytest.approx(
        brute_force.area_under_curve(held_out["probability"], held_out["label"])
    )
    assert metrics.auc > 0.9 and metrics.recall_score > 0.8
    features = read_output_table(
        spark, tmp_path, "market_detector_features"
    ).sort_values("place")
    assert len(features) == 5 and features["importance"].is_monotonic_decreasing
    assert features["feature"].iloc[0] == "vol_distance_ma_20"

    bars_df = read_bars(spark, sample_market).union(read_bars(spark, awkward_market))
    rescored = to_pandas(market_models.score_with_market_detector(tmp_path, bars_df))
    joined = result.merge(rescored, on=["ticker", "bar_date"])
    assert len(joined) == len(result) and joined["probability_x"].equals(
        joined["probability_y"]
    )
    short_history_rows = rescored.groupby("ticker").filter(
        lambda group: len(group) <= 100
    )
    assert (
        brute_force.area_under_curve(
            short_history_rows["probability"], short_history_rows["label"]
        )
        > 0.9
    )


def test_detector_sorts_bars_without_shuffle_and_preserves_probabilities(
    spark, plan_of
):
    points = np.random.default_rng(0).normal(size=(300, 2)).tolist()
    rows = [(noise, signal, signal > 1) for noise, signal in points]
    bars_df = spark.createDataFrame(rows, ["noise", "signal", "label"]).coalesce(1)
    detector = fit_market_detector(bars_df, ["noise", "signal"], n_trees=5)
    scored_df = apply_market_detector(detector, bars_df)
    expected_df = detector.transform(bars_df).select(
        "signal", vector_to_array("_votes")[1]
    )
    assert scored_df.select("signal", "probability").collect() == sorted(
        expected_df.collect()
    )
    assert scored_df.columns == [
        *bars_df.columns,
        "probability",
        "predicted",
    ] and "Exchange" not in plan_of(scored_df)


def test_detector_output_is_empty_when_all_histories_are_too_short(spark, tmp_path):
    market = write_market(tmp_path, daily_bars=make_bar_rows("A", random_walk(158, 1)))
    assert market_models.market_anomaly_detector(spark, market).isEmpty()
