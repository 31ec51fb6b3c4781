"""Tests for returns, volatility estimators and features on small series, using pandas as the reference."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sigmatide.operators import features, volatility
from sigmatide.operators.series import DAILY
from sigmatide.plans.features import preprocess_tickers
from tests import brute_force
from tests.support import (
    make_bar_rows,
    day,
    to_sorted_pandas,
    random_walk,
    make_series_df,
    read_output_table,
    write_market,
)


def assert_close(actual, expected):
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol=1e-9, atol=1e-12
    )


def test_returns_skip_invalid_prices_and_fill_forward_and_backward(spark):
    bars = make_series_df(
        spark, close_price=[None, 100.0, 110.0, 0.0, 90.0, 99.0, math.nan, 50.0, 25.0]
    )
    assert_close(
        to_sorted_pandas(volatility.add_returns(bars).drop("close_price"))["returns"],
        [math.log(1.1)] * 8 + [math.log(0.5)],
    )


def test_volatility_is_null_until_window_is_full(spark):
    closes = random_walk(12, 1)
    history = volatility.add_volatility(
        volatility.add_returns(make_series_df(spark, close_price=closes)), window=5
    )
    result = to_sorted_pandas(history)["volatility"]
    assert result.isna().tolist() == [True] * 4 + [False] * 8
    assert_close(result, brute_force.realized_volatility(pd.Series(closes), 5))


def test_window_length_can_differ_by_series(spark):
    values = random_walk(300, 2)
    df = make_series_df(spark, value=values).withColumn(
        "length", F.explode(F.lit([1, 2, 7, 256, 301]))
    )
    rolling_means = to_sorted_pandas(
        df.withColumn(
            "mean", DAILY.within("length").rolling(F.avg, "value", F.col("length"))
        )
    )
    for length, group in rolling_means.groupby("length"):
        assert_close(group["mean"], pd.Series(values).rolling(length).mean())


def test_ema_matches_pandas_on_long_series_with_missing_values(spark):
    values = pd.Series(random_walk(6000, 3))
    values[
        (values.index < 40)
        | (values.index % 17 == 0)
        | values.index.isin(range(500, 530))
    ] = None
    df = make_series_df(spark, volatility=values)
    smoothed = to_sorted_pandas(
        features.add_exponential_averages(df, spans=(2, 5, 20, 100))
    )
    for span in (2, 5, 20, 100):
        assert_close(smoothed[f"vol_ema_{span}"], values.ewm(span=span).mean())


def test_rolling_skewness_and_kurtosis_are_bias_corrected(spark):
    values = pd.Series([*np.random.default_rng(4).normal(size=30), *[0.25] * 8])
    result = to_sorted_pandas(
        features.add_anomaly_features(
            make_series_df(spark, volatility=values), windows=[5]
        )
    )
    assert_close(result["vol_skew_5"], values.rolling(5).skew())
    assert_close(result["vol_kurt_5"], values.rolling(5).kurt())
    assert result["vol_distance_ma_5"].iloc[-4:].isna().all()


def test_range_estimators_are_skipped_without_required_price_columns(spark):
    bars = make_series_df(spark, high_price=[2.0] * 3, low_price=[1.0] * 3)
    result = to_sorted_pandas(volatility.add_range_volatility(bars, window=3))
    assert list(result.columns) == [*bars.columns, "parkinson_vol"]
    assert_close(
        result["parkinson_vol"], [None, None, math.sqrt(365 * math.log(2) / 4)]
    )
    assert (
        volatility.add_range_volatility(bars.drop("low_price")).columns
        == bars.columns[:-1]
    )


def test_modeling_defaults_to_numeric_columns_and_casts_explicit_string_features(spark):
    df = make_series_df(
        spark,
        volatility=[None, 0.1, 0.2, 0.3],
        size=[7, None, 2, None],
        note=["9", "1.5", "x", ""],
    )
    assert to_sorted_pandas(features.prepare_for_modeling(df)).iloc[:, 3:].to_dict(
        "list"
    ) == {"size": [2.0] * 3}
    assert (
        to_sorted_pandas(features.prepare_for_modeling(df, features=["note"]))[
            "note"
        ].tolist()
        == [1.5] * 3
    )


@pytest.mark.parametrize(
    "misuse",
    [
        volatility.add_returns,
        volatility.add_volatility,
        volatility.add_volatility_ratio,
        features.add_volatility_features,
        features.prepare_for_modeling,
        lambda df: volatility.add_volatility(df, window=1, returns="value"),
        lambda df: features.normalize(df, ["absent"]),
        lambda df: features.normalize(df, ["value"], ["robust"]),
    ],
)
def test_missing_columns_and_invalid_arguments_raise_value_error(spark, misuse):
    with pytest.raises(ValueError):
        misuse(make_series_df(spark, value=[1.0]))


def test_preprocessing_applies_options(spark, tmp_path):
    closes = random_walk(40, 5)
    market = write_market(
        tmp_path / "market",
        daily_bars=make_bar_rows("A", closes) + make_bar_rows("B", closes, 100),
    )
    result = preprocess_tickers(
        spark, market, tmp_path, ["A"], str(day(10)), str(day(30)), window=7, lags=2
    )
    written = read_output_table(spark, tmp_path, "processed").sort_values("bar_date")
    assert [name for name in result.columns if "lag" in name] == [
        "vol_lag_1",
        "vol_lag_2",
    ]
    assert written["bar_date"].tolist() == [day(offset) for offset in range(10, 30)]
    assert_close(
        written["volatility"],
        brute_force.realized_volatility(pd.Series(closes[10:30]), 7),
    )
    with pytest.raises(ValueError, match="after end date"):
        preprocess_tickers(
            spark, market, start_date="2024-02-01", end_date="2024-01-01"
        )
