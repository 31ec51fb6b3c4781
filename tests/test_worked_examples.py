"""Tests that check formulas against hand-computed values, without relying on a reference implementation."""

from math import e, exp, sqrt

import pytest

from sigmatide.operators import anomalies, features, regimes, volatility
from sigmatide.plans.anomalies import ensemble_anomaly_report
from sigmatide.plans.requests import request_overview
from tests.support import (
    make_arrow_table,
    make_bar_rows,
    day,
    to_sorted_pandas,
    timestamp_at,
    make_series_df,
    to_pandas,
    write_market,
)

ANNUALISATION_FACTOR = sqrt(365)


@pytest.fixture
def two_regimes(spark):
    """Return a regime model with state 0 (mean 0.6, std 0.2) and state 1 (mean 0.2, std 0.1)."""
    states = [(1.0, 1.0, 0.25, [0.9, 0.1]), (-1.0, 0.25, 0.75, [0.3, 0.7])]
    return spark.createDataFrame(
        make_arrow_table("regime_models", [("A", timestamp_at(0), 0.4, 0.2, states)])
    )


def test_range_estimators(spark):
    # Log prices: low 0, open 1, close 2, high 4.
    bars = make_series_df(
        spark,
        low_price=[1.0] * 2,
        open_price=[e] * 2,
        close_price=[e**2] * 2,
        high_price=[e**4] * 2,
    )
    last_row = to_sorted_pandas(volatility.add_range_volatility(bars, window=2)).iloc[
        -1
    ]
    variances = (
        last_row[["parkinson_vol", "gk_vol", "rs_vol", "rs_vol_std"]]
        / ANNUALISATION_FACTOR
    ) ** 2
    assert variances.tolist() == pytest.approx([5.770780, 7.613706, 14, 8])


def test_normalised_features(spark):
    rows = to_sorted_pandas(
        features.normalize(
            make_series_df(spark, x=[1.0, 3.0, 5.0]), ["x"], features.SCALINGS
        )
    )
    assert sorted(rows.iloc[0, 3:]) == pytest.approx([-sqrt(1.5), -1, 0])
    assert sorted(rows.iloc[1, 3:]) == pytest.approx([0, 0, 0.5])


def test_threshold_sweep(spark):
    scored = make_series_df(spark, z_score=[None, 2.05, -2.15, 2.1, 0.0, 3.0, 2.0, 1.0])
    sweep_results = sorted(
        row[1:] for row in anomalies.threshold_sweep(scored, 20, 22).collect()
    )
    assert sweep_results == [(20, 4, 50.0, 3), (21, 2, 25.0, 1), (22, 1, 12.5, 1)]


def test_regime_probability_forecast(two_regimes):
    rows = to_pandas(regimes.forecast_state_probabilities(two_regimes, 2)).sort_values(
        ["from_state", "to_state"]
    )
    assert rows["probability"].tolist() == pytest.approx([0.84, 0.16, 0.48, 0.52])
    assert rows["to_regime"].tolist() == ["Medium", "Low"] * 2


def test_regime_classification_measures_distance_in_standard_deviations(
    spark, two_regimes
):
    rows = to_sorted_pandas(
        regimes.classify_regimes(
            make_series_df(spark, volatility=[0.3, 0.35]), two_regimes
        )
    )
    assert rows["regime"].tolist() == ["Low", "Medium"]
    assert rows["distance"].tolist() == pytest.approx([1, 1.25])


def test_current_regime_weights_densities_by_start_probabilities(spark, two_regimes):
    (row,) = regimes.current_regimes(
        make_series_df(spark, volatility=[0.9, 0.4]), two_regimes
    ).collect()
    high_state_weight = 0.25 / 0.2 * exp(-1 / 2)
    low_state_weight = 0.75 / 0.1 * exp(-4 / 2)
    assert (row.state, row.regime, row.probability) == (
        1,
        "Medium",
        pytest.approx(low_state_weight / (high_state_weight + low_state_weight)),
    )


def test_request_overview(spark, tmp_path):
    # Log returns in the requested range are 0 (backfilled), 0, 0, 0, 0 and 1.
    bars = make_bar_rows("A", [50.0, 1.0, 1.0, 1.0, 1.0, 1.0, e, 70.0])
    request = (1, timestamp_at(0), ["A"], day(1), day(7), 5, 2.0, 3)
    market = write_market(tmp_path, daily_bars=bars, analysis_requests=[request])
    (row,) = request_overview(spark, market).collect()
    assert row[:3] == (1, "A", day(6))
    assert row[3:] == pytest.approx((e, sqrt(73), sqrt(73) / 2, 100))


def test_ensemble_report(spark, tmp_path):
    # Prices are constant for 97 bars, so only the last 3 of the 100 have nonzero volatility.
    market = write_market(
        tmp_path, daily_bars=make_bar_rows("A", [1.0] * 97 + [2.0] * 3)
    )
    assert ensemble_anomaly_report(spark, market).collect() == [
        ("A", 100, 3, 3.0, 3, day(99))
    ]
