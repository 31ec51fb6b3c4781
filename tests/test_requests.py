"""Tests that per-request models use only data from the requested date range."""

from functools import partial

import pandas as pd
import pytest

from sigmatide.kernels import networks
from sigmatide.operators.networks import TRAINING_CONFIGS
from sigmatide.plans.features import preprocess_tickers
from sigmatide.plans.options import combined_volatility_data
from sigmatide.plans.regimes import regime_analysis
from sigmatide.plans.requests import (
    dashboard_refresh,
    load_requested_bars,
    request_forecasts,
    request_implied_volatility,
    request_regimes,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_bar_rows,
    day,
    timestamp_at,
    random_walk,
    read_output_table,
    to_pandas,
    write_market,
)

CLOSES = random_walk(400, 1)


@pytest.fixture(scope="module")
def requested_market(tmp_path_factory) -> str:
    ranges = {1: (50, 300), 2: (0, 400), 3: (0, 60), 4: (300, 50)}
    requests = [
        (request_id, timestamp_at(0), ["A", "GHOST"], day(start), day(end), 30, 2.0, 3)
        for request_id, (start, end) in ranges.items()
    ]
    tables = {
        "analysis_requests": requests,
        "request_options": [(2, "rnn", 3, None, None)],
    }
    return write_market(
        tmp_path_factory.mktemp("requested"),
        daily_bars=make_bar_rows("A", CLOSES),
        **tables
    )


@pytest.fixture(scope="module")
def first_range_only(tmp_path_factory) -> str:
    return write_market(
        tmp_path_factory.mktemp("range"),
        daily_bars=make_bar_rows("A", CLOSES[50:300], first_day=50),
    )


def test_request_forecast_trains_on_full_range_with_request_options(
    run, requested_market
):
    forecasts = run(request_forecasts, requested_market).sort_values("step")
    assert set(forecasts["request_id"]) == {1, 2}
    for request_id, closes, model_type, horizon in (
        (1, CLOSES[50:300], "mlp", 5),
        (2, CLOSES, "rnn", 3),
    ):
        volatility = brute_force.realized_volatility(pd.Series(closes)).dropna()
        lags, actual = brute_force.make_lag_samples(volatility)
        model = networks.fit(
            model_type, lags, actual.to_numpy(), TRAINING_CONFIGS[model_type], 42
        ) | {"model_type": model_type}
        expected = brute_force.recursive_forecast(
            partial(brute_force.network_output, model), volatility, horizon
        )
        request_rows = forecasts[forecasts["request_id"] == request_id]
        assert request_rows["forecast"].tolist() == pytest.approx(expected, rel=1e-5)


def test_implied_volatility_flag_matches_standalone_jobs(
    spark, run, awkward_market, tmp_path
):
    requested_iv = to_pandas(
        request_implied_volatility(spark, awkward_market, tmp_path)
    )
    missing_options = read_output_table(spark, tmp_path, "currencies_without_options")
    assert set(missing_options["request_id"]) == set(
        requested_iv[requested_iv["implied_volatility"].isna()]["request_id"]
    )
    dashboard = to_pandas(
        dashboard_refresh(spark, awkward_market, implied_volatility=True)
    )
    dashboard = dashboard[dashboard["request_id"].isin(requested_iv["request_id"])]
    assert_same_rows(
        dashboard[requested_iv.columns], requested_iv, "request_id ticker bar_date"
    )
    combined = run(combined_volatility_data, awkward_market)
    features = to_pandas(
        preprocess_tickers(spark, awkward_market, implied_volatility=True)
    )
    assert_same_rows(features[combined.columns], combined, "ticker bar_date")


def test_extreme_marks_are_averaged_without_affecting_later_means(spark, tmp_path):
    call_marks = [0.5, 2e10, -3.5e25, 1.7e308, 0.25, None]
    quotes = [
        (offset, timestamp_at(offset), "A-2JAN24-5-C", 1.0, mark)
        for offset, mark in enumerate(call_marks)
    ]
    quotes += [
        (10 + offset, timestamp_at(offset), "A-2JAN24-5-P", 1.0, mark)
        for offset, mark in ((0, 0.5), (3, 1.5e308), (4, 0.5))
    ]
    market = write_market(
        tmp_path,
        daily_bars=make_bar_rows("A", [1.0], first_day=1),
        option_quotes=quotes,
        analysis_requests=[
            (offset, timestamp_at(offset), ["A"], day(0), day(5), 30, 2.0, 3)
            for offset in range(len(call_marks))
        ],
        request_options=[
            (request_id, None, None, None, True)
            for request_id in range(len(call_marks))
        ],
    )
    means = to_pandas(request_implied_volatility(spark, market)).sort_values(
        "request_id"
    )["expiry_iv"]
    assert means.tolist() == pytest.approx(
        [0.5, 1e10 + 0.25, -1.75e25, 1.6e308, 0.375, 0.5], rel=1e-14
    )


def test_request_regime_matches_regime_analysis_of_same_range(
    spark, run, requested_market, first_range_only, tmp_path
):
    regimes = run(request_regimes, requested_market)
    assert set(regimes["request_id"]) == {1, 2}
    regime_analysis(spark, first_range_only, tmp_path)
    assert_same_rows(
        regimes.query("request_id == 1").iloc[:, 1:],
        read_output_table(spark, tmp_path, "current_regimes"),
        "ticker",
    )


def test_unserved_requests_are_reported(spark, awkward_market, tmp_path):
    load_requested_bars(spark, awkward_market, tmp_path)
    dashboard_refresh(spark, awkward_market, tmp_path)
    ids_by_reason = (
        read_output_table(spark, tmp_path, "unserved_requests")
        .groupby("reason")["request_id"]
        .agg(set)
        .to_dict()
    )
    assert ids_by_reason == {"invalid_range": {4, 7}, "no_data": {5, 6, 8, 9}}
    assert set(
        read_output_table(spark, tmp_path, "invalid_requests")["request_id"]
    ) == {4, 7}
