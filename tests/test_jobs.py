"""Tests for behaviour common to all jobs, their query plans and the CLI."""

import re

import pytest

from sigmatide.cli import discover_jobs, build_parser, main
from sigmatide.plans import (
    anomalies,
    features,
    forecasting,
    options,
    options_sql,
    trades,
    trades_sql,
    volatility,
)
from sigmatide.sources.market import read_bars
from tests.support import (
    assert_same_rows,
    make_bar_rows,
    query,
    session_settings,
    to_pandas,
    write_market,
)


@pytest.fixture(scope="module")
def empty_market(tmp_path_factory) -> str:
    return write_market(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def pegged_market(tmp_path_factory) -> str:
    bars = make_bar_rows("A", [1.0] * 170) + make_bar_rows(
        "B", [2.0] * 170, first_id=200
    )
    return write_market(
        tmp_path_factory.mktemp("pegged"),
        daily_bars=bars,
        assets=[("A", "", "s"), ("B", "", "s")],
    )


@pytest.mark.parametrize("job", discover_jobs().values(), ids=discover_jobs())
def test_empty_input_gives_empty_output(run_ahead, empty_market, job):
    assert run_ahead(job, empty_market).empty


@pytest.mark.parametrize(
    "job",
    [
        forecasting.pooled_forecasters,
        forecasting.network_cross_validation,
    ],
)
def test_forecasting_jobs_handle_constant_prices(run_ahead, pegged_market, job):
    assert len(run_ahead(job, pegged_market)) > 0


@pytest.mark.parametrize(
    "job",
    [
        volatility.range_volatility,
        volatility.summary_statistics,
        features.anomaly_features,
        features.modeling_table,
        features.time_series_folds,
        anomalies.anomaly_report,
        anomalies.anomaly_threshold_sweep,
        anomalies.ensemble_anomalies,
        trades.intraday_volatility_anomalies,
    ],
)
def test_per_ticker_jobs_shuffle_once_for_aggregation_and_once_for_windows(
    spark, awkward_market, plan_of, job
):
    plan = plan_of(job(spark, awkward_market))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2
    assert "Python" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_market, plan_of
):
    pushdown_plan = plan_of(
        read_bars(spark, awkward_market, ["A", "B"], "2024-01-01", "2024-02-01")
    )
    for predicate in (
        "In(ticker, [A,B])",
        "GreaterThanOrEqual(bar_date,2024-01-01)",
        "LessThan(bar_date,2024-02-01)",
    ):
        assert predicate in pushdown_plan
    pruned_plan = plan_of(anomalies.anomaly_report(spark, awkward_market))
    assert (
        "ReadSchema: struct<bar_id:bigint,ticker:string,bar_date:date,close_price:double>"
        in pruned_plan
    )


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu"])
def test_results_do_not_depend_on_session_time_zone(spark, awkward_market, zone):
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        bars = to_pandas(trades.bars_from_trades(spark, awkward_market))
        chains = to_pandas(options.ingest_option_chains(spark, awkward_market))
    assert_same_rows(
        bars,
        query(trades_sql.HOURLY_AND_DAILY_BARS, awkward_market),
        "ticker bar_interval bar_start",
    )
    assert_same_rows(
        chains,
        query(options_sql.OPTION_CHAINS, awkward_market),
        "response_id entry_index",
    )


def test_cli_options_match_job_parameters():
    args = build_parser().parse_args(
        "train_all_models data --tickers A B --end-date 2024-01-01 --cross-validate".split()
    )
    assert (args.tickers, args.end_date) == (["A", "B"], "2024-01-01")
    assert (args.cross_validate, args.implied_volatility) == (True, False)
    assert "zscore_anomalies" in build_parser().format_help()


def test_cli_saves_result_as_parquet(spark, awkward_market, tmp_path):
    main(
        [
            "anomaly_report",
            awkward_market,
            "--threshold",
            "1.5",
            "--save",
            f"{tmp_path}/report",
        ]
    )
    expected_df = anomalies.anomaly_report(spark, awkward_market, threshold=1.5)
    assert_same_rows(
        to_pandas(spark.read.parquet(f"{tmp_path}/report")),
        to_pandas(expected_df),
        "ticker",
    )
