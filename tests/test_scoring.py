"""Tests that scoring jobs use only the model artifacts persisted during training."""

import numpy as np
import pandas as pd
import pytest

from sigmatide.operators.networks import NETWORK_TYPES
from sigmatide.plans import scoring
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_bar_rows,
    histories,
    random_walk,
    read_output_table,
    to_pandas,
    write_market,
)


def rmse(errors: pd.Series) -> float:
    return np.sqrt(np.mean(errors**2))


def test_scoring_new_bars_meets_rmse_thresholds_and_assigns_regimes(
    spark, sample_market, tmp_path
):
    scored = to_pandas(
        scoring.trained_model_scoring(spark, sample_market, tmp_path)
    ).sort_values("bar_date")
    train_volatility = {
        ticker: bars["volatility"][:-30].dropna()
        for ticker, bars in histories(sample_market).items()
    }
    trainable = {
        ticker
        for ticker, values in train_volatility.items()
        if len(values) >= 100 and np.ptp(values) > 1e-9
    }
    assert scored.groupby("ticker").size().to_dict() == dict.fromkeys(trainable, 30)
    unscored = dict(read_output_table(spark, tmp_path, "unscored_tickers").to_numpy())
    assert unscored == dict.fromkeys(
        set(train_volatility) - trainable, "insufficient_data"
    )

    rmse_ratios = []
    for ticker, rows in scored.groupby("ticker"):
        actual = rows["volatility"]
        naive_errors = histories(sample_market)[ticker]["volatility"].diff()[-30:]
        if np.ptp(actual) > 1e-9:
            mean_baseline_ratio = rmse(rows["state_mean"] - actual) / rmse(
                train_volatility[ticker].mean() - actual
            )
            rmse_ratios.append(
                (
                    rmse(rows["predicted"] - actual) / rmse(naive_errors),
                    mean_baseline_ratio,
                )
            )
    assert (np.median(rmse_ratios, axis=0) < (2, 1)).all()
    assert set(scored["regime"]) == {"Low", "Medium", "High"}


def test_saved_detectors_flag_new_anomalies(run, sample_market):
    alerts = run(scoring.saved_detector_alerts, sample_market)
    expected = []
    for bars in histories(sample_market).values():
        bars = bars.assign(label=bars["z_score"].abs() > 2)
        labels = bars[:-30].dropna(subset="z_score")["label"]
        if len(labels) > 100 and 2 <= labels.sum() <= len(labels) - 2:
            expected.append(bars[-30:].dropna(subset="z_score")[alerts.columns[:4]])
    assert_same_rows(alerts.iloc[:, :4], pd.concat(expected), "ticker bar_date")
    assert alerts["is_alert"].equals(alerts["probability"] > 0.5)
    assert brute_force.area_under_curve(alerts["probability"], alerts["label"]) >= 0.8


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (scoring.trained_model_scoring, "predicted"),
        (scoring.saved_detector_alerts, "probability"),
    ],
)
def test_scores_have_no_lookahead_bias(spark, tmp_path, job, column):
    closes = random_walk(260, 1)
    bars = make_bar_rows("A", closes)
    markets = (
        write_market(
            tmp_path / name,
            daily_bars=bars[:-1] + make_bar_rows("A", [last_close], 999, 259),
        )
        for name, last_close in (("calm", closes[-1]), ("crash", 1.0))
    )
    calm_scores, crash_scores = (
        to_pandas(job(spark, market)).sort_values("bar_date")[column].tolist()
        for market in markets
    )
    assert len(calm_scores) == 30 and calm_scores[:-1] == crash_scores[:-1]
