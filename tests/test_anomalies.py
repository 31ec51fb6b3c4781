"""Tests for anomaly detectors on injected outliers, and quality checks for the ML-based detectors."""

import math

import numpy as np
import pandas as pd
import pytest

from sigmatide.operators.anomalies import (
    anomaly_statistics,
    flag_by_mahalanobis,
    flag_by_zscore,
)
from sigmatide.plans import anomalies
from tests.support import (
    assert_same_rows,
    histories,
    to_sorted_pandas,
    make_series_df,
    to_pandas,
)


def labelled_bars(market: str) -> pd.DataFrame:
    """Return anomaly labels for bars with a z-score, for tickers with enough samples of both classes."""
    labelled = [
        bars.dropna(subset="z_score").eval("label = abs(z_score) > 2")
        for bars in histories(market).values()
    ]
    eligible = [
        bars
        for bars in labelled
        if len(bars) > 100 and 2 <= bars["label"].sum() <= len(bars) - 2
    ]
    return pd.concat(eligible)[["ticker", "bar_date", "label"]]


def test_zscore_flags_injected_outliers_with_direction(spark):
    values = 0.2 + 0.01 * np.sin(np.arange(50))
    values[[12, 25, 40]] = [0.4, 0.05, 0.45]
    flagged = to_sorted_pandas(
        flag_by_zscore(make_series_df(spark, volatility=values), window=10)
    )
    assert flagged[flagged["is_anomaly"]]["direction"].to_dict() == {
        12: "High",
        25: "Low",
        40: "High",
    }


def test_zscore_warns_and_returns_input_when_column_is_missing(spark):
    df = make_series_df(spark, price=[1.0])
    with pytest.warns(UserWarning, match="volatility"):
        assert flag_by_zscore(df) is df


@pytest.mark.parametrize(
    ("flags", "longest"),
    [
        ([False, True, True, None, True, True, True, False], 3),
        ([False] * 4, 0),
        ([True] * 3, 3),
    ],
)
def test_anomaly_count_and_longest_run(spark, flags, longest):
    statistics = anomaly_statistics(make_series_df(spark, odd=flags), "odd").first()
    assert (statistics.anomaly_count, statistics.consecutive_anomalies) == (
        flags.count(True),
        longest,
    )


def test_mahalanobis_handles_multiple_and_collinear_features(spark):
    points = pd.DataFrame(
        np.random.default_rng(0).normal(size=(80, 3)), columns=list("abc")
    ).eval("d = a - 2 * b")
    points.loc[5, "c"] = None
    deviations = (points - points.dropna().mean()).to_numpy()
    expected = np.sqrt(
        np.einsum(
            "ni,ij,nj->n",
            deviations,
            np.linalg.pinv(points.dropna().cov(), rcond=1e-12),
            deviations,
        )
    )
    flagged = to_sorted_pandas(
        flag_by_mahalanobis(make_series_df(spark, **points), list("abcd"))
    )
    np.testing.assert_allclose(flagged["distance"], expected)
    assert flagged.index[flagged["is_top"]].tolist() == [np.nanargmax(expected)]


def test_isolation_forest_scores_extreme_returns_highest(spark, run, market):
    scored = run(anomalies.isolation_forest_anomalies, market)
    assert len(scored) == sum(map(len, histories(market).values()))
    assert scored["if_anomaly"].equals(scored["if_score"] > 0.5)
    detected = []
    for _, bars in scored.groupby("ticker"):
        has_volatility = bars["volatility"].notna()
        if has_volatility.sum() < 2:
            assert (
                bars["if_score"].isna().all()
                if has_volatility.any()
                else (bars["if_score"] == 0).all()
            )
            continue
        assert bars["if_score"].between(0, 1, inclusive="right").equals(has_volatility)
        if bars["volatility"].nunique() >= 100:
            detected.append(
                bars["if_score"].rank(pct=True)[
                    bars[has_volatility]["returns"].abs().idxmax()
                ]
                >= 0.95
            )
    assert np.mean(detected) >= 0.9
    assert_same_rows(
        to_pandas(anomalies.isolation_forest_anomalies(spark, market)),
        scored,
        "ticker bar_date",
        0,
        0,
    )


def test_forest_adds_third_vote_to_ensemble(run, market):
    votes = run(anomalies.ensemble_anomalies_with_forest, market)
    baseline = run(anomalies.ensemble_anomalies, market)
    assert_same_rows(votes.iloc[:, :4], baseline.iloc[:, :4], "ticker bar_date")
    vote_counts = votes[["zscore_vote", "percentile_vote", "forest_vote"]].sum(axis=1)
    assert votes["ensemble_score"].equals(vote_counts / 3)
    assert votes["ensemble_anomaly"].equals(vote_counts >= 2)
    sanity_checks = []
    for bars in histories(market).values():
        bars = bars.merge(votes, on=["ticker", "bar_date"])
        assert not bars[bars["volatility_mean"].isna()]["forest_vote"].any()
        if bars["z_score"].count() >= 200:
            volume = (
                bars["volume"]
                .where(np.isfinite)
                .ffill()
                .bfill()[bars["volatility_mean"].notna()]
            )
            sanity_checks.append(
                bars["forest_vote"][volume.idxmax()]
                and bars["forest_vote"].mean() < 0.5
            )
    assert np.mean(sanity_checks) >= 0.8


def test_distance_from_long_moving_average_is_important_for_most_tickers(
    run, sample_market
):
    ranking = run(anomalies.detector_feature_importance, sample_market)
    assert ranking["ticker"].nunique() >= 10
    assert (ranking["feature"] == "vol_distance_ma_20").sum() > ranking[
        "ticker"
    ].nunique() / 2
