"""Tests for the train-all and retraining jobs: training status, model persistence and reruns."""

import pandas as pd

from sigmatide.operators.fitting import fit_per_row, get_training_status
from sigmatide.operators.networks import NETWORK_TYPES
from sigmatide.sources.tables import Table
from tests.support import to_pandas


def expected_trainability(bars: pd.DataFrame) -> dict[str, bool]:
    volatility = bars["volatility"].dropna()
    z_scores = bars["z_score"].dropna()
    return dict.fromkeys(NETWORK_TYPES, len(volatility) >= 55) | {
        "hmm": len(volatility) >= 100 and volatility.nunique() > 1,
        "anomaly": len(z_scores) > 100
        and 2 <= (z_scores.abs() > 2).sum() <= len(z_scores) - 2,
    }


def test_failed_fit_is_recorded_without_affecting_other_fits(spark):
    inputs = spark.createDataFrame(
        [("A", 4.0), ("B", 0.0), ("C", None)], "ticker string, value double"
    )
    fit_results = fit_per_row(
        inputs.dropna(),
        ["value"],
        lambda value: {"inverse": 1 / float(value)},
        {"inverse": "double"},
    )
    statuses = to_pandas(
        get_training_status(inputs.select("ticker"), fit_results)
    ).sort_values("ticker")
    assert statuses["status"].tolist() == ["success", "failed", "failed"]
    assert statuses["reason"].str.split(":").str[0].tolist() == [
        None,
        "ZeroDivisionError",
        "insufficient_data",
    ]
    assert statuses["inverse"].iloc[0] == 0.25
