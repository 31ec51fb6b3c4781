"""Tests that stacked training produces exactly the same weights as training each network individually."""

import subprocess
import sys
import tracemalloc
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from sigmatide.kernels import networks
from sigmatide.operators.fitting import FIT_BATCH_SIZE, fit_in_batches
from sigmatide.operators.networks import (
    NETWORK_TYPES,
    TRAINING_CONFIGS,
    fit_networks,
    explode_model_types,
    forecast_networks,
    build_training_configs,
)
from sigmatide.operators.series import DAILY
from tests.support import day

FAST_TRAINING_SETTINGS = build_training_configs(epochs=2)


def make_noisy_samples(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    windows = np.lib.stride_tricks.sliding_window_view(
        np.random.default_rng(seed).normal(size=count + 5).cumsum(), 6
    )
    return windows[:, -2::-1].copy(), windows[:, -1].copy()


def make_samples_df(spark, samples_by_ticker: dict):
    rows = [
        (ticker, day(offset), lags.tolist(), float(actual), False)
        for ticker, samples in samples_by_ticker.items()
        for offset, (lags, actual) in enumerate(zip(*samples))
    ]
    return spark.createDataFrame(
        rows, ["ticker", "bar_date", "lags", "actual", "is_test"]
    )


def weights(model) -> list[float]:
    arrays = (
        layer[name]
        for layer in model["layers"]
        for name in ("kernel", "recurrent", "bias")
    )
    return np.concatenate([array for array in arrays if array is not None]).tolist()


@pytest.mark.parametrize("kind", NETWORK_TYPES)
def test_stacked_networks_have_independent_training_schedules(kind):
    datasets = [make_noisy_samples(71, seed) for seed in range(4)]
    stacked_models = networks.fit_alike(
        kind, *zip(*datasets), TRAINING_CONFIGS[kind], 42
    )
    assert len({model["epochs"] for model in stacked_models}) > 1
    for model, samples in zip(stacked_models, datasets):
        standalone_model = networks.fit(kind, *samples, TRAINING_CONFIGS[kind], 42)
        assert (model["epochs"], weights(model)) == (
            standalone_model["epochs"],
            weights(standalone_model),
        )


def test_large_fit_groups_are_split_into_bounded_batches(spark):
    def fit(values):
        return [{"twice": 2 * int(value), "company": len(values)} for value in values]

    inputs = spark.range(500).selectExpr("id", "id AS value", "id = 0 AS kind")
    results = fit_in_batches(
        inputs, ["value"], ["kind"], fit, {"twice": "long", "company": "int"}
    ).collect()
    assert sorted((row.id, row.twice) for row in results) == [
        (i, 2 * i) for i in range(500)
    ]
    assert all(
        row.company == 1 if row.kind else 1 < row.company <= 3 * FIT_BATCH_SIZE
        for row in results
    )


def test_requests_with_equal_length_ranges_train_in_one_task(spark):
    samples = explode_model_types(
        make_samples_df(
            spark, {"A": make_noisy_samples(50, 0), "B": make_noisy_samples(50, 1)}
        ),
        ["rnn"],
    )
    request_samples = samples.withColumn("request_id", F.explode(F.lit([1, 2, 3])))
    partition_ids = (
        fit_networks(
            request_samples, DAILY.within("request_id"), FAST_TRAINING_SETTINGS
        )
        .select(F.spark_partition_id())
        .collect()
    )
    assert len(partition_ids) == 6 and len(set(partition_ids)) == 1


def test_training_reuses_memory_in_fresh_process():
    script = """
import resource
import numpy as np
from sigmatide.kernels.networks import Training, fit_alike
lags = np.random.default_rng(0).normal(size=(8, 400, 5))
for _ in range(2):
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    fit_alike("lstm", lags, lags.sum(axis=2), Training((50,), 3, 32), 42)
print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before)
"""
    page_faults = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
    )
    assert int(page_faults) < 5000


def test_momentum_of_inactive_units_never_becomes_subnormal(monkeypatch):
    min_magnitudes = []
    original_adam_step = networks._adam_step

    def spy_on_adam_step(state, rate):
        original_adam_step(state, rate)
        min_magnitudes.append(np.abs(state[2][state[2] != 0]).min())

    monkeypatch.setattr(networks, "_adam_step", spy_on_adam_step)
    config = replace(
        TRAINING_CONFIGS["mlp"],
        batch_size=4,
        max_epochs=100,
        patience=1000,
        learning_rate=0.05,
    )
    networks.fit("mlp", *make_noisy_samples(60, 0), config, 42)
    assert np.finfo(np.float32).tiny < min(min_magnitudes) < 1e-25


def test_training_supports_mixed_model_types_and_series_lengths(spark):
    samples_by_ticker = {
        ticker: make_noisy_samples(50 + seed // 2, seed)
        for seed, ticker in enumerate("ABC")
    }
    models = fit_networks(
        explode_model_types(make_samples_df(spark, samples_by_ticker), NETWORK_TYPES),
        training=FAST_TRAINING_SETTINGS,
    ).collect()
    assert len(models) == 12
    for model in models:
        standalone_model = networks.fit(
            model.model_type,
            *samples_by_ticker[model.ticker],
            FAST_TRAINING_SETTINGS[model.model_type],
            42
        )
        assert weights(model) == pytest.approx(weights(standalone_model), abs=1e-4)


def test_diverging_network_does_not_affect_others_in_stack(spark):
    lags, actual = make_noisy_samples(50, 0)
    samples = explode_model_types(
        make_samples_df(spark, {"A": (lags, actual), "B": (lags, actual * np.nan)}),
        ["gru"],
    )
    valid_model, failed_model = sorted(
        fit_networks(samples, training=FAST_TRAINING_SETTINGS).collect(),
        key=lambda model: model.ticker,
    )
    assert (
        valid_model.error is None
        and failed_model.error.startswith("FloatingPointError")
        and failed_model.layers is None
    )
    (standalone_model,) = networks.fit_alike(
        "gru", [lags], [actual], FAST_TRAINING_SETTINGS["gru"], 42
    )
    assert weights(valid_model) == pytest.approx(weights(standalone_model), abs=1e-4)


def test_forecasts_use_clamped_per_origin_horizon(spark):
    samples = make_samples_df(
        spark,
        {ticker: make_noisy_samples(50, seed) for seed, ticker in enumerate("ABC")},
    )
    models = fit_networks(
        explode_model_types(samples, ["mlp"]), training=FAST_TRAINING_SETTINGS
    )
    rows = [
        (ticker, day(50), [0.1] * 5, days) for ticker, days in zip("ABC", (0, 4, 99))
    ]
    origins = spark.createDataFrame(rows, ["ticker", "as_of", "lags", "days"])
    per_origin_forecasts, full_forecasts = (
        forecast_networks(models, origins, horizon).collect()
        for horizon in (F.col("days"), 30)
    )
    assert len(per_origin_forecasts) == 35
    assert sorted(per_origin_forecasts) == sorted(
        row
        for row in full_forecasts
        if row.step <= {"A": 1, "B": 4, "C": 30}[row.ticker]
    )


@pytest.mark.parametrize("kind", NETWORK_TYPES)
def test_sample_block_padding_does_not_change_weights(monkeypatch, kind):
    datasets = [make_noisy_samples(65, seed) for seed in range(3)]
    padded_models = networks.fit_alike(
        kind, *zip(*datasets), FAST_TRAINING_SETTINGS[kind], 42
    )
    monkeypatch.setattr(networks, "_BLOCK", 1)
    for model, samples in zip(padded_models, datasets):
        assert weights(model) == pytest.approx(
            weights(networks.fit(kind, *samples, FAST_TRAINING_SETTINGS[kind], 42)),
            abs=1e-5,
        )


def peak_training_megabytes(monkeypatch, kind: str) -> float:
    monkeypatch.setattr(networks, "keep_freed_memory", lambda: None)
    datasets = [make_noisy_samples(71, seed) for seed in range(16)]
    tracemalloc.start()
    try:
        networks.fit_alike(kind, *zip(*datasets), FAST_TRAINING_SETTINGS[kind], 42)
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_lstm_frees_activations_after_use(monkeypatch):
    assert peak_training_megabytes(monkeypatch, "lstm") < 12


def test_samples_are_aggregated_once_for_training(spark, plan_of):
    samples = explode_model_types(
        make_samples_df(spark, {"A": make_noisy_samples(50, 0)}), ["mlp"]
    )
    models = fit_networks(
        samples.withColumn("is_test", F.col("bar_date") >= day(40)),
        training=FAST_TRAINING_SETTINGS,
    )
    assert plan_of(models).count("partial_collect_list") == 1
    (model,) = models.collect()
    assert (model.n_train, model.created_at.date()) == (40, day(49))


def test_gru_frees_activations_after_use(monkeypatch):
    assert peak_training_megabytes(monkeypatch, "gru") < 10
