"""Test the numeric kernels against brute-force reference implementations, without Spark."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import settings
from hypothesis import strategies as st

from sigmatide.functions import black_scholes
from sigmatide.kernels import networks
from sigmatide.operators.anomalies import chi_square_quantile
from sigmatide.operators.networks import NETWORK_TYPES, TRAINING_CONFIGS
from tests import brute_force

short_series = st.lists(st.floats(-5, 5), min_size=1, max_size=23).map(np.array)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@pytest.mark.parametrize("model_type", NETWORK_TYPES)
def test_network_gradients_match_finite_differences(model_type):
    rng = np.random.default_rng(1)
    layers = networks.init_layers(
        model_type, 5, (4, 3) if model_type == "mlp" else (3,), rng
    )
    for layer in layers:
        layer["bias"] += rng.normal(0, 0.1, len(layer["bias"]))
    lags = rng.normal(size=(5, 7))
    grad_output = rng.normal(size=7)
    dropout_mask = rng.integers(0, 2, (3, 7)) * 2.0
    gradients = [
        {name: np.zeros_like(param) for name, param in layer.items()}
        for layer in layers
    ]
    networks.forward(model_type, layers, lags, dropout_mask)[1](grad_output, gradients)

    def compute_perturbed_loss(param, index, epsilon):
        param[index] += epsilon
        loss = networks.forward(model_type, layers, lags, dropout_mask)[0] @ grad_output
        param[index] -= epsilon
        return loss

    for layer, gradient in zip(layers, gradients):
        for name, param in layer.items():
            numerical_gradient = [
                (
                    compute_perturbed_loss(param, i, 1e-6)
                    - compute_perturbed_loss(param, i, -1e-6)
                )
                / 2e-6
                for i in np.ndindex(param.shape)
            ]
            assert gradient[name].ravel() == pytest.approx(numerical_gradient, abs=1e-7)


@pytest.mark.parametrize("model_type", NETWORK_TYPES)
def test_networks_outperform_naive_forecast_on_sine_wave(model_type):
    lags, actual = brute_force.make_lag_samples(
        pd.Series(0.2 + 0.1 * np.sin(np.arange(400) / 2))
    )
    model = networks.fit(
        model_type,
        lags[:300],
        actual.to_numpy()[:300],
        TRAINING_CONFIGS[model_type],
        42,
    )
    predicted = [
        brute_force.network_output(model | {"model_type": model_type}, row)
        for row in lags[300:]
    ]
    assert (
        np.abs(predicted - actual[300:]).mean()
        < np.abs(lags[300:, 0] - actual[300:]).mean() / 4
    )


def test_implied_volatility_is_accurate_far_out_of_the_money():
    strikes = np.geomspace(101, 700, 50)
    prices = np.array(
        [
            brute_force.black_scholes(0.2, 100.0, strike, 0.25, True)
            for strike in strikes
        ]
    )
    ones = np.ones(len(strikes))
    assert black_scholes.solve_implied_volatility(
        prices, 100 * ones, strikes, ones / 4, ones > 0, 0.02
    ) == pytest.approx(0.2, rel=1e-9)


def test_implied_volatility_inverts_black_scholes_price():
    cases = list(
        product(
            (0.0101, 0.3, 1.0, 9.9),
            [100.0],
            (60.0, 99.0, 100.0, 170.0),
            (1 / 365, 0.3, 1.0),
            (True, False),
        )
    )
    prices = np.array([brute_force.black_scholes(*case) for case in cases])
    implied_vols = black_scholes.solve_implied_volatility(
        prices, *map(np.array, list(zip(*cases))[1:]), 0.02
    )
    for (volatility, *option_params), price, implied_vol in zip(
        cases, prices, implied_vols
    ):
        if (
            brute_force.black_scholes(volatility * 1.01, *option_params) - price
            > 1e-8 * price
            > 0
        ):
            assert implied_vol == pytest.approx(volatility, rel=1e-7)


@pytest.mark.parametrize(
    ("degrees", "limit"), [(1, 3.841459), (2, 5.991465), (3, 7.814728), (10, 18.307038)]
)
def test_chi_square_quantile_matches_critical_values(degrees, limit):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(limit, abs=1e-6)
