"""Implied volatility of European options under the Black-Scholes model."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from sigmatide.defaults import RISK_FREE_RATE

# Search range: 1% to 1,000% annualised.
MIN_VOLATILITY, MAX_VOLATILITY = 0.01, 10.0

_TOLERANCE = 1e-12
_MAX_ITERATIONS = 100

# Lookup table for the normal CDF, extending to where it underflows to 0 in double precision.
_GRID_STEP, _GRID_REACH = 1 / 512, 39
_GRID_CDF = np.array(
    [
        math.erfc(-x / math.sqrt(2)) / 2
        for x in np.arange(-_GRID_REACH, _GRID_REACH, _GRID_STEP)
    ]
)
_GAUSS_LEGENDRE = list(zip(*np.polynomial.legendre.leggauss(3)))


def implied_volatility(
    price: Column,
    spot: Column,
    strike: Column,
    years: Column,
    is_call: Column,
    rate: float = RISK_FREE_RATE,
) -> Column:
    """Return the volatility at which the model price equals ``price``.

    Null if there is no solution in the search range, or if any of the four numeric inputs is not finite and positive.
    Spark has no normal CDF, so root finding runs in NumPy, one batch of quotes at a time.
    """

    @F.pandas_udf("double")
    def solve_batch(
        price: pd.Series,
        spot: pd.Series,
        strike: pd.Series,
        years: pd.Series,
        is_call: pd.Series,
    ) -> pd.Series:
        inputs = np.array([price, spot, strike, years], dtype=float)
        is_valid = (np.isfinite(inputs) & (inputs > 0)).all(axis=0)
        volatility = np.full(len(price), np.nan)
        volatility[is_valid] = solve_implied_volatility(
            *inputs[:, is_valid], is_call.to_numpy(dtype=bool)[is_valid], rate
        )
        return pd.Series(volatility)

    return solve_batch(price, spot, strike, years, is_call)


def solve_implied_volatility(
    price: np.ndarray,
    spot: np.ndarray,
    strike: np.ndarray,
    years: np.ndarray,
    is_call: np.ndarray,
    rate: float,
) -> np.ndarray:
    """Solve for implied volatilities, returning NaN where there is no solution.

    By put-call parity, an option's time value is the price of the out-of-the-money option at the same strike, which can
    be computed without catastrophic cancellation. Newton's method on its logarithm converges in a few iterations; a
    step that leaves the bracket around the root falls back to bisection.
    """
    discounted_strike = strike * np.exp(-rate * years)
    target = price - np.maximum(
        np.where(is_call, spot - discounted_strike, discounted_strike - spot), 0
    )
    terms = np.array(
        [
            np.minimum(spot, discounted_strike),
            np.maximum(spot, discounted_strike),
            np.sqrt(years),
        ]
    )
    has_root = (_time_value_and_vega(MIN_VOLATILITY, *terms)[0] <= target) & (
        target <= _time_value_and_vega(MAX_VOLATILITY, *terms)[0]
    )

    volatility = np.where(has_root, MIN_VOLATILITY, np.nan)
    pending = np.flatnonzero(has_root & (target > 0))
    low, guess, high = (
        np.full(len(pending), initial)
        for initial in (MIN_VOLATILITY, 1.0, MAX_VOLATILITY)
    )
    for _ in range(_MAX_ITERATIONS):
        time_value, vega = _time_value_and_vega(guess, *terms[:, pending])
        too_low = time_value < target[pending]
        low = np.where(too_low, guess, low)
        high = np.where(too_low, high, guess)
        with np.errstate(all="ignore"):
            newton = guess - np.log(time_value / target[pending]) * time_value / vega
        volatility[pending] = np.where(
            (low <= newton) & (newton <= high), newton, (low + high) / 2
        )
        unconverged = np.abs(volatility[pending] - guess) > _TOLERANCE
        if not unconverged.any():
            break
        pending, low, high = pending[unconverged], low[unconverged], high[unconverged]
        guess = volatility[pending]
    return volatility


def _time_value_and_vega(
    volatility: np.ndarray | float,
    min_price: np.ndarray,
    max_price: np.ndarray,
    sqrt_years: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the time value and vega from the minimum and maximum of spot and discounted strike."""
    total_vol = volatility * sqrt_years
    d1 = np.log(min_price / max_price) / total_vol + total_vol / 2
    time_value = min_price * _normal_cdf(d1) - max_price * _normal_cdf(d1 - total_vol)
    return time_value, min_price * sqrt_years * np.exp(-d1 * d1 / 2) / math.sqrt(
        2 * math.pi
    )


def _normal_cdf(points: np.ndarray) -> np.ndarray:
    """Return the nearest grid value plus the PDF's integral from there, accurate to ~13 digits even in the far tail."""
    points = np.clip(np.nan_to_num(points), -_GRID_REACH, _GRID_REACH - 1)
    grid_index = np.rint(points / _GRID_STEP)
    half_width = (points - grid_index * _GRID_STEP) / 2
    area = sum(
        weight * np.exp(-((points + (node - 1) * half_width) ** 2) / 2)
        for node, weight in _GAUSS_LEGENDRE
    )
    return _GRID_CDF[
        grid_index.astype(int) + len(_GRID_CDF) // 2
    ] + area * half_width / math.sqrt(2 * math.pi)
