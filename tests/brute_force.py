"""Brute-force reference implementations of the algorithms, sharing no code with the library."""

import math
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd

from tests.support import volatilities_by_ticker


def realized_volatility(closes: pd.Series, window: int = 30) -> pd.Series:
    valid_closes = closes.where(np.isfinite(closes) & (closes > 0))
    returns = np.log(valid_closes / valid_closes.shift()).ffill().bfill()
    return returns.rolling(window).apply(
        lambda values: values.std(ddof=1), raw=True
    ) * math.sqrt(365)


def make_lag_samples(values: pd.Series) -> tuple[np.ndarray, pd.Series]:
    """Return five lag features per row, most recent first, and the target values."""
    lags = [
        [values.iloc[index - lag] for lag in range(1, 6)]
        for index in range(5, len(values))
    ]
    return np.array(lags), values.iloc[5:]


def regression_metrics(actual, predicted) -> list[float]:
    actual = np.asarray(actual)
    error = np.abs(actual - predicted)
    mse = np.mean(error**2)
    is_positive = actual > 1e-9
    r2 = 0.0 if actual.var() < 1e-18 else 1 - mse / actual.var()
    mape = (
        100 * np.mean(error[is_positive] / actual[is_positive])
        if is_positive.any()
        else math.nan
    )
    return [error.mean(), mse, math.sqrt(mse), r2, mape]


def least_squares(lags: np.ndarray, actual) -> np.ndarray | None:
    """Return the OLS intercept and coefficients, or None if the lags are collinear."""
    if np.linalg.eigvalsh(np.cov(lags.T)).min() < 1e-12:
        return None
    return np.linalg.lstsq(np.column_stack([np.ones(len(lags)), lags]), actual)[0]


def network_output(model: dict, lags) -> float:
    def get_weights(layer, name):
        return np.reshape(layer[name], (-1, len(layer["bias"])))

    def sigmoid(values):
        return 1 / (1 + np.exp(-values))

    activations = (np.asarray(lags) - model["scaler_mean"]) / model["scaler_scale"]
    *hidden_layers, output_layer = model["layers"]
    for layer in hidden_layers:
        if model["model_type"] == "mlp":
            activations = np.maximum(
                0, activations @ get_weights(layer, "kernel") + layer["bias"]
            )
            continue
        hidden = cell_state = np.zeros(len(output_layer["kernel"]))
        for value in activations[::-1]:
            a = value * np.array(layer["kernel"]) + layer["bias"]
            u = hidden @ get_weights(layer, "recurrent")
            if model["model_type"] == "rnn":
                hidden = np.tanh(a + u)
            elif model["model_type"] == "lstm":
                i, f, g, o = np.split(a + u, 4)
                cell_state = sigmoid(f) * cell_state + sigmoid(i) * np.tanh(g)
                hidden = sigmoid(o) * np.tanh(cell_state)
            else:
                (a1, a2, a3), (u1, u2, u3) = np.split(a, 3), np.split(u, 3)
                hidden = sigmoid(a1 + u1) * hidden + (1 - sigmoid(a1 + u1)) * np.tanh(
                    a3 + sigmoid(a2 + u2) * u3
                )
        activations = hidden
    return float(
        (activations @ get_weights(output_layer, "kernel") + output_layer["bias"])[0]
    )


def recursive_forecast(predict, values, horizon: int) -> list[float]:
    history = list(values)
    for _ in range(horizon):
        history.append(predict(history[:-6:-1]))
    return history[-horizon:]


def black_scholes(
    volatility: float, spot: float, strike: float, years: float, is_call: bool
) -> float:
    def cdf(x):
        return math.erfc(-x / math.sqrt(2)) / 2

    d1 = (math.log(spot / strike) + (0.02 + volatility**2 / 2) * years) / (
        volatility * math.sqrt(years)
    )
    d2 = d1 - volatility * math.sqrt(years)
    discounted_strike = strike * math.exp(-0.02 * years)
    return (
        spot * cdf(d1) - discounted_strike * cdf(d2)
        if is_call
        else discounted_strike * cdf(-d2) - spot * cdf(-d1)
    )


def implied_volatility(price: float, *option_args) -> float:
    low, high = 0.01, 10.0
    if (
        not black_scholes(low, *option_args)
        <= price
        <= black_scholes(high, *option_args)
    ):
        return math.nan
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if black_scholes(middle, *option_args) < price
            else (low, middle)
        )
    return low


def log_likelihood(values, means, stds, start_probs, transition) -> float:
    z_scores = (np.asarray(values)[:, None] - means) / stds
    log_densities = -0.5 * z_scores**2 - np.log(stds * math.sqrt(2 * math.pi))
    forward = np.log(start_probs) + log_densities[0]
    for log_density in log_densities[1:]:
        forward = (
            np.logaddexp.reduce(forward[:, None] + np.log(transition), axis=0)
            + log_density
        )
    return np.logaddexp.reduce(forward)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (
        np.sign(scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()).mean()
        + 1
    ) / 2


def standardise(values) -> np.ndarray:
    values = np.asarray(values)
    return (
        np.zeros(len(values))
        if values.std() < 1e-9
        else (values - values.mean()) / values.std()
    )


def dtw_distance(first, second) -> float:
    first = list(map(float, first))
    second = list(map(float, second))
    prev_row = [-abs(first[0] - second[0])] + [math.inf] * len(second)
    for x in first:
        row = [math.inf]
        for index, y in enumerate(second):
            cost = abs(x - y)
            row.append(
                min(
                    prev_row[index] + 2 * cost,
                    prev_row[index + 1] + cost,
                    row[index] + cost,
                )
            )
        prev_row = row
    return prev_row[-1]


def distance_matrix(series_by_name: dict) -> pd.DataFrame:
    names = sorted(series_by_name)
    distances = pd.DataFrame(0.0, names, names)
    for a, b in combinations(names, 2):
        distances.loc[a, b] = distances.loc[b, a] = dtw_distance(
            series_by_name[a], series_by_name[b]
        )
    return distances


@cache
def market_distances(data_dir: str) -> pd.DataFrame:
    return distance_matrix(
        {
            ticker: standardise(values)
            for ticker, values in volatilities_by_ticker(data_dir).items()
        }
    )


def average_linkage(distances: pd.DataFrame, n_clusters: int) -> pd.Series:
    matrix = distances.to_numpy()
    clusters = [[index] for index in range(len(distances))]
    while len(clusters) > n_clusters:
        first, second = min(
            combinations(clusters, 2), key=lambda pair: matrix[np.ix_(*pair)].mean()
        )
        clusters.remove(second)
        first += second
    labels = {
        distances.index[member]: label
        for label, members in enumerate(clusters)
        for member in members
    }
    return pd.Series(labels).sort_index()


def silhouette_scores(distances: pd.DataFrame, labels: pd.Series) -> pd.Series:
    def silhouette(ticker):
        means = distances[ticker].drop(ticker).groupby(labels).mean()
        if labels[ticker] not in means.index:
            return 0.0
        intra_dist = means[labels[ticker]]
        inter_dist = means.drop(labels[ticker]).min()
        return (
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if max(intra_dist, inter_dist) > 0
            else 0.0
        )

    return pd.Series({ticker: silhouette(ticker) for ticker in labels.index})


def banded_dtw_distance(first, second, band: int) -> float:
    n = len(first)
    m = len(second)
    totals = {(-1, -1): -abs(first[0] - second[0])}
    in_band = np.abs(
        np.arange(n)[:, None] * (m - 1) - np.arange(m) * (n - 1)
    ) <= band * (max(n, m) - 1)
    first = list(map(float, first))
    second = list(map(float, second))
    for i, j in np.argwhere(in_band).tolist():
        above, left, diagonal = (
            totals.get(cell, math.inf)
            for cell in ((i - 1, j), (i, j - 1), (i - 1, j - 1))
        )
        cost = abs(first[i] - second[j])
        totals[i, j] = min(above, left, diagonal + cost) + cost
    return totals[n - 1, m - 1]


def viterbi(values, means, stds, start_probs, transition) -> tuple[list[int], float]:
    """Return the most likely state sequence and its joint log-likelihood with the observations."""
    z_scores = (np.asarray(values)[:, None] - means) / stds
    log_densities = -0.5 * z_scores**2 - np.log(
        np.multiply(stds, math.sqrt(2 * math.pi))
    )
    with np.errstate(divide="ignore"):
        scores, log_transition, backpointers = (
            np.log(start_probs) + log_densities[0],
            np.log(transition),
            [],
        )
    for log_density in log_densities[1:]:
        backpointers.append((scores[:, None] + log_transition).argmax(axis=0))
        scores = (scores[:, None] + log_transition).max(axis=0) + log_density
    path = [scores.argmax()]
    for backpointer in reversed(backpointers):
        path.append(backpointer[path[-1]])
    return path[::-1], scores.max()
