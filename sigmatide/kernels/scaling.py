"""The standard scaler that is saved with every model."""

import numpy as np

from sigmatide.defaults import EPSILON


def fit_standard_scaler(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and population standard deviation of each column. A constant column gets scale 1."""
    std = values.std(axis=0)
    return values.mean(axis=0), np.where(std < EPSILON, 1.0, std)
