"""Realized volatility for a range of window sizes at once."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from sigmatide.defaults import DAYS_PER_YEAR

SWEEP_TYPE = (
    "array<struct<vol_window: int, n: bigint, current_volatility: double, average_volatility: double,"
    " max_volatility: double>>"
)


def volatility_by_window(
    returns: Column | str, min_window: int, max_window: int
) -> Column:
    """Summarise the rolling volatility of a time-ordered array of returns for each window size that fits in it.

    Spark recomputes every sliding window frame from scratch: 1,820 updates per bar for windows 5 to 60. Here each
    window extends the previous one by a single value (Welford 1962), which takes 60 updates and is just as accurate.
    Spark's higher-order functions can express this too, but they are interpreted and make the job over twice as slow.
    """

    def sweep_windows(values: np.ndarray) -> list[dict]:
        summaries = []
        mean = values
        sum_sq_dev = np.zeros(len(values))
        for window in range(2, min(max_window, len(values)) + 1):
            new_values = values[window - 1 :]
            delta = new_values - mean[:-1]
            mean = mean[:-1] + delta / window
            sum_sq_dev = sum_sq_dev[:-1] + delta * (new_values - mean)
            if window >= min_window:
                volatility = np.sqrt(sum_sq_dev * (DAYS_PER_YEAR / (window - 1)))
                summaries.append(
                    {
                        "vol_window": window,
                        "n": len(volatility),
                        "current_volatility": volatility[-1],
                        "average_volatility": volatility.sum() / len(volatility),
                        "max_volatility": volatility.max(),
                    }
                )
        return summaries

    @F.pandas_udf(SWEEP_TYPE)
    def sweep_batch(histories: pd.Series) -> pd.Series:
        return histories.map(sweep_windows)

    return sweep_batch(returns)
