"""DuckDB reference queries for the feature jobs."""

from sigmatide.plans.common_sql import (
    ANALYSIS_CTES,
    DAILY_WINDOW_SPEC,
    HISTORY_CTES,
    filled,
    ratio,
    rolling,
)
from sigmatide.plans.volatility_sql import ANALYSIS_EXPORT

_WINDOWS = (5, 10, 20)
_LAGS_AND_MEANS = {
    f"vol_lag_{lag}": f"lag(volatility, {lag}) OVER ({DAILY_WINDOW_SPEC})"
    for lag in range(1, 6)
} | {f"vol_ma_{n}": rolling("avg", "volatility", n) for n in _WINDOWS}


def _select_list(columns: dict[str, str]) -> str:
    return ", ".join(f"{expr} AS {name}" for name, expr in columns.items())


def _exponential_average(span: int) -> str:
    return f"weighted_avg(past.volatility, pow({span - 1} / {span + 1}, now.place - past.place))"


FEATURE_TABLE = f"""
WITH frame AS (SELECT *, row_number() OVER ({DAILY_WINDOW_SPEC}) AS place FROM ({ANALYSIS_EXPORT})),
smoothed AS (
    SELECT now.ticker, now.bar_date, {_select_list({f"vol_ema_{span}": _exponential_average(span) for span in _WINDOWS})}
    FROM frame now JOIN frame past ON past.ticker = now.ticker AND past.place <= now.place
    WHERE past.volatility IS NOT NULL GROUP BY ALL)
SELECT frame.* EXCLUDE place, {_select_list(_LAGS_AND_MEANS)}, vol_ema_5, vol_ema_10, vol_ema_20
FROM frame LEFT JOIN smoothed USING (ticker, bar_date)"""


def _moments(n: int) -> dict[str, str]:
    """Return SQL for the moment statistics of the ``last_n`` list, mean-centered to avoid catastrophic cancellation."""
    is_constant = f"list_stddev_samp(last_{n}) < 1e-9"
    sum_z3, sum_z4 = (
        f"list_sum([pow((v - list_avg(last_{n})) / list_stddev_samp(last_{n}), {power}) FOR v IN last_{n}])"
        for power in (3, 4)
    )
    excess_kurtosis = f"({sum_z4} * {n * (n + 1)} / {n - 1} - {3 * (n - 1) ** 2}) / {(n - 2) * (n - 3)}"
    return {
        "ma": f"list_avg(last_{n})",
        "std": f"CASE WHEN {is_constant} THEN 0 ELSE list_stddev_samp(last_{n}) END",
        "skew": f"CASE WHEN {is_constant} THEN 0 ELSE {sum_z3} * {n} / {(n - 1) * (n - 2)} END",
        "kurt": f"CASE WHEN {is_constant} THEN -3 ELSE {excess_kurtosis} END",
        "distance_ma": ratio(
            f"volatility - list_avg(last_{n})", f"list_stddev_samp(last_{n})"
        ),
    }


ANOMALY_FEATURES = f"""
WITH {HISTORY_CTES},
recent AS (
    SELECT *, lag(volatility) OVER ({DAILY_WINDOW_SPEC}) AS previous,
           {_select_list({f"last_{n}": rolling("list", "volatility", n) for n in _WINDOWS})}
    FROM history)
SELECT ticker, bar_date, volatility, {ratio("volatility", "previous")} - 1 AS vol_roc,
       {_select_list({f"vol_{stat}_{n}": _moments(n)[stat] for stat in _moments(5) for n in _WINDOWS})},
       vol_std_10 AS vol_of_vol
FROM recent"""

MODELING_TABLE = f"""
WITH {ANALYSIS_CTES}
SELECT ticker, bar_date, volatility, {_select_list({name: filled(name) for name in ("returns", "volume", *_LAGS_AND_MEANS)})}
FROM (SELECT *, {_select_list(_LAGS_AND_MEANS)} FROM repaired) WHERE volatility IS NOT NULL"""


def _scaling_expressions(column: str) -> dict[str, str]:
    return {
        f"{column}_zscore": ratio(
            f"{column} - avg({column}) OVER own", f"stddev_samp({column}) OVER own"
        ),
        f"{column}_scaled": ratio(
            f"{column} - avg({column}) OVER own", f"stddev_pop({column}) OVER own"
        ),
        f"{column}_minmax": ratio(
            f"{column} - min({column}) OVER own",
            f"max({column}) OVER own - min({column}) OVER own",
        ),
    }


NORMALIZED_FEATURES = f"""
WITH {HISTORY_CTES} SELECT ticker, bar_date, {_select_list(_scaling_expressions("returns") | _scaling_expressions("volatility"))}
FROM history WINDOW own AS (PARTITION BY ticker)"""

_SAMPLES_CTES = f"""{HISTORY_CTES},
lagged AS (
    SELECT ticker, bar_date, volatility AS target,
           {_select_list({f"lag_{lag}": f"lag(volatility, {lag}) OVER ({DAILY_WINDOW_SPEC})" for lag in range(1, 6)})}
    FROM history),
samples AS (
    SELECT *, row_number() OVER ({DAILY_WINDOW_SPEC}) AS place, count(*) OVER (PARTITION BY ticker) AS n
    FROM lagged WHERE lag_5 IS NOT NULL)"""

LAG_TABLE = f"""
WITH {_SAMPLES_CTES}
SELECT * EXCLUDE (place, n), [lag_5, lag_4, lag_3, lag_2, lag_1] AS lag_sequence,
       place > n - ceil(n / 5) AS is_test, n >= 50 AS enough_data
FROM samples"""

EXPANDING_FOLDS = f"""
WITH {_SAMPLES_CTES}
SELECT ticker, fold, bar_date, place > n - (5 - fold) * (n // 6) AS is_test, target
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM samples)
WHERE n >= 6 AND place <= n - (4 - fold) * (n // 6)"""
