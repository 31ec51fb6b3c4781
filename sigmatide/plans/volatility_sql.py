"""DuckDB SQL equivalents of the volatility jobs."""

from sigmatide.plans.common_sql import ANALYSIS_CTES, HISTORY_CTES, ratio, rolling

REALIZED_VOLATILITY = f"WITH {HISTORY_CTES} SELECT ticker, bar_date, raw_returns, returns, volatility FROM history"

RANGE_VOLATILITY = f"WITH {ANALYSIS_CTES} SELECT ticker, bar_date, parkinson_vol, gk_vol, rs_vol, rs_vol_std FROM analysed"

VOLATILITY_RATIO = f"""
WITH {HISTORY_CTES}
SELECT ticker, bar_date, {rolling("stddev_samp", "returns", 10)} * sqrt(365) AS short_vol, volatility AS long_vol,
       {ratio("short_vol", "long_vol")} AS vol_ratio
FROM history"""

_VOL_CHANGE_PCT = "100 * (current_volatility - average_volatility) / greatest(average_volatility, 0.0001) AS vol_change_pct"

WINDOW_SWEEP = f"""
WITH {HISTORY_CTES},
swept AS (
    SELECT *, sqrt(365)
        * {rolling("stddev_samp", "returns", "vol_window", "PARTITION BY ticker, vol_window ORDER BY bar_date")} AS v
    FROM (SELECT ticker, bar_date, returns, unnest(range(5, 61))::INT AS vol_window FROM returned))
SELECT ticker, vol_window, count(*) AS n, arg_max(v, bar_date) AS current_volatility, avg(v) AS average_volatility,
       max(v) AS max_volatility, {_VOL_CHANGE_PCT}
FROM swept WHERE v IS NOT NULL GROUP BY ticker, vol_window"""

HEADLINE_METRICS = f"""
    max(bar_date) AS as_of, arg_max(close_price, bar_date) AS current_price,
    arg_max(volatility, bar_date) AS current_volatility, avg(volatility) AS average_volatility, {_VOL_CHANGE_PCT}"""

MARKET_OVERVIEW = f"""
WITH {ANALYSIS_CTES} SELECT ticker, {HEADLINE_METRICS} FROM repaired GROUP BY ticker HAVING count(volatility) > 0"""

SUMMARY_STATISTICS = f"""
WITH {ANALYSIS_CTES}
SELECT ticker, column_name, count(v) AS n, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM repaired UNPIVOT INCLUDE NULLS (
    v FOR column_name IN (open_price, high_price, low_price, close_price, volume, returns, volatility))
GROUP BY ticker, column_name"""

LATEST_ROWS = f"""
WITH {ANALYSIS_CTES}
SELECT ticker, bar_date, (row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC))::INT AS recency,
       close_price, returns, volatility
FROM repaired QUALIFY recency <= 20"""

ANALYSIS_EXPORT = f"""
WITH {ANALYSIS_CTES}
SELECT ticker, bar_date, open_price, high_price, low_price, close_price, volume, returns, volatility,
       parkinson_vol, gk_vol, rs_vol
FROM analysed"""
