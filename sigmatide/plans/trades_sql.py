"""DuckDB SQL equivalents of the trade jobs that produce exact results."""

from sigmatide.plans.common_sql import DIRECTION, finite, history_ctes, streak

_TRADE_WINDOW_SPEC = "PARTITION BY ticker ORDER BY traded_at, trade_id"
_VALID_TRADES = "(SELECT DISTINCT * FROM trades WHERE isfinite(price) AND price > 0)"


def _bars_query(unit: str) -> str:
    return f"""
SELECT ticker, date_trunc('{unit}', traded_at)::TIMESTAMP AS bar_start,
       first(price ORDER BY traded_at, trade_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY traded_at, trade_id) AS close_price,
       coalesce(sum({finite("quantity")}), 0) AS volume, count(*) AS trade_count
FROM {_VALID_TRADES} GROUP BY ALL"""


HOURLY_BARS = _bars_query("hour")

HOURLY_AND_DAILY_BARS = f"""
SELECT ticker, '1h' AS bar_interval, * EXCLUDE ticker FROM ({HOURLY_BARS})
UNION ALL SELECT ticker, '1d', * EXCLUDE ticker FROM ({_bars_query("day")})"""

INTRADAY_ANOMALIES = f"""
WITH hours AS ({HOURLY_BARS}), {history_ctes("hours", "PARTITION BY ticker ORDER BY bar_start", periods=8760)}
SELECT ticker, bar_start, close_price, volatility, z_score, {DIRECTION} AS direction
FROM scored WHERE abs(z_score) > 2"""

# The EMA lookback is limited to 500 trades; older trades have weights below 1e-21.
TRADE_VOLATILITY = f"""
WITH {history_ctes("(SELECT DISTINCT * FROM trades)", _TRADE_WINDOW_SPEC, periods=1, price="price")},
remembered AS (
    SELECT *, list(volatility) FILTER (volatility IS NOT NULL) OVER ({_TRADE_WINDOW_SPEC} ROWS 500 PRECEDING) AS past
    FROM history),
weighted AS (SELECT *, [pow(19 / 21, back) FOR back IN range(len(past) - 1, -1, -1)] AS weights FROM remembered)
SELECT trade_id, ticker, returns, volatility, list_dot_product(past, weights) / list_sum(weights) AS vol_ema_20
FROM weighted"""

EXTREME_RETURNS = f"""
WITH returned AS (
    SELECT *, ln(price / lag(price) OVER ({_TRADE_WINDOW_SPEC})) AS r, row_number() OVER ({_TRADE_WINDOW_SPEC}) - 1 AS place
    FROM {_VALID_TRADES}),
bounds AS (
    SELECT ticker, quantile_cont(r, 0.05) AS lower_bound, quantile_cont(r, 0.95) AS upper_bound
    FROM returned GROUP BY ticker),
judged AS (
    SELECT *, r - upper_bound > 1e-12 AS high, lower_bound - r > 1e-12 AS low
    FROM returned JOIN bounds USING (ticker) WHERE r IS NOT NULL)
SELECT ticker, count(*) AS total_points, lower_bound, upper_bound,
       count(*) FILTER (high) AS high_anomalies, count(*) FILTER (low) AS low_anomalies,
       100 * avg((high OR low)::INT) AS anomaly_percentage, max(run) AS consecutive_anomalies
FROM (SELECT *, {streak("(high OR low)", _TRADE_WINDOW_SPEC)} AS run FROM judged) GROUP BY ALL"""
