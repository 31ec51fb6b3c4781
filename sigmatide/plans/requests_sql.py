"""DuckDB SQL equivalents of the request jobs."""

from sigmatide.plans.common_sql import (
    BARS_CTE,
    FINITE_NUMBERS,
    analysis_cte,
    filled,
    finite,
    history_ctes,
    ratio,
    rolling,
    streak,
)
from sigmatide.plans.options_sql import OPTION_QUOTES, SPREAD
from sigmatide.plans.volatility_sql import HEADLINE_METRICS

_REQUEST_WINDOW_SPEC = "PARTITION BY request_id, ticker ORDER BY bar_date"

_REQUESTED_CTES = f"""{BARS_CTE},
listings AS (SELECT * EXCLUDE tickers, unnest(list_distinct(tickers)) AS ticker FROM analysis_requests),
requested AS (SELECT * FROM listings JOIN bars USING (ticker) WHERE start_date <= bar_date AND bar_date < end_date)"""

_HISTORY_CTES = f"{_REQUESTED_CTES}, {history_ctes('requested', _REQUEST_WINDOW_SPEC, 'vol_window')}"

REQUEST_COVERAGE = f"""
WITH {_REQUESTED_CTES},
covered AS (
    SELECT request_id, ticker, count(bar_date) AS bars
    FROM listings LEFT JOIN requested USING (request_id, ticker) WHERE ticker IS NOT NULL GROUP BY ALL),
counted AS (
    SELECT request_id, start_date > end_date AS reversed, count(ticker) AS n_tickers,
           count(ticker) FILTER (ticker NOT IN (SELECT ticker FROM assets)) AS n_unknown,
           count(*) FILTER (bars = 0) AS n_without_data, coalesce(sum(bars), 0)::BIGINT AS n_bars
    FROM analysis_requests LEFT JOIN covered USING (request_id) GROUP BY request_id, reversed)
SELECT request_id,
       CASE WHEN reversed THEN 'invalid_range' WHEN n_tickers = 0 THEN 'empty_list' WHEN n_bars = 0 THEN 'no_data'
            WHEN n_without_data > 0 THEN 'partial' ELSE 'ok' END AS status,
       n_tickers, n_unknown, n_without_data, n_bars
FROM counted"""

REQUESTED_BARS = f"WITH {_REQUESTED_CTES} SELECT request_id, ticker, bar_date, {FINITE_NUMBERS} FROM requested"

ANALYSIS_FRAMES = f"""
WITH {_HISTORY_CTES}, {analysis_cte(_REQUEST_WINDOW_SPEC, "vol_window")}
SELECT request_id, ticker, bar_date, close_price, returns, volatility, parkinson_vol, gk_vol, rs_vol FROM analysed"""

REQUEST_OVERVIEW = f"""
WITH {_HISTORY_CTES}, {analysis_cte(_REQUEST_WINDOW_SPEC, "vol_window")}
SELECT request_id, ticker, {HEADLINE_METRICS} FROM repaired GROUP BY request_id, ticker HAVING count(volatility) > 0"""

REQUEST_ANOMALIES = f"""
WITH {_HISTORY_CTES},
judged AS (
    SELECT *, coalesce(abs(z_score) > anomaly_threshold, false) AS odd, row_number() OVER ({_REQUEST_WINDOW_SPEC}) AS place
    FROM scored)
SELECT request_id, ticker, count(*) AS total_points, count(*) FILTER (odd) AS anomaly_count,
       100 * avg(odd::INT) AS anomaly_percentage, max(run) AS consecutive_anomalies,
       max(bar_date) FILTER (odd) AS last_anomaly
FROM (SELECT *, {streak("odd", _REQUEST_WINDOW_SPEC)} AS run FROM judged) GROUP BY ALL"""

REQUEST_IMPLIED_VOLATILITY = f"""
WITH {_HISTORY_CTES},
asking AS (SELECT * FROM analysis_requests JOIN request_options USING (request_id) WHERE use_implied_volatility),
known AS (
    SELECT request_id, currency, expiry AS bar_date, mark_iv
    FROM asking JOIN {OPTION_QUOTES} ON quoted_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id, instrument_name ORDER BY quoted_at DESC, quote_id DESC) = 1),
marks AS (SELECT request_id, currency, bar_date, avg({finite("mark_iv")}) AS expiry_iv FROM known GROUP BY ALL),
compared AS (
    SELECT *, {filled("expiry_iv", _REQUEST_WINDOW_SPEC)} AS implied_volatility
    FROM (SELECT *, split_part(ticker, '-', 1) AS currency FROM history SEMI JOIN asking USING (request_id))
    LEFT JOIN marks USING (request_id, currency, bar_date))
SELECT request_id, ticker, bar_date, volatility, expiry_iv, implied_volatility, {SPREAD} FROM compared"""

_MEAN, _DEVIATION = (
    rolling(aggregate, "volatility", 30, _REQUEST_WINDOW_SPEC)
    for aggregate in ("avg", "stddev_samp")
)

REQUEST_ANOMALY_VOTE = f"""
WITH {_HISTORY_CTES},
measured AS (
    SELECT *, {ratio(f"volatility - {_MEAN}", _DEVIATION)} AS z_score, row_number() OVER ({_REQUEST_WINDOW_SPEC}) AS place,
           quantile_cont(volatility, [0.05, 0.95]) OVER (PARTITION BY request_id, ticker) AS bounds
    FROM history),
judged AS (
    SELECT *, coalesce(abs(z_score) > 2 OR volatility NOT BETWEEN bounds[1] - 1e-12 AND bounds[2] + 1e-12, false) AS odd
    FROM measured)
SELECT request_id, ticker, count(*) AS total_points, count(*) FILTER (odd) AS anomaly_count,
       100 * avg(odd::INT) AS anomaly_percentage, max(run) AS consecutive_anomalies,
       coalesce(list_sort(max(bar_date, 10) FILTER (odd)), []) AS recent_anomalies
FROM (SELECT *, {streak("odd", _REQUEST_WINDOW_SPEC)} AS run FROM judged) GROUP BY ALL"""
