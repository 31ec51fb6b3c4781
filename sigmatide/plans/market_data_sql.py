"""DuckDB reference queries for the market data jobs."""

from sigmatide.plans.common_sql import (
    ANALYSIS_CTES,
    BARS_CTE,
    FINITE_NUMBERS,
    HISTORY_CTES,
    finite,
    positive,
)
from sigmatide.sources.downloads import RAW_NUMERIC_COLUMNS
from sigmatide.sources.schemas import BAR_NUMERIC_COLUMNS, PRICE_COLUMNS

_PARSED_NUMBERS = ", ".join(
    rf"""CASE WHEN regexp_full_match(trim({raw_col}, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN {finite(f"try_cast({raw_col} AS DOUBLE)")} END AS {name}"""
    for name, raw_col in RAW_NUMERIC_COLUMNS.items()
)

LATEST_DOWNLOADS = rf"""
SELECT upper(trim(symbol, ' ')) AS ticker,
       try_cast(regexp_extract(trim(date_text, ' '), '^\d{{4}}-\d\d-\d\d') AS DATE) AS bar_date,
       {_PARSED_NUMBERS}, fetched_at, line_id
FROM bar_downloads
WHERE ticker <> '' AND year(bar_date) > 0
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY fetched_at DESC, line_id) = 1"""

INGESTED_BARS = f"SELECT * EXCLUDE fetched_at FROM ({LATEST_DOWNLOADS})"

UPDATED_MARKET_DATA = f"""
WITH {BARS_CTE}, downloads AS (SELECT * EXCLUDE (fetched_at, line_id) FROM ({LATEST_DOWNLOADS}))
SELECT ticker, bar_date, {FINITE_NUMBERS}, 'kept' AS change_type FROM bars ANTI JOIN downloads USING (ticker, bar_date)
UNION ALL SELECT *, 'replaced' FROM downloads SEMI JOIN bars USING (ticker, bar_date)
UNION ALL SELECT *, 'inserted' FROM downloads ANTI JOIN bars USING (ticker, bar_date)"""

VOLATILITY_TABLE = f"WITH {HISTORY_CTES} SELECT ticker, bar_date, bar_id, returns, volatility FROM history"

TRAILING_YEAR = f"""
WITH {BARS_CTE} SELECT ticker, bar_date, {FINITE_NUMBERS} FROM bars
QUALIFY bar_date > max(bar_date) OVER (PARTITION BY ticker) - 365"""

_MISSING_COUNTS = ", ".join(
    f"count(*) - count({finite(name)}) AS missing_{name.removesuffix('_price')}"
    for name in BAR_NUMERIC_COLUMNS
)

MISSING_VALUES = f"""
WITH {BARS_CTE}
SELECT ticker, count(*) AS n_bars,
       (SELECT count(*) FROM daily_bars WHERE daily_bars.ticker = bars.ticker) - count(*) AS n_repeats,
       max(bar_date) - min(bar_date) + 1 - count(*) AS missing_days, {_MISSING_COUNTS},
       missing_open + missing_high + missing_low + missing_close + missing_volume > 0 AS has_missing
FROM bars GROUP BY ticker"""

_FILLED_COUNT = " + ".join(
    f"({(positive if name in PRICE_COLUMNS else finite)(f'b.{name}')} IS NULL AND r.{name} IS NOT NULL)::INT"
    for name in BAR_NUMERIC_COLUMNS
)

FILLED_BARS = f"""
WITH {ANALYSIS_CTES}
SELECT ticker, bar_date, r.open_price, r.high_price, r.low_price, r.close_price, r.volume,
       {_FILLED_COUNT} AS n_filled
FROM repaired r JOIN bars b USING (ticker, bar_date)"""
