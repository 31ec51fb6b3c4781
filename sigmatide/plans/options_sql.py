"""DuckDB reference queries for the option jobs."""

from sigmatide.plans.common_sql import BARS_CTE, HISTORY_CTES, filled, finite, ratio


def _parse_options(relation: str) -> str:
    """Return a subquery that filters ``relation`` to valid option instrument names and parses their contract terms."""
    return rf"""(
    SELECT *, pieces[1] AS currency, try_cast(pieces[3] AS DOUBLE) AS strike, pieces[4] AS option_type,
           try_strptime(left(pieces[2], -2) || '20' || right(pieces[2], 2), '%d%b%Y')::DATE AS expiry
    FROM (SELECT *, string_split(instrument_name, '-') AS pieces FROM {relation})
    WHERE len(pieces) >= 4 AND regexp_full_match(pieces[2], '\d\d?[A-Za-z]{{3}}\d\d')
      AND regexp_full_match(pieces[3], '\d+(\.\d+)?') AND expiry IS NOT NULL)"""


def _json_number(json_col: str, path: str) -> str:
    is_number = f"json_type({json_col}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN try_cast(json_extract({json_col}, '{path}') AS DOUBLE) END"


OPTION_QUOTES = _parse_options("(SELECT DISTINCT * FROM option_quotes)")

LATEST_QUOTES = f"""
SELECT * FROM {OPTION_QUOTES}
QUALIFY row_number() OVER (PARTITION BY instrument_name ORDER BY quoted_at DESC, quote_id DESC) = 1"""

SPREAD = f"implied_volatility - volatility AS iv_rv_spread, {ratio('implied_volatility', 'volatility')} AS iv_rv_ratio"

OPTION_CHAINS = f"""
WITH responses AS (
    SELECT DISTINCT response_id, currency AS polled, fetched_at,
           try_cast(spot_body AS JSON) AS spot, try_cast(chain_body AS JSON) AS chain
    FROM chain_responses),
listed AS (
    SELECT *, {_json_number("spot", "$.result.last_price")} AS spot_price, json_extract(chain, '$.result[*]') AS items
    FROM responses WHERE spot_price IS NOT NULL),
entries AS (
    SELECT *, json_extract_string(item, '$.instrument_name') AS instrument_name
    FROM (SELECT * EXCLUDE (chain, items), unnest(items) AS item, unnest(range(len(items))) AS entry_index FROM listed))
SELECT response_id, entry_index::INT AS entry_index, polled AS currency, instrument_name, expiry, strike, option_type,
       {_json_number("item", "$.last_price")} AS price, spot_price, {_json_number("item", "$.mark_iv")} AS iv,
       floor(date_diff('microsecond', fetched_at, expiry::TIMESTAMP) / 86400e6) / 365 AS tte
FROM {_parse_options("entries")} WHERE price IS NOT NULL"""

DAILY_TERM_STRUCTURE = f"""
SELECT currency, quoted_at::DATE AS quote_date, expiry, (expiry - quoted_at::DATE)::INT AS days_to_expiry,
       avg(mark_iv) AS mean_iv, count(*) AS n_quotes, count(DISTINCT instrument_name) AS n_instruments
FROM {OPTION_QUOTES} WHERE isfinite(mark_iv) GROUP BY ALL"""

BARS_WITH_OPEN_OPTIONS = f"""
WITH {BARS_CTE}
SELECT ticker, instrument_name, bar_date AS as_of, {finite("close_price")} AS close_price, expiry, strike, option_type,
       {finite("last_price")} AS price, {finite("mark_iv")} AS iv, (expiry - bar_date) / 365 AS tte
FROM (SELECT * FROM bars QUALIFY bar_date = max(bar_date) OVER (PARTITION BY ticker))
JOIN ({LATEST_QUOTES}) ON currency = split_part(ticker, '-', 1) AND expiry > bar_date"""

COMBINED_VOLATILITY = f"""
WITH {HISTORY_CTES},
expiries AS (SELECT currency, expiry, avg({finite("mark_iv")}) AS expiry_iv FROM ({LATEST_QUOTES}) GROUP BY ALL)
SELECT ticker, bar_date, volatility, expiry_iv, {filled("expiry_iv")} AS implied_volatility, {SPREAD}
FROM history LEFT JOIN expiries ON currency = split_part(ticker, '-', 1) AND expiry = bar_date"""

DAILY_SPREAD = f"""
WITH {HISTORY_CTES}
SELECT ticker, bar_date, count(*) AS n_quotes, avg(mark_iv) AS implied_volatility, volatility, {SPREAD}
FROM history JOIN {OPTION_QUOTES} ON currency = split_part(ticker, '-', 1) AND quoted_at::DATE = bar_date
WHERE isfinite(mark_iv) GROUP BY ticker, bar_date, volatility"""
