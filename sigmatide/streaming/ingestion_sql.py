"""DuckDB reference queries for the expected final output of the ingestion streams."""

from sigmatide.plans import market_data_sql, options_sql, trades_sql
from sigmatide.plans.common_sql import finite

FINAL_HOURLY_BARS = trades_sql.HOURLY_BARS

FINAL_DOWNLOADED_BARS = market_data_sql.LATEST_DOWNLOADS

FINAL_TERM_STRUCTURE = f"""
SELECT currency, expiry, count(*) AS n_instruments, avg({finite("mark_iv")}) AS mean_iv,
       max(quoted_at) AS last_quoted_at
FROM ({options_sql.LATEST_QUOTES}) GROUP BY ALL"""
