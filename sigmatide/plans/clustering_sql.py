"""DuckDB reference query for sector summary statistics."""

from sigmatide.plans.common_sql import HISTORY_CTES

SECTOR_CHARACTERISTICS = f"""
WITH {HISTORY_CTES},
rosters AS (
    SELECT sector, count(*) AS num_tickers, string_agg(ticker, ', ' ORDER BY ticker) AS members
    FROM assets GROUP BY sector)
SELECT sector, num_tickers, members, avg(volatility) AS avg_volatility, stddev_pop(volatility) AS std_volatility,
       median(volatility) AS median_volatility, avg(returns) AS avg_return, stddev_pop(returns) AS std_return
FROM history JOIN assets USING (ticker) JOIN rosters USING (sector)
GROUP BY ALL HAVING count(volatility) > 0"""
