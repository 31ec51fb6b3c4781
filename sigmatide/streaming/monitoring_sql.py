"""DuckDB reference queries for the expected final output of the monitoring streams."""

from sigmatide.plans import anomalies_sql, regimes_sql

FINAL_ALERTS = f"""
SELECT ticker, bar_date, volatility, z_score, direction FROM ({anomalies_sql.ZSCORE_ANOMALIES}) WHERE is_anomaly"""

FINAL_REGIMES = f"SELECT * FROM ({regimes_sql.CURRENT_REGIMES}) WHERE as_of IS NOT NULL"
