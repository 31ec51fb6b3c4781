"""DuckDB reference queries for the statistical anomaly jobs."""

from sigmatide.plans.common_sql import (
    DAILY_WINDOW_SPEC,
    DIRECTION,
    HISTORY_CTES,
    streak,
)

ZSCORE_ANOMALIES = f"""
WITH {HISTORY_CTES}
SELECT ticker, bar_date, volatility, volatility_mean, volatility_std, z_score,
       coalesce(abs(z_score) > 2, false) AS is_anomaly, {DIRECTION} AS direction
FROM scored"""

_NUMBERED_ANOMALIES = f"(SELECT *, row_number() OVER ({DAILY_WINDOW_SPEC}) AS place FROM ({ZSCORE_ANOMALIES}))"

ANOMALY_REPORT = f"""
SELECT ticker, count(*) AS total_points, count(*) FILTER (is_anomaly) AS anomaly_count,
       100 * avg(is_anomaly::INT) AS anomaly_percentage, max(run) AS consecutive_anomalies,
       count(*) FILTER (z_score > 2) AS high_anomalies, count(*) FILTER (z_score < -2) AS low_anomalies
FROM (SELECT *, {streak("is_anomaly")} AS run FROM {_NUMBERED_ANOMALIES}) GROUP BY ticker"""

RECENT_ANOMALIES = f"""
SELECT ticker, bar_date, (row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC))::INT AS recency,
       volatility, z_score
FROM ({ZSCORE_ANOMALIES}) WHERE is_anomaly QUALIFY recency <= 10"""

THRESHOLD_SWEEP = f"""
WITH judged AS (
    SELECT *, coalesce(abs(z_score) > threshold_tenths / 10, false) AS odd
    FROM (SELECT *, unnest(range(10, 41))::INT AS threshold_tenths FROM {_NUMBERED_ANOMALIES}))
SELECT ticker, threshold_tenths, count(*) FILTER (odd) AS anomaly_count, 100 * avg(odd::INT) AS anomaly_percentage,
       max(run) AS consecutive_anomalies
FROM (SELECT *, {streak("odd", "PARTITION BY ticker, threshold_tenths ORDER BY place")} AS run FROM judged)
GROUP BY ALL"""

PERCENTILE_ANOMALIES = f"""
WITH {HISTORY_CTES},
bounds AS (
    SELECT ticker, quantile_cont(volatility, 0.05) AS lower_bound, quantile_cont(volatility, 0.95) AS upper_bound
    FROM history GROUP BY ticker),
judged AS (
    SELECT *, CASE WHEN volatility - upper_bound > 1e-12 THEN 'High' WHEN lower_bound - volatility > 1e-12 THEN 'Low'
                   ELSE 'Normal' END AS direction
    FROM history JOIN bounds USING (ticker))
SELECT ticker, bar_date, volatility, lower_bound, upper_bound, direction <> 'Normal' AS is_anomaly, direction
FROM judged"""

# Rotating the two features by `angle` diagonalises their covariance matrix.
MAHALANOBIS_ANOMALIES = f"""
WITH {HISTORY_CTES},
centres AS (
    SELECT ticker, avg(returns) AS x, avg(volatility) AS y,
           atan2(2 * covar_samp(returns, volatility), var_samp(returns) - var_samp(volatility)) / 2 AS angle
    FROM history WHERE volatility IS NOT NULL GROUP BY ticker),
turned AS (
    SELECT ticker, bar_date, (returns - x) * cos(angle) + (volatility - y) * sin(angle) AS major,
           (volatility - y) * cos(angle) - (returns - x) * sin(angle) AS minor
    FROM history LEFT JOIN centres USING (ticker)),
measured AS (
    SELECT *, var_samp(major) OVER (PARTITION BY ticker) AS wide, var_samp(minor) OVER (PARTITION BY ticker) AS narrow,
           sqrt(major * major * if(wide >= 1e-18, 1 / wide, 0)
              + minor * minor * if(narrow >= greatest(1e-18, 1e-12 * wide), 1 / narrow, 0)) AS distance
    FROM turned)
SELECT ticker, bar_date, distance, coalesce(distance * distance > -2 * ln(0.05), false) AS is_anomaly,
       coalesce(distance > max(distance) OVER (PARTITION BY ticker) - 0.0001, false) AS is_top
FROM measured"""

ANOMALY_VOTE = f"""
SELECT ticker, bar_date, z.is_anomaly AS zscore_vote, p.is_anomaly AS percentile_vote,
       (zscore_vote::INT + percentile_vote::INT) / 2 AS ensemble_score, ensemble_score >= 0.5 AS ensemble_anomaly
FROM ({ZSCORE_ANOMALIES}) z JOIN ({PERCENTILE_ANOMALIES}) p USING (ticker, bar_date)"""

ANOMALY_VOTE_REPORT = f"""
WITH votes AS (SELECT *, row_number() OVER ({DAILY_WINDOW_SPEC}) AS place FROM ({ANOMALY_VOTE}))
SELECT ticker, count(*) AS total_points, count(*) FILTER (ensemble_anomaly) AS anomaly_count,
       100 * avg(ensemble_anomaly::INT) AS anomaly_percentage, max(run) AS consecutive_anomalies,
       max(bar_date) FILTER (ensemble_anomaly) AS last_anomaly
FROM (SELECT *, {streak("ensemble_anomaly")} AS run FROM votes) GROUP BY ticker"""

DETECTOR_METRICS = """
WITH judged AS (
    SELECT DISTINCT *, probability > 0.5 AS alarm
    FROM alert_reviews WHERE confirmed IS NOT NULL AND isfinite(probability)),
duels AS (
    SELECT ticker, avg((sign(genuine.probability - harmless.probability) + 1) / 2) AS auc
    FROM judged genuine JOIN judged harmless USING (ticker)
    WHERE genuine.confirmed AND NOT harmless.confirmed GROUP BY ticker)
SELECT ticker, count(*) AS n, count(*) FILTER (confirmed) AS n_positive, avg((alarm = confirmed)::INT) AS accuracy,
       coalesce(avg(confirmed::INT) FILTER (alarm), 0) AS precision_score,
       coalesce(avg(alarm::INT) FILTER (confirmed), 0) AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
       coalesce(max(auc), 0) AS auc
FROM judged LEFT JOIN duels USING (ticker) GROUP BY ticker"""
