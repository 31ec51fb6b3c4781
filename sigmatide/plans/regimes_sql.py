"""DuckDB SQL equivalents of the jobs that use saved regime models."""

from sigmatide.plans.common_sql import DAILY_WINDOW_SPEC, HISTORY_CTES

_STATES_CTES = """
model_states AS (
    SELECT ticker, state, s.start_prob, s.transition, scaler_mean + scaler_scale * s.mean AS mu,
           scaler_scale * sqrt(s.variance) AS sigma,
           ['Low', 'Medium', 'High', 'Very High', 'Extreme'][
               row_number() OVER (PARTITION BY ticker ORDER BY s.mean, state)] AS regime
    FROM (SELECT *, unnest(states) AS s, unnest(range(len(states)))::INT AS state FROM regime_models)),
moves AS (
    SELECT ticker, state AS from_state, unnest(range(len(transition)))::INT AS to_state, unnest(transition) AS chance
    FROM model_states)"""

_EMISSION_CTES = f"""{HISTORY_CTES}, {_STATES_CTES},
evidence AS MATERIALIZED (
    SELECT *, abs(volatility - mu) / sigma AS distance, -ln(sigma) - distance * distance / 2 AS log_density
    FROM (SELECT ticker, bar_date, volatility, row_number() OVER ({DAILY_WINDOW_SPEC}) AS place
          FROM history WHERE volatility IS NOT NULL)
    JOIN model_states USING (ticker))"""

# Viterbi algorithm: compute the best scores in a forward pass over the trellis, then follow the backpointers.
_VITERBI_CTES = f"""RECURSIVE {_EMISSION_CTES},
trellis AS (
    SELECT ticker, place, state, ln(start_prob) + log_density AS score, NULL::INT AS origin
    FROM evidence WHERE place = 1 AND start_prob > 0
    UNION ALL
    SELECT e.ticker, e.place, e.state, score + ln(chance) + log_density, t.state
    FROM trellis t
    JOIN moves m ON m.ticker = t.ticker AND from_state = t.state AND chance > 0
    JOIN evidence e ON e.ticker = t.ticker AND e.place = t.place + 1 AND e.state = to_state
    QUALIFY row_number() OVER (PARTITION BY e.ticker, e.state ORDER BY score + ln(chance) DESC, t.state) = 1),
best_path AS (
    SELECT * FROM trellis QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY place DESC, score DESC, state) = 1
    UNION ALL
    SELECT t.* FROM best_path p JOIN trellis t ON t.ticker = p.ticker AND t.place = p.place - 1 AND t.state = p.origin),
decoded AS (
    SELECT scored.*, coalesce(state, 0) AS state
    FROM scored LEFT JOIN (SELECT * FROM best_path JOIN evidence USING (ticker, place, state)) USING (ticker, bar_date)
    WHERE ticker IN (SELECT ticker FROM regime_models))"""

FIVE_STEP_OUTLOOK = f"""
WITH RECURSIVE {_STATES_CTES},
routes AS (
    SELECT *, 1 AS steps FROM moves
    UNION ALL
    SELECT r.ticker, r.from_state, m.to_state, r.chance * m.chance, steps + 1
    FROM routes r JOIN moves m ON m.ticker = r.ticker AND m.from_state = r.to_state WHERE steps < 5)
SELECT r.ticker, from_state, to_state, a.regime AS from_regime, b.regime AS to_regime, sum(chance) AS probability
FROM routes r
JOIN model_states a ON a.ticker = r.ticker AND a.state = from_state
JOIN model_states b ON b.ticker = r.ticker AND b.state = to_state
WHERE steps = 5 GROUP BY ALL"""

NEAREST_REGIMES = f"""
WITH {_EMISSION_CTES} SELECT ticker, bar_date, volatility, state, regime, distance FROM evidence
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY distance, mu, state) = 1"""

CURRENT_REGIMES = f"""
WITH {_EMISSION_CTES},
latest AS (
    SELECT *, ln(nullif(start_prob, 0)) + log_density AS score FROM evidence
    QUALIFY place = max(place) OVER (PARTITION BY ticker)),
verdicts AS (
    SELECT ticker, bar_date AS as_of, volatility, first(state ORDER BY score DESC NULLS LAST, state) AS state,
           1 / sum(exp(score - best)) AS probability, first(regime ORDER BY distance, mu, state) AS regime
    FROM (SELECT *, max(score) OVER (PARTITION BY ticker) AS best FROM latest) GROUP BY ticker, bar_date, volatility)
SELECT ticker, as_of, volatility, coalesce(state, -1) AS state, coalesce(probability, 0) AS probability,
       coalesce(regime, 'No recent data') AS regime
FROM regime_models LEFT JOIN verdicts USING (ticker)"""

DECODED_REGIMES = f"""
WITH {_VITERBI_CTES}
SELECT ticker, bar_date, volatility, state, regime FROM decoded JOIN model_states USING (ticker, state)"""

REGIME_DURATIONS = f"""
WITH {_VITERBI_CTES},
changes AS (SELECT *, state IS DISTINCT FROM lag(state) OVER ({DAILY_WINDOW_SPEC}) AS changed FROM decoded),
runs AS (
    SELECT ticker, state, run, count(*) AS bars
    FROM (SELECT *, sum(changed::INT) OVER ({DAILY_WINDOW_SPEC}) AS run FROM changes) GROUP BY ALL)
SELECT ticker, state, count(*) AS frequency, avg(bars) AS mean_duration, median(bars) AS median_duration,
       max(bars) AS max_duration, min(bars) AS min_duration
FROM runs GROUP BY ALL"""

REGIME_TRANSITIONS = f"""
WITH {_VITERBI_CTES},
seen AS (
    SELECT ticker, bar_date, lag(state) OVER ({DAILY_WINDOW_SPEC}) AS from_state, state AS to_state
    FROM decoded WHERE volatility IS NOT NULL),
counted AS (
    SELECT ticker, from_state, to_state, chance, count(bar_date) AS n_moves
    FROM moves LEFT JOIN seen USING (ticker, from_state, to_state) GROUP BY ALL)
SELECT ticker, from_state, to_state, n_moves,
       n_moves / nullif(sum(n_moves) OVER (PARTITION BY ticker, from_state), 0) AS observed_prob, chance AS model_prob
FROM counted"""

ANOMALIES_BY_REGIME = f"""
WITH {_VITERBI_CTES}
SELECT ticker, state, count(*) AS n_bars, count(*) FILTER (z_score > 2) AS high_anomalies,
       count(*) FILTER (z_score < -2) AS low_anomalies,
       100 * (high_anomalies + low_anomalies) / n_bars AS anomaly_percentage
FROM decoded WHERE volatility IS NOT NULL GROUP BY ticker, state"""
