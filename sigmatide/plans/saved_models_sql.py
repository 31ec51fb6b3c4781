"""DuckDB SQL equivalent of the forecast backtest."""

from sigmatide.plans.common_sql import HISTORY_CTES

BACKTEST_SCORES = f"""
WITH {HISTORY_CTES},
steps AS (
    SELECT *, unnest(forecast_values) AS predicted, generate_subscripts(forecast_values, 1)::INT AS step
    FROM (SELECT DISTINCT * FROM forecast_log)
    JOIN (SELECT model_id, ticker, model_type FROM forecast_models) USING (model_id)),
outcomes AS (
    SELECT steps.ticker, model_type, step, volatility AS actual, abs(volatility - predicted) AS miss,
           confidence_interval.lows[step] AS low, confidence_interval.highs[step] AS high
    FROM steps JOIN history ON history.ticker = steps.ticker AND bar_date = prediction_date + step
    WHERE isfinite(predicted) AND isfinite(volatility))
SELECT ticker, model_type, step, count(*) AS n, avg(miss) AS mae, avg(miss * miss) AS mse, sqrt(mse) AS rmse,
       CASE WHEN var_pop(actual) < 1e-18 THEN 0 ELSE 1 - mse / var_pop(actual) END AS r2,
       100 * avg(miss / actual) FILTER (actual > 1e-9) AS mape,
       avg((actual BETWEEN low AND high)::INT) FILTER (isfinite(low) AND isfinite(high)) AS coverage
FROM outcomes GROUP BY ticker, model_type, step"""
