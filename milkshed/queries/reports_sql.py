"""DuckDB SQL for the report and accuracy queries."""

from milkshed.queries.maintenance_sql import PRUNE_REPEATED_RUNS
from milkshed.queries.series_sql import STRICT_VOLUME_SUM, priced_rollup_sql, rollup_sql

VINTAGE_DISPLAY_NAME = "regexp_replace(vintage, 'Pronostico datos', 'Pronóstico')"

REPORT_COMBINED_SERIES = f"""
SELECT *, 'Dato Real' AS vintage FROM ({priced_rollup_sql("2023-07-30")})
UNION ALL
SELECT market_id, period, NULL, forecast_volume, forecast_daily, {VINTAGE_DISPLAY_NAME} FROM stored_forecasts"""

REPORT_FORECAST_ERRORS = f"""
SELECT actuals.*, forecast_volume, forecast_daily, {VINTAGE_DISPLAY_NAME} AS vintage, run_ts,
    forecast_volume - volume AS volume_error,
    forecast_volume / nullif(volume, 0) - 1 AS volume_rel_error,
    forecast_daily - daily_volume AS daily_error,
    forecast_daily / nullif(daily_volume, 0) - 1 AS daily_rel_error
FROM ({priced_rollup_sql("2023-07-30")}) actuals JOIN stored_forecasts USING (market_id, period)"""

REPORT_VINTAGE_SPANS = f"""
SELECT market_id, vintage, min(period) AS first_period, max(period) AS last_period
FROM ({REPORT_COMBINED_SERIES}) GROUP BY ALL"""

EXPORT_REPORT_FILES = f"""
SELECT 'errors' AS report, * FROM ({REPORT_FORECAST_ERRORS})
UNION ALL BY NAME SELECT 'combined' AS report, * FROM ({REPORT_COMBINED_SERIES})"""

FORECAST_ACTUALS_CTE = f"""
WITH actuals AS (SELECT market_id, period, volume AS actual FROM ({rollup_sql(STRICT_VOLUME_SUM, "2023-07-30")})),
forecasts AS (
    SELECT DISTINCT *, 1 + date_diff('month', min(period) OVER run, period)::INT AS horizon
    FROM stored_forecasts WINDOW run AS (PARTITION BY market_id, vintage, run_ts)),
paired AS (
    SELECT *, forecast_volume / nullif(actual, 0) - 1 AS rel_error
    FROM forecasts LEFT JOIN actuals USING (market_id, period))"""

RUN_ACCURACY = f"""{FORECAST_ACTUALS_CTE},
targets AS (
    SELECT *, 'Mensual' AS target, actual AS a, forecast_volume AS f FROM paired
    UNION ALL SELECT *, 'Diario', actual / day(last_day(period)), forecast_daily FROM paired),
known AS (
    SELECT *,
        lag(a) OVER (PARTITION BY market_id, vintage, run_ts, target ORDER BY period) AS earlier
    FROM targets WHERE a IS NOT NULL AND f IS NOT NULL)
SELECT market_id, vintage, run_ts, target, count(*)::INT AS n, avg(abs(a - f)) AS mae,
    sqrt(avg((a - f) * (a - f))) AS rmse, 100 * avg(abs((a - f) / nullif(a, 0))) AS mape_pct,
    100 * avg(2 * abs(a - f) / nullif(abs(a) + abs(f), 0)) AS smape_pct,
    CASE WHEN count(DISTINCT a) > 1 THEN mae / avg(abs(a - earlier)) END AS mase,
    CASE WHEN count(DISTINCT a) > 1 AND count(DISTINCT f) > 1 THEN pow(corr(a, f), 2) END AS rsq
FROM known GROUP BY market_id, vintage, run_ts, target"""

ACCURACY_BY_HORIZON = f"""{FORECAST_ACTUALS_CTE}
SELECT market_id, horizon, count(*) AS n, avg(rel_error) AS bias_frac,
    avg(abs(rel_error)) AS mape_frac, sqrt(avg(pow(forecast_volume - actual, 2))) AS rmse
FROM paired WHERE rel_error IS NOT NULL GROUP BY ALL"""

VINTAGE_LEADERBOARD = f"""{FORECAST_ACTUALS_CTE}
SELECT vintage, count(DISTINCT market_id) AS markets, count(*) AS n, avg(rel_error) AS bias_frac,
    avg(abs(rel_error)) AS mape_frac,
    avg((20 * abs(forecast_volume - actual) <= abs(actual))::INT) AS within_5_share,
    row_number() OVER (ORDER BY avg(abs(rel_error)), vintage)::INT AS place
FROM paired SEMI JOIN ({PRUNE_REPEATED_RUNS}) USING (market_id, vintage, run_ts)
WHERE rel_error IS NOT NULL GROUP BY vintage"""

TARGET_COMPARISON = f"""{FORECAST_ACTUALS_CTE},
complete AS (
    SELECT *, forecast_daily * day(last_day(period)) AS implied FROM paired
    WHERE forecast_volume + forecast_daily + actual IS NOT NULL)
SELECT market_id, count(*) AS n, avg(abs(forecast_volume - implied)) AS mean_gap,
    avg(abs(forecast_volume - actual)) AS monthly_mae, avg(abs(implied - actual)) AS daily_mae,
    CASE WHEN daily_mae < monthly_mae THEN 'Diario' ELSE 'Mensual' END AS better_target
FROM complete GROUP BY market_id"""

CURRENT_OUTLOOK = f"""{FORECAST_ACTUALS_CTE},
figures AS (
    SELECT market_id, period, forecast_volume AS volume, 'forecast' AS source, vintage, run_ts
    FROM forecasts
    UNION ALL SELECT market_id, period, actual, 'actual', NULL, NULL FROM actuals)
SELECT * FROM figures WHERE volume IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY market_id, period ORDER BY source, run_ts DESC, vintage DESC) = 1"""

FORECAST_BANDS = f"""{FORECAST_ACTUALS_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY market_id ORDER BY run_ts DESC, vintage DESC) AS age
    FROM paired),
misses AS (SELECT *, CASE WHEN age > 1 THEN actual - forecast_volume END AS miss FROM ranked)
SELECT market_id, period, vintage, forecast_volume, count(miss) OVER market AS n,
    sqrt(avg(miss * miss) OVER market) AS rmse,
    forecast_volume - 1.96 * rmse AS lower, forecast_volume + 1.96 * rmse AS upper
FROM misses WINDOW market AS (PARTITION BY market_id) QUALIFY age = 1"""

FORECASTS_SIDE_BY_SIDE = rf"""{FORECAST_ACTUALS_CTE},
newest AS (
    SELECT * FROM forecasts WHERE forecast_volume IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market_id, period, horizon ORDER BY run_ts DESC, vintage DESC) = 1)
SELECT market_id, period, actual, actual / 1000000 AS actual_millions,
    max(forecast_volume) FILTER (horizon = 1) AS ahead_1,
    max(forecast_volume) FILTER (horizon = 3) AS ahead_3,
    max(forecast_volume) FILTER (horizon = 6) AS ahead_6,
    max(forecast_volume) FILTER (horizon = 12) AS ahead_12,
    ahead_1 / nullif(actual, 0) - 1 AS rel_error,
    regexp_replace((100 * rel_error)::DECIMAL(38, 2)::TEXT, '\.?0*$', '') || '%' AS error_label
FROM actuals LEFT JOIN newest USING (market_id, period)
WHERE period >= DATE '2022-05-01' GROUP BY market_id, period, actual"""

FORECAST_REVISIONS = f"""{FORECAST_ACTUALS_CTE}
SELECT market_id, period, row_number() OVER in_order::INT AS revision_no, vintage, run_ts,
    forecast_volume, lag(forecast_volume) OVER in_order AS previous_volume,
    forecast_volume - previous_volume AS change,
    change / nullif(abs(previous_volume), 0) AS rel_change
FROM forecasts WHERE forecast_volume IS NOT NULL
WINDOW in_order AS (PARTITION BY market_id, period ORDER BY run_ts, vintage)"""

STREAM_FORECAST_ERRORS = f"""
SELECT DISTINCT market_id, vintage, run_ts, period, volume AS actual, forecast_volume,
    forecast_volume - volume AS volume_error, volume_error / nullif(volume, 0) AS rel_error,
    rel_error IS NOT NULL AND 20 * abs(volume_error) > abs(volume) AS is_alert
FROM stored_forecasts JOIN ({rollup_sql(STRICT_VOLUME_SUM)}) USING (market_id, period)"""
