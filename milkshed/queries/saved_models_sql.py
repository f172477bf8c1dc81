"""DuckDB SQL for the saved-model queries, using recursive CTEs to update state month by month."""

from milkshed.queries.series_sql import (
    LENIENT_VOLUME_SUM,
    contiguous_series_sql,
    rollup_sql,
)

HISTORY_CTE = f"""
history AS (
    SELECT market_id, list(y ORDER BY t) AS y, max(period) AS last_period
    FROM ({contiguous_series_sql("2021-12-31")}) GROUP BY market_id)"""

SMOOTHING_CTE = f"""
WITH RECURSIVE {HISTORY_CTE},
models AS (SELECT * FROM smoothing_models JOIN history USING (market_id) WHERE len(y) >= 24),
states AS (
    SELECT model_id, 0 AS t, start_level AS l, start_slope AS b, start_seasons AS seasons,
        0::DOUBLE AS sse, start_level > 0 AS positive
    FROM models
    UNION ALL
    SELECT model_id, t + 1, next_l,
        beta * IF(trend = 'mul', next_l / l, next_l - l) + (1 - beta) * c,
        list_append(seasons[2:], gamma * IF(seasonal = 'mul', x / u, x - u) + (1 - gamma) * s),
        sse + pow(x - IF(seasonal = 'mul', u * s, u + s), 2),
        positive AND x > 0 AND u > 0 AND next_l > 0
    FROM (
        SELECT *, y[t + 1] AS x, seasons[1] AS s, IF(trend = 'mul', pow(b, phi), phi * b) AS c,
            IF(trend = 'mul', l * c, l + c) AS u,
            alpha * IF(seasonal = 'mul', x / s, x - s) + (1 - alpha) * u AS next_l
        FROM states JOIN models USING (model_id) WHERE t < len(y))),
reaches AS (
    SELECT *, list_sum([pow(phi, j) FOR j IN range(1, horizon + 1)]) AS reach,
        IF(trend = 'mul', l * pow(b, reach), l + reach * b) AS level,
        seasons[(horizon - 1) % season_length + 1] AS season
    FROM (
        SELECT *, unnest(range(1, 13))::INT AS horizon
        FROM states JOIN models USING (model_id) WHERE t = len(y))),
forecasts AS (
    SELECT *, (last_period + to_months(horizon))::DATE AS period,
        IF(seasonal = 'mul', level * season, level + season) AS forecast
    FROM reaches
    QUALIFY (trend = 'add' AND seasonal = 'add')
        OR bool_and(coalesce(positive AND isfinite(forecast), false))
            OVER (PARTITION BY model_id))"""

SMOOTHING_SAVED_FORECAST = f"""{SMOOTHING_CTE}
SELECT model_id, market_id, horizon, period, forecast FROM forecasts"""

SMOOTHING_SAVED_SCORES = f"""{SMOOTHING_CTE},
errors AS (
    SELECT model_id, market_id, t AS n, sse, season_length + IF(phi < 1, 5, 4) AS k,
        sqrt(avg(pow(volume - forecast, 2))) AS rmse,
        avg(abs((volume - forecast) / nullif(volume, 0))) AS mape_frac,
        10 * sqrt(avg(pow((volume - forecast) / nullif(volume, 0), 2))) AS rmspe_x10
    FROM forecasts LEFT JOIN ({rollup_sql(LENIENT_VOLUME_SUM)}) USING (market_id, period) GROUP BY ALL)
SELECT model_id, market_id, n, sse, n * ln(nullif(sse, 0) / n) + 2 * k AS aic,
    n * ln(nullif(sse, 0) / n) + k * ln(n) AS bic,
    aic + 2 * (k + 2) * (k + 3) / (n - k - 3) AS aicc,
    rmse, mape_frac, rmspe_x10,
    mape_frac IS NOT NULL AND row_number() OVER (
        PARTITION BY market_id ORDER BY mape_frac NULLS LAST, model_id) = 1 AS is_best
FROM errors"""
