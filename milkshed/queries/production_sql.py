"""DuckDB SQL for the production model's features."""

from milkshed.queries.series_sql import HOLDOUT_SPLIT_PLAN, SERIES_MEASURES_LONG

FOURIER_FEATURES = f"""
WITH history AS (SELECT market_id, period, holdout_split AS split FROM ({HOLDOUT_SPLIT_PLAN})),
gaps AS (
    SELECT market_id, period - lag(period) OVER (PARTITION BY market_id ORDER BY period) AS gap
    FROM history WHERE split = 'training' QUALIFY gap IS NOT NULL),
steps AS (SELECT market_id, median(gap)::DOUBLE AS step_days FROM gaps GROUP BY market_id),
all_months AS (
    SELECT * FROM history
    UNION ALL
    SELECT market_id, (max(period) + to_months(unnest(range(1, 14))::INT))::DATE, 'future'
    FROM history GROUP BY market_id),
angles AS (
    SELECT *, 2 * pi() * (period - DATE '1970-01-01') / step_days AS a
    FROM all_months JOIN steps USING (market_id))
SELECT market_id, period, split, step_days,
    sin(a / 365) AS sin_365_k1, cos(a / 365) AS cos_365_k1,
    sin(2 * a / 365) AS sin_365_k2, cos(2 * a / 365) AS cos_365_k2,
    sin(3 * a / 365) AS sin_365_k3, cos(3 * a / 365) AS cos_365_k3,
    sin(a / 182.5) AS sin_182_k1, cos(a / 182.5) AS cos_182_k1,
    sin(3 * a / 182.5) AS sin_182_k3, cos(3 * a / 182.5) AS cos_182_k3,
    cos(2 * a / 91.25) AS cos_91_k2, cos(3 * a / 91.25) AS cos_91_k3
FROM angles"""

CORRELATION_SCREEN = rf"""
WITH features AS (
    UNPIVOT ({FOURIER_FEATURES}) ON COLUMNS('^(sin|cos)_') INTO NAME feature VALUE x),
correlated AS (
    SELECT market_id, CASE name WHEN 'volume' THEN 'Mensual' ELSE 'Diario' END AS target, feature,
        count(value) AS pairs, CASE WHEN count(DISTINCT value) > 1 THEN corr(value, x) END AS r
    FROM features JOIN ({SERIES_MEASURES_LONG}) USING (market_id, period) GROUP BY ALL)
SELECT *, coalesce(abs(r) >= 0.3, false) AS selected,
    CASE WHEN selected THEN regexp_replace(round(100 * r, 1)::TEXT, '\.0$', '') || ' %' END AS label
FROM correlated"""
