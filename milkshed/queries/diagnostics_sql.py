"""DuckDB SQL for the diagnostics that do not require multiple regression."""

from milkshed.queries.series_sql import contiguous_series_sql


def _decomposition_sql(inverse_op: str, series_filter: str) -> str:
    return f"""
    WITH series AS (
        SELECT * FROM ({contiguous_series_sql("2022-12-31")})
        WHERE n >= 24 QUALIFY bool_and({series_filter}) OVER (PARTITION BY market_id)),
    smooth AS (
        SELECT a.market_id, a.period, a.y, month(a.period) AS calendar_month,
            CASE WHEN count(*) = 13
                 THEN sum(b.y * CASE abs(a.t - b.t) WHEN 6 THEN 1 ELSE 2 END) / 24 END AS trend
        FROM series a JOIN series b ON a.market_id = b.market_id AND abs(a.t - b.t) <= 6
        GROUP BY ALL),
    swings AS (
        SELECT market_id, calendar_month, avg(y {inverse_op} trend) AS swing FROM smooth GROUP BY ALL),
    seasons AS (
        SELECT *, swing {inverse_op} avg(swing) OVER (PARTITION BY market_id) AS seasonal FROM swings)
    SELECT market_id, period, y AS volume, trend, seasonal,
        y {inverse_op} trend {inverse_op} seasonal AS residual
    FROM smooth JOIN seasons USING (market_id, calendar_month)"""


DECOMPOSE_ADDITIVE = _decomposition_sql("-", "true")

DECOMPOSE_MULTIPLICATIVE = _decomposition_sql("/", "y > 0")

KPSS_TREND_TEST = f"""
WITH steps AS (
    SELECT *, y - lag(y) OVER (PARTITION BY market_id ORDER BY t) AS step
    FROM ({contiguous_series_sql("2022-12-31")}) WHERE n >= 36),
errors AS (
    SELECT market_id, t, n,
        y - regr_intercept(y, t) OVER whole - regr_slope(y, t) OVER whole * t AS e
    FROM steps WINDOW whole AS (PARTITION BY market_id)
    QUALIFY min(step) OVER whole < max(step) OVER whole),
covariances AS (
    SELECT market_id, a.n, a.t - b.t AS k, sum(a.e * b.e / a.n) AS g
    FROM errors a JOIN errors b USING (market_id) WHERE a.t >= b.t GROUP BY ALL),
chosen AS (
    SELECT market_id, 2 * sum(k * g) / sum(CASE k WHEN 0 THEN g ELSE 2 * g END) AS q,
        least(floor(1.1447 * cbrt(q * q * n)), n - 1)::INT AS lags
    FROM covariances WHERE k <= floor(pow(n, 2 / 9)) GROUP BY market_id, n),
long_run AS (
    SELECT market_id, lags, sum(CASE k WHEN 0 THEN g ELSE 2 * (1 - k / (lags + 1)) * g END) AS v
    FROM covariances JOIN chosen USING (market_id) WHERE k <= lags GROUP BY ALL),
running AS (SELECT *, sum(e) OVER (PARTITION BY market_id ORDER BY t) AS so_far FROM errors),
tested AS (
    SELECT market_id, n::INT AS n_obs, lags, sum(so_far * so_far / (n * n * v)) AS statistic
    FROM running JOIN long_run USING (market_id) GROUP BY ALL)
SELECT *,
    CASE WHEN statistic <= 0.119 THEN 0.10
         WHEN statistic <= 0.146 THEN 0.10 - 0.05 * (statistic - 0.119) / 0.027
         WHEN statistic <= 0.176 THEN 0.05 - 0.025 * (statistic - 0.146) / 0.03
         WHEN statistic <= 0.216 THEN 0.025 - 0.015 * (statistic - 0.176) / 0.04
         ELSE 0.01 END AS p_value,
    CASE WHEN statistic <= 0.146 THEN 'Stationary' ELSE 'Non-Stationary' END AS decision
FROM tested"""

AUTOCORRELATION = f"""
WITH series AS ({contiguous_series_sql("2021-12-31")}),
forms AS (
    SELECT market_id, 'level' AS form, t, y AS x FROM series
    UNION ALL
    SELECT market_id, 'difference', t, y - lag(y) OVER (PARTITION BY market_id ORDER BY t)
    FROM series QUALIFY t > 1),
centred AS (
    SELECT market_id, form, t, x - avg(x) OVER whole AS d, count(*) OVER whole AS n
    FROM forms WINDOW whole AS (PARTITION BY market_id, form)
    QUALIFY n > 36 AND min(x) OVER whole < max(x) OVER whole),
products AS (
    SELECT market_id, form, (a.t - b.t)::INT AS lag, a.n::INT AS n, sum(a.d * b.d) AS product
    FROM centred a JOIN centred b USING (market_id, form)
    WHERE a.t - b.t BETWEEN 0 AND 36 GROUP BY ALL),
ratios AS (
    SELECT *, product / first(product) OVER (PARTITION BY market_id, form ORDER BY lag) AS acf
    FROM products)
SELECT market_id, form, lag, n, acf,
    coalesce(1.96 * sqrt((2 * sum(acf * acf) OVER earlier - 1) / n), 0) AS band
FROM ratios WINDOW earlier AS (
    PARTITION BY market_id, form ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

PARTIAL_AUTOCORRELATION = f"""
WITH RECURSIVE correlations AS (
    SELECT market_id, form, n, list(acf ORDER BY lag) AS r
    FROM ({AUTOCORRELATION}) WHERE lag > 0 AND n > 72 GROUP BY ALL),
orders AS (
    SELECT *, 0 AS lag, 1::DOUBLE AS pacf, []::DOUBLE[] AS phi FROM correlations
    UNION ALL
    SELECT market_id, form, n, r, lag + 1, newest,
        list_append([phi[j] - newest * phi[lag + 1 - j] FOR j IN range(1, lag + 1)], newest)
    FROM (
        SELECT *,
            (r[lag + 1]
                - coalesce(list_sum([phi[j] * r[lag + 1 - j] FOR j IN range(1, lag + 1)]), 0))
            / (1 - coalesce(list_sum([phi[j] * r[j] FOR j IN range(1, lag + 1)]), 0)) AS newest
        FROM orders WHERE lag < 36))
SELECT market_id, form, lag, n, pacf, sign(lag) * 1.96 / sqrt(n) AS band FROM orders"""
