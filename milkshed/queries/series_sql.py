"""DuckDB SQL for the series queries, and the shared rollups used by other statements."""

STRICT_VOLUME_SUM = "CASE WHEN bool_and(volume IS NOT NULL) THEN sum(volume) END"
LENIENT_VOLUME_SUM = "sum(coalesce(volume, 0))"
STRICT_MEASURES = f"""
    CASE WHEN bool_and(volume IS NOT NULL AND (price IS NOT NULL OR volume = 0))
         THEN sum(price * volume) / nullif(sum(volume), 0) END AS avg_price,
    {STRICT_VOLUME_SUM} AS volume,
    {STRICT_VOLUME_SUM} / day(last_day(period)) AS daily_volume"""


def rollup_sql(
    volume_expr: str, end_date: str = "9999-12-31", keys: str = "market_id"
) -> str:
    return f"""SELECT {keys}, period, {volume_expr} AS volume FROM monthly_intake
        WHERE period BETWEEN DATE '2010-01-01' AND DATE '{end_date}' GROUP BY {keys}, period"""


def priced_rollup_sql(end_date: str) -> str:
    return f"""SELECT market_id, period, {STRICT_MEASURES} FROM monthly_intake
        WHERE period BETWEEN DATE '2010-01-01' AND DATE '{end_date}' GROUP BY market_id, period"""


def contiguous_series_sql(end_date: str) -> str:
    """Build SQL for gap-free market series: value ``y``, 1-based index ``t`` and length ``n``."""
    return f"""
        SELECT market_id, period, volume AS y,
            row_number() OVER (PARTITION BY market_id ORDER BY period) AS t,
            count(*) OVER whole AS n
        FROM ({rollup_sql(LENIENT_VOLUME_SUM, end_date)}) WINDOW whole AS (PARTITION BY market_id)
        QUALIFY n = date_diff('month', min(period) OVER whole, max(period) OVER whole) + 1"""


AREA_SERIES = rollup_sql(LENIENT_VOLUME_SUM, "2022-12-31", "market_id, area_code")

MONTHLY_SERIES = priced_rollup_sql("2022-12-31")

MONTHLY_SERIES_SKIP_MISSING = f"""
SELECT market_id, period, {LENIENT_VOLUME_SUM} AS volume,
    CASE WHEN bool_and(volume IS NOT NULL AND price IS NOT NULL)
         THEN sum(price * volume) / nullif(sum(volume), 0) END AS avg_price
FROM monthly_intake WHERE period >= DATE '2010-01-01' AND period < DATE '2023-01-01'
GROUP BY market_id, period"""

STREAM_MONTHLY_SERIES = f"""
SELECT market_id, period, count(*) AS row_count, {STRICT_MEASURES}
FROM monthly_intake WHERE period >= DATE '2010-01-01' GROUP BY market_id, period"""

SERIES_BY_LEVEL = f"""
WITH copies AS (
    SELECT 'region' AS level, market_id, region, period, volume, price FROM monthly_intake
    UNION ALL SELECT 'market', market_id, NULL, period, volume, price FROM monthly_intake
    UNION ALL SELECT 'all', NULL, NULL, period, volume, price FROM monthly_intake)
SELECT level, market_id, region, period, year(period)::INT AS year, month(period)::INT AS month,
    {LENIENT_VOLUME_SUM} AS volume, {LENIENT_VOLUME_SUM} / day(last_day(period)) AS daily_volume,
    coalesce(sum(volume) FILTER (price IS NOT NULL), 0) AS priced_volume,
    sum(price * volume) / nullif(priced_volume, 0) AS avg_price
FROM copies WHERE period >= DATE '2010-01-01' GROUP BY level, market_id, region, period"""

SERIES_MEASURES_LONG = f"""
WITH series AS ({rollup_sql(STRICT_VOLUME_SUM)})
SELECT market_id, period, 'volume' AS name, volume AS value FROM series
UNION ALL SELECT market_id, period, 'daily_volume', volume / day(last_day(period)) FROM series"""

LATEST_MONTHS = f"""
SELECT market_id, area_code, period,
    row_number() OVER (PARTITION BY market_id, area_code ORDER BY period DESC)::INT AS recency,
    {LENIENT_VOLUME_SUM} AS volume
FROM monthly_intake GROUP BY market_id, area_code, period QUALIFY recency <= 5"""

FIRST_DIFFERENCES = f"""
SELECT market_id, area_code, period, lag(period) OVER area AS previous_period, volume,
    volume - lag(volume) OVER area AS difference
FROM ({AREA_SERIES}) WINDOW area AS (PARTITION BY market_id, area_code ORDER BY period)
QUALIFY previous_period IS NOT NULL"""

FRACTION_SPLIT = f"""
SELECT *, row_number() OVER (PARTITION BY market_id, area_code ORDER BY period)::INT AS position,
    CASE WHEN position <= round_even(0.75 * count(*) OVER (PARTITION BY market_id, area_code), 0)
         THEN 'training' ELSE 'testing' END AS split
FROM ({AREA_SERIES})"""

HOLDOUT_SPLIT_PLAN = f"""
SELECT *,
    CASE WHEN period > max(period) OVER (PARTITION BY market_id) - INTERVAL 6 MONTH
         THEN 'testing' ELSE 'training' END AS holdout_split,
    CASE WHEN period <= DATE '2021-12-31' THEN 'training' ELSE 'testing' END AS date_split
FROM ({rollup_sql(STRICT_VOLUME_SUM)})"""

SERIES_STATUS = """
WITH area_months AS (
    SELECT market_id, area_code, period, count(*) > count(DISTINCT region) AS repeated,
        bool_or(volume IS NULL) AS has_null, sum(volume) AS litres
    FROM monthly_intake WHERE period >= DATE '2010-01-01' GROUP BY ALL)
SELECT market_id, area_code, min(period) AS first_period, max(period) AS last_period,
    count(*) AS months,
    date_diff('month', min(period), max(period)) + 1 - count(*) AS missing_months,
    count(*) FILTER (repeated) AS repeated_months, count(*) FILTER (has_null) AS null_months,
    CASE WHEN missing_months > 0 THEN 'gap' WHEN repeated_months > 0 THEN 'repeated'
         WHEN null_months > 0 THEN 'has_null' WHEN count(*) < 36 THEN 'short'
         WHEN count(DISTINCT litres) = 1 THEN 'constant'
         WHEN bool_or(litres <= 0) THEN 'non_positive' ELSE 'ok' END AS status
FROM area_months GROUP BY market_id, area_code"""

PERIOD_COVERAGE = """
WITH calendar AS (
    SELECT market_id,
        unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
    FROM monthly_intake GROUP BY market_id),
due AS (
    SELECT market_id, area_code,
        unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
    FROM monthly_intake GROUP BY market_id, area_code),
absences AS (
    SELECT market_id, period, count(*) AS areas
    FROM due ANTI JOIN monthly_intake USING (market_id, area_code, period) GROUP BY ALL)
SELECT market_id, period, count(area_code) AS row_count, count(DISTINCT area_code) AS area_count,
    count(area_code) - count(volume) AS null_volumes,
    count(area_code) - count(price) AS null_prices,
    coalesce(max(areas), 0) AS absent_areas
FROM calendar LEFT JOIN monthly_intake USING (market_id, period)
    LEFT JOIN absences USING (market_id, period)
GROUP BY market_id, period"""

PROFILED_COLUMNS = {
    "monthly_intake": {
        "market_id": "bigint",
        "region": "int",
        "period": "date",
        "volume": "double",
        "area_name": "string",
        "area_code": "bigint",
        "price": "double",
    },
    "stored_forecasts": {
        "market_id": "bigint",
        "period": "date",
        "forecast_volume": "double",
        "forecast_daily": "double",
        "vintage": "string",
        "run_ts": "timestamp_ntz",
    },
}
COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position,
        '{data_type}' AS data_type, count(*) AS row_count, count({column}) AS non_null_count
    FROM {table}"""
    for table, columns in PROFILED_COLUMNS.items()
    for position, (column, data_type) in enumerate(columns.items(), 1)
)
