"""DuckDB SQL for the weekly queries."""

WEEKLY_ROLLUP = """
WITH weeks AS (
    SELECT date_trunc('week', delivery_date)::DATE AS week_start, company,
        coalesce(sum(litres), 0)::BIGINT AS total_litres, min(delivery_date) AS first_date,
        max(delivery_date) AS last_date, count(DISTINCT producer_id) AS producers
    FROM (SELECT DISTINCT ON (delivery_id) * FROM deliveries)
    WHERE delivery_date IS NOT NULL GROUP BY ALL)
SELECT *, EXISTS (
    SELECT 1 FROM strike_days
    WHERE strike_date BETWEEN week_start AND week_start + 6)::INT AS strike
FROM weeks"""

STREAM_WEEKLY_ROLLUP = WEEKLY_ROLLUP

WEEKLY_SPLIT_EXPORT = f"""
SELECT CASE WHEN max(week_start) OVER () - week_start <= 42
            THEN 'validation' ELSE 'training' END AS split, *
FROM ({WEEKLY_ROLLUP})"""

WEEKLY_FILE_LOAD = r"""
WITH files AS (
    SELECT file_id, nullif(regexp_extract(file_name, '^(training|validation)'), '') AS split,
        regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS texts
    FROM weekly_files),
numbered AS (
    SELECT file_id, generate_subscripts(texts, 1)::INT AS line_no, split, unnest(texts) AS line
    FROM files),
fields AS (
    SELECT *, [nullif(nullif(x, ''), 'NA') FOR x IN string_split(line, ';')] AS f FROM numbered
    WHERE line NOT IN ('', 'semana;empresa;total_litros;min_fecha;max_fecha;cant_prod;dummy_paro')),
judged AS (
    SELECT *, CASE
        WHEN len(f) <> 7 THEN 'bad_shape'
        WHEN f[1] IS NULL OR f[2] IS NULL OR f[7] NOT IN ('0', '1')
            OR NOT list_bool_and([regexp_full_match(x, '-?\d{1,18}') FOR x IN [f[3], f[6]]])
            OR NOT list_bool_and([
                regexp_full_match(x, '\d{4}-\d{2}-\d{2}') AND try_cast(x AS DATE) IS NOT NULL
                FOR x IN [f[1], f[4], f[5]] IF x IS NOT NULL])
        THEN 'bad_value' ELSE 'ok' END AS status,
        CASE status WHEN 'ok' THEN f END AS good
    FROM fields)
SELECT file_id, line_no, split, status, good[1]::DATE AS week_start, good[2] AS company,
    good[3]::BIGINT AS total_litres, good[4]::DATE AS first_date, good[5]::DATE AS last_date,
    good[6]::BIGINT AS producers, good[7]::INT AS strike
FROM judged"""
