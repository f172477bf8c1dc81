"""DuckDB SQL for the sheet cell queries, using self-joins on cells instead of map columns."""

SHEET_CTES = r"""
WITH cells AS (
    SELECT DISTINCT office_id, snapshot_date, sheet, row_no, col_no, cell_text,
        CASE WHEN regexp_full_match(cell_text, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?')
             THEN try_cast(cell_text AS DOUBLE) END AS number,
        date_trunc('month', CASE
            WHEN regexp_full_match(cell_text, '\d{5}')
            THEN DATE '1899-12-30' + try_cast(cell_text AS INT)
            WHEN regexp_full_match(cell_text, '\d{4}-\d{2}-\d{2}')
            THEN try_cast(cell_text AS DATE) END)::DATE AS as_month
    FROM sheet_cells WHERE cell_text <> ''),
volume_sheet AS (SELECT * FROM cells WHERE sheet = 'VOLUMEN REGIONAL Y DEPTAL '),
price_sheet AS (SELECT * FROM cells WHERE sheet = 'PRECIO ($) TOTAL DEP'),
month_columns AS (
    SELECT office_id, snapshot_date, col_no, as_month AS period
    FROM volume_sheet WHERE row_no = 4 AND col_no > 3 AND as_month IS NOT NULL),
area_rows AS (
    SELECT office_id, snapshot_date, row_no, r.number::INT AS region, a.cell_text AS volume_alias
    FROM volume_sheet r LEFT JOIN (SELECT * FROM volume_sheet WHERE col_no = 3) a
        USING (office_id, snapshot_date, row_no)
    WHERE row_no > 4 AND r.col_no = 2 AND r.number IN (1, 2)),
volumes AS (
    SELECT office_id, snapshot_date, market_id, region, period, number AS volume,
        area_name, area_code
    FROM area_rows JOIN month_columns USING (office_id, snapshot_date)
        LEFT JOIN volume_sheet USING (office_id, snapshot_date, row_no, col_no)
        JOIN area_lookup USING (office_id, volume_alias)
    WHERE cell_text IS NULL OR number IS NOT NULL),
area_columns AS (
    SELECT office_id, snapshot_date, col_no, cell_text AS price_alias
    FROM price_sheet WHERE row_no = 4 AND col_no > 2),
month_rows AS (
    SELECT office_id, snapshot_date, row_no, as_month AS period
    FROM price_sheet WHERE row_no > 4 AND col_no = 2 AND as_month IS NOT NULL),
complete_months AS (
    SELECT office_id, snapshot_date, row_no, col_no, price_alias, period, cell_text, number AS price
    FROM month_rows JOIN area_columns USING (office_id, snapshot_date)
        LEFT JOIN price_sheet USING (office_id, snapshot_date, row_no, col_no)
    QUALIFY bool_and(cell_text IS NOT NULL) OVER (PARTITION BY office_id, snapshot_date, row_no)),
prices AS (
    SELECT office_id, snapshot_date, area_code, period, price
    FROM complete_months JOIN area_lookup USING (office_id, price_alias) WHERE price IS NOT NULL),
facts AS (
    SELECT volumes.*, price
    FROM volumes LEFT JOIN prices USING (office_id, snapshot_date, area_code, period))"""

VOLUME_SHEET_ROWS = f"{SHEET_CTES} SELECT * FROM volumes"

PRICE_SHEET_ROWS = f"{SHEET_CTES} SELECT * FROM prices"

SHEET_FACT_ROWS = f"{SHEET_CTES} SELECT * FROM facts"

LOAD_BATCH_TOTALS = f"""{SHEET_CTES}
SELECT market_id, period, count(*) AS row_count, coalesce(sum(volume), 0) AS volume_sum,
    coalesce(sum(price), 0) AS price_sum, count(*) - count(price) AS unpriced_rows,
    coalesce(sum(volume) FILTER (price IS NULL), 0) AS unpriced_volume,
    (SELECT max(period) FROM monthly_intake) AS high_water_mark,
    coalesce(period > (SELECT max(period) FROM monthly_intake), true) AS is_new
FROM facts WHERE snapshot_date = DATE '2023-10-06' GROUP BY market_id, period"""

REPLAY_EDITIONS_WITH_RESTART = f"""{SHEET_CTES},
reached AS (SELECT DISTINCT office_id, snapshot_date, period FROM facts)
SELECT * FROM facts f WHERE NOT EXISTS (
    SELECT 1 FROM reached r
    WHERE r.office_id = f.office_id AND r.snapshot_date < f.snapshot_date
        AND r.period >= f.period)"""

UPSERT_REVISED_MONTHS = f"""{SHEET_CTES},
incoming AS (
    SELECT DISTINCT * EXCLUDE (office_id, snapshot_date) FROM facts
    QUALIFY snapshot_date = max(snapshot_date) OVER (
        PARTITION BY market_id, area_code, region, period))
SELECT *, 'replaced' AS action
FROM incoming SEMI JOIN monthly_intake USING (market_id, area_code, region, period)
UNION ALL SELECT *, 'inserted'
FROM incoming ANTI JOIN monthly_intake USING (market_id, area_code, region, period)
UNION ALL SELECT *, 'kept'
FROM monthly_intake ANTI JOIN incoming USING (market_id, area_code, region, period)"""

LATE_REPORT_ROWS = f"""{SHEET_CTES},
reported AS (
    SELECT market_id, area_code, region, period, snapshot_date, volume AS reported_volume
    FROM volumes WHERE volume IS NOT NULL AND period <= (SELECT max(period) FROM monthly_intake)
    QUALIFY row_number() OVER (
        PARTITION BY market_id, area_code, region, period
        ORDER BY snapshot_date DESC, volume DESC) = 1)
SELECT reported.*, max(volume) AS stored_volume,
    CASE WHEN count(area_name) = 0 THEN 'missing' ELSE 'revised' END AS reason
FROM reported LEFT JOIN monthly_intake USING (market_id, area_code, region, period)
GROUP BY ALL HAVING max(volume) IS NULL OR max(volume) <> max(reported_volume)"""

REPORT_REVISIONS = f"""{SHEET_CTES},
stated AS (
    SELECT office_id, area_code, region, period, snapshot_date, max(volume) AS volume
    FROM volumes WHERE volume IS NOT NULL GROUP BY ALL)
SELECT later.*, earlier.snapshot_date AS previous_date, earlier.volume AS previous_volume,
    later.volume - earlier.volume AS change,
    (later.volume - earlier.volume) / nullif(earlier.volume, 0) AS rel_change
FROM stated later ASOF JOIN stated earlier
    ON later.office_id = earlier.office_id AND later.area_code = earlier.area_code
    AND later.region = earlier.region AND later.period = earlier.period
    AND later.snapshot_date > earlier.snapshot_date
WHERE later.volume <> earlier.volume"""

AREA_NAME_AUDIT = f"""{SHEET_CTES},
seen AS (
    SELECT office_id, 'volume' AS kind, volume_alias AS name, snapshot_date
    FROM area_rows WHERE volume_alias IS NOT NULL
    UNION SELECT office_id, 'price', price_alias, snapshot_date FROM area_columns),
matched AS (
    SELECT *, (
        SELECT count(*) FROM area_lookup l WHERE l.office_id = seen.office_id
            AND name = CASE kind WHEN 'volume' THEN volume_alias ELSE price_alias END) AS matches
    FROM seen)
SELECT office_id, kind, name, matches,
    CASE matches WHEN 0 THEN 'unmatched' ELSE 'ambiguous' END AS problem,
    count(*) AS editions, max(snapshot_date) AS last_seen
FROM matched WHERE matches <> 1 GROUP BY ALL"""

STRAY_SHEET_CELLS = f"""{SHEET_CTES}
SELECT office_id, snapshot_date, 'volume' AS kind, row_no, col_no, volume_alias AS name, period,
    cell_text
FROM area_rows JOIN month_columns USING (office_id, snapshot_date)
    JOIN volume_sheet USING (office_id, snapshot_date, row_no, col_no)
WHERE number IS NULL AND cell_text <> 'nd'
UNION ALL
SELECT office_id, snapshot_date, 'price', row_no, col_no, price_alias, period, cell_text
FROM complete_months WHERE price IS NULL AND cell_text <> 'nd'"""

SHEET_TOTAL_CHECK = f"""{SHEET_CTES},
labelled AS (
    SELECT c.*, l.cell_text AS label, l.number AS region
    FROM volume_sheet c JOIN volume_sheet l USING (office_id, snapshot_date, row_no)
    WHERE row_no > 4 AND l.col_no = 2),
in_sheet AS (
    SELECT office_id, snapshot_date, period, sum(number) FILTER (label = 'Total') AS stated_total,
        coalesce(sum(number) FILTER (region IN (1, 2)), 0) AS area_total
    FROM month_columns LEFT JOIN labelled USING (office_id, snapshot_date, col_no) GROUP BY ALL),
loaded AS (SELECT office_id, snapshot_date, period, sum(volume) AS litres FROM volumes GROUP BY ALL)
SELECT in_sheet.*, coalesce(litres, 0) AS loaded_total,
    CASE WHEN stated_total IS NULL THEN 'no_total'
         WHEN abs(area_total - stated_total) > 0.5 THEN 'sheet_differs'
         WHEN abs(loaded_total - area_total) > 0.5 THEN 'load_differs' ELSE 'ok' END AS status
FROM in_sheet LEFT JOIN loaded USING (office_id, snapshot_date, period)"""
