"""DuckDB SQL for snapshot selection only, since SQL cannot parse the workbook contents."""

SNAPSHOT_SELECT = r"""
WITH proper AS (
    SELECT office_id, file_id, landed_at, split_part(file_name, '.', 1) AS prefix,
        try_strptime(split_part(file_name, '.', 3), '%Y_%m_%d')::DATE AS snapshot_date
    FROM report_files
    WHERE regexp_full_match(file_name, '(volumen|precio)\.\.\d{4}_\d{2}_\d{2}\.xlsx')),
landed AS (
    SELECT * FROM proper
    WHERE snapshot_date <= DATE '2023-10-31' AND landed_at < TIMESTAMP '2023-11-01'
    QUALIFY row_number() OVER (
        PARTITION BY office_id, prefix, snapshot_date ORDER BY landed_at DESC, file_id DESC) = 1)
SELECT office_id, snapshot_date, v.file_id AS volume_file_id, p.file_id AS price_file_id,
    count(*) OVER (PARTITION BY office_id) AS editions,
    (DATE '2023-10-31' - snapshot_date)::INT AS age_days
FROM landed v JOIN landed p USING (office_id, snapshot_date)
WHERE v.prefix = 'volumen' AND p.prefix = 'precio'
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY office_id)"""
