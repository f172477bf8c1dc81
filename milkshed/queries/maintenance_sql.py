"""DuckDB SQL for the expected results of the maintenance queries."""

RUN_AUDIT = """
SELECT market_id, vintage, run_ts, count(*) AS row_count, count(DISTINCT period) AS months,
    row_number() OVER (PARTITION BY market_id, vintage ORDER BY run_ts)::INT AS run_no,
    run_ts = max(run_ts) OVER (PARTITION BY market_id, vintage) AS is_latest,
    count(*) = 13 AND count(DISTINCT period) = 13
        AND max(period) = min(period) + INTERVAL 12 MONTH AS is_complete
FROM stored_forecasts GROUP BY market_id, vintage, run_ts"""

RUN_LOOKUP = """
SELECT * FROM stored_forecasts
WHERE vintage = 'Pronostico datos 2023-07' AND run_ts = TIMESTAMP '2023-10-03 11:17:14'"""

DELETE_RUN = RUN_LOOKUP

DELETE_VINTAGE = """
SELECT vintage, count(*) AS rows_before,
    count(*) FILTER (vintage <> 'Pronostico datos 2023-07') AS rows_after
FROM stored_forecasts GROUP BY vintage"""

PRUNE_REPEATED_RUNS = """
SELECT DISTINCT * FROM stored_forecasts
QUALIFY run_ts = max(run_ts) OVER (PARTITION BY market_id, vintage)"""

DELETE_PERIOD_RANGE = """
SELECT period, count(*) AS rows_before,
    count(*) FILTER (period NOT BETWEEN DATE '2023-05-01' AND DATE '2023-07-31') AS rows_after
FROM monthly_intake GROUP BY period"""
