"""DuckDB reference queries for the final results of the status report streams."""

from linekeeper.plans.common_sql import IS_VALID, KEY, REPORTS_CTE

STREAM_LATEST_STATUS = f"""
WITH {REPORTS_CTE}
SELECT {KEY}, w.line_id, w.file_date, w.cod_estado, count(*) AS n_reports
FROM winners w JOIN valid USING ({KEY}) GROUP BY ALL
"""

STREAM_DELTA_DEDUP = f"""
WITH {REPORTS_CTE}
SELECT DISTINCT file_date, {KEY}, cod_estado FROM valid
"""

STREAM_DELTA_HOURLY_COUNTS = f"""
SELECT date_trunc('hour', received_at) AS hour_start, cod_sistema, count(*) AS n_rows,
       count(*) FILTER (NOT ok) AS n_invalid,
       count(*) FILTER (received_at::DATE > file_date) AS n_late,
       count(*) FILTER (ok AND cod_estado IN (20, 22, 23, 24, 25)) AS n_pass1,
       count(*) FILTER (ok AND cod_estado = 30) AS n_pass2,
       count(*) FILTER (ok AND cod_estado IN (10, 21)) AS n_pass3
FROM (SELECT *, {IS_VALID} AS ok FROM master_servicio_delta) GROUP BY ALL
"""
