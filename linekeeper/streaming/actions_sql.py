"""DuckDB reference queries for the final results of the collection action streams."""

STREAM_REPORT_EXPORT = """
SELECT DISTINCT id_gestion, fecha_gestion AS report_date,
       strftime(fecha_gestion, '10_%Y%m%d.txt') AS file_name, coalesce(linea, '') AS line,
       recorded_at::DATE > fecha_gestion AS is_late
FROM gestion WHERE gestion_cliente = 15 AND fecha_gestion IS NOT NULL
"""

STREAM_CONTACT_SESSIONS = """
WITH pauses AS (
    SELECT *, epoch_us(recorded_at) - epoch_us(lag(recorded_at) OVER (
                  PARTITION BY moroso ORDER BY recorded_at)) > 1800e6 AS after_pause
    FROM (SELECT DISTINCT * FROM gestion WHERE moroso IS NOT NULL)
)
SELECT moroso, min(recorded_at) AS first_at, max(recorded_at) AS last_at, count(*) AS n_actions,
       count(DISTINCT id_detalle) AS n_records, coalesce(bool_or(contacto), false) AS reached
FROM (
    SELECT *,
           sum(if(after_pause, 1, 0)) OVER (PARTITION BY moroso ORDER BY recorded_at) AS session_no
    FROM pauses
)
GROUP BY moroso, session_no
"""
