"""DuckDB SQL reference queries for the data quality checks on the staged delta."""

from linekeeper.plans.common_sql import IS_VALID, KEY, REPORTS_CTE, STORED_SERVICES_CTE

VALIDATE_SERVICE_DELTA = """
SELECT line_id, fault[1] AS verdict, fault[2] AS bad_column
FROM (
    SELECT line_id, CASE
        WHEN cod_sistema IS NULL THEN ['null_key', 'cod_sistema']
        WHEN cod_cliente IS NULL THEN ['null_key', 'cod_cliente']
        WHEN cod_cuenta IS NULL THEN ['null_key', 'cod_cuenta']
        WHEN cod_servicio IS NULL THEN ['null_key', 'cod_servicio']
        WHEN cod_sistema NOT BETWEEN 0 AND 255 THEN ['out_of_range', 'cod_sistema']
        WHEN cod_estado NOT BETWEEN 0 AND 255 THEN ['out_of_range', 'cod_estado']
        WHEN length(rtrim(cod_cuenta, ' ')) > 10 THEN ['too_long', 'cod_cuenta']
        WHEN length(rtrim(cod_servicio, ' ')) > 12 THEN ['too_long', 'cod_servicio']
        ELSE ['valid', NULL] END AS fault
    FROM master_servicio_delta
)
"""

DELTA_KEY_VIOLATIONS = f"""
WITH {REPORTS_CTE}
SELECT file_date, {KEY}, count(*) AS n_rows, count(DISTINCT coalesce(cod_estado, -1)) AS n_statuses,
       max(line_id) AS last_line_id, last(cod_estado ORDER BY line_id) AS cod_estado
FROM valid GROUP BY ALL HAVING n_rows > 1
"""

CLIENT_DELTA_PROBE = """
SELECT line_id, file_date, cod_cuenta, cod_servicio, cod_estado,
       if(cod_cuenta || cod_servicio IS NULL, NULL, lag(line_id) OVER same) AS previous_line_id,
       if(cod_cuenta || cod_servicio IS NULL, NULL, lag(cod_estado) OVER same) AS previous_estado
FROM master_servicio_delta WHERE cod_sistema = 1 AND cod_cliente = 100000000
WINDOW same AS (
    PARTITION BY rtrim(cod_cuenta, ' '), rtrim(cod_servicio, ' ') ORDER BY file_date, line_id
)
"""

SUPERSEDED_DELTA_ROWS = f"""
WITH {REPORTS_CTE}
SELECT late.line_id, newer.line_id AS newer_line_id,
       (newer.file_date - late.file_date)::INTEGER AS days_behind,
       newer.cod_estado IS DISTINCT FROM late.cod_estado AS would_change
FROM valid late JOIN valid newer USING ({KEY})
WHERE newer.file_date > late.file_date
  AND (newer.received_at, newer.line_id) < (late.received_at, late.line_id)
QUALIFY row_number() OVER (
    PARTITION BY late.line_id ORDER BY newer.file_date DESC, newer.line_id DESC) = 1
"""

DELTA_FEED_QUALITY = f"""
WITH {STORED_SERVICES_CTE},
checked AS (
    SELECT *, {IS_VALID} AS ok,
           (cod_cliente, rtrim(cod_cuenta, ' '), rtrim(cod_servicio, ' ')) AS service,
           EXISTS (
               FROM stored s WHERE s.cod_sistema = d.cod_sistema AND s.cod_cliente = d.cod_cliente
                   AND s.cod_cuenta = rtrim(d.cod_cuenta, ' ')
                   AND s.cod_servicio = rtrim(d.cod_servicio, ' ')) AS known,
           EXISTS (FROM core_estado_servicio e WHERE e.cod_estado = d.cod_estado) AS listed
    FROM master_servicio_delta d
)
SELECT file_date, cod_sistema, count(*) AS n_rows, count(*) FILTER (NOT ok) AS n_invalid,
       count(*) FILTER (ok) - count(DISTINCT service) FILTER (ok) AS n_repeats,
       count(*) FILTER (ok AND NOT known) AS n_unknown_key,
       count(*) FILTER (ok AND cod_estado IS NULL) AS n_null_status,
       count(cod_estado) FILTER (ok AND NOT listed) AS n_unlisted_status,
       count(*) FILTER (ok AND received_at::DATE > file_date) AS n_late
FROM checked GROUP BY ALL
"""

DELTA_VOLUME_ANOMALIES = """
WITH calendar AS (
    SELECT cod_sistema, unnest((
        SELECT generate_series(min(file_date), max(file_date), INTERVAL 1 DAY)
        FROM master_servicio_delta))::DATE AS file_date
    FROM core_sistema
),
volumes AS (
    SELECT cod_sistema, file_date, count(line_id) AS n_rows
    FROM calendar LEFT JOIN master_servicio_delta USING (cod_sistema, file_date) GROUP BY ALL
)
SELECT *, if(count(*) OVER week = 7, (median(n_rows) OVER week)::BIGINT, NULL) AS usual_rows,
       CASE WHEN usual_rows IS NULL THEN 'unknown' WHEN 2 * n_rows < usual_rows THEN 'low'
            WHEN n_rows > 2 * usual_rows THEN 'high' ELSE 'normal' END AS verdict
FROM volumes
WINDOW week AS (
    PARTITION BY cod_sistema ORDER BY file_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
"""
