"""DuckDB SQL equivalents of the report jobs, for the default run date and creditor."""

from linekeeper.plans.common_sql import PHONE_RECORDS_CTE

EXPORT_DAILY_REPORT = """
SELECT row_number() OVER (ORDER BY id_gestion) AS line_no, '10_20250103.txt' AS file_name,
       id_gestion, coalesce(linea, '') AS line
FROM gestion WHERE gestion_cliente = 15 AND fecha_gestion = DATE '2025-01-03'
"""

EXPORT_REPORT_BACKFILL = """
WITH asked AS (
    SELECT run_date - if(isodow(run_date) = 1, 3, 1) AS report_date,
           count(DISTINCT run_date) AS n_run_dates
    FROM load_runs GROUP BY ALL
)
SELECT report_date, strftime(report_date, '10_%Y%m%d.txt') AS file_name, n_run_dates,
       count(id_gestion) AS n_lines,
       (coalesce(sum(strlen(linea)), 0) + 2 * n_lines)::BIGINT AS n_bytes
FROM asked LEFT JOIN gestion ON gestion_cliente = 15 AND fecha_gestion = report_date
GROUP BY report_date, n_run_dates
"""

COMPOSE_REPORT_LINES = rf"""
WITH {PHONE_RECORDS_CTE}
SELECT DISTINCT id_gestion, fecha_gestion AS report_date, '10_20250103.txt' AS file_name,
       concat(id_gestion, '|20250103|', strftime(recorded_at, '%H:%M:%S'), '|', m.cod_luna, '|',
              g.moroso, '|', regexp_replace(p.phone, '[|\r\n]', ' ', 'g'), '|', d.tipo_estado, '|',
              contacto::INTEGER, '|', trim(regexp_replace(linea, '[|\r\n]', ' ', 'g'), ' ')) AS line
FROM gestion g
LEFT JOIN moroso m ON m.moroso = g.moroso
LEFT JOIN detalle_moroso d ON d.id_detalle = g.id_detalle
LEFT JOIN phones p ON p.id_detalle = g.id_detalle
WHERE gestion_cliente = 15 AND fecha_gestion = DATE '2025-01-03'
"""

UNEXPORTED_ACTIONS = """
SELECT DISTINCT id_gestion,
       CASE WHEN fecha_gestion IS NULL THEN 'no_date' WHEN isodow(fecha_gestion) = 7 THEN 'sunday'
            ELSE 'late' END AS reason,
       if(reason = 'late', fecha_gestion + if(isodow(fecha_gestion) = 5, 3, 1), NULL) AS last_chance
FROM gestion WHERE gestion_cliente = 15 AND coalesce(recorded_at >= last_chance, true)
"""
