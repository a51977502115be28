"""DuckDB SQL equivalents of the refresh jobs."""

from linekeeper.plans.common_sql import (
    EXCLUDED_DEBTORS,
    KEY,
    PASSES_ON_MERGED_CTE,
    PHONE_RECORDS_CTE,
    REPORTS_CTE,
    STORED_SERVICES_CTE,
)

REFRESH_PHONE_STATUS = f"""
WITH {PASSES_ON_MERGED_CTE}
SELECT id_detalle, s0 AS old_estado, s3 AS tipo_estado FROM states
"""

INCREMENTAL_PHONE_REFRESH = f"""
WITH {PASSES_ON_MERGED_CTE}
SELECT id_detalle, count(*) AS n_changed_services, s0 AS old_estado, s3 AS tipo_estado
FROM merged
JOIN clients USING (cod_sistema, cod_cliente)
JOIN phones USING (cod_luna, phone)
JOIN states USING (id_detalle)
WHERE merged.cod_estado IS DISTINCT FROM merged.old_estado
GROUP BY id_detalle, s0, s3
"""

REPLAY_DAILY_REFRESH = f"""
WITH RECURSIVE {REPORTS_CTE}, {STORED_SERVICES_CTE}, {PHONE_RECORDS_CTE},
days AS (
    SELECT file_date, row_number() OVER (ORDER BY file_date) AS day_no
    FROM (SELECT DISTINCT file_date FROM valid)
),
links AS (
    SELECT id_detalle, s.*
    FROM stored s
    JOIN clients c USING (cod_sistema, cod_cliente)
    JOIN accounts USING (cod_sistema, cod_cliente, cod_cuenta)
    JOIN core_sistema USING (cod_sistema)
    JOIN phones USING (cod_luna, phone)
    WHERE c.cod_luna IN (SELECT cod_luna FROM moroso m WHERE m.moroso NOT IN {EXCLUDED_DEBTORS})
),
standing AS (
    SELECT id_detalle, day_no, if(r.line_id IS NULL, l.cod_estado, r.cod_estado) AS cod_estado
    FROM (SELECT *, unnest((SELECT list(days) FROM days), recursive := true) FROM links) l
    ASOF LEFT JOIN daily r USING ({KEY}, file_date)
),
hits AS MATERIALIZED (
    SELECT id_detalle, day_no, bool_or(cod_estado IN (20, 22, 23, 24, 25)) AS h1,
           bool_or(cod_estado = 30) AS h2, bool_or(cod_estado IN (10, 21)) AS h3
    FROM standing JOIN core_estado_servicio USING (cod_estado) GROUP BY ALL
),
replay(id_detalle, day_no, tipo_estado, n_changes, last_change) AS (
    SELECT id_detalle, 0::BIGINT, tipo_estado, 0::BIGINT, NULL::DATE FROM detalle_moroso
    UNION ALL
    SELECT id_detalle, day_no, s3, n_changes + if(s3 <> s0, 1, 0),
           if(s3 <> s0, file_date, last_change)
    FROM (
        SELECT r.id_detalle, d.day_no, d.file_date, n_changes, last_change, tipo_estado AS s0,
               if(h1 AND s0 <> 7, 7, s0) AS s1, if(h2 AND s1 NOT IN (2, 8, 10), 8, s1) AS s2,
               if(h3 AND s2 NOT IN (2, 3, 6), 6, s2) AS s3
        FROM replay r
        JOIN days d ON d.day_no = r.day_no + 1
        LEFT JOIN hits h ON h.id_detalle = r.id_detalle AND h.day_no = d.day_no
    )
)
SELECT id_detalle, tipo_estado, n_changes, last_change
FROM replay WHERE day_no = (SELECT count(*) FROM days)
"""

PHONE_CHANGE_LOG = f"""
WITH {PASSES_ON_MERGED_CTE}
SELECT id_detalle, pass_no, moroso, [s0, s1, s2][pass_no] AS from_estado,
       [s1, s2, s3][pass_no] AS to_estado, n_services, from_delta
FROM states JOIN hits USING (id_detalle)
WHERE from_estado <> to_estado
"""

CASCADE_COUNTS = f"""
WITH {PASSES_ON_MERGED_CTE}
SELECT 0 AS step_no, count(*) AS n_matched, count(*) AS n_updated,
       count(*) FILTER (cod_estado IS DISTINCT FROM old_estado) AS n_lasting
FROM merged WHERE matched
UNION ALL
SELECT 1, count(*) FILTER (h1), count(*) FILTER (s1 <> s0),
       count(*) FILTER (s1 <> s0 AND s2 = s1 AND s3 = s2)
FROM states
UNION ALL
SELECT 2, count(*) FILTER (h2), count(*) FILTER (s2 <> s1),
       count(*) FILTER (s2 <> s1 AND s3 = s2 AND s3 <> s0)
FROM states
UNION ALL
SELECT 3, count(*) FILTER (h3), count(*) FILTER (s3 <> s2), count(*) FILTER (s3 <> s2 AND s3 <> s0)
FROM states
"""

PHONE_STATE_TRANSITIONS = f"""
WITH {PASSES_ON_MERGED_CTE}
SELECT s0 AS old_estado, concat(h1::INTEGER, h2::INTEGER, h3::INTEGER) AS hit_groups,
       s3 AS new_estado, count(*) AS n_records, count(DISTINCT moroso) AS n_debtors
FROM states WHERE tipo_detalle = 1 GROUP BY ALL
"""
