"""DuckDB SQL reference queries for the debtor jobs."""

from linekeeper.plans.common_sql import (
    KEY,
    PHONE_RECORDS_CTE,
    REPORTS_CTE,
    STORED_SERVICES_CTE,
)

DEBTOR_OVERVIEW = f"""
WITH {STORED_SERVICES_CTE}, {PHONE_RECORDS_CTE}
SELECT m.moroso, m.cod_luna,
       (SELECT count(*) FROM clients c JOIN accounts USING (cod_sistema, cod_cliente)
        WHERE c.cod_luna = m.cod_luna) AS n_accounts,
       (SELECT count(*) FROM clients c JOIN stored USING (cod_sistema, cod_cliente)
        WHERE c.cod_luna = m.cod_luna) AS n_services,
       (SELECT count(DISTINCT phone) FROM phones p
        WHERE p.moroso = m.moroso AND phone <> '') AS n_phones,
       (SELECT count(DISTINCT id_gestion) FROM gestion g WHERE g.moroso = m.moroso) AS n_actions,
       (SELECT max(fecha_gestion) FROM gestion g
        WHERE g.moroso = m.moroso AND contacto) AS last_contact
FROM moroso m
"""

ACTION_STATUS_AS_OF = f"""
WITH {REPORTS_CTE}, {STORED_SERVICES_CTE}, {PHONE_RECORDS_CTE},
reports AS (
    SELECT id_detalle, v.line_id, v.file_date, v.received_at, v.cod_estado
    FROM valid v JOIN stored USING ({KEY}) JOIN clients USING (cod_sistema, cod_cliente)
    JOIN phones USING (cod_luna, phone)
)
SELECT id_gestion, line_id, cod_estado, (recorded_at::DATE - file_date)::INTEGER AS age_days
FROM (SELECT DISTINCT id_gestion, id_detalle, recorded_at FROM gestion) g
LEFT JOIN reports r ON r.id_detalle = g.id_detalle AND received_at <= recorded_at
QUALIFY row_number() OVER (PARTITION BY id_gestion ORDER BY file_date DESC, line_id DESC) = 1
"""

_EDGES_CTE = f"""{PHONE_RECORDS_CTE},
numbers AS (
    SELECT *
    FROM (SELECT DISTINCT moroso, phone FROM phones WHERE has_debtor AND length(phone) >= 7)
    QUALIFY count(*) OVER (PARTITION BY phone) <= 20
),
links AS MATERIALIZED (
    SELECT a.moroso AS one, b.moroso AS other FROM numbers a JOIN numbers b USING (phone)
    UNION ALL
    SELECT a.moroso, b.moroso FROM moroso a JOIN moroso b USING (cod_luna)
)"""

DEBTOR_CLUSTERS = f"""
WITH RECURSIVE {_EDGES_CTE},
reach(moroso, lower_id) AS (
    SELECT m.moroso, m.moroso FROM moroso m
    UNION
    SELECT other, lower_id FROM reach r JOIN links ON one = r.moroso WHERE lower_id < other
)
SELECT moroso, min(lower_id) AS cluster_id,
       count(*) OVER (PARTITION BY min(lower_id)) AS cluster_size
FROM reach GROUP BY moroso
"""

CONTACT_TRACE_HOPS = f"""
WITH RECURSIVE {_EDGES_CTE},
traced(debtor, hops, nearest_moroso) USING KEY (debtor) AS (
    SELECT DISTINCT g.moroso, 0, g.moroso FROM gestion g WHERE contacto AND g.moroso IS NOT NULL
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_moroso) FROM traced JOIN links ON one = debtor
    WHERE other NOT IN (SELECT debtor FROM recurring.traced) GROUP BY other
)
SELECT m.moroso, hops, nearest_moroso FROM moroso m LEFT JOIN traced ON debtor = m.moroso
"""
