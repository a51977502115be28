"""DuckDB SQL equivalents of the matching jobs."""

from linekeeper.plans.common_sql import (
    EXCLUDED_DEBTORS,
    PASSES_ON_STORED_CTE,
    PHONE_RECORDS_CTE,
    STORED_SERVICES_CTE,
)

NORMALISE_PHONES = f"""
WITH {PHONE_RECORDS_CTE}
SELECT id_detalle, nullif(regexp_extract(descripcion, '^ *([0#])', 1), '') AS prefix, phone
FROM phones
"""

PHONE_CANDIDATES = f"""
WITH {PASSES_ON_STORED_CTE}
SELECT pass_no, cod_luna, phone, n_services FROM candidates
"""

PHONE_CANDIDATES_EXCLUDING = f"""
WITH {PASSES_ON_STORED_CTE}
SELECT pass_no, cod_luna, phone, count(*) AS n_services
FROM counting ANTI JOIN luna_control USING (cod_luna)
WHERE cod_cliente <> 100000000 GROUP BY ALL
"""

PHONE_STATUS_CASCADE = f"""
WITH {PASSES_ON_STORED_CTE}
SELECT id_detalle, s0 AS old_estado, s1 AS after_pass1, s2 AS after_pass2, s3 AS tipo_estado
FROM states
"""

APPLY_SINGLE_PASS = f"""
WITH {PASSES_ON_STORED_CTE}
SELECT 1 AS pass_no, id_detalle, moroso, s0 AS old_estado, 7 AS new_estado
FROM states WHERE h1 AND s0 <> 7
UNION ALL SELECT 2, id_detalle, moroso, s0, 8 FROM states WHERE h2 AND s0 NOT IN (2, 8, 10)
UNION ALL SELECT 3, id_detalle, moroso, s0, 6 FROM states WHERE h3 AND s0 NOT IN (2, 3, 6)
"""

CONFLICTING_SERVICE_PHONES = f"""
WITH {PASSES_ON_STORED_CTE}
SELECT cod_luna, phone, printf('%03d', sum([100, 10, 1][pass_no])::INTEGER) AS hit_groups,
       sum(n_services)::BIGINT AS n_services,
       (SELECT count(*) FROM phones p
        WHERE p.cod_luna = c.cod_luna AND p.phone = c.phone) AS n_records
FROM candidates c GROUP BY cod_luna, phone HAVING count(*) > 1
"""

CANDIDATE_FUNNEL = f"""
WITH {STORED_SERVICES_CTE},
tested AS (
    SELECT cod_sistema, CASE
        WHEN telefono IS NULL THEN 0
        WHEN cod_sistema NOT IN (SELECT cod_sistema FROM core_sistema) THEN 1
        WHEN NOT EXISTS (
            FROM accounts a WHERE a.cod_sistema = s.cod_sistema AND a.cod_cliente = s.cod_cliente
                              AND a.cod_cuenta = s.cod_cuenta) THEN 2
        WHEN NOT EXISTS (
            FROM clients c WHERE c.cod_sistema = s.cod_sistema AND c.cod_cliente = s.cod_cliente
                             AND c.cod_luna IS NOT NULL) THEN 3
        WHEN NOT EXISTS (
            FROM clients c JOIN moroso m USING (cod_luna)
            WHERE c.cod_sistema = s.cod_sistema AND c.cod_cliente = s.cod_cliente
              AND m.moroso NOT IN {EXCLUDED_DEBTORS}) THEN 4
        WHEN NOT EXISTS (FROM core_estado_servicio e WHERE e.cod_estado = s.cod_estado) THEN 5
        WHEN cod_estado NOT IN (10, 20, 21, 22, 23, 24, 25, 30) THEN 6
        ELSE 7 END AS passed
    FROM stored s
)
SELECT cod_sistema, count(*) AS n_services, count(*) FILTER (passed >= 1) AS n_phone,
       count(*) FILTER (passed >= 2) AS n_system, count(*) FILTER (passed >= 3) AS n_account,
       count(*) FILTER (passed >= 4) AS n_client, count(*) FILTER (passed >= 5) AS n_debtor,
       count(*) FILTER (passed >= 6) AS n_status, count(*) FILTER (passed >= 7) AS n_candidate
FROM tested GROUP BY ALL
"""

UNMATCHED_PHONE_REASONS = f"""
WITH {PASSES_ON_STORED_CTE}
SELECT id_detalle, CASE
    WHEN NOT has_debtor THEN 'no_debtor'
    WHEN cod_luna IS NULL THEN 'no_luna'
    WHEN coalesce(phone, '') = '' THEN 'no_number'
    WHEN NOT EXISTS (
        FROM moroso m WHERE m.cod_luna = p.cod_luna AND m.moroso NOT IN {EXCLUDED_DEBTORS}
    ) THEN 'excluded'
    WHEN NOT EXISTS (FROM clients c WHERE c.cod_luna = p.cod_luna) THEN 'no_client'
    WHEN EXISTS (
        FROM stored s JOIN clients c USING (cod_sistema, cod_cliente)
        WHERE c.cod_luna = p.cod_luna AND s.phone = p.phone
    ) THEN 'service_filtered'
    WHEN EXISTS (FROM stored s WHERE s.phone = p.phone) THEN 'other_owner'
    ELSE 'unknown_number' END AS reason
FROM phones p ANTI JOIN hits USING (id_detalle)
"""
