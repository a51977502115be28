"""DuckDB SQL equivalents of the phone record data quality jobs."""

from linekeeper.plans.common_sql import (
    EXCLUDED_DEBTORS,
    PASSES_ON_STORED_CTE,
    PHONE_RECORDS_CTE,
    STORED_SERVICES_CTE,
)

MISSING_DEBTOR_PHONES = f"""
WITH {PASSES_ON_STORED_CTE}
SELECT cod_luna, phone,
       (SELECT min(m.moroso) FROM moroso m
        WHERE m.cod_luna = c.cod_luna AND m.moroso NOT IN {EXCLUDED_DEBTORS}) AS moroso,
       [7, 8, 6][max(pass_no)] AS tipo_estado, sum(n_services)::BIGINT AS n_services
FROM candidates c ANTI JOIN phones USING (cod_luna, phone)
WHERE phone <> '' GROUP BY cod_luna, phone
"""

MERGE_DUPLICATE_PHONES = f"""
WITH {PHONE_RECORDS_CTE}
SELECT id_detalle, max(id_detalle) OVER same AS kept_id, count(*) OVER same AS n_records,
       count(DISTINCT coalesce(tipo_estado::VARCHAR, '')) OVER same > 1 AS states_differ
FROM phones
WINDOW same AS (
    PARTITION BY moroso, phone, if(moroso IS NOT NULL AND phone <> '', NULL, id_detalle)
)
"""

SHARED_PHONE_NUMBERS = f"""
WITH {PHONE_RECORDS_CTE}, {STORED_SERVICES_CTE},
held AS (
    SELECT phone, count(DISTINCT moroso) AS n_debtors, count(DISTINCT cod_luna) AS n_lunas
    FROM phones WHERE has_debtor AND phone <> '' GROUP BY ALL HAVING n_debtors >= 2
)
SELECT (row_number() OVER (ORDER BY n_debtors DESC, phone))::INTEGER AS place, *,
       (SELECT count(*) FROM stored s WHERE s.phone = held.phone) AS n_services
FROM held ORDER BY place LIMIT 100
"""

NEAR_MISS_PHONE_MATCHES = f"""
WITH {PASSES_ON_STORED_CTE},
pairs AS (
    SELECT DISTINCT id_detalle, c.phone AS known, p.phone AS typed
    FROM phones p ANTI JOIN hits USING (id_detalle) JOIN candidates c ON c.cod_luna = p.cod_luna
    WHERE length(p.phone) >= 7 AND abs(length(p.phone) - length(c.phone)) <= 1
)
SELECT id_detalle, known AS phone, typed AS typed_number,
       count(*) OVER (PARTITION BY id_detalle) AS n_suggestions
FROM pairs
WHERE list_bool_or([
    left(typed, i) = left(known, i) AND (
        substr(typed, i + 2) = substr(known, i + 2) OR substr(typed, i + 1) = substr(known, i + 2)
        OR substr(typed, i + 2) = substr(known, i + 1))
    FOR i IN range(length(typed) + 1)])
"""

PHONE_FORMAT_PROFILE = f"""
WITH {PHONE_RECORDS_CTE}, {STORED_SERVICES_CTE}
SELECT side,
       regexp_replace(regexp_replace(phone, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
       count(*) AS n_values, count(DISTINCT phone) AS n_distinct,
       count(*) / sum(count(*)) OVER (PARTITION BY side) AS side_share
FROM (SELECT 'record' AS side, phone FROM phones UNION ALL SELECT 'service', phone FROM stored)
WHERE phone IS NOT NULL GROUP BY side, shape
"""
