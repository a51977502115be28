"""DuckDB SQL equivalents of the service master jobs."""

from linekeeper.plans.common_sql import KEY, MERGED_SERVICES_CTE

_STORED_KEY = "cod_sistema, cod_cliente, stored_cuenta AS cod_cuenta, stored_servicio AS cod_servicio"

MERGE_SERVICE_STATUS = f"""
WITH {MERGED_SERVICES_CTE}
SELECT {_STORED_KEY}, telefono, matched, old_estado, cod_estado FROM merged
"""

UPSERT_SERVICE_MASTER = f"""
WITH {MERGED_SERVICES_CTE}
SELECT {_STORED_KEY}, cod_estado, telefono,
       if(cod_estado IS DISTINCT FROM old_estado, 'updated', 'unchanged') AS outcome
FROM merged
UNION ALL
SELECT {KEY}, cod_estado, NULL, 'inserted'
FROM winners ANTI JOIN stored USING ({KEY})
SEMI JOIN accounts USING (cod_sistema, cod_cliente, cod_cuenta)
"""

EXPORT_SERVICE_CHANGES = f"""
WITH {MERGED_SERVICES_CTE}
SELECT DISTINCT line_id, concat_ws('|', {KEY}, coalesce(w.cod_estado::VARCHAR, '')) AS line
FROM winners w JOIN stored s USING ({KEY})
WHERE w.cod_estado IS DISTINCT FROM s.cod_estado
"""

UNMATCHED_DELTA_ROWS = f"""
WITH {MERGED_SERVICES_CTE}
SELECT line_id, CASE
    WHEN cod_sistema NOT IN (SELECT cod_sistema FROM core_sistema) THEN 'unknown_system'
    WHEN NOT EXISTS (
        FROM clients c WHERE c.cod_sistema = v.cod_sistema AND c.cod_cliente = v.cod_cliente
    ) THEN 'unknown_client'
    WHEN NOT EXISTS (
        FROM accounts a WHERE a.cod_sistema = v.cod_sistema AND a.cod_cliente = v.cod_cliente
                          AND a.cod_cuenta = v.cod_cuenta
    ) THEN 'unknown_account'
    ELSE 'unknown_service' END AS reason,
    min(file_date) OVER (PARTITION BY {KEY}) AS first_date
FROM valid v ANTI JOIN stored USING ({KEY})
"""

SERVICE_STATUS_ROLLUP = f"""
WITH {MERGED_SERVICES_CTE}
SELECT ['both', 'system', 'status', 'total'][grouping(cod_sistema, cod_estado) + 1] AS grain,
       cod_sistema, cod_estado, count(*) AS n_services, count(*) FILTER (changed) AS n_changed,
       count(DISTINCT client) AS n_clients, count(DISTINCT nullif(phone, '')) AS n_phones
FROM (
    SELECT *, cod_estado IS DISTINCT FROM old_estado AS changed,
           [cod_sistema, cod_cliente] AS client
    FROM merged
)
GROUP BY CUBE (cod_sistema, cod_estado)
"""
