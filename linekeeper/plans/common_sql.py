"""Common table expressions shared by the DuckDB reference queries.

The queries follow the default rules and favour readability over performance. They are independent
implementations of each job, not translations of the Spark plans.
"""

KEY = "cod_sistema, cod_cliente, cod_cuenta, cod_servicio"

EXCLUDED_DEBTORS = "(993623, 988348, 1244113, 1170435)"

IS_VALID = """coalesce(
    cod_sistema BETWEEN 0 AND 255 AND cod_cliente IS NOT NULL
    AND length(rtrim(cod_cuenta, ' ')) <= 10 AND length(rtrim(cod_servicio, ' ')) <= 12
    AND coalesce(cod_estado, 0) BETWEEN 0 AND 255, false)"""

REPORTS_CTE = f"""
valid AS (
    SELECT * REPLACE (rtrim(cod_cuenta, ' ') AS cod_cuenta,
                      rtrim(cod_servicio, ' ') AS cod_servicio)
    FROM master_servicio_delta WHERE {IS_VALID}
),
daily AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY {KEY}, file_date ORDER BY line_id DESC) = 1
),
winners AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY file_date DESC, line_id DESC) = 1
)"""

STORED_SERVICES_CTE = """
stored AS (
    SELECT cod_sistema, cod_cliente, rtrim(cod_cuenta, ' ') AS cod_cuenta,
           rtrim(cod_servicio, ' ') AS cod_servicio, s.cod_cuenta AS stored_cuenta,
           s.cod_servicio AS stored_servicio, cod_estado, cod_estado AS old_estado,
           telefono, rtrim(telefono, ' ') AS phone
    FROM master_servicio s
),
accounts AS (
    SELECT DISTINCT cod_sistema, cod_cliente, rtrim(cod_cuenta, ' ') AS cod_cuenta
    FROM master_cuenta
),
clients AS (SELECT DISTINCT * FROM master_cliente)"""

MERGED_SERVICES_CTE = f"""{REPORTS_CTE}, {STORED_SERVICES_CTE},
merged AS (
    SELECT s.* REPLACE (if(w.line_id IS NULL, s.cod_estado, w.cod_estado) AS cod_estado),
           w.line_id IS NOT NULL AS matched
    FROM stored s LEFT JOIN winners w USING ({KEY})
)"""

PHONE_RECORDS_CTE = """
phones AS (
    SELECT d.*, m.cod_luna, m.moroso IS NOT NULL AS has_debtor,
           CASE WHEN left(trim(descripcion, ' '), 1) IN ('0', '#')
                THEN rtrim(substr(trim(descripcion, ' '), 2, 15), ' ')
                ELSE trim(descripcion, ' ') END AS phone
    FROM detalle_moroso d LEFT JOIN moroso m ON m.moroso = d.moroso
    WHERE tipo_detalle = 1
)"""

_PASSES_CTE = f"""
counting AS (
    SELECT s.*, c.cod_luna,
           CASE WHEN cod_estado IN (20, 22, 23, 24, 25) THEN 1 WHEN cod_estado = 30 THEN 2
                WHEN cod_estado IN (10, 21) THEN 3 END AS pass_no
    FROM services s
    JOIN clients c USING (cod_sistema, cod_cliente)
    JOIN accounts USING (cod_sistema, cod_cliente, cod_cuenta)
    JOIN core_sistema USING (cod_sistema)
    JOIN core_estado_servicio USING (cod_estado)
    WHERE telefono IS NOT NULL AND pass_no IS NOT NULL
      AND c.cod_luna IN (SELECT cod_luna FROM moroso m WHERE m.moroso NOT IN {EXCLUDED_DEBTORS})
),
candidates AS (
    SELECT pass_no, cod_luna, phone, count(*) AS n_services,
           bool_or(cod_estado IS DISTINCT FROM old_estado) AS from_delta
    FROM counting GROUP BY ALL
),
{PHONE_RECORDS_CTE},
hits AS (SELECT id_detalle, c.* FROM phones JOIN candidates c USING (cod_luna, phone)),
passes AS (
    SELECT id_detalle, moroso, tipo_detalle, tipo_estado AS s0,
           id_detalle IN (SELECT id_detalle FROM hits WHERE pass_no = 1) AS h1,
           id_detalle IN (SELECT id_detalle FROM hits WHERE pass_no = 2) AS h2,
           id_detalle IN (SELECT id_detalle FROM hits WHERE pass_no = 3) AS h3
    FROM detalle_moroso
),
states AS (
    SELECT *, if(h1 AND s0 <> 7, 7, s0) AS s1, if(h2 AND s1 NOT IN (2, 8, 10), 8, s1) AS s2,
           if(h3 AND s2 NOT IN (2, 3, 6), 6, s2) AS s3
    FROM passes
)"""

PASSES_ON_STORED_CTE = (
    f"{STORED_SERVICES_CTE}, services AS (SELECT * FROM stored), {_PASSES_CTE}"
)
PASSES_ON_MERGED_CTE = (
    f"{MERGED_SERVICES_CTE}, services AS (SELECT * FROM merged), {_PASSES_CTE}"
)

WHITESPACE = "' ' || chr(9) || chr(13) || chr(10)"

EXPECTED_FILES_CTE = f"""
items AS (
    SELECT run_id, run_date, started_at, remote_dir, local_dir,
           trim(unnest(string_split(remote_files, ',')), {WHITESPACE}) AS item,
           generate_subscripts(string_split(remote_files, ','), 1) AS place
    FROM load_runs WHERE remote_dir IS NOT NULL
),
expected AS (
    SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY place))::INTEGER AS file_no,
           replace(item, '$$$', strftime(run_date, '%d%m')) AS file_name,
           remote_dir || if(ends_with(remote_dir, '/'), '', '/') || file_name AS remote_path
    FROM items WHERE item <> ''
),
awaited AS (
    SELECT *, coalesce(arrived_at::DATE > run_date, true) AS missing
    FROM (
        SELECT *, (SELECT min(mtime) FROM partner_files WHERE path = remote_path) AS arrived_at
        FROM expected
    )
)"""
