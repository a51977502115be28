"""DuckDB reference queries for the base table jobs."""

from linekeeper.sources.schemas import BASE_TABLES, SCHEMAS

SNAPSHOT_BASE_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count(t.{column}) AS n_null, count(DISTINCT t.{column}) AS n_distinct
    FROM {table} t
    """
    for table in BASE_TABLES
    for column, _ in map(str.split, SCHEMAS[table].split(","))
)

_CLIENT = "t.cod_sistema || '|' || t.cod_cliente"
_ACCOUNT = f"{_CLIENT} || '|' || rtrim(t.cod_cuenta, ' ')"

REFERENTIAL_INTEGRITY = " UNION ALL ".join(
    f"""
    SELECT '{relationship}' AS link, count(*) AS n_rows, count(*) - count(pointer) AS n_null,
           count(pointer) FILTER (orphaned) AS n_orphans,
           count(DISTINCT pointer) FILTER (orphaned) AS n_missing_keys
    FROM (
        SELECT {key} AS pointer, {key} NOT IN (
            SELECT {key} FROM {parent} t WHERE {key} IS NOT NULL) AS orphaned
        FROM {child} t
    )
    """
    for relationship, child, parent, key in (
        ("record_debtor", "detalle_moroso", "moroso", "t.moroso"),
        ("debtor_client", "moroso", "master_cliente", "t.cod_luna"),
        ("client_system", "master_cliente", "core_sistema", "t.cod_sistema"),
        ("account_client", "master_cuenta", "master_cliente", _CLIENT),
        ("service_account", "master_servicio", "master_cuenta", _ACCOUNT),
        ("service_system", "master_servicio", "core_sistema", "t.cod_sistema"),
        ("service_status", "master_servicio", "core_estado_servicio", "t.cod_estado"),
    )
)
