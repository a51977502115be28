"""Declared schemas and keys of the input tables."""

from functools import cache

from pyspark.sql.types import StructType

CLIENT_KEY = ["cod_sistema", "cod_cliente"]
ACCOUNT_KEY = [*CLIENT_KEY, "cod_cuenta"]
SERVICE_KEY = [*ACCOUNT_KEY, "cod_servicio"]

_CLIENT = "cod_sistema bigint, cod_cliente bigint"
_ACCOUNT = f"{_CLIENT}, cod_cuenta string"
SERVICE_STATUS_FIELDS = f"{_ACCOUNT}, cod_servicio string, cod_estado bigint"

SCHEMAS = {
    "moroso": "moroso bigint, cod_luna bigint",
    "detalle_moroso": (
        "id_detalle bigint, moroso bigint, descripcion string, tipo_estado int, tipo_detalle int"
    ),
    "master_cliente": f"{_CLIENT}, cod_luna bigint",
    "master_cuenta": _ACCOUNT,
    "master_servicio": f"{SERVICE_STATUS_FIELDS}, telefono string",
    "master_servicio_delta": (
        f"line_id bigint, file_date date, received_at timestamp_ntz, {SERVICE_STATUS_FIELDS}"
    ),
    "core_sistema": "cod_sistema bigint",
    "core_estado_servicio": "cod_estado bigint",
    "luna_control": "cod_luna bigint",
    "gestion": (
        "id_gestion bigint, gestion_cliente int, fecha_gestion date, recorded_at timestamp_ntz, "
        "moroso bigint, id_detalle bigint, contacto boolean, linea string"
    ),
    "partner_files": (
        "file_id bigint, path string, mtime timestamp_ntz, size_bytes bigint, content binary"
    ),
    "load_runs": (
        "run_id bigint, run_date date, started_at timestamp_ntz, "
        "remote_dir string, local_dir string, remote_files string, "
        "time_out string, send_excel_file string, "
        "emails_to string, emails_cc string, emails_bcc string, "
        "polls array<struct<path: string, polled_at: timestamp_ntz, found: boolean>>, "
        "download_start timestamp_ntz, download_end timestamp_ntz, sql1_start timestamp_ntz, "
        "sql1_end timestamp_ntz, sql2_end timestamp_ntz, error_at timestamp_ntz, error_text string"
    ),
    "saldo_inicial": f"id_saldo bigint, {_ACCOUNT}, fecha_origen date, saldo_cents bigint",
    "core_movimiento": "cod_movimiento bigint, movimiento string, signo int",
}

# The load_runs columns that hold a run's notification recipients.
ADDRESS_LISTS = {"to": "emails_to", "cc": "emails_cc", "bcc": "emails_bcc"}

# The tables that the phone refresh joins to link services to contact records.
BASE_TABLES = (
    "master_servicio",
    "master_cuenta",
    "master_cliente",
    "core_sistema",
    "core_estado_servicio",
    "moroso",
    "detalle_moroso",
)


@cache
def declared_schema(table: str) -> StructType:
    """Return the declared schema of a table."""
    return StructType.fromDDL(SCHEMAS[table])


def declared_columns(table: str) -> list[str]:
    """Return the column names in a table's declared schema."""
    return declared_schema(table).fieldNames()
