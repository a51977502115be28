"""Helpers to build, write and read small input tables without a Spark session."""

import io
import warnings
import zipfile
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linekeeper.sources.schemas import SCHEMAS


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables as Parquet, empty by default. Rows are tuples or partial dicts."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in tables.pop(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(folder)


def read_table(data_dir: str, name: str) -> list[SimpleNamespace]:
    """Read an input table as a list of rows with columns exposed as attributes."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return [SimpleNamespace(**row) for row in rows]


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def make_archive(
    *members: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a zip archive with the given members in order. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as writer:
        for name, content in members:
            writer.writestr(zipfile.ZipInfo(name), content, method)
    return buffer.getvalue()


def make_partner_file(file_id: int, path: str, mtime: str, content: bytes) -> tuple:
    """Build a ``partner_files`` row."""
    return file_id, path, datetime.fromisoformat(mtime), len(content), content


def run(
    run_id: int,
    started_at: str,
    files: str = "MASTER_SERVICIO_DELTA_$$$.txt",
    **overrides,
) -> dict:
    """Build a ``load_runs`` row that requests the files for its start date from ``/in``."""
    start = datetime.fromisoformat(started_at)
    settings = {"remote_dir": "/in", "local_dir": "C:\\load", "remote_files": files}
    return {
        "run_id": run_id,
        "run_date": start.date(),
        "started_at": start,
        **settings,
        **overrides,
    }


def make_report(
    line_id: int, day: str, service: str, status: int | None, arrival: str = ""
) -> tuple:
    """Build a ``master_servicio_delta`` row for a service on account A of client (1, 1)."""
    received_at = datetime.fromisoformat(arrival or day)
    return line_id, date.fromisoformat(day), received_at, 1, 1, "A", service, status


def make_action(id_gestion: int, recorded_at: str, **overrides) -> dict:
    """Build a ``gestion`` row for the partner, dated on the day it was recorded."""
    timestamp = datetime.fromisoformat(recorded_at)
    dates = {"fecha_gestion": timestamp.date(), "recorded_at": timestamp}
    return {"id_gestion": id_gestion, "gestion_cliente": 15, **dates, **overrides}


# Debtor 1 maps to person 100, client (1, 1) and account A. Includes the statuses of every pass.
ONE_DEBTOR = {
    "moroso": [(1, 100)],
    "master_cliente": [(1, 1, 100)],
    "master_cuenta": [(1, 1, "A")],
    "core_sistema": [(1,)],
    "core_estado_servicio": [(code,) for code in (10, 20, 21, 22, 23, 24, 25, 30, 40)],
}

# Service s and record 1 match on phone number. The other 2,000 services and records are unmatched.
SKEWED_TABLES = ONE_DEBTOR | {
    "master_servicio": [
        (1, 1, "A", "s ", 40, "911"),
        *((1, 1, "A", f"s{n}", 20, f"7{n}") for n in range(2_000)),
    ],
    "detalle_moroso": [
        (1, 1, "0911", 1, 1),
        *((n + 2, 1, f"8{n}", 1, 1) for n in range(2_000)),
    ],
}

MOVEMENT_KINDS = [
    (1, "cargo", 1),
    (2, "abono", -1),
    (3, "interés", 1),
    (4, "depósito", -1),
]
