"""Read a job's input tables with their declared schemas."""

from collections.abc import Mapping, Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linekeeper.sources.filesystem import Folder
from linekeeper.sources.schemas import declared_schema
from linekeeper.sources.versions import NOTE_PREFIX, Store
from linekeeper.sources.write_back import pack_extra_columns

Location = str | PathLike | Mapping[str, DataFrame]
DataDir = Location | Sequence[Location]


def _table(name: str, description: str) -> property:
    return property(lambda tables: tables.read(name), doc=f"``{name}``: {description}.")


class Tables:
    """Reads each table from the first location that contains it.

    A location is a directory of ``NAME.parquet`` tables, the ``out_dir`` of an earlier job
    (resolved to its latest version), or a mapping from table names to DataFrames. For example,
    ``[out_dir, base_dir]`` reads the last refresh's output and falls back to the base tables.
    """

    debtors = _table("moroso", "debtors and the partner's code for the person")
    records = _table("detalle_moroso", "the debtors' contact records")
    clients = _table(
        "master_cliente", "the partner's clients and the persons behind them"
    )
    accounts = _table("master_cuenta", "the clients' accounts")
    services = _table(
        "master_servicio", "the accounts' services, with status and phone"
    )
    delta = _table(
        "master_servicio_delta", "status reports, not yet validated or applied"
    )
    systems = _table("core_sistema", "the list of billing systems")
    statuses = _table("core_estado_servicio", "the list of service statuses")
    held_back = _table("luna_control", "persons who may be kept out of the refresh")
    actions = _table("gestion", "collection actions")
    files = _table("partner_files", "every version of every delivered file")
    runs = _table("load_runs", "settings and log of each start of the daily load")
    opening_items = _table(
        "saldo_inicial", "what accounts owed before any debt file was booked"
    )
    movement_kinds = _table(
        "core_movimiento", "the words of debt lines, and their signs"
    )

    def __init__(self, spark: SparkSession, data_dir: DataDir) -> None:
        self.spark = spark
        is_single_location = isinstance(data_dir, str | PathLike | Mapping)
        self._locations = [data_dir] if is_single_location else list(data_dir)
        self._sources: dict[str, DataFrame | str] = {}
        self._declared: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Read a table's declared columns, pinned to the version found on first access."""
        if name not in self._declared:
            self._declared[name] = self._read(name, declared_schema(name))
        return self._declared[name]

    def whole(self, name: str) -> DataFrame:
        """Read a table's declared columns, followed by any undeclared ones."""
        source = self._source(name)
        schema = declared_schema(name)
        source_df = (
            self.spark.read.parquet(source) if isinstance(source, str) else source
        )
        extra_fields = [
            field
            for field in source_df.schema
            if field.name.lower() not in schema.names
            and not field.name.startswith(NOTE_PREFIX)
        ]
        return (
            self._read(name, StructType([*schema, *extra_fields]))
            if extra_fields
            else self.read(name)
        )

    def for_update(self, name: str) -> DataFrame:
        """Read a table for write-back, with its undeclared columns packed into a struct."""
        return pack_extra_columns(name, self.whole(name))

    def _read(self, name: str, schema: StructType) -> DataFrame:
        source = self._source(name)
        if isinstance(source, str):
            return self.spark.read.schema(schema).parquet(source)
        return source.to(schema)

    def _source(self, name: str) -> DataFrame | str:
        if name not in self._sources:
            self._sources[name] = self._find(name)
        return self._sources[name]

    def _find(self, name: str) -> DataFrame | str:
        for location in self._locations:
            if isinstance(location, Mapping):
                if name in location:
                    return location[name]
            elif folder := self._folder_holding(name, str(location)):
                return f"{folder}/{name}.parquet"
        raise FileNotFoundError(f"Table {name} is in none of {self._locations}")

    def _folder_holding(self, name: str, location: str) -> str | None:
        version = Store(self.spark, location).latest()
        if version and name in version.schemas:
            return version.path
        return (
            location if Folder(self.spark, location).exists(f"{name}.parquet") else None
        )
