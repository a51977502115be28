"""Versioned output with atomic commits.

A job writes its Parquet tables to a new directory and then publishes them by creating a single
commit marker. Readers only resolve versions through markers, so they never see partial output from
an interrupted job, and nothing is ever overwritten::

    out_dir/_published/000002            points to the directory below and lists its tables
    out_dir/v000002-5f1c9a7e/master_servicio.parquet/
    out_dir/v000002-5f1c9a7e/detalle_moroso.parquet/
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linekeeper.functions.values import literally
from linekeeper.session import run_concurrently
from linekeeper.sources.filesystem import Folder
from linekeeper.sources.scratch import resolve_output_folder

log = logging.getLogger(__name__)

# Prefix for note columns: job-specific row metadata that is excluded from the table's schema.
NOTE_PREFIX = "_note_"


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write a Parquet table, rebalancing partitioned output for even file sizes despite skew."""
    if partition_by:
        rows = rows.hint("rebalance", partition_by)
    rows.write.parquet(path, mode=mode, partitionBy=partition_by)


@dataclass
class Version:
    """A set of tables that are published together."""

    store: "Store"
    number: int
    folder: str
    schemas: dict[str, StructType] = field(default_factory=dict)

    @property
    def path(self) -> str:
        """The directory containing this version's tables."""
        return f"{self.store.root}/{self.folder}"

    def read(self, table: str, with_notes: bool = False) -> DataFrame:
        """Read a table, preserving the column order it was written with."""
        fields = self.schemas[table]
        schema = StructType(
            [f for f in fields if with_notes or not f.name.startswith(NOTE_PREFIX)]
        )
        df = self.store.spark.read.schema(schema).parquet(
            f"{self.path}/{table}.parquet"
        )
        return (
            df
            if df.columns == schema.names
            else df.select(*map(literally, schema.names))
        )


class Draft(Version):
    """An unpublished version, not yet visible to readers."""

    def write(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        write_parquet(df, f"{self.path}/{table}.parquet", partition_by)
        self.schemas[table] = df.schema
        return self.read(table)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several independent tables concurrently."""
        write_tasks = (partial(self.write, table, df) for table, df in tables.items())
        return run_concurrently(self.store.spark, *write_tasks)


class Store:
    """A directory of numbered versions. ``root`` defaults to a new path in the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = resolve_output_folder(spark, root)
        self._markers = Folder(spark, f"{self.root}/_published")
        self._seen: list[int] = []

    def numbers(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        # Version numbers are consecutive, so a long-running stream lists the markers only once.
        numbers = list(self._seen) or sorted(
            int(name) for name in self._markers.names()
        )
        while numbers and self._markers.exists(f"{numbers[-1] + 1:06d}"):
            numbers.append(numbers[-1] + 1)
        self._seen = numbers
        return list(numbers)

    def version(self, number: int) -> Version:
        """Load a published version by number. Older versions remain readable."""
        marker = json.loads(self._markers.read_text(f"{number:06d}"))
        schemas = {
            name: StructType.fromJson(value) for name, value in marker["tables"].items()
        }
        return Version(self, number, marker["folder"], schemas)

    def latest(self) -> Version | None:
        """Return the latest published version, or None if nothing has been published."""
        numbers = self.numbers()
        return self.version(numbers[-1]) if numbers else None

    def draft(self, number: int | None = None) -> Draft:
        """Create a draft of the next version. Streams pass their batch ID to detect replays."""
        if number is None:
            number = max(self.numbers(), default=0) + 1
        return Draft(self, number, f"v{number:06d}-{uuid4().hex[:8]}")

    def publish(self, draft: Draft) -> None:
        """Commit a draft. Fails if another job has already published the same version number."""
        tables = {name: schema.jsonValue() for name, schema in draft.schemas.items()}
        marker = json.dumps({"folder": draft.folder, "tables": tables})
        self._markers.create_text(f"{draft.number:06d}", marker)
        log.info("Published %s in %s", ", ".join(tables), draft.path)

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[Draft]:
        """Yield a draft and publish it on exit, unless the block raises an exception."""
        draft = self.draft(number)
        yield draft
        self.publish(draft)
