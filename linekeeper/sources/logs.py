"""Append-only Parquet tables with idempotent writes, so reruns do not create duplicates."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from linekeeper.sources.filesystem import Folder
from linekeeper.sources.versions import write_parquet


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer can identify as an empty relation."""
    nulls = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    )
    return spark.range(1).select(*nulls).limit(0)


def read_log(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the whole log, or return an empty DataFrame if it does not exist."""
    return _read(spark, path, schema, [path] if Folder(spark, path).exists() else [])


def read_log_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    day: str,
    days: Iterable[object],
) -> DataFrame:
    """Read ``days`` from a log partitioned by column ``day``, without listing other partitions."""
    log_dir = Folder(spark, path)
    names = (f"{day}={value}" for value in days)
    return _read(
        spark,
        path,
        schema,
        [f"{path}/{name}" for name in names if log_dir.exists(name)],
    )


def list_log_partitions(spark: SparkSession, path: str) -> list[str]:
    """Return the partition values of a log partitioned by day."""
    return [name.partition("=")[2] for name in Folder(spark, path).names()]


def collect_distinct_days(rows: DataFrame, day: str) -> list:
    """Collect the sorted distinct values of ``day``. Low cardinality keeps the result small."""
    return sorted(rows.agg(collect_set(day)).first()[0])


def append_new(
    rows: DataFrame, path: str, key: Sequence[str], day: str | None = None
) -> None:
    """Append the rows whose key is not already in the log, using null-safe comparison.

    Keys must be unique in ``rows``. Rows are deduplicated against the log itself, so retrying an
    append, even after a partial write, adds only the missing rows. Assumes a single writer.

    ``day`` names a non-null column of dates or day numbers that is functionally dependent on the
    key. If set, the log is partitioned by it and only the partitions present in ``rows`` are
    scanned, so appends do not slow down as the log grows.
    """
    write_parquet(
        filter_new_rows(rows, path, key, day), path, partition_by=day, mode="append"
    )


def filter_new_rows(
    rows: DataFrame, path: str, key: Sequence[str], day: str | None = None
) -> DataFrame:
    """Return the rows that :func:`append_new` would append, by anti-joining against the log."""
    spark = rows.sparkSession
    if not Folder(spark, path).exists():
        return rows
    if day:
        existing = read_log_partitions(
            spark, path, rows.schema, day, collect_distinct_days(rows, day)
        )
    else:
        existing = read_log(spark, path, rows.schema)
    join_condition = [col(f"new.{name}").eqNullSafe(col(f"old.{name}")) for name in key]
    return rows.alias("new").join(existing.alias("old"), join_condition, "left_anti")


def _read(
    spark: SparkSession, path: str, schema: StructType | str, dirs: list[str]
) -> DataFrame:
    if not dirs:
        return empty_dataframe(spark, schema)
    schema = _to_struct_type(schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*dirs)
        .select(schema.names)
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
