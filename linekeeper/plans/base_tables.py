"""Snapshot and referential integrity jobs for the seven base tables."""

from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    xxhash64,
)

from linekeeper.functions.values import any_null, literally, total
from linekeeper.operators.candidates import trim_account
from linekeeper.session import run_concurrently
from linekeeper.sources.schemas import ACCOUNT_KEY, BASE_TABLES, CLIENT_KEY, SERVICE_KEY
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import Draft, Store

# Keys the refresh requires to be unique: duplicates would fan out records or services in its joins.
UNIQUE_KEYS = {"moroso": ["moroso"], "master_servicio": SERVICE_KEY}

# Foreign key relationships between the base tables, each given as
# (child table, parent table, key columns).
FOREIGN_KEYS = {
    "record_debtor": ("detalle_moroso", "moroso", ["moroso"]),
    "debtor_client": ("moroso", "master_cliente", ["cod_luna"]),
    "client_system": ("master_cliente", "core_sistema", ["cod_sistema"]),
    "account_client": ("master_cuenta", "master_cliente", CLIENT_KEY),
    "service_account": ("master_servicio", "master_cuenta", ACCOUNT_KEY),
    "service_system": ("master_servicio", "core_sistema", ["cod_sistema"]),
    "service_status": ("master_servicio", "core_estado_servicio", ["cod_estado"]),
}


class SnapshotError(Exception):
    """A snapshot failed validation and was not published."""


def snapshot_base_tables(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Copy the base tables, including undeclared columns, into a new version and profile them.

    The version is published only if each copy matches its source's row count and checksum, and
    debtor IDs and service keys are unique. ``out_dir`` can then be used as input to any job.
    Returns the version's ``control_totals``.
    """
    tables = Tables(spark, data_dir)
    with Store(spark, out_dir).new_version() as version:
        profiles = run_concurrently(
            spark,
            *(
                partial(_copy_and_validate, version, name, tables)
                for name in BASE_TABLES
            ),
        )
        control_totals = spark.tvf.inline(array(*chain.from_iterable(profiles)))
        return version.write("control_totals", control_totals)


def referential_integrity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count orphaned rows for each foreign key, from contact records through to services."""
    tables = Tables(spark, data_dir)
    counts = (
        _check_foreign_key(tables.read(child), tables.read(parent), key).select(
            lit(relationship).alias("link"), "*"
        )
        for relationship, (child, parent, key) in FOREIGN_KEYS.items()
    )
    return reduce(DataFrame.union, counts)


def _copy_and_validate(version: Draft, table: str, tables: Tables) -> list[Column]:
    """Copy a table, validate the copy in a single pass, and return per-column control totals."""
    source = tables.whole(table)
    observation = Observation()
    snapshot = version.write(
        table, source.observe(observation, *_checksum_aggregates(source))
    )
    aggregates = [
        struct(*_checksum_aggregates(snapshot)).alias("fingerprint"),
        array(*map(count, _hashable_columns(snapshot))).alias("filled"),
        array(*map(count_distinct, _hashable_columns(snapshot))).alias("distinct"),
    ]
    if key := UNIQUE_KEYS.get(table):
        aggregates.append(count_distinct(*key).alias("n_keys"))
    stats = snapshot.agg(*aggregates).first()

    n_rows = stats.fingerprint.n_rows
    if stats.fingerprint.asDict() != observation.get:
        raise SnapshotError(f"The copy of {table} differs from its source.")
    if key and stats.n_keys != n_rows:
        raise SnapshotError(
            f"{table} lacks a key or holds one more than once: {', '.join(key)}"
        )
    return [
        struct(
            lit(table).alias("table_name"),
            lit(column.lower()).alias("column_name"),
            lit(n_rows).cast("bigint").alias("n_rows"),
            lit(n_rows - n_non_null).cast("bigint").alias("n_null"),
            lit(n_distinct).cast("bigint").alias("n_distinct"),
        )
        for column, n_non_null, n_distinct in zip(
            snapshot.columns, stats.filled, stats.distinct, strict=True
        )
    ]


def _hashable_columns(table: DataFrame) -> list[Column]:
    """Return all columns, with maps and variants cast to strings for hashing and comparison."""
    return [
        (
            literally(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else literally(name)
        )
        for name, dtype in table.dtypes
    ]


def _checksum_aggregates(table: DataFrame) -> list[Column]:
    """Return aggregates for the row count and an order-independent checksum of all values."""
    checksum = F.sum(xxhash64(*_hashable_columns(table)).cast("decimal(20,0)"))
    return [count("*").alias("n_rows"), checksum.alias("checksum")]


def _check_foreign_key(
    child: DataFrame, parent: DataFrame, key: list[str]
) -> DataFrame:
    """Count null and orphaned foreign keys, aggregating a union to avoid a skewed join."""
    child_keys = child.select(*key, lit(True).alias("is_child"))
    all_keys = child_keys.union(parent.select(*key, lit(False)))
    if "cod_cuenta" in key:
        all_keys = trim_account(all_keys)
    is_orphan = ~any_null(key) & col("no_parent")
    return (
        all_keys.groupBy(*key)
        .agg(
            count_if("is_child").alias("rows"), bool_and("is_child").alias("no_parent")
        )
        .agg(
            total("rows").alias("n_rows"),
            total("rows", any_null(key)).alias("n_null"),
            total("rows", is_orphan).alias("n_orphans"),
            count_if(is_orphan).alias("n_missing_keys"),
        )
    )
