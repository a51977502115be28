"""Maintain a service master bucketed by key, so that a merge shuffles only the delta.

A regular merge shuffles the whole master unless the delta is small enough to broadcast. Spark
stores bucketing metadata in its catalog, so each version is also registered as an external table in
the current database, named after the version's directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from linekeeper.operators.delta import (
    REPORT_ORDER,
    latest_reports,
    match_key_columns,
    rejected_reports,
)
from linekeeper.operators.services import apply_newer_status
from linekeeper.sources.filesystem import Folder
from linekeeper.sources.schemas import SERVICE_KEY
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import NOTE_PREFIX, Draft, Store, Version
from linekeeper.sources.write_back import pack_extra_columns, unpack_extra_columns

_TABLE = "master_servicio"
_BUCKET_COLUMN = f"{NOTE_PREFIX}key_hash"
_REPORT_POSITION = "struct<file_date: date, line_id: bigint>"


def merge_bucketed_master(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Merge the delta into a bucketed master that later merges can read without a shuffle.

    The first call loads the master from ``data_dir`` and fixes the number of ``buckets``, which
    defaults to the shuffle partition count. Later calls resume from ``out_dir``. Each service
    tracks which report set its status, so late-arriving older reports are ignored. Publishes
    ``master_servicio``, which any job can read, and ``quarantine``. Returns the new master.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    with store.new_version() as version:
        if previous_version := store.latest():
            buckets = previous_version.read("layout").first().buckets
            services = read_bucketed(previous_version, buckets)
        else:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            initial_as_of = lit(None).cast(_REPORT_POSITION)
            metadata_columns = {
                "key_hash": match_key_columns()["key_hash"],
                "status_as_of": initial_as_of,
            }
            services = (
                tables.for_update(_TABLE)
                .withColumns(metadata_columns)
                .repartition(buckets, "key_hash")
            )
        _write_bucketed(
            version, merge_by_bucket(services, tables.delta, buckets), buckets
        )
        version.write_all(
            layout=spark.range(1).select(lit(buckets).alias("buckets")),
            quarantine=rejected_reports(tables.delta),
        )
    return version.read(_TABLE)


def merge_by_bucket(services: DataFrame, delta: DataFrame, buckets: int) -> DataFrame:
    """Merge the delta into services partitioned by ``key_hash``, preserving the partitioning.

    Spark only uses bucketing when the join key is exactly the bucket column. Reports are therefore
    joined on the hash alone, and the full key then resolves the rare hash collisions.
    """
    map_entry = struct(
        struct(*SERVICE_KEY), struct("cod_estado", struct(*REPORT_ORDER).alias("as_of"))
    )
    reports_by_hash = (
        latest_reports(delta)
        .repartition(buckets, "key_hash")
        .groupBy("key_hash")
        .agg(map_from_entries(collect_list(map_entry)).alias("reports"))
    )
    service_key = struct(
        *(match_key_columns()[name].alias(name) for name in SERVICE_KEY)
    )
    report = try_element_at("reports", service_key)
    report_columns = {
        "reported_estado": report["cod_estado"],
        "reported_as_of": report["as_of"],
    }
    joined = services.join(reports_by_hash.hint("merge"), "key_hash", "left")
    return apply_newer_status(joined.withColumns(report_columns)).select(
        services.columns
    )


def read_bucketed(version: Version, buckets: int) -> DataFrame:
    """Read a version's master as a bucketed table, registering it in the catalog if needed."""
    spark = version.store.spark
    location = _table_location(version).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {_catalog_name(version)} ({version.schemas[_TABLE].toDDL()})
        USING parquet
        CLUSTERED BY ({_BUCKET_COLUMN}) SORTED BY ({_BUCKET_COLUMN}) INTO {buckets} BUCKETS
        LOCATION '{location}'
    """)
    return pack_extra_columns(_TABLE, spark.table(_catalog_name(version)))


def _write_bucketed(version: Draft, services: DataFrame, buckets: int) -> None:
    unpacked = unpack_extra_columns(_TABLE, services)
    writer = unpacked.write.bucketBy(buckets, _BUCKET_COLUMN).sortBy(_BUCKET_COLUMN)
    writer.saveAsTable(_catalog_name(version), "parquet", path=_table_location(version))
    version.schemas[_TABLE] = unpacked.schema.toNullable()


def _table_location(version: Version) -> str:
    # The catalog would resolve a relative path against its warehouse directory.
    return Folder(version.store.spark, f"{version.path}/{_TABLE}.parquet").absolute_path


def _catalog_name(version: Version) -> str:
    return f"{_TABLE}_{version.folder.replace('-', '_')}"
