"""Jobs that merge the staged delta into the service master or report on the merge's effect."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    nullif,
    rank,
    row_number,
    struct,
    when,
)

from linekeeper.functions.phones import normalise_service_number
from linekeeper.functions.values import first_matching_label, total
from linekeeper.operators.candidates import trim_account
from linekeeper.operators.delta import (
    MATCH_KEY,
    latest_reports,
    rejected_reports,
    valid_reports,
)
from linekeeper.operators.joins import flag_matching, is_in_code_list, join_split
from linekeeper.operators.services import (
    changed_services,
    service_match_keys,
    merge_statuses,
    status_changed,
)
from linekeeper.session import run_concurrently
from linekeeper.sources.deliveries import write_feed_lines
from linekeeper.sources.layouts import DELTA_LAYOUT, join_fields
from linekeeper.sources.schemas import ACCOUNT_KEY, CLIENT_KEY, SERVICE_KEY
from linekeeper.sources.scratch import materialise
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import Store
from linekeeper.sources.write_back import write_back


def merge_service_status(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Update each service's status from its latest valid report, without inserts or deletes.

    Publishes ``master_servicio`` and the invalid reports (``quarantine``). Returns every service
    with its old and new status.
    """
    tables = Tables(spark, data_dir)
    target = tables.for_update("master_servicio")
    merged = merge_statuses(target, latest_reports(tables.delta))
    merge_result = merged.select(*target.columns, "matched", "old_estado")
    with Store(spark, out_dir).new_version() as version:
        services, _ = run_concurrently(
            spark,
            partial(write_back, version, "master_servicio", merge_result),
            lambda: version.write("quarantine", rejected_reports(tables.delta)),
        )
    return services.select(
        *SERVICE_KEY, "telefono", "matched", "old_estado", "cod_estado"
    )


def upsert_service_master(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Upsert the delta into the service master, inserting new services only for known accounts.

    Publishes ``master_servicio``, the invalid reports (``quarantine``) and the rejected new
    services (``unknown_accounts``). Returns the updated master with each row's ``outcome``.
    """
    tables = Tables(spark, data_dir)
    target = tables.for_update("master_servicio")
    reports = materialise(latest_reports(tables.delta))
    unmatched_reports = reports.join(
        service_match_keys(tables.services), MATCH_KEY, "left_anti"
    )
    new_rows = materialise(
        flag_matching(
            unmatched_reports, trim_account(tables.accounts), ACCOUNT_KEY, "has_account"
        )
    )
    inserted = new_rows.filter("has_account").select(
        *SERVICE_KEY, "cod_estado", lit("inserted").alias("outcome")
    )
    outcome = when(status_changed(), "updated").otherwise("unchanged").alias("outcome")
    existing = merge_statuses(target, reports).select(*target.columns, outcome)
    upserted = existing.unionByName(inserted, allowMissingColumns=True)
    with Store(spark, out_dir).new_version() as version:
        services = write_back(version, "master_servicio", upserted)
        version.write_all(
            quarantine=rejected_reports(tables.delta),
            unknown_accounts=new_rows.filter(~col("has_account")).drop(
                "key_hash", "has_account"
            ),
        )
    return services.select(*tables.services.columns, "outcome")


def export_service_changes(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Compact the backlog to its net status changes and export them as a delta file for replicas.

    Publishes the ``net_changes`` table and writes all its lines in the feed format under
    ``net_delta/encoding=...``. Lines use the feed's encoding, falling back to UTF-8 if it cannot
    encode the key. A line break in a key fails the write and nothing is published.
    Returns the lines.
    """
    tables = Tables(spark, data_dir)
    line = join_fields(*(col(field.name) for field in DELTA_LAYOUT))
    reports = latest_reports(tables.delta).withColumn("line", line)
    # Deduplicate, since stored keys that differ only in padding match the same report.
    net_changes = (
        changed_services(tables.services, reports).select("line_id", "line").distinct()
    )
    with Store(spark, out_dir).new_version() as version:
        changes = version.write("net_changes", net_changes)
        write_feed_lines(changes, f"{version.path}/net_delta")
    return changes


def unmatched_delta_rows(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Find valid reports that match no service and classify them by the first unknown key level.

    Publishes the reports with ``reason`` and the key's ``first_date`` as ``delta_exceptions``.
    """
    tables = Tables(spark, data_dir)
    unmatched_reports = materialise(
        join_split(
            valid_reports(tables.delta),
            service_match_keys(tables.services),
            MATCH_KEY,
            "left_anti",
        )
    )
    keys = unmatched_reports.groupBy(*MATCH_KEY).agg(
        F.min("file_date").alias("first_date")
    )
    keys = flag_matching(keys, tables.clients, CLIENT_KEY, "has_client")
    keys = flag_matching(
        keys, trim_account(tables.accounts), ACCOUNT_KEY, "has_account"
    )
    reason = first_matching_label(
        {
            "unknown_system": ~is_in_code_list(tables.systems, "cod_sistema"),
            "unknown_client": ~col("has_client"),
            "unknown_account": ~col("has_account"),
        },
        otherwise="unknown_service",
    )
    reasons = keys.select(*MATCH_KEY, reason.alias("reason"), "first_date")
    with Store(spark, out_dir).new_version() as version:
        classified_reports = join_split(unmatched_reports, reasons, MATCH_KEY).drop(
            "key_hash"
        )
        exceptions = version.write("delta_exceptions", classified_reports)
    return exceptions.select("line_id", "reason", "first_date")


def service_status_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate the merged services into a cube over system and status.

    ``grain`` distinguishes subtotal rows from rows with a null status. Distinct counts are exact.
    """
    tables = Tables(spark, data_dir)
    merged = merge_statuses(tables.services, latest_reports(tables.delta)).select(
        "cod_sistema",
        "cod_estado",
        col("cod_sistema").alias("client_system"),
        "cod_cliente",
        nullif(normalise_service_number("telefono"), lit("")).alias("phone"),
        status_changed().alias("changed"),
    )
    # Group by client and by phone only at the finest grain, giving each one row per system and
    # status. Coarser grains get distinct counts by counting only its first row in each group.
    dimensions = ["cod_sistema", "cod_estado"]
    distinct_keys = [["client_system", "cod_cliente"], ["phone"]]
    groups = merged.groupingSets(
        [[*dimensions, *key] for key in distinct_keys], *merged.drop("changed").columns
    ).agg(count("*").alias("rows"), count_if("changed").alias("changed"))
    by_grain = groups.withColumn(
        "grains", _rollup_groups("client_system", "cod_cliente", "phone")
    ).select(inline("grains"), "cod_cliente", "phone", "rows", "changed")
    grand_total_placeholder = spark.range(1).select(lit("total").alias("grain"))
    # Count services from the client grouping set, since the client key is never null.
    is_client = col("cod_cliente").isNotNull()
    return (
        by_grain.unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy("grain", *dimensions)
        .agg(
            total("rows", is_client).alias("n_services"),
            total("changed", is_client).alias("n_changed"),
            count_if(col("is_first") & is_client).alias("n_clients"),
            count_if(col("is_first") & col("phone").isNotNull()).alias("n_phones"),
        )
    )


def _rollup_groups(*key_columns: str) -> Column:
    """Return a row's group at each grain; ``is_first`` flags each key's first row in the group."""
    key_window = Window.partitionBy(F.hash(*key_columns), *key_columns)
    system = col("cod_sistema")
    status = col("cod_estado")
    rolled_up = lit(None).cast("bigint")

    def row_number_by(order_by: Column) -> Column:
        return row_number().over(key_window.orderBy(order_by))

    def is_first_per(dimension: Column) -> Column:
        return row_number_by(dimension) == rank().over(key_window.orderBy(dimension))

    def build_group(
        grain: str, system: Column, status: Column, is_first: Column
    ) -> Column:
        group_key = system.alias("cod_sistema"), status.alias("cod_estado")
        return struct(lit(grain).alias("grain"), *group_key, is_first.alias("is_first"))

    return array(
        build_group("both", system, status, lit(True)),
        build_group("system", system, rolled_up, is_first_per(system)),
        build_group("status", rolled_up, status, is_first_per(status)),
        build_group("total", rolled_up, rolled_up, row_number_by(system) == 1),
    )
