"""Apply status reports to the service master.

Master keys are unique and reports are deduplicated by key before the join, so these joins have no
hot keys and reuse the partitioning and sort order produced by the deduplication.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from linekeeper.functions.values import is_distinct_from
from linekeeper.operators.delta import (
    MATCH_KEY,
    latest_daily_reports,
    match_key_columns,
    with_previous_report,
)
from linekeeper.operators.sieve import BloomFilter
from linekeeper.sources.scratch import materialise


def service_prefilter(keys: DataFrame) -> BloomFilter:
    """Build a Bloom filter for services or reports that may match ``keys``, ignoring padding."""
    return BloomFilter(keys, [match_key_columns()["key_hash"]])


def join_reports(services: DataFrame, reports: DataFrame, how: str) -> DataFrame:
    """Join services to reports on ``MATCH_KEY``, adding the report status as ``reported_estado``.

    Services keep their key as stored, including padding.
    """
    key_aliases = {name: f"_{name}" for name in MATCH_KEY}
    renamed = reports.withColumnsRenamed(
        {**key_aliases, "cod_estado": "reported_estado"}
    )
    join_condition = [
        key_expr == col(key_aliases[name])
        for name, key_expr in match_key_columns().items()
    ]
    return services.join(renamed, join_condition, how).drop(*key_aliases.values())


def merge_statuses(services: DataFrame, reports: DataFrame) -> DataFrame:
    """Update each matched service to its reported status, even if that status is null.

    ``reports`` must have at most one row per key. No rows are added or removed. Adds ``matched``,
    ``old_estado`` and the remaining report columns.
    """
    joined = join_reports(services, reports.withColumn("matched", lit(True)), "left")
    is_matched = col("matched").isNotNull()
    return joined.withColumns(
        {
            "matched": is_matched,
            "old_estado": col("cod_estado"),
            "cod_estado": when(is_matched, col("reported_estado")).otherwise(
                col("cod_estado")
            ),
        }
    ).drop("reported_estado")


def update_service_master(services: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the merged service master with only its original columns."""
    return merge_statuses(services, reports).select(services.columns)


def merge_newer_statuses(services: DataFrame, reports: DataFrame) -> DataFrame:
    """Merge reports that may arrive out of order, applying only newer statuses.

    Reports have a sortable ``reported_as_of``. The master tracks that value for its current status
    in ``status_as_of`` (null for the originally stored status), so batches can be applied in any
    order. Services without a report bypass the join.
    """
    reports = materialise(reports)
    left_join_reports = partial(join_reports, reports=reports, how="left")
    return apply_newer_status(
        service_prefilter(reports).apply(services, left_join_reports)
    )


def apply_newer_status(joined: DataFrame) -> DataFrame:
    """Apply the reported status if newer (the post-join step of :func:`merge_newer_statuses`)."""
    is_newer = coalesce(
        col("reported_as_of") > col("status_as_of"), col("reported_as_of").isNotNull()
    )
    status = when(is_newer, col("reported_estado")).otherwise(col("cod_estado"))
    updates = {
        "cod_estado": status,
        "status_as_of": greatest("status_as_of", "reported_as_of"),
    }
    return joined.withColumns(updates).drop("reported_estado", "reported_as_of")


def status_changed() -> Column:
    """Return a predicate that is true where :func:`merge_statuses` changed the status."""
    return is_distinct_from("old_estado", "cod_estado")


def changed_services(services: DataFrame, reports: DataFrame) -> DataFrame:
    """Join services to reports and keep rows where the reported and stored statuses differ."""
    return join_reports(services, reports, "inner").filter(
        is_distinct_from("cod_estado", "reported_estado")
    )


def service_match_keys(services: DataFrame) -> DataFrame:
    """Return the ``MATCH_KEY`` columns of every service."""
    return services.select(
        *(key_expr.alias(name) for name, key_expr in match_key_columns().items())
    )


def status_transitions(services: DataFrame, delta: DataFrame) -> DataFrame:
    """Return ``from_estado`` and ``to_estado`` per service and day the feed changed its status."""
    reports = with_previous_report(latest_daily_reports(delta))
    previous_status = when(col("is_first"), col("cod_estado")).otherwise(
        col("previous_estado")
    )
    return (
        join_reports(services, reports, "inner")
        .select(
            *services.columns,
            "file_date",
            previous_status.alias("from_estado"),
            col("reported_estado").alias("to_estado"),
        )
        .drop("cod_estado")
        .filter(is_distinct_from("from_estado", "to_estado"))
    )


def status_flows(transitions: DataFrame) -> DataFrame:
    """Explode each transition into ``flow`` -1 for the old ``cod_estado`` and +1 for the new."""
    flows = array(
        struct(col("from_estado").alias("cod_estado"), lit(-1).alias("flow")),
        struct(col("to_estado").alias("cod_estado"), lit(1).alias("flow")),
    )
    return transitions.select("*", inline(flows)).drop("from_estado", "to_estado")
