"""Data quality checks on the staged delta for invalid, duplicate, late and missing records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    get,
    lit,
    max_by,
    rtrim,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from linekeeper.functions.times import is_after_day
from linekeeper.functions.values import (
    any_null,
    is_distinct_from,
    first_matching_label,
    total,
)
from linekeeper.operators.delta import (
    MATCH_KEY,
    REPORT_ORDER,
    is_valid,
    match_key_columns,
    rejected_reports,
    valid_reports,
    with_validation_verdict,
)
from linekeeper.operators.joins import is_in_code_list
from linekeeper.operators.running import with_preceding_aggregates, with_previous_row
from linekeeper.operators.services import service_match_keys
from linekeeper.rules import CATCH_ALL_CLIENT, CATCH_ALL_SYSTEM
from linekeeper.sources.schemas import SERVICE_KEY
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import Store

# Each day's volume is compared with the median of the preceding week.
VOLUME_BASELINE_DAYS = 7


def validate_service_delta(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Validate each staged report against the feed's schema constraints.

    Publishes valid reports as ``staged_delta`` and rejected reports as ``quarantine``. Returns each
    report's verdict and the column that failed validation, if any.
    """
    delta = Tables(spark, data_dir).delta
    with Store(spark, out_dir).new_version() as version:
        version.write_all(
            staged_delta=delta.filter(is_valid()), quarantine=rejected_reports(delta)
        )
    return with_validation_verdict(delta).select("line_id", "verdict", "bad_column")


def delta_key_violations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the services reported more than once for a day, and whether those reports conflict."""
    group_cols = ["file_date", *SERVICE_KEY]
    return (
        valid_reports(Tables(spark, data_dir).delta)
        .groupBy(*group_cols, "cod_estado")
        .agg(count("*").alias("n_rows"), F.max("line_id").alias("line_id"))
        .groupBy(*group_cols)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_statuses"),
            F.max("line_id").alias("last_line_id"),
            max_by("cod_estado", "line_id").alias("cod_estado"),
        )
        .filter(col("n_rows") > 1)
    )


def client_delta_probe(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    system: int = CATCH_ALL_SYSTEM,
    client: int = CATCH_ALL_CLIENT,
) -> DataFrame:
    """Return all reports for one client, each with the previous report for the same service."""
    reports = Tables(spark, data_dir).delta.filter(
        (col("cod_sistema") == system) & (col("cod_cliente") == client)
    )
    # A row with a null key column belongs to no service, so it gets its own window partition.
    partition_cols = {
        "account": rtrim("cod_cuenta"),
        "service": rtrim("cod_servicio"),
        "alone": when(any_null(SERVICE_KEY), col("line_id")),
    }
    reports_with_previous = with_previous_row(
        reports.withColumns(partition_cols),
        list(partition_cols),
        REPORT_ORDER,
        "cod_estado",
    )
    return reports_with_previous.select(
        "line_id",
        "file_date",
        "cod_cuenta",
        "cod_servicio",
        "cod_estado",
        col("previous.line_id").alias("previous_line_id"),
        col("previous.cod_estado").alias("previous_estado"),
    )


def superseded_delta_rows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find out-of-order reports that arrived after a newer report for the same service."""
    reports = with_preceding_aggregates(
        valid_reports(Tables(spark, data_dir).delta),
        MATCH_KEY,
        ["received_at", "line_id"],
        maxima={"newer": struct(*REPORT_ORDER, "cod_estado")},
    )
    return reports.filter(col("newer.file_date") > col("file_date")).select(
        "line_id",
        col("newer.line_id").alias("newer_line_id"),
        datediff("newer.file_date", "file_date").alias("days_behind"),
        is_distinct_from("newer.cod_estado", "cod_estado").alias("would_change"),
    )


def delta_feed_quality(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count data quality issues by type, day and billing system, for reporting to the partner."""
    tables = Tables(spark, data_dir)
    is_unknown_status = col("cod_estado").isNotNull() & ~is_in_code_list(
        tables.statuses, "cod_estado"
    )
    counts_by_key = (
        tables.delta.withColumns(
            {"valid": is_valid(), "unlisted": is_unknown_status, **match_key_columns()}
        )
        .groupBy("file_date", *MATCH_KEY, "valid")
        .agg(
            count("*").alias("rows"),
            count_if(col("cod_estado").isNull()).alias("null_status"),
            count_if("unlisted").alias("unlisted"),
            count_if(is_after_day("received_at", "file_date")).alias("late"),
        )
    )
    known_keys = (
        service_match_keys(tables.services).distinct().withColumn("known", lit(True))
    )
    valid = col("valid")
    return (
        counts_by_key.join(known_keys, MATCH_KEY, "left")
        .groupBy("file_date", "cod_sistema")
        .agg(
            total("rows").alias("n_rows"),
            total("rows", ~valid).alias("n_invalid"),
            total(col("rows") - 1, valid).alias("n_repeats"),
            total("rows", valid & col("known").isNull()).alias("n_unknown_key"),
            total("null_status", valid).alias("n_null_status"),
            total("unlisted", valid).alias("n_unlisted_status"),
            total("late", valid).alias("n_late"),
        )
    )


def delta_volume_anomalies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flag days on which a system's row count is under half or over twice its trailing median.

    Days with no rows are included, since they are the most important to detect.
    """
    tables = Tables(spark, data_dir)
    volumes = tables.delta.groupBy("cod_sistema", "file_date").agg(
        count("*").alias("n_rows")
    )
    date_range = tables.delta.agg(
        sequence(F.min("file_date"), F.max("file_date"))
    ).scalar()
    date_spine = tables.systems.withColumn("days", date_range).select(
        "cod_sistema", explode("days").alias("file_date")
    )
    system_window = Window.partitionBy("cod_sistema").orderBy("file_date")
    baseline_counts = sort_array(
        collect_list("n_rows").over(
            system_window.rowsBetween(-VOLUME_BASELINE_DAYS, -1)
        )
    )
    baseline_median = when(
        size(baseline_counts) == VOLUME_BASELINE_DAYS,
        get(baseline_counts, VOLUME_BASELINE_DAYS // 2),
    )
    verdict = first_matching_label(
        {
            "unknown": col("usual_rows").isNull(),
            "low": col("n_rows") * 2 < col("usual_rows"),
            "high": col("n_rows") > col("usual_rows") * 2,
        },
        otherwise="normal",
    )
    return (
        date_spine.join(volumes, ["cod_sistema", "file_date"], "left")
        .fillna(0, subset=["n_rows"])
        .withColumn("usual_rows", baseline_median)
        .withColumn("verdict", verdict)
    )
