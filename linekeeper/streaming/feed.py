"""Streaming jobs over incoming status reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import DataStreamWriter

from linekeeper.functions.times import is_after_day, truncate_to_hour
from linekeeper.operators.candidates import matches_pass
from linekeeper.operators.delta import is_valid, latest_reports, valid_reports
from linekeeper.operators.latest import latest_by
from linekeeper.rules import DEFAULT_RULES, RefreshRules
from linekeeper.sources.layered import LAYER, LayeredTable
from linekeeper.sources.logs import append_new, read_log
from linekeeper.sources.schemas import SERVICE_KEY, SERVICE_STATUS_FIELDS
from linekeeper.sources.scratch import resolve_output_folder
from linekeeper.sources.tables import DataDir
from linekeeper.sources.versions import Store
from linekeeper.streaming.landing import (
    process_available_data,
    foreach_batch_writer,
    get_stateful_session,
)

_DELTA = ["master_servicio_delta"]
_REPORT_COLUMNS = ["file_date", *SERVICE_KEY, "cod_estado"]


def follow_latest_status(delta: DataFrame, out_dir: str) -> DataStreamWriter:
    """Track each key's latest report and report count in state, and upsert changed keys."""
    latest = latest_reports(delta, count("*").alias("n_reports")).drop("key_hash")
    return foreach_batch_writer(
        latest, out_dir, _status_table(delta.sparkSession, out_dir).update
    )


def read_latest_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the current-status table maintained by :func:`follow_latest_status`."""
    statuses = _status_table(spark, out_dir).read()
    return statuses.select(
        *SERVICE_KEY, "line_id", "file_date", "cod_estado", "n_reports"
    )


def stream_latest_status(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain a lookup of each key's latest status, including keys not in the master table."""
    out_dir = resolve_output_folder(spark, out_dir)
    build_writer = partial(follow_latest_status, out_dir=out_dir)
    session = get_stateful_session(spark, state_partitions)
    process_available_data(
        session,
        _DELTA,
        build_writer,
        data_dir=data_dir,
        out_dir=out_dir,
        landing_dir=landing_dir,
    )
    return read_latest_status(spark, out_dir)


def follow_distinct_reports(delta: DataFrame, out_dir: str) -> DataStreamWriter:
    """Append previously unseen valid reports to ``distinct_reports``.

    Each batch is deduplicated against that table's partitions for the same dates. A state store
    would grow without bound and would route all duplicates of a hot key through a single task.
    """

    def append_reports(batch_df: DataFrame, _: int) -> None:
        append_new(
            batch_df.distinct(),
            f"{out_dir}/distinct_reports",
            _REPORT_COLUMNS,
            day="file_date",
        )

    return foreach_batch_writer(
        valid_reports(delta).select(_REPORT_COLUMNS), out_dir, append_reports
    )


def read_distinct_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the deduplicated reports written by :func:`follow_distinct_reports`."""
    schema = f"file_date date, {SERVICE_STATUS_FIELDS}"
    return read_log(spark, f"{out_dir}/distinct_reports", schema)


def stream_delta_dedup(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Produce a validated, deduplicated feed of status reports for downstream consumers."""
    out_dir = resolve_output_folder(spark, out_dir)
    build_writer = partial(follow_distinct_reports, out_dir=out_dir)
    process_available_data(
        spark,
        _DELTA,
        build_writer,
        data_dir=data_dir,
        out_dir=out_dir,
        landing_dir=landing_dir,
    )
    return read_distinct_reports(spark, out_dir)


def follow_hourly_counts(
    delta: DataFrame, out_dir: str, rules: RefreshRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Track counts per arrival hour and system in state, and upsert changed counts."""
    valid_condition = is_valid()
    counts = delta.groupBy(
        truncate_to_hour("received_at").alias("hour_start"), "cod_sistema"
    ).agg(
        count("*").alias("n_rows"),
        count_if(~valid_condition).alias("n_invalid"),
        count_if(is_after_day("received_at", "file_date")).alias("n_late"),
        *(
            count_if(valid_condition & matches_pass(rule)).alias(f"n_pass{pass_no}")
            for pass_no, rule in rules.numbered.items()
        ),
    )
    return foreach_batch_writer(
        counts, out_dir, _hourly_table(delta.sparkSession, out_dir, rules).update
    )


def read_hourly_counts(
    spark: SparkSession, out_dir: str, rules: RefreshRules = DEFAULT_RULES
) -> DataFrame:
    """Read the counts maintained by :func:`follow_hourly_counts`, including the current hour."""
    return _hourly_table(spark, out_dir, rules).read()


def stream_delta_hourly_counts(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    state_partitions: int | None = None,
    rules: RefreshRules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain hourly metrics for detecting a stalled or faulty feed during ingestion."""
    out_dir = resolve_output_folder(spark, out_dir)
    build_writer = partial(follow_hourly_counts, out_dir=out_dir, rules=rules)
    session = get_stateful_session(spark, state_partitions)
    process_available_data(
        session,
        _DELTA,
        build_writer,
        data_dir=data_dir,
        out_dir=out_dir,
        landing_dir=landing_dir,
    )
    return read_hourly_counts(spark, out_dir, rules)


def _status_table(spark: SparkSession, out_dir: str) -> LayeredTable:
    return LayeredTable(
        Store(spark, f"{out_dir}/current_status"),
        schema=f"{SERVICE_STATUS_FIELDS}, file_date date, line_id bigint, n_reports bigint",
        resolve=partial(latest_by, key=SERVICE_KEY, order=[LAYER]),
    )


def _hourly_table(
    spark: SparkSession, out_dir: str, rules: RefreshRules
) -> LayeredTable:
    count_cols = [
        "n_rows",
        "n_invalid",
        "n_late",
        *(f"n_pass{n}" for n in rules.numbered),
    ]
    fields = [
        "hour_start timestamp_ntz",
        *(f"{name} bigint" for name in ["cod_sistema", *count_cols]),
    ]
    return LayeredTable(
        Store(spark, f"{out_dir}/hourly_counts"),
        schema=", ".join(fields),
        resolve=partial(latest_by, key=["hour_start", "cod_sistema"], order=[LAYER]),
    )
