"""Streaming jobs over the collection actions recorded by agents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from linekeeper.functions.times import date_of, is_after_day
from linekeeper.operators.latest import latest_by
from linekeeper.operators.report_lines import build_report_lines
from linekeeper.operators.sessions import (
    SESSION_GAP_MINUTES,
    contact_sessions,
    explode_intervals_by_day,
    filter_overlapping,
    session_merge_intervals,
)
from linekeeper.rules import PARTNER_CREDITOR
from linekeeper.sources.layered import DailyTable
from linekeeper.sources.logs import (
    append_new,
    collect_distinct_days,
    read_log_partitions,
    read_log,
)
from linekeeper.sources.scratch import materialise, resolve_output_folder
from linekeeper.sources.tables import DataDir
from linekeeper.sources.versions import Store
from linekeeper.streaming.landing import process_available_data, foreach_batch_writer

_ACTIONS = ["gestion"]
_SPOOL_SCHEMA = "id_gestion bigint, report_date date, file_name string, line string, is_late boolean"


def follow_report_lines(
    actions: DataFrame, out_dir: str, creditor: int = PARTNER_CREDITOR
) -> DataStreamWriter:
    """Append the creditor's deduplicated actions to ``spool``, partitioned by report date."""
    lines = build_report_lines(actions, creditor).select(
        "id_gestion",
        "report_date",
        "file_name",
        "line",
        is_after_day("recorded_at", "report_date").alias("is_late"),
    )

    def append_lines(batch_df: DataFrame, _: int) -> None:
        append_new(
            batch_df.distinct(), f"{out_dir}/spool", ["id_gestion"], day="report_date"
        )

    return foreach_batch_writer(lines, out_dir, append_lines)


def read_spool(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the report lines written by :func:`follow_report_lines`."""
    return read_log(spark, f"{out_dir}/spool", _SPOOL_SCHEMA)


def stream_report_export(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    creditor: int = PARTNER_CREDITOR,
) -> DataFrame:
    """Export each day's report lines incrementally, including those the daily export misses."""
    out_dir = resolve_output_folder(spark, out_dir)
    build_writer = partial(follow_report_lines, out_dir=out_dir, creditor=creditor)
    process_available_data(
        spark,
        _ACTIONS,
        build_writer,
        data_dir=data_dir,
        out_dir=out_dir,
        landing_dir=landing_dir,
    )
    return read_spool(spark, out_dir)


def follow_sessions(
    actions: DataFrame, out_dir: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataStreamWriter:
    """Recompute the sessions affected by each batch and soft-delete those that are superseded.

    A late action can extend a session or merge two, so sessions are never final. The columns needed
    to recompute them are therefore retained in ``attempts``. Attempts and sessions are partitioned
    by day, and each batch reads only the partitions of the sessions it could affect.
    """
    spark = actions.sparkSession
    log_path = f"{out_dir}/attempts"
    sessions = _session_table(spark, out_dir)

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in sessions.store.numbers():
            return
        append_new(batch_df.distinct(), log_path, ["id_gestion"], day="day")
        merge_intervals = materialise(session_merge_intervals(batch_df, gap_minutes))
        candidate_sessions = sessions.read(
            collect_distinct_days(explode_intervals_by_day(merge_intervals), "day")
        ).filter("live")
        affected_sessions = (
            filter_overlapping(
                candidate_sessions, merge_intervals, "first_at", "last_at"
            )
            .drop("day")
            .distinct()
        )
        affected_sessions = materialise(
            affected_sessions.withColumn("live", lit(False))
        )

        recompute_intervals = merge_intervals.union(
            affected_sessions.select(merge_intervals.columns)
        )
        logged_attempts = read_log_partitions(
            spark,
            log_path,
            batch_df.schema,
            "day",
            collect_distinct_days(explode_intervals_by_day(recompute_intervals), "day"),
        )
        affected_attempts = materialise(
            filter_overlapping(
                logged_attempts, recompute_intervals, "recorded_at", "recorded_at"
            )
        )
        recomputed_sessions = contact_sessions(
            affected_attempts, gap_minutes
        ).withColumn("live", lit(True))
        changes = latest_by(
            recomputed_sessions.unionByName(affected_sessions), sessions.key, ["live"]
        )
        sessions.update(materialise(explode_intervals_by_day(changes)), batch_id)

    day = date_of("recorded_at").alias("day")
    attempts = actions.select(
        "id_gestion", "moroso", "recorded_at", "id_detalle", "contacto", day
    )
    return foreach_batch_writer(
        attempts.filter(col("moroso").isNotNull()), out_dir, upsert_sessions
    )


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the sessions maintained by :func:`follow_sessions`, including open ones."""
    sessions = _session_table(spark, out_dir).read()
    return sessions.filter(col("live") & (col("day") == date_of("first_at"))).drop(
        "live", "day"
    )


def stream_contact_sessions(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Group each debtor's contact attempts into sessions by inactivity gap, with their outcomes."""
    out_dir = resolve_output_folder(spark, out_dir)
    build_writer = partial(follow_sessions, out_dir=out_dir, gap_minutes=gap_minutes)
    process_available_data(
        spark,
        _ACTIONS,
        build_writer,
        data_dir=data_dir,
        out_dir=out_dir,
        landing_dir=landing_dir,
    )
    return read_sessions(spark, out_dir)


def _session_table(spark: SparkSession, out_dir: str) -> DailyTable:
    """Return the session table, which stores each session under every day it spans.

    Superseded sessions have ``live`` set to false.
    """
    return DailyTable(
        Store(spark, f"{out_dir}/sessions"),
        schema=(
            "moroso bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
            "n_actions bigint, n_records bigint, reached boolean, live boolean"
        ),
        key=["moroso", "first_at"],
    )
