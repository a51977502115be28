"""Audit summaries and notification messages for completed loads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    concat_ws,
    date_format,
    floor,
    format_number,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from linekeeper.functions.paths import file_kind
from linekeeper.functions.shares import prorate_floor, prorate_half_even
from linekeeper.functions.times import (
    add_seconds,
    format_summary_time,
    seconds_between,
    truncate_to_second,
)
from linekeeper.functions.values import list_items
from linekeeper.operators.intake import select_files_with_sizes
from linekeeper.operators.run_stamps import STAGE_END_COLUMNS, summarise_file_polls
from linekeeper.sources.logs import append_new, read_log
from linekeeper.sources.schemas import ADDRESS_LISTS
from linekeeper.sources.scratch import resolve_output_folder
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import Store

# Email subject as a date_format pattern for the run date. Recipients use it to identify the summary.
SUBJECT = "'CARGA DE ARCHIVOS AL' dd.MM"


def load_audit(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Report the size and step durations of every file in each completed run.

    Download time is recorded per run, so it is prorated across files by uncompressed size.
    Publishes ``load_summary`` in a human-readable format.
    """
    with Store(spark, out_dir).new_version() as version:
        return version.write("load_summary", _summarize_files(Tables(spark, data_dir)))


def load_summary_outbox(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Queue one ready-to-send summary message for each completed run that has recipients.

    Messages are appended to ``outbox``, once per run, for a mailer to consume; this job sends
    nothing. The body has one line per file with the :func:`load_audit` metrics. Returns the outbox.
    """
    tables = Tables(spark, data_dir)
    lines = sort_array(
        collect_list(struct("file_no", _format_file_summary().alias("line")))
    )["line"]
    bodies = (
        _summarize_files(tables)
        .groupBy("run_id")
        .agg(array_join(lines, "\n").alias("body"))
    )
    recipient_cols = {
        name: concat_ws(", ", list_items(name)) for name in ADDRESS_LISTS.values()
    }
    messages = (
        tables.runs.withColumns(recipient_cols)
        .filter(concat(*recipient_cols) != "")
        .join(bodies, "run_id")
        .select(
            "run_id",
            *recipient_cols,
            date_format("run_date", SUBJECT).alias("subject"),
            "body",
        )
    )
    path = f"{resolve_output_folder(spark, out_dir)}/outbox"
    append_new(messages, path, ["run_id"])
    return read_log(spark, path, messages.schema)


def _summarize_files(tables: Tables) -> DataFrame:
    timestamp_cols = list(STAGE_END_COLUMNS.values())
    completed_runs = tables.runs.dropna(subset=timestamp_cols)
    run_window = Window.partitionBy("run_id")
    size = col("text_bytes")
    files = (
        select_files_with_sizes(completed_runs, tables.files)
        .withColumns(
            {
                "kind": file_kind("file_name"),
                "all_unpacked": bool_and(size.isNotNull()).over(run_window),
                "run_bytes": F.sum(size).over(run_window),
                "bytes_before": F.sum(size).over(run_window.orderBy("file_no")) - size,
            }
        )
        .filter("all_unpacked")
        .join(
            completed_runs.select(
                "run_id", *(truncate_to_second(c).alias(c) for c in timestamp_cols)
            ),
            "run_id",
        )
        .join(summarise_file_polls(completed_runs), ["run_id", "kind"], "left")
    )
    download_secs = seconds_between("download_start", "download_end")
    download_offset = prorate_floor(
        download_secs, col("bytes_before"), col("run_bytes")
    )
    update_start = _column_by_file_kind("sql1_start", "sql1_end")
    update_end = _column_by_file_kind("sql1_end", "sql2_end")
    return files.select(
        "run_id",
        "file_no",
        "file_name",
        try_divide(size, "run_bytes").alias("byte_share"),
        prorate_half_even(download_secs, size, col("run_bytes")).alias("download_secs"),
        format_summary_time(add_seconds("download_start", download_offset)).alias(
            "download_clock"
        ),
        format_number(floor(size / 1024), 0).alias("size_kb"),
        format_summary_time(update_start).alias("query_clock"),
        seconds_between(update_start, update_end).cast("bigint").alias("query_secs"),
        format_summary_time("last_seen").alias("seen_clock"),
    )


def _column_by_file_kind(debt_col: str, service_col: str) -> Column:
    kind = col("kind")
    return when(kind == "debt", col(debt_col)).when(kind == "service", col(service_col))


def _format_file_summary() -> Column:
    """Format a file's metrics as one line of text, omitting null values."""
    return concat_ws(
        ", ",
        concat("file_name", lit(": "), "size_kb", lit(" KB")),
        concat(lit("seen at "), "seen_clock"),
        concat(lit("fetched in "), "download_secs", lit(" s from "), "download_clock"),
        concat(lit("applied in "), "query_secs", lit(" s from "), "query_clock"),
    )
