"""Jobs that export the daily report of collection actions to the partner.

Reports are stored in ``reports`` under ``out_dir`` and delivered to ``outbound_dir``, which
defaults to ``outbound`` under ``out_dir``. File transfer from there is handled externally.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_format,
    format_string,
    hour,
    lit,
    minute,
    monotonically_increasing_id,
    second,
    size,
    translate,
    trim,
)

from linekeeper.functions.times import (
    date_of,
    last_run_reporting,
    previous_business_day,
    report_file_name,
)
from linekeeper.functions.values import first_matching_label
from linekeeper.operators.cascade import with_phone_number, with_person_code
from linekeeper.operators.joins import join_split
from linekeeper.operators.report_lines import build_report_lines
from linekeeper.operators.running import with_row_number
from linekeeper.rules import PARTNER_CREDITOR
from linekeeper.sources.failure_log import FailureLog
from linekeeper.sources.filesystem import Folder
from linekeeper.sources.layouts import SEPARATOR, join_fields
from linekeeper.sources.report_files import file_size_agg, write_named_files
from linekeeper.sources.scratch import materialise, resolve_output_folder
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import Store

# A fixed default keeps calls without a date reproducible. The CLI passes the current date instead.
DEFAULT_RUN_DATE = date(2025, 1, 6)


def export_daily_report(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    creditor: int = PARTNER_CREDITOR,
    outbound_dir: str | None = None,
) -> DataFrame:
    """Export a creditor's actions for the business day before ``run_date`` to a single text file.

    A day without actions produces an empty file, and a rerun overwrites the file. Errors are
    appended to ``failure_log`` and re-raised. Returns the file's lines with line numbers.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    with FailureLog(spark, out_dir).watching("export"):
        report_date = previous_business_day(lit(run_date))
        # The position breaks ties between exact duplicates, so any number of them can be sliced.
        lines = materialise(
            build_report_lines(Tables(spark, data_dir).actions, creditor)
            .filter(col("report_date") == report_date)
            .select("file_name", "id_gestion", "line")
            .withColumn("position", monotonically_increasing_id())
        )
        _write_report(lines, report_date, _report_folders(out_dir, outbound_dir))
    numbered_lines = with_row_number(
        lines, ["file_name"], ["id_gestion", "position"], "line_no"
    )
    return numbered_lines.select("line_no", "file_name", "id_gestion", "line")


def export_report_backfill(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    creditor: int = PARTNER_CREDITOR,
    outbound_dir: str | None = None,
) -> DataFrame:
    """Backfill the reports for all logged run dates, skipping those already delivered.

    Files become visible only when complete, so the outbound folder acts as the restart checkpoint.
    A file whose size differs from the expected size, due to late-arriving actions, is re-exported.
    Publishes and returns a ``manifest`` with the line and byte counts of each delivered report.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    folders = _report_folders(store.root, outbound_dir)
    lines = build_report_lines(tables.actions, creditor)
    sizes = lines.groupBy("report_date").agg(
        count("*").alias("n_lines"), file_size_agg()
    )
    expected_reports = (
        tables.runs.groupBy(previous_business_day("run_date").alias("report_date"))
        .agg(
            report_file_name(previous_business_day("run_date")).alias("file_name"),
            size(collect_set("run_date")).cast("bigint").alias("n_run_dates"),
        )
        .join(sizes, "report_date", "left")
        .fillna(0)
    )
    with FailureLog(spark, store.root).watching(
        "backfill"
    ), store.new_version() as version:
        manifest = version.write("manifest", expected_reports)
        outbound = Folder(spark, folders[-1])
        # Safe to collect: the manifest has one row per calendar day.
        pending = [
            r for r in manifest.collect() if outbound.size_of(r.file_name) != r.n_bytes
        ]
        if pending:
            is_pending = col("report_date").isin(
                [report.report_date for report in pending]
            )
            write_named_files(
                manifest.filter(is_pending),
                lines.filter(is_pending),
                "id_gestion",
                folders,
            )
    return manifest


def compose_report_lines(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    creditor: int = PARTNER_CREDITOR,
    outbound_dir: str | None = None,
) -> DataFrame:
    """Export the report for the business day before ``run_date`` with debtor and phone details.

    File naming and delivery match :func:`export_daily_report`. Returns the file's lines.

    The pipe-delimited layout is specific to this library: action id, date (yyyyMMdd), time recorded
    (HH:mm:ss), the partner's person code, debtor id, number dialled, phone state, contact flag (1
    if the debtor was reached, 0 if not), and the agent's note. Nulls are written as empty fields.
    Delimiters and line breaks in text become spaces, so every action is one line of nine fields.
    """
    tables = Tables(spark, data_dir)
    report_date = previous_business_day(lit(run_date))
    actions = (
        build_report_lines(tables.actions, creditor)
        .filter(col("report_date") == report_date)
        .drop("linea")
        .distinct()
    )
    phones = with_phone_number(tables.records).select(
        "id_detalle", "phone", "tipo_estado"
    )
    enriched = join_split(
        with_person_code(actions, tables.debtors), phones, ["id_detalle"], "left"
    )
    phone, note = (
        translate(column, f"{SEPARATOR}\r\n", "   ") for column in ("phone", "line")
    )
    time_parts = (extract("recorded_at") for extract in (hour, minute, second))
    line = join_fields(
        col("id_gestion"),
        date_format("report_date", "yyyyMMdd"),
        format_string("%02d:%02d:%02d", *time_parts),
        col("cod_luna"),
        col("moroso"),
        phone,
        col("tipo_estado"),
        col("contacto").cast("int"),
        trim(note),
    )
    formatted = enriched.select(
        "id_gestion", "report_date", "file_name", line.alias("line")
    )
    out_dir = resolve_output_folder(spark, out_dir)
    with FailureLog(spark, out_dir).watching("export"):
        lines = materialise(formatted)
        _write_report(lines, report_date, _report_folders(out_dir, outbound_dir))
    return lines


def unexported_actions(
    spark: SparkSession, data_dir: DataDir, *, creditor: int = PARTNER_CREDITOR
) -> DataFrame:
    """Return the actions that are never exported under the previous-business-day rule.

    They have no date, are dated on a Sunday, or were recorded after the last export for their date.
    """
    actions = Tables(spark, data_dir).actions.filter(col("gestion_cliente") == creditor)
    cutoff_date = last_run_reporting("fecha_gestion")
    reason = first_matching_label(
        {
            "no_date": col("fecha_gestion").isNull(),
            "sunday": cutoff_date.isNull(),
            "late": date_of("recorded_at") >= cutoff_date,
        }
    )
    return (
        actions.select(
            "id_gestion", reason.alias("reason"), cutoff_date.alias("last_chance")
        )
        .dropna(subset="reason")
        .distinct()
    )


def _write_report(lines: DataFrame, report_date: Column, folders: list[str]) -> None:
    manifest = lines.agg(
        report_file_name(report_date).alias("file_name"), file_size_agg()
    )
    write_named_files(manifest, lines, "id_gestion", folders)


def _report_folders(out_dir: str, outbound_dir: str | None) -> list[str]:
    return [f"{out_dir}/reports", outbound_dir or f"{out_dir}/outbound"]
