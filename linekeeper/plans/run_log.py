"""Jobs that analyse load run settings and logs: timings, failures and outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
)

from linekeeper.functions.times import seconds_between
from linekeeper.functions.values import (
    any_null,
    first_matching_label,
    list_items,
    parse_flag,
    parse_int,
)
from linekeeper.operators.inputs import delivery_folder
from linekeeper.operators.run_stamps import STAGE_END_COLUMNS, summarise_file_polls
from linekeeper.operators.running import exact_medians, with_preceding_aggregates
from linekeeper.sources.failure_log import FailureLog
from linekeeper.sources.schemas import ADDRESS_LISTS
from linekeeper.sources.scratch import resolve_output_folder
from linekeeper.sources.tables import DataDir, Tables


def parse_run_settings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse and validate each run's string-typed settings before they are used downstream.

    A missing timeout or flag takes its default; an unparseable one becomes null.
    """
    parsed = {
        "time_out_ms": parse_int(coalesce("time_out", lit("0"))),
        "send_workbook": parse_flag(coalesce("send_excel_file", lit("false"))),
    }
    is_complete = ~any_null([*parsed, "remote_dir", "local_dir", "remote_files"])
    runs = Tables(spark, data_dir).runs
    return runs.withColumns(parsed).select(
        "run_id", *parsed, is_complete.alias("settings_ok")
    )


def notification_recipients(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the load summary recipients per run, by address list and position. Sends no email."""
    address_lists = (
        struct(lit(name).alias("list_name"), col(column).alias("addresses"))
        for name, column in ADDRESS_LISTS.items()
    )
    return (
        Tables(spark, data_dir)
        .runs.select("run_id", inline(array(*address_lists)))
        .select("*", posexplode(list_items("addresses")).alias("offset", "address"))
        .select("run_id", "list_name", (col("offset") + 1).alias("item_no"), "address")
    )


def file_arrival_times(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the arrival times of the debt and service files, based on each run's polls."""
    return summarise_file_polls(Tables(spark, data_dir).runs)


def stage_durations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each run's stage durations, with the exact median per stage across all runs.

    If a timestamp is missing, the next stage starts at the last non-null timestamp.
    """
    timestamp_columns = ["started_at", *STAGE_END_COLUMNS.values()]
    intervals = (
        struct(
            lit(stage).alias("stage"),
            coalesce(*reversed(timestamp_columns[:position])).alias("start_at"),
            col(timestamp_columns[position]).alias("end_at"),
        )
        for position, stage in enumerate(STAGE_END_COLUMNS, start=1)
    )
    stages = (
        Tables(spark, data_dir)
        .runs.select("run_id", inline(array(*intervals)))
        .dropna(subset="end_at")
        .withColumn("secs", seconds_between("start_at", "end_at").cast("double"))
    )
    stage_medians = exact_medians(stages, ["stage"], "secs", "median_secs")
    return stages.join(broadcast(stage_medians), "stage").select(
        *stages.columns, "median_secs"
    )


def append_failure_log(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Append each run that reported an error to ``failure_log``, with the stage it had reached.

    Idempotent: existing entries are skipped. Returns the log entries for these runs.
    """
    is_unfinished = {
        stage: col(column).isNull() for stage, column in STAGE_END_COLUMNS.items()
    }
    failed_runs = (
        Tables(spark, data_dir)
        .runs.dropna(subset="error_at")
        .select(
            "run_id",
            first_matching_label(is_unfinished, otherwise="report").alias("stage"),
            "error_at",
            coalesce("error_text", lit("")).alias("message"),
        )
    )
    key = ["run_id", "error_at"]
    failure_log = FailureLog(spark, resolve_output_folder(spark, out_dir))
    failure_log.append(failed_runs, key)
    entries = failure_log.read()
    return entries.join(failed_runs, key, "left_semi").select(entries.columns)


def run_outages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return load outages per folder, each measured from its first failure to the next success."""
    runs = Tables(spark, data_dir).runs.dropna(subset="remote_dir")
    order_by = ["started_at", "run_id"]
    is_finished = col("sql2_end").isNotNull()
    # Gaps and islands: an outage and its recovery run share a count of preceding finished runs.
    runs_with_counts = with_preceding_aggregates(
        runs.select(
            delivery_folder().alias("folder"), *order_by, "sql2_end", "error_at"
        ),
        ["folder"],
        order_by,
        totals={"finished_before": is_finished.cast("int")},
    )
    outages = runs_with_counts.groupBy("folder", "finished_before").agg(
        F.min(struct(*order_by)).alias("first"),
        count_if(~is_finished).alias("n_runs"),
        count_if(~is_finished & col("error_at").isNotNull()).alias("n_errors"),
        F.max("sql2_end").alias("recovered_at"),
    )
    return outages.filter(col("n_runs") > 0).select(
        col("first.run_id").alias("first_run_id"),
        "folder",
        col("first.started_at").alias("began_at"),
        "n_runs",
        "n_errors",
        "recovered_at",
        seconds_between("first.started_at", "recovered_at")
        .cast("double")
        .alias("outage_secs"),
    )
