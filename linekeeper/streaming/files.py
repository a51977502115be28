"""Streaming jobs over files arriving in the delivery directories."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, size
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from linekeeper.functions.paths import extract_date_digits, is_delta_file
from linekeeper.functions.times import date_of, seconds_between
from linekeeper.operators.delta_files import (
    DELTA_FIELDS,
    rejected_lines,
    validate_delta_lines,
    valid_lines,
)
from linekeeper.operators.inputs import (
    RUN_ORDER,
    VERSION_ORDER,
    expected_files,
    first_arrivals,
    compute_run_readiness,
)
from linekeeper.operators.joins import join_split, semi_join
from linekeeper.operators.latest import latest_by, latest_groups
from linekeeper.session import run_concurrently
from linekeeper.sources.layered import LAYER, LayeredTable
from linekeeper.sources.logs import (
    append_new,
    collect_distinct_days,
    list_log_partitions,
    read_log_partitions,
    read_log,
)
from linekeeper.sources.schemas import SERVICE_STATUS_FIELDS
from linekeeper.sources.scratch import materialise, resolve_output_folder
from linekeeper.sources.tables import DataDir
from linekeeper.sources.versions import Store
from linekeeper.streaming.landing import (
    process_available_data,
    foreach_batch_writer,
    land_deliveries,
)

_SIGNAL_SCHEMA = (
    "run_id bigint, n_files bigint, ready_at timestamp_ntz, wait_secs double"
)
_EXPECTED_FILE_COLUMNS = [*RUN_ORDER, "file_no", "file_name", "remote_path"]


def follow_delta_files(files: DataFrame, out_dir: str) -> DataStreamWriter:
    """Stage the valid lines of each path's latest version and append rejects to ``quarantine``."""
    spark = files.sparkSession
    staging = _staging_table(spark, out_dir)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = validate_delta_lines(batch_df)
        latest_versions = latest_by(
            batch_df.select("path", *VERSION_ORDER), ["path"], VERSION_ORDER
        )
        # Add a placeholder row per version so that an empty version still replaces older rows.
        layer = join_split(
            valid_lines(lines), latest_versions, ["file_id"]
        ).unionByName(latest_versions, allowMissingColumns=True)
        run_concurrently(
            spark,
            partial(staging.update, layer, batch_id),
            partial(
                append_new,
                rejected_lines(lines),
                f"{out_dir}/quarantine",
                ["file_id", "line_no"],
            ),
        )

    return foreach_batch_writer(
        files.filter(is_delta_file("path")), out_dir, ingest_batch
    )


def read_ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the staging table maintained by :func:`follow_delta_files`."""
    staged_lines = _staging_table(spark, out_dir).read().dropna(subset="line_no")
    return staged_lines.select("path", "line_no", "file_id", *DELTA_FIELDS)


def stream_file_ingest(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    watch_dir: str | None = None,
) -> DataFrame:
    """Ingest plain or zipped delta files as they arrive; a newer version replaces a path's rows.

    If ``watch_dir`` is set, raw deliveries are read from that directory. A file that is overwritten
    or emptied there counts as a new version.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    if watch_dir:
        landing_dir = landing_dir or f"{out_dir}/landing"
        land_deliveries(spark, watch_dir, landing_dir)
    build_writer = partial(follow_delta_files, out_dir=out_dir)
    tables = ["partner_files"]
    process_available_data(
        spark,
        tables,
        build_writer,
        data_dir=data_dir,
        out_dir=out_dir,
        landing_dir=landing_dir,
    )
    return read_ingested_lines(spark, out_dir)


def follow_readiness(
    runs: DataFrame, files: DataFrame, out_dir: str
) -> DataStreamWriter:
    """Append one row to ``signals`` for each run once all of its expected files have arrived.

    Files arrive in upload order, before or after their run. Uploads are appended to ``arrivals``,
    partitioned by the date in the file name, and pending runs to ``waiting``, partitioned by run
    date. Each batch reads only the relevant partitions, so a pending run expires once uploads move
    past its run date.
    """
    spark = runs.sparkSession
    arrivals_path, waiting_path, signals_path = (
        f"{out_dir}/{log}" for log in ("arrivals", "waiting", "signals")
    )
    partition_cols = {"name_day": extract_date_digits("remote_path")}

    def emit_signals(batch_df: DataFrame, _: int) -> None:
        new_expected = batch_df.select(_EXPECTED_FILE_COLUMNS).dropna(subset="run_id")
        uploads = materialise(
            first_arrivals(batch_df.dropna(subset="path")).withColumns(partition_cols)
        )
        append_new(uploads, arrivals_path, ["remote_path"], day="name_day")
        expected = materialise(
            new_expected.union(
                _expected_files_for_affected_runs(
                    waiting_path, new_expected.schema, uploads
                )
            ).distinct()
        )
        days = collect_distinct_days(expected.withColumns(partition_cols), "name_day")
        arrivals = read_log_partitions(
            spark, arrivals_path, uploads.schema, "name_day", days
        )
        ready_runs = materialise(_build_readiness_signals(expected, arrivals))
        pending_run_files = new_expected.join(ready_runs, "run_id", "left_anti")
        run_concurrently(
            spark,
            partial(append_new, ready_runs, signals_path, ["run_id"], day="run_date"),
            partial(
                append_new,
                pending_run_files,
                waiting_path,
                ["run_id", "file_no"],
                day="run_date",
            ),
        )

    expected_stream = expected_files(runs).select(_EXPECTED_FILE_COLUMNS)
    events = expected_stream.unionByName(
        files.select("path", "mtime"), allowMissingColumns=True
    )
    return foreach_batch_writer(events, out_dir, emit_signals)


def read_signals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the readiness signals emitted by :func:`follow_readiness`."""
    return read_log(spark, f"{out_dir}/signals", _SIGNAL_SCHEMA)


def stream_input_readiness(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Emit a readiness signal when a run's last expected file arrives, to avoid polling."""
    out_dir = resolve_output_folder(spark, out_dir)
    build_writer = partial(follow_readiness, out_dir=out_dir)
    tables = ["load_runs", "partner_files"]
    process_available_data(
        spark,
        tables,
        build_writer,
        data_dir=data_dir,
        out_dir=out_dir,
        landing_dir=landing_dir,
    )
    return read_signals(spark, out_dir)


def _expected_files_for_affected_runs(
    waiting_path: str, schema: StructType, uploads: DataFrame
) -> DataFrame:
    """Return all expected files of the unexpired pending runs that expect any of ``uploads``."""
    spark = uploads.sparkSession
    min_date = uploads.agg(F.min(date_of("arrived_at"))).first()[0]
    days = [
        day
        for day in list_log_partitions(spark, waiting_path)
        if min_date and day >= min_date.isoformat()
    ]
    expected = read_log_partitions(spark, waiting_path, schema, "run_date", days)
    return semi_join(
        expected, semi_join(expected, uploads, ["remote_path"]), ["run_id"]
    )


def _build_readiness_signals(expected: DataFrame, arrivals: DataFrame) -> DataFrame:
    n_files = size(collect_set("remote_path")).cast("bigint").alias("n_files")
    wait_secs = (
        seconds_between("started_at", "ready_at").cast("double").alias("wait_secs")
    )
    ready_runs = compute_run_readiness(expected, arrivals, n_files).filter("ready")
    return ready_runs.select("run_id", "n_files", "ready_at", wait_secs, "run_date")


def _staging_table(spark: SparkSession, out_dir: str) -> LayeredTable:
    return LayeredTable(
        Store(spark, f"{out_dir}/staging"),
        schema=(
            f"file_id bigint, line_no bigint, {SERVICE_STATUS_FIELDS}, "
            "path string, mtime timestamp_ntz"
        ),
        resolve=partial(latest_groups, key=["path"], order=[*VERSION_ORDER, LAYER]),
    )
