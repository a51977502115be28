"""The end-to-end daily load and its steps: list files, check, fetch, stage, merge, refresh."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lit,
    struct,
    when,
)

from linekeeper.functions.paths import DATE_PATTERN, is_zipped, join_path, unzipped_name
from linekeeper.functions.times import is_in_date_range
from linekeeper.functions.values import total
from linekeeper.operators.candidates import count_pair_hits
from linekeeper.operators.cascade import refreshed_records
from linekeeper.operators.delta_files import MAX_MALFORMED_LINES
from linekeeper.operators.file_contents import land_files
from linekeeper.operators.inputs import (
    DOWNLOAD_COLUMNS,
    RUN_ORDER,
    VERSION_ORDER,
    delivery_folder,
    expected_files,
    first_arrivals,
    mark_downloads,
    compute_run_readiness,
)
from linekeeper.operators.intake import Intake, select_files_with_sizes
from linekeeper.operators.joins import flag_matching
from linekeeper.operators.latest import latest_by, latest_groups
from linekeeper.operators.services import update_service_master
from linekeeper.rules import DEFAULT_RULES, RefreshRules
from linekeeper.session import run_concurrently
from linekeeper.sources.failure_log import FailureLog
from linekeeper.sources.layered import LAYER, LayeredTable
from linekeeper.sources.schemas import SERVICE_STATUS_FIELDS
from linekeeper.sources.scratch import materialise
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import Store
from linekeeper.sources.write_back import write_back


def expand_file_templates(
    spark: SparkSession, data_dir: DataDir, *, date_pattern: str = DATE_PATTERN
) -> DataFrame:
    """Expand each run's file templates for its date into remote paths and extracted text paths."""
    return expected_files(Tables(spark, data_dir).runs, date_pattern).select(
        "run_id",
        "file_no",
        "file_name",
        "remote_path",
        join_path("local_dir", unzipped_name("file_name"), separator="\\").alias(
            "text_path"
        ),
        is_zipped("file_name").alias("zipped"),
    )


def input_readiness(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report whether each run's files all arrived by the end of its day, and when it was ready."""
    tables = Tables(spark, data_dir)
    readiness = compute_run_readiness(
        expected_files(tables.runs), first_arrivals(tables.files)
    )
    return (
        tables.runs.select("run_id")
        .join(readiness.drop("run_date", "started_at"), "run_id", "left")
        .fillna({"n_expected": 0, "n_missing": 0, "ready": False})
    )


def fetch_daily_files(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Fetch the latest version of each ready run's files, skipping those already downloaded.

    A version is skipped if an earlier run downloaded it, in this call or a previous one with the
    same ``out_dir``. Only new versions are appended to ``landed_files``, so reruns add no
    duplicates. Then publishes the selected files as ``fetches``, the full history as ``downloads``
    and the latest version per path as ``held_copies``. Returns the selected files.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    with store.new_version() as version:
        history = previous.read("downloads") if (previous := store.latest()) else None
        selected_files = materialise(select_files_with_sizes(tables.runs, tables.files))
        fetches = version.write("fetches", mark_downloads(selected_files, history))
        downloads = fetches.filter("downloaded").select(DOWNLOAD_COLUMNS)
        history = (
            downloads if history is None else history.union(downloads)
        ).distinct()
        latest_downloads = latest_by(history, ["remote_path"], VERSION_ORDER)
        run_concurrently(
            spark,
            partial(land_files, tables.files, downloads, f"{store.root}/landed_files"),
            partial(version.write_all, downloads=history, held_copies=latest_downloads),
        )
    return fetches.select(
        "run_id", "file_no", "file_name", "file_id", "mtime", "downloaded", "text_bytes"
    )


def stage_daily_files(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    most_malformed: int = MAX_MALFORMED_LINES,
) -> DataFrame:
    """Validate each run's files, stage the rows of valid runs, and report why the others fail.

    Restaging a run overwrites its earlier rows, or removes them if it now fails; other runs are
    unaffected. :func:`read_staged_rows` reads the staging table. The same version contains
    ``run_outcomes`` and the invalid lines and archives (``quarantine``).
    """
    tables = Tables(spark, data_dir)
    runs = tables.runs.filter(is_in_date_range("run_date", first_day, last_day))
    intake = Intake(runs, tables.files, most_malformed)
    staged = intake.staged_rows(intake.loaded_runs)
    # Add a marker row (null line_no) per run, so a run with no lines still overwrites its old rows.
    layer = staged.unionByName(runs.select(RUN_ORDER), allowMissingColumns=True)
    store = Store(spark, out_dir)
    with store.new_version() as version:
        run_concurrently(
            spark,
            partial(_staging_table(store).add_layer, version, layer),
            lambda: version.write_all(
                run_outcomes=intake.outcomes, quarantine=intake.quarantine
            ),
        )
    return version.read("run_outcomes").drop("run_date", "started_at")


def read_staged_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the rows that :func:`stage_daily_files` last staged for each run in ``out_dir``."""
    return _staging_table(Store(spark, out_dir)).read().dropna(subset="line_no")


def daily_load(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    most_malformed: int = MAX_MALFORMED_LINES,
    rules: RefreshRules = DEFAULT_RULES,
) -> DataFrame:
    """Execute the runs in the date range, from file ingestion to the phone state refresh.

    A failed run changes nothing, is appended to ``failure_log``, and does not block the other
    runs. Debt files are validated but not applied. Publishes ``master_servicio``,
    ``detalle_moroso``, ``quarantine``, ``run_outcomes``, ``file_sizes`` and ``stage_times`` as one
    version. Returns every contact record with its old and new state.
    """
    store = Store(spark, out_dir)
    failure_log = FailureLog(spark, store.root)
    tracker = _StageTracker(failure_log)
    with store.new_version() as version:
        with tracker.running("download"):
            tables = Tables(spark, data_dir)
            runs = tables.runs.filter(is_in_date_range("run_date", first_day, last_day))
            intake = Intake(runs, tables.files, most_malformed)
        with tracker.running("unzip"):
            validation_outputs = {
                "run_outcomes": intake.outcomes,
                "file_sizes": intake.sized_picks,
                "quarantine": intake.quarantine,
            }
            run_concurrently(
                spark,
                partial(version.write_all, **validation_outputs),
                partial(failure_log.append, intake.failures, key=["run_id", "message"]),
            )
        with tracker.running("service"):
            reports = intake.latest_reports(intake.loaded_runs)
            merged = update_service_master(
                tables.for_update("master_servicio"), reports
            )
            services = write_back(version, "master_servicio", merged)
        with tracker.running("phone"):
            stored_records = tables.for_update("detalle_moroso")
            hits = count_pair_hits(services, tables, rules)
            refreshed = refreshed_records(stored_records, tables.debtors, hits, rules)
            records = write_back(version, "detalle_moroso", refreshed)
        version.write("stage_times", tracker.times(spark))
    return records.select(
        "id_detalle", "moroso", "descripcion", "old_estado", "tipo_estado"
    )


def feed_gaps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find each folder's date ranges with no successful run, to re-request from the partner."""
    daily_coverage = (
        _runs_with_outcome(Tables(spark, data_dir))
        .dropna(subset="folder")
        .groupBy("folder", "run_date")
        .agg(
            bool_or(col("outcome") == "loaded").alias("covered"),
            count("*").alias("n_runs"),
        )
    )
    # Group by the previous covered day: each group is a gap plus the covered day that ends it.
    covered_day = when(col("covered"), col("run_date"))
    date_window = Window.partitionBy("folder").orderBy("run_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    gaps = (
        daily_coverage.withColumn(
            "last_covered", F.max(covered_day).over(preceding_window)
        )
        .groupBy("folder", "last_covered")
        .agg(
            coalesce(date_add("last_covered", 1), F.min("run_date")).alias("first_day"),
            coalesce(date_sub(F.max(covered_day), 1), F.max("run_date")).alias(
                "last_day"
            ),
            total("n_runs", ~col("covered")).alias("n_runs"),
        )
    )
    n_days = datediff("last_day", "first_day") + 1
    return gaps.filter(n_days > 0).select(
        "folder", "first_day", "last_day", n_days.alias("n_days"), "n_runs"
    )


def silent_load_failures(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find runs that logged success although their files could not be loaded.

    These raised no alert, so the day's statuses may be missing from the service master
    unless another run for the same folder and date succeeded (``made_up_for``).
    """
    runs = _runs_with_outcome(Tables(spark, data_dir))
    is_loaded = col("outcome") == "loaded"
    silent_failures = runs.filter(
        ~is_loaded & col("sql2_end").isNotNull() & col("error_at").isNull()
    )
    return flag_matching(
        silent_failures, runs.filter(is_loaded), ["folder", "run_date"], "made_up_for"
    ).select("run_id", "folder", "run_date", "outcome", "made_up_for")


def _runs_with_outcome(tables: Tables) -> DataFrame:
    """Return all runs with their ``outcome`` and delivery ``folder``."""
    outcomes = Intake(tables.runs, tables.files).outcomes.select("run_id", "outcome")
    return tables.runs.join(outcomes, "run_id").withColumn("folder", delivery_folder())


class _StageTracker:
    """Times each stage of a load and logs errors under the stage that raised them."""

    def __init__(self, failure_log: FailureLog) -> None:
        self._failures = failure_log
        self._finished: list[Column] = []

    @contextmanager
    def running(self, stage: str) -> Iterator[None]:
        start = datetime.now(UTC)
        with self._failures.watching(stage):
            yield
        end = datetime.now(UTC)
        timing = {
            "stage": stage,
            "start_at": start,
            "secs": (end - start).total_seconds(),
        }
        self._finished.append(
            struct(*(lit(v).alias(name) for name, v in timing.items()))
        )

    def times(self, spark: SparkSession) -> DataFrame:
        return spark.tvf.inline(array(*self._finished))


def _staging_table(store: Store) -> LayeredTable:
    return LayeredTable(
        store,
        schema=(
            "run_date date, started_at timestamp_ntz, run_id bigint, file_no int, "
            f"file_id bigint, line_no bigint, {SERVICE_STATUS_FIELDS}"
        ),
        resolve=partial(latest_groups, key=["run_id"], order=[LAYER]),
        partition_by="run_date",
    )
