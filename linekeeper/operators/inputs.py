"""Expected input files, readiness checks and file version selection for daily load runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from linekeeper.functions.paths import (
    DATE_PATTERN,
    fill_date_placeholders,
    join_path,
    remove_suffix,
)
from linekeeper.functions.times import is_after_day
from linekeeper.functions.values import list_items
from linekeeper.operators.joins import join_split
from linekeeper.operators.running import join_as_of, with_preceding_aggregates

# The order in which runs are applied to the service master.
RUN_ORDER = ["run_date", "started_at", "run_id"]

# Sort order for the versions of a delivered path.
VERSION_ORDER = ["mtime", "file_id"]

# Columns of the download ledger, which records the file version each run downloaded.
DOWNLOAD_COLUMNS = ["remote_path", *VERSION_ORDER, "started_at", "run_id"]


def delivery_folder() -> Column:
    """Return a run's remote directory, normalised by removing the trailing slash."""
    return remove_suffix("remote_dir", "/")


def expected_files(runs: DataFrame, date_pattern: str = DATE_PATTERN) -> DataFrame:
    """Explode each run into one row per file name template, adding ``file_no``, ``file_name`` and
    ``remote_path``.
    """
    templates = posexplode(list_items("remote_files")).alias("offset", "template")
    return (
        runs.dropna(subset="remote_dir")
        .select("*", templates)
        .withColumn("file_no", col("offset") + 1)
        .withColumn(
            "file_name", fill_date_placeholders("template", "run_date", date_pattern)
        )
        .withColumn("remote_path", join_path("remote_dir", "file_name"))
        .drop("offset", "template")
    )


def first_arrivals(files: DataFrame) -> DataFrame:
    """Return each ``remote_path`` with ``arrived_at``, the upload time of its first version."""
    return files.groupBy(col("path").alias("remote_path")).agg(
        F.min("mtime").alias("arrived_at")
    )


def compute_run_readiness(
    expected: DataFrame, arrivals: DataFrame, *aggregates: Column
) -> DataFrame:
    """Summarise files missing on the run date and the ready time, per run that expects files."""
    is_missing = coalesce(is_after_day("arrived_at", "run_date"), lit(True))
    is_ready = ~bool_or(is_missing)
    return (
        join_split(expected, arrivals, ["remote_path"], "left")
        .groupBy("run_id", "run_date", "started_at")
        .agg(
            count("*").alias("n_expected"),
            count_if(is_missing).alias("n_missing"),
            min_by("file_name", when(is_missing, col("file_no"))).alias(
                "first_missing"
            ),
            is_ready.alias("ready"),
            when(is_ready, greatest("started_at", F.max("arrived_at"))).alias(
                "ready_at"
            ),
            *aggregates,
        )
    )


def select_file_versions(runs: DataFrame, files: DataFrame) -> DataFrame:
    """For each ready run, select the latest version of each expected file as of ``ready_at``."""
    file_list = collect_list(struct("file_no", "file_name", "remote_path")).alias(
        "wanted"
    )
    ready_runs = compute_run_readiness(
        expected_files(runs), first_arrivals(files), file_list
    ).filter("ready")
    return join_as_of(
        ready_runs.select(*RUN_ORDER, "ready_at", inline("wanted")),
        files.withColumnRenamed("path", "remote_path"),
        ["remote_path"],
        probe_time="ready_at",
        event_time="mtime",
        ranking=VERSION_ORDER,
    )


def mark_downloads(selected: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Add ``downloaded``: false if an earlier run already fetched a version at least as recent.

    Earlier runs come from both ``selected`` and the ``ledger`` of past downloads.
    """
    # A run may list a path twice. Deduplicate it so the fetch is not its own predecessor.
    fetches = selected.groupBy(
        *(name for name in selected.columns if name != "file_no")
    ).agg(collect_list("file_no").alias("file_no"))
    if ledger is not None:
        past_downloads = ledger.join(selected, ["run_id", "remote_path"], "left_anti")
        fetches = fetches.unionByName(past_downloads, allowMissingColumns=True)
    history = with_preceding_aggregates(
        fetches,
        ["remote_path"],
        ["started_at", "run_id"],
        maxima={"held": col("mtime")},
    )
    # Ledger rows have a null file_no, so the explode drops them.
    return (
        history.withColumn(
            "downloaded", coalesce(col("mtime") > col("held"), lit(True))
        )
        .withColumn("file_no", explode("file_no"))
        .drop("held")
    )
