"""Resumable load that applies each run to the service master exactly once across restarts."""

import logging
from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from linekeeper.functions.times import is_in_date_range
from linekeeper.operators.delta import MATCH_KEY
from linekeeper.operators.inputs import RUN_ORDER
from linekeeper.operators.intake import Intake
from linekeeper.operators.services import merge_newer_statuses
from linekeeper.sources.logs import collect_distinct_days
from linekeeper.sources.schemas import SERVICE_KEY
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import Draft, Store
from linekeeper.sources.write_back import read_back, write_back

log = logging.getLogger(__name__)

DAYS_PER_COMMIT = 14

_RUN_POSITION = "struct<run_date: date, started_at: timestamp_ntz, run_id: bigint>"


def resume_daily_load(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> DataFrame:
    """Apply the loadable runs that are not yet recorded in the ledger in ``out_dir``.

    Each commit publishes ``master_servicio`` together with the ``applied_runs`` ledger, so an
    interruption loses only uncommitted work. A late-arriving run is counted, but does not
    overwrite statuses from newer runs. Returns the services as of the last commit.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    for draft in _prepare_commits(tables, store, days_per_commit):
        store.publish(draft)
    services, _ = _read_last_commit(tables, store)
    last_run_id = col("status_as_of.run_id").alias("last_run_id")
    return services.select(*SERVICE_KEY, "cod_estado", last_run_id, "times_applied")


def daily_load_restart(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Simulate a crash between write and publish, then resume the load from persisted state.

    The first attempt commits the first half of the run dates, writes the second half, and stops
    before publishing it. The restart must ignore the unpublished version and produce the same
    services as an uninterrupted :func:`resume_daily_load`.
    """
    store = Store(spark, out_dir)
    drafts = _prepare_commits(Tables(spark, data_dir), store, days_per_commit=None)
    if first_draft := next(drafts, None):
        store.publish(first_draft)
    if second_draft := next(drafts, None):
        log.info("Stopping with %s written but not published", second_draft.path)
    return resume_daily_load(spark, data_dir, store.root)


def _read_last_commit(tables: Tables, store: Store) -> tuple[DataFrame, DataFrame]:
    """Return the last commit's services and ledger, or the initial state if there is no commit."""
    if version := store.latest():
        return read_back(version, "master_servicio"), version.read("applied_runs")
    tracking_defaults = {
        "status_as_of": lit(None).cast(_RUN_POSITION),
        "times_applied": lit(0).cast("bigint"),
    }
    services = tables.for_update("master_servicio").withColumns(tracking_defaults)
    return services, tables.runs.select(RUN_ORDER).limit(0)


def _prepare_commits(
    tables: Tables, store: Store, days_per_commit: int | None
) -> Iterator[Draft]:
    """Write and yield one draft per batch of pending runs. Publish each before advancing."""
    draft = store.draft()
    services, ledger = _read_last_commit(tables, store)
    intake = Intake(tables.runs.join(ledger, "run_id", "left_anti"), tables.files)
    for first_day, last_day in _batch_date_ranges(intake.loaded_runs, days_per_commit):
        runs = intake.loaded_runs.filter(
            is_in_date_range("run_date", first_day, last_day)
        )
        reports = intake.latest_reports(runs).join(
            intake.report_counts(runs), MATCH_KEY
        )
        merged = merge_newer_statuses(services, reports)
        times_applied = col("times_applied") + coalesce("n_runs", lit(0))
        updated_services = merged.withColumn("times_applied", times_applied).drop(
            "n_runs"
        )
        services = write_back(draft, "master_servicio", updated_services)
        ledger = draft.write("applied_runs", ledger.union(runs.select(RUN_ORDER)))
        yield draft
        draft = store.draft(draft.number + 1)


def _batch_date_ranges(
    runs: DataFrame, batch_size: int | None
) -> list[tuple[date, date]]:
    """Return inclusive date ranges of ``batch_size`` run dates each (half the dates if unset)."""
    days = collect_distinct_days(runs, "run_date")
    batch_size = batch_size or max(1, (len(days) + 1) // 2)
    return [
        (days[i], days[: i + batch_size][-1]) for i in range(0, len(days), batch_size)
    ]
