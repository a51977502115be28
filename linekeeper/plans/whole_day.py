"""The full daily pipeline as one restartable job: debts, service statuses, then phone states."""

from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linekeeper.functions.times import is_in_date_range
from linekeeper.operators.booking import book_debts
from linekeeper.operators.candidates import debtor_accounts
from linekeeper.operators.delta_files import rejected_lines
from linekeeper.operators.intake import Intake
from linekeeper.operators.replay import replay_records, replay_services
from linekeeper.rules import DEFAULT_RULES, RefreshRules
from linekeeper.session import run_concurrently
from linekeeper.sources.failure_log import FailureLog
from linekeeper.sources.logs import collect_distinct_days
from linekeeper.sources.quarantine import append_quarantine
from linekeeper.sources.schemas import SERVICE_KEY
from linekeeper.sources.scratch import materialise
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import Draft, Store, Version
from linekeeper.sources.write_back import read_back, write_back


def whole_day_cycle(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    days_per_commit: int = 14,
    rules: RefreshRules = DEFAULT_RULES,
) -> DataFrame:
    """Process each run in the date range exactly once, in date order, across restarts and reruns.

    For each date, books the debt files. If one of its runs loads, also merges the statuses and runs
    the phone passes. Each commit reads the latest state from ``out_dir``, processes the next
    ``days_per_commit`` dates with runs that are not in the ledger, and publishes the debt tables,
    ``master_servicio``, ``detalle_moroso`` and the ``performed_runs`` ledger as one version. A
    late-arriving run never overwrites a newer status or debt file. Failed runs are appended to
    ``failure_log``, and invalid lines and archives to ``quarantine``.

    Returns every account, service and record with its initial and current value.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    refresher = _Refresher(tables, rules)
    with FailureLog(spark, store.root).watching("cycle"):
        pending_runs = tables.runs.filter(
            is_in_date_range("run_date", first_day, last_day)
        )
        if committed := store.latest():
            pending_runs = pending_runs.join(
                committed.read("performed_runs"), "run_id", "left_anti"
            )
        days = collect_distinct_days(pending_runs, "run_date")
        # The first call commits even if there are no runs, so there is always a version to read.
        for start in range(
            0, len(days) if committed else max(len(days), 1), days_per_commit
        ):
            runs = pending_runs.filter(
                col("run_date").isin(days[start : start + days_per_commit])
            )
            with store.new_version() as version:
                _write_draft(
                    Intake(runs, tables.files),
                    version,
                    store.latest(),
                    tables,
                    refresher,
                )
    return _build_change_log(store.latest())


class _Refresher:
    """Updates services and records across the commits of a single job invocation.

    The input tables and rules are fixed for the invocation, so the debtor-to-account mapping is
    computed once, and only the first loaded date needs a full scan of the records. The next
    invocation may use different tables, so this state is not reused.
    """

    def __init__(self, tables: Tables, rules: RefreshRules) -> None:
        self._tables, self._rules = tables, rules
        self._settled = False

    def apply(self, intake: Intake, version: Draft, previous: Version | None) -> None:
        def read_current(table: str, value_column: str) -> DataFrame:
            if previous:
                return read_back(previous, table)
            return self._tables.for_update(table).withColumn(
                "first_value", col(value_column)
            )

        daily_reports = intake.latest_reports(intake.loaded_runs, "run_date")
        merged = replay_services(
            read_current("master_servicio", "cod_estado").drop("history"),
            daily_reports.withColumnRenamed("run_date", "file_date"),
        )
        services = write_back(version, "master_servicio", merged)
        first_day = intake.loaded_runs.agg(F.min("run_date")).first()[0]
        records = read_current("detalle_moroso", "tipo_estado")
        replayed = replay_records(
            records,
            services,
            first_day,
            self._tables,
            self._rules,
            self._accounts,
            self._settled,
        )
        write_back(version, "detalle_moroso", replayed.select(records.columns))
        self._settled |= first_day is not None

    @cached_property
    def _accounts(self) -> DataFrame:
        return materialise(debtor_accounts(self._tables, self._rules))


def _write_draft(
    intake: Intake,
    version: Draft,
    previous: Version | None,
    tables: Tables,
    refresher: _Refresher,
) -> None:
    """Write the draft. Log appends happen before the commit and are idempotent on restart."""
    debt_lines, _ = run_concurrently(
        tables.spark,
        partial(book_debts, version, previous, intake.picks, tables),
        partial(refresher.apply, intake, version, previous),
    )
    out_dir = version.store.root
    ledger = (
        intake.outcomes.union(previous.read("performed_runs"))
        if previous
        else intake.outcomes
    )
    rejects = intake.quarantine.union(rejected_lines(debt_lines))
    run_concurrently(
        tables.spark,
        partial(version.write, "performed_runs", ledger),
        partial(append_quarantine, out_dir, rejects, intake.picks),
        partial(
            FailureLog(tables.spark, out_dir).append, intake.failures, key=["run_id"]
        ),
    )


def _build_change_log(version: Version) -> DataFrame:
    entities = {
        "account": (version.read("debt_balances"), "opening_cents", "balance_cents"),
        "service": (read_back(version, "master_servicio"), "first_value", "cod_estado"),
        "record": (read_back(version, "detalle_moroso"), "first_value", "tipo_estado"),
    }
    key_columns = [*SERVICE_KEY, "id_detalle"]
    entity_dfs = (
        df.select(
            lit(entity).alias("entity"),
            *(name for name in key_columns if name in df.columns),
            col(old_column).cast("bigint").alias("old_value"),
            col(new_column).cast("bigint").alias("new_value"),
        )
        for entity, (df, old_column, new_column) in entities.items()
    )
    change_log = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), entity_dfs
    )
    return change_log.select("entity", *key_columns, "old_value", "new_value")
