"""Streaming refresh: update service statuses and phone states incrementally as reports arrive.

Each service tracks the report that set its status, so a late-arriving older report is ignored.
Each record keeps its original state and a count of matching services per pass, so a micro-batch
only adjusts the counts for services whose status changed. The tables therefore depend only on
which reports have arrived, not on their order or batching.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, lit, max_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from linekeeper.operators.candidates import (
    PERSON_PHONE_KEY,
    account_prefilter,
    count_hits,
    qualifying_services,
    debtor_accounts,
    hits_column,
    matches_pass,
    count_pair_hits,
    phone_prefilter,
    with_service_number,
)
from linekeeper.operators.cascade import (
    cascade_states,
    refreshed_records,
    with_phone_number,
    with_person_code,
)
from linekeeper.operators.delta import (
    MATCH_KEY,
    REPORT_ORDER,
    latest_reports,
    rejected_reports,
)
from linekeeper.operators.joins import join_split
from linekeeper.operators.services import (
    join_reports,
    merge_newer_statuses,
    service_prefilter,
    status_changed,
    status_flows,
    apply_newer_status,
)
from linekeeper.operators.sieve import BloomFilter
from linekeeper.rules import DEFAULT_RULES, RefreshRules
from linekeeper.session import run_concurrently
from linekeeper.sources.layered import LAYER, LayeredTable
from linekeeper.sources.logs import append_new
from linekeeper.sources.schemas import SCHEMAS, SERVICE_KEY
from linekeeper.sources.scratch import materialise, resolve_output_folder
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import Store
from linekeeper.sources.write_back import unpack_without_notes
from linekeeper.streaming.landing import process_available_data, foreach_batch_writer


def follow_refresh(
    delta: DataFrame,
    data_dir: DataDir,
    out_dir: str,
    rules: RefreshRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Update services, then contact records, in each micro-batch and quarantine invalid reports.

    The first batch writes both tables in full. Later batches upsert only the reported services
    and the records whose hit counts change, scanning each table once with minimal shuffling.
    The other tables and the rules are assumed to be static: to change them, start with a new
    ``out_dir``.
    """
    refresher = _Refresher(delta.sparkSession, data_dir, out_dir, rules)
    return foreach_batch_writer(delta, out_dir, refresher.apply)


def read_services(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the ``master_servicio`` table maintained by :func:`follow_refresh`."""
    return unpack_without_notes(
        "master_servicio", _service_table(spark, out_dir).read()
    )


def read_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the ``detalle_moroso`` table maintained by :func:`follow_refresh`."""
    return unpack_without_notes("detalle_moroso", _record_table(spark, out_dir).read())


def stream_delta_refresh(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    rules: RefreshRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the refresh as a streaming job, so agents do not have to wait for the next daily load.

    Returns each record's original and current state, matching a batch refresh on the same reports.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    build_writer = partial(
        follow_refresh, data_dir=data_dir, out_dir=out_dir, rules=rules
    )
    source_tables = ["master_servicio_delta"]
    process_available_data(
        spark,
        source_tables,
        build_writer,
        data_dir=data_dir,
        out_dir=out_dir,
        landing_dir=landing_dir,
    )
    if (record_table := _record_table(spark, out_dir)).store.numbers():
        records = record_table.read()
    else:
        tables = Tables(spark, data_dir)
        hits = count_pair_hits(tables.services, tables, rules)
        records = refreshed_records(tables.records, tables.debtors, hits, rules)
    return records.select("id_detalle", "old_estado", "tipo_estado")


class _Refresher:
    """Applies micro-batches of reports. Every step is idempotent, so retries are safe."""

    def __init__(
        self, spark: SparkSession, data_dir: DataDir, out_dir: str, rules: RefreshRules
    ) -> None:
        self._spark = spark
        self._out_dir = out_dir
        self._rules = rules
        self._stored = Tables(spark, data_dir)
        self._services = _service_table(spark, out_dir)
        self._records = _record_table(spark, out_dir)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        reports = latest_reports(batch_df).select(
            *MATCH_KEY, "cod_estado", struct(*REPORT_ORDER).alias("reported_as_of")
        )
        quarantine_dir = f"{self._out_dir}/quarantine"
        merged, accounts, _ = run_concurrently(
            self._spark,
            partial(self._merge, reports, batch_id),
            self._accounts,
            partial(
                append_new, rejected_reports(batch_df), quarantine_dir, ["line_id"]
            ),
        )
        records = (self._recounted if batch_id else self._counted)(merged, accounts)
        final_state = cascade_states(self._rules, col("old_estado"))[-1]
        self._records.update(records.withColumn("tipo_estado", final_state), batch_id)

    def _merge(self, reports: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return the batch's services, with their previous status as ``old_estado``."""
        metadata_columns = {
            "old_estado": col("cod_estado"),
            "batch_id": lit(batch_id).cast("bigint"),
        }
        if batch_id:
            reports = materialise(reports)
            services = self._services.read(service_prefilter(reports).keep).withColumns(
                metadata_columns
            )
            merged = apply_newer_status(join_reports(services, reports, "inner"))
        else:
            null_as_of = lit(None).cast(reports.schema["reported_as_of"].dataType)
            stored = self._stored.for_update("master_servicio")
            services = stored.withColumn("status_as_of", null_as_of).withColumns(
                metadata_columns
            )
            merged = merge_newer_statuses(services, reports)
        # A compacted layer also holds rows from earlier batches, whose changes are already counted.
        return self._services.update(merged, batch_id).filter(
            col("batch_id") == batch_id
        )

    def _counted(self, services: DataFrame, accounts: DataFrame) -> DataFrame:
        """Return all records with their person code, phone number and hit count for each pass."""
        stored = self._stored.for_update("detalle_moroso")
        records_with_phone = with_phone_number(
            stored.withColumn("old_estado", col("tipo_estado"))
        )
        candidates = phone_prefilter(records_with_phone).keep(
            with_service_number(services)
        )
        qualifying = qualifying_services(
            candidates, self._stored, self._rules, accounts
        )
        hits = materialise(count_hits(qualifying, self._rules))
        records = BloomFilter(hits, PERSON_PHONE_KEY).apply(
            with_person_code(records_with_phone, self._stored.debtors),
            partial(join_split, lookup=hits, on=PERSON_PHONE_KEY, how="left"),
        )
        return records.fillna(0, list(map(hits_column, self._rules.numbered)))

    def _recounted(self, merged: DataFrame, accounts: DataFrame) -> DataFrame:
        """Return the records whose hit count changed for any pass, with the updated counts."""
        column_mapping = {"old_estado": "from_estado", "cod_estado": "to_estado"}
        changed_services = merged.filter(status_changed())
        flows = status_flows(changed_services.withColumnsRenamed(column_mapping))
        accounts = account_prefilter(changed_services).keep(accounts)
        passes = {
            hits_column(pass_no): rule for pass_no, rule in self._rules.numbered.items()
        }
        net_changes = (
            F.sum(when(matches_pass(r), col("flow")).otherwise(0))
            for r in passes.values()
        )
        hit_deltas = materialise(
            qualifying_services(flows, self._stored, self._rules, accounts)
            .groupBy(PERSON_PHONE_KEY)
            .agg(array(*net_changes).alias("gains"))
            .filter(exists("gains", lambda change: change != 0))
        )
        affected = self._records.read(BloomFilter(hit_deltas, PERSON_PHONE_KEY).keep)
        updated_hits = {
            name: col(name) + col("gains")[i] for i, name in enumerate(passes)
        }
        return (
            join_split(affected, hit_deltas, PERSON_PHONE_KEY)
            .withColumns(updated_hits)
            .drop("gains")
        )

    def _accounts(self) -> DataFrame:
        """Return the debtor-account mapping, computed once as it does not depend on the reports."""
        store = Store(self._spark, f"{self._out_dir}/debtor_accounts")
        if version := store.latest():
            return version.read("accounts")
        with store.new_version() as version:
            return version.write("accounts", debtor_accounts(self._stored, self._rules))


def _service_table(spark: SparkSession, out_dir: str) -> LayeredTable:
    return _table(spark, out_dir, "master_servicio", SERVICE_KEY)


def _record_table(spark: SparkSession, out_dir: str) -> LayeredTable:
    return _table(spark, out_dir, "detalle_moroso", ["id_detalle"])


def _table(
    spark: SparkSession, out_dir: str, name: str, key: list[str]
) -> LayeredTable:
    def get_latest_rows(layers: DataFrame) -> DataFrame:
        return (
            layers.groupBy(key)
            .agg(max_by(struct("*"), LAYER).alias("row"))
            .select("row.*")
        )

    return LayeredTable(
        Store(spark, f"{out_dir}/{name}"), SCHEMAS[name], get_latest_rows, key=key
    )
