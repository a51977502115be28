"""Refresh jobs: merge the status delta into the services, then update the debtors' phone states."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from linekeeper.functions.times import is_in_date_range
from linekeeper.functions.values import is_distinct_from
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
    with_owners,
    with_service_number,
)
from linekeeper.operators.cascade import (
    cascade_states,
    pass_hit_mask,
    is_hit,
    phone_records,
    refreshed_records,
    with_hits,
    with_person_code,
)
from linekeeper.operators.delta import (
    REPORT_ORDER,
    latest_daily_reports,
    delta_id,
    is_valid,
    latest_reports,
    rejected_reports,
)
from linekeeper.operators.joins import join_split
from linekeeper.operators.replay import replay_records, replay_services
from linekeeper.operators.services import (
    changed_services,
    merge_statuses,
    service_prefilter,
    status_changed,
    update_service_master,
)
from linekeeper.operators.sieve import BloomFilter
from linekeeper.rules import DEFAULT_RULES, RefreshRules
from linekeeper.session import run_concurrently
from linekeeper.sources.logs import append_new, read_log
from linekeeper.sources.scratch import materialise, resolve_output_folder
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import Store
from linekeeper.sources.write_back import write_back


def refresh_phone_status(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    rules: RefreshRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the delta into the services and propagate their statuses to the phone records.

    Publishes ``master_servicio``, ``detalle_moroso`` and the invalid reports (``quarantine``) as
    one version, so the two tables stay consistent. Both preserve columns not declared in their
    schemas. Returns every record's old and new state.
    """
    tables = Tables(spark, data_dir)
    merged = update_service_master(
        tables.for_update("master_servicio"), latest_reports(tables.delta)
    )
    with Store(spark, out_dir).new_version() as version:
        services, stored_records, _ = run_concurrently(
            spark,
            partial(write_back, version, "master_servicio", merged),
            partial(tables.for_update, "detalle_moroso"),
            lambda: version.write("quarantine", rejected_reports(tables.delta)),
        )
        hits = count_pair_hits(services, tables, rules)
        refreshed = refreshed_records(stored_records, tables.debtors, hits, rules)
        records = write_back(version, "detalle_moroso", refreshed)
    return records.select("id_detalle", "old_estado", "tipo_estado")


def incremental_phone_refresh(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    rules: RefreshRules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh only the records whose person and number match a service that changed status.

    Each affected record is recomputed from all services with its number, changed or not, so its
    state matches a full refresh. Publishes all of ``detalle_moroso``; returns the affected records.
    """
    tables = Tables(spark, data_dir)
    reports = materialise(latest_reports(tables.delta))
    reported_services = service_prefilter(reports).keep(tables.services)
    changed_pairs = materialise(
        with_owners(changed_services(reported_services, reports), tables.clients)
        .groupBy(*PERSON_PHONE_KEY)
        .agg(count("*").alias("n_changed_services"))
    )
    prefiltered_records = phone_prefilter(changed_pairs).keep(
        phone_records(tables.records)
    )
    person_records = with_person_code(prefiltered_records, tables.debtors, "inner")
    affected_records = materialise(
        join_split(
            person_records.select("id_detalle", "tipo_estado", *PERSON_PHONE_KEY),
            changed_pairs,
            PERSON_PHONE_KEY,
        )
    )
    prefiltered_services = materialise(
        phone_prefilter(affected_records).keep(with_service_number(tables.services))
    )
    merged = update_service_master(
        prefiltered_services, service_prefilter(prefiltered_services).keep(reports)
    )
    accounts = account_prefilter(prefiltered_services).keep(
        debtor_accounts(tables, rules)
    )
    refreshed = join_split(
        affected_records,
        count_pair_hits(merged, tables, rules, accounts),
        PERSON_PHONE_KEY,
        "left",
    ).select(
        "id_detalle",
        "n_changed_services",
        col("tipo_estado").alias("old_estado"),
        cascade_states(rules)[-1].alias("tipo_estado"),
    )
    with Store(spark, out_dir).new_version() as version:
        touched_records = version.write("touched_records", refreshed)
        updates = touched_records.select(
            "id_detalle", col("tipo_estado").alias("new_estado")
        )
        records = BloomFilter(updates, ["id_detalle"]).apply(
            tables.for_update("detalle_moroso"),
            lambda df: df.join(updates, "id_detalle", "left"),
        )
        updated = records.withColumn(
            "tipo_estado", coalesce("new_estado", "tipo_estado")
        )
        write_back(version, "detalle_moroso", updated.drop("new_estado"))
    return touched_records


def replay_daily_refresh(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    rules: RefreshRules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill a date range, with the same result as running one refresh per report date.

    A single refresh would miss intermediate statuses, which can affect the final phone states.
    Publishes the final ``master_servicio`` and ``detalle_moroso``. Returns each record's final
    state, the number of days on which it changed, and the date of its last change.
    """
    tables = Tables(spark, data_dir)
    delta = tables.delta.filter(is_in_date_range("file_date", first_day, last_day))
    daily_reports = latest_daily_reports(delta).withColumnRenamed(
        "line_id", "reported_as_of"
    )
    merged = replay_services(tables.for_update("master_servicio"), daily_reports).drop(
        "status_as_of"
    )
    with Store(spark, out_dir).new_version() as version:
        services, stored_records, (start_date,) = run_concurrently(
            spark,
            partial(write_back, version, "master_servicio", merged),
            partial(tables.for_update, "detalle_moroso"),
            delta.filter(is_valid()).agg(F.min("file_date")).first,
        )
        replayed = replay_records(stored_records, services, start_date, tables, rules)
        records = write_back(version, "detalle_moroso", replayed)
    return records.select("id_detalle", "tipo_estado", "n_changes", "last_change")


def phone_change_log(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    rules: RefreshRules = DEFAULT_RULES,
) -> DataFrame:
    """Log every state change in the refresh, with the pass and number of services that caused it.

    Entries are appended to this delta's partition of ``phone_changes``. Reruns are idempotent,
    but a different delta may log the same record again. Returns this delta's entries.
    """
    tables = Tables(spark, data_dir)
    status_change_flags = (
        bool_or(matches_pass(rule) & status_changed()).alias(f"moved_{pass_no}")
        for pass_no, rule in rules.numbered.items()
    )
    hits = count_hits(
        qualifying_services(_merge_latest_statuses(tables), tables, rules),
        rules,
        *status_change_flags,
    )
    states = cascade_states(rules)
    transitions = (
        struct(
            lit(pass_no).alias("pass_no"),
            "moroso",
            states[pass_no - 1].alias("from_estado"),
            states[pass_no].alias("to_estado"),
            col(hits_column(pass_no)).alias("n_services"),
            col(f"moved_{pass_no}").alias("from_delta"),
        )
        for pass_no in rules.numbered
    )
    changes = (
        join_split(
            with_person_code(phone_records(tables.records), tables.debtors, "inner"),
            hits,
            PERSON_PHONE_KEY,
        )
        .select("id_detalle", inline(array(*transitions)))
        .filter(is_distinct_from("from_estado", "to_estado"))
    )
    path = f"{resolve_output_folder(spark, out_dir)}/phone_changes/delta_id={delta_id(tables.delta)}"
    append_new(changes, path, key=["id_detalle", "pass_no"])
    return read_log(spark, path, changes.schema)


def cascade_counts(
    spark: SparkSession, data_dir: DataDir, *, rules: RefreshRules = DEFAULT_RULES
) -> DataFrame:
    """Count each refresh step's matched rows, updated rows and changes kept in the final result.

    Step 0 is the service merge and the others are the phone passes. No output is published.
    """
    tables = Tables(spark, data_dir)
    merged = materialise(
        _merge_latest_statuses(tables).drop("cod_servicio", *REPORT_ORDER)
    )
    merge_counts = merged.agg(
        lit(0).alias("step_no"),
        count_if("matched").alias("n_matched"),
        count_if("matched").alias("n_updated"),
        count_if(status_changed()).alias("n_lasting"),
    )
    hits = count_pair_hits(merged, tables, rules)
    pass_counts = array(*(_pass_counts(pass_no, rules) for pass_no in rules.numbered))
    records = with_hits(phone_records(tables.records), tables.debtors, hits)
    return merge_counts.unionByName(
        records.agg(pass_counts.alias("steps")).select(inline("steps"))
    )


def phone_state_transitions(
    spark: SparkSession, data_dir: DataDir, *, rules: RefreshRules = DEFAULT_RULES
) -> DataFrame:
    """Dry-run the rules and count the records for each state transition.

    ``hit_groups`` has one character per pass: 1 if the record's number matches its status group.
    """
    tables = Tables(spark, data_dir)
    hits = count_pair_hits(_merge_latest_statuses(tables), tables, rules)
    return (
        with_hits(phone_records(tables.records), tables.debtors, hits)
        .groupBy(
            col("tipo_estado").alias("old_estado"),
            pass_hit_mask(rules).alias("hit_groups"),
            cascade_states(rules)[-1].alias("new_estado"),
        )
        .agg(count("*").alias("n_records"), count_distinct("moroso").alias("n_debtors"))
    )


def _merge_latest_statuses(tables: Tables) -> DataFrame:
    return merge_statuses(tables.services, latest_reports(tables.delta))


def _pass_counts(pass_no: int, rules: RefreshRules) -> Column:
    states = cascade_states(rules)
    is_updated = states[pass_no] != states[pass_no - 1]
    is_net_change = is_updated & (states[pass_no] != states[0])
    for later_state in states[pass_no + 1 :]:
        is_net_change &= later_state == states[pass_no]
    return struct(
        lit(pass_no).alias("step_no"),
        count_if(is_hit(pass_no)).alias("n_matched"),
        count_if(is_updated).alias("n_updated"),
        count_if(is_net_change).alias("n_lasting"),
    )
