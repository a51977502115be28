"""Replay the refresh over many days without running it once per day.

A (person, phone) pair's records can change only on days when it gains or loses a status group.
Those days are derived from the status transitions, and each record is aggregated over its own short
timeline. The number of shuffles is independent of the number of days. Services without a report
skip the shuffles, as do phone numbers that appear only in services or only in records.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    exists,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
)

from linekeeper.functions.values import is_distinct_from, total
from linekeeper.operators.candidates import (
    PERSON_PHONE_KEY,
    qualifying_services,
    hits_column,
    matches_pass,
    phone_prefilter,
    with_service_number,
)
from linekeeper.operators.cascade import cascade_states, with_hits, with_phone_number
from linekeeper.operators.delta import MATCH_KEY
from linekeeper.operators.services import join_reports, service_prefilter
from linekeeper.rules import RefreshRules
from linekeeper.sources.schemas import ACCOUNT_KEY
from linekeeper.sources.scratch import materialise
from linekeeper.sources.tables import Tables


def replay_services(services: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the services with their final status, original ``old_estado`` and report ``history``.

    ``reports`` must have at most one row per key and ``file_date``. As in
    :func:`~linekeeper.operators.services.merge_newer_statuses`, a report is applied only if its
    ``reported_as_of`` is later than the service's ``status_as_of``, when present.
    """
    reports = materialise(reports)
    report = struct("file_date", "reported_as_of", "cod_estado")
    histories = reports.groupBy(*MATCH_KEY).agg(
        sort_array(collect_list(report)).alias("history")
    )
    if "status_as_of" not in services.columns:
        null_as_of = lit(None).cast(reports.schema["reported_as_of"].dataType)
        services = services.withColumn("status_as_of", null_as_of)

    def is_newer(entry: Column) -> Column:
        return coalesce(entry["reported_as_of"] > col("status_as_of"), lit(True))

    latest = try_element_at("history", lit(-1))
    updates = {
        "old_estado": col("cod_estado"),
        "cod_estado": when(latest.isNull(), col("cod_estado")).otherwise(
            latest["cod_estado"]
        ),
        "status_as_of": coalesce(latest["reported_as_of"], "status_as_of"),
    }
    history = coalesce(F.filter("history", is_newer), array())
    join_histories = partial(join_reports, reports=histories, how="left")
    joined = service_prefilter(reports).apply(services, join_histories)
    return joined.withColumn("history", history).withColumns(updates)


def replay_records(
    records: DataFrame,
    services: DataFrame,
    start_date: date | None,
    tables: Tables,
    rules: RefreshRules,
    accounts: DataFrame | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Refresh the records for ``start_date`` and each later day from :func:`replay_services`.

    Adds the number of days on which a record changed (``n_changes``) and the last such day
    (``last_change``). For ``accounts``, see
    :func:`~linekeeper.operators.candidates.qualifying_services`. Set ``incremental`` if the records
    were already refreshed against the services' old statuses, with the same tables and rules. Only
    the phone numbers of services whose status has since changed are then replayed.
    """
    if not rules.is_idempotent():
        raise ValueError(
            "These passes keep changing states on unchanged services: no replay."
        )
    keyed_records = with_phone_number(records)
    services = with_service_number(services)
    changed = exists(
        "history", lambda entry: is_distinct_from(entry["cod_estado"], "old_estado")
    )
    to_replay = (
        phone_prefilter(services.filter(changed)).keep(keyed_records)
        if incremental
        else keyed_records
    )
    # The prefilter keeps all or none of a phone number's services, so every timeline is complete.
    flows = _build_status_flows(phone_prefilter(to_replay).keep(services), start_date)
    timelines = materialise(
        _build_hit_timelines(qualifying_services(flows, tables, rules, accounts), rules)
    )
    join_timelines = partial(with_hits, debtors=tables.debtors, hits=timelines)
    joined = phone_prefilter(timelines).apply(keyed_records, join_timelines)

    def refresh(acc: Column, day: Column) -> Column:
        old_state = acc["tipo_estado"]
        new_state = cascade_states(
            rules, old_state, lambda pass_no: day[hits_column(pass_no)]
        )[-1]
        updated = _replay_state_struct(
            new_state, acc["n_changes"] + 1, day["file_date"]
        )
        return when(is_distinct_from(old_state, new_state), updated).otherwise(acc)

    initial = _replay_state_struct(
        col("tipo_estado"), lit(0).cast("bigint"), lit(None).cast("date")
    )
    replayed = joined.withColumn(
        "end", coalesce(aggregate("timeline", initial, refresh), initial)
    )
    return replayed.withColumn("tipo_estado", col("end.tipo_estado")).select(
        *records.columns, "end.n_changes", "end.last_change"
    )


def _build_status_flows(services: DataFrame, start_date: date | None) -> DataFrame:
    """Emit ``flow`` +1 on the start date and -1 on the end date of each status a service had."""
    statuses = array_prepend("history.cod_estado", col("old_estado"))
    days = array_prepend("history.file_date", lit(start_date).cast("date"))
    exploded_statuses = posexplode(statuses).alias("at", "cod_estado")
    periods = services.select(
        *ACCOUNT_KEY, "telefono", days.alias("days"), exploded_statuses
    )
    events = (
        struct(
            get("days", col("at") + offset).alias("file_date"), lit(flow).alias("flow")
        )
        for offset, flow in ((0, 1), (1, -1))
    )
    return (
        periods.select("*", inline(array(*events)))
        .drop("days")
        .dropna(subset="file_date")
    )


def _build_hit_timelines(flows: DataFrame, rules: RefreshRules) -> DataFrame:
    """Build each (person, phone) pair's timeline of which passes match as of each event date."""
    passes = {hits_column(pass_no): rule for pass_no, rule in rules.numbered.items()}
    daily_totals = flows.groupBy(*PERSON_PHONE_KEY, "file_date").agg(
        *(
            total("flow", matches_pass(rule)).alias(name)
            for name, rule in passes.items()
        )
    )
    # Each pair now has at most one row per calendar day, regardless of how many services share it.
    window = Window.partitionBy(*PERSON_PHONE_KEY).orderBy("file_date")
    day = struct(
        "file_date", *((F.sum(name).over(window) > 0).alias(name) for name in passes)
    )
    return (
        daily_totals.select(*PERSON_PHONE_KEY, day.alias("day"))
        .groupBy(*PERSON_PHONE_KEY)
        .agg(sort_array(collect_list("day")).alias("timeline"))
    )


def _replay_state_struct(
    state: Column, n_changes: Column, last_change: Column
) -> Column:
    return struct(
        state.alias("tipo_estado"),
        n_changes.alias("n_changes"),
        last_change.alias("last_change"),
    )
