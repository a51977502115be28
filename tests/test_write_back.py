"""Tests that every job that rewrites a table preserves columns outside the declared schema."""

from functools import partial

import pytest
from pyspark.sql.functions import expr, lit

from linekeeper.jobs import JOBS
from linekeeper.session import run_concurrently
from linekeeper.sources.tables import Tables
from linekeeper.sources.versions import Store
from linekeeper.streaming import live_refresh
from tests.support.tables import ONE_DEBTOR, make_partner_file, make_report, run

SERVICES = "master_servicio"
RECORDS = "detalle_moroso"
TABLES_BY_JOB = {
    "refresh_phone_status": [SERVICES, RECORDS],
    "replay_daily_refresh": [SERVICES, RECORDS],
    "daily_load": [SERVICES, RECORDS],
    "whole_day_cycle": [SERVICES, RECORDS],
    "snapshot_base_tables": [SERVICES, RECORDS],
    "incremental_phone_refresh": [RECORDS],
    "merge_duplicate_phones": [RECORDS],
    "merge_service_status": [SERVICES],
    "upsert_service_master": [SERVICES],
    "merge_bucketed_master": [SERVICES],
    "resume_daily_load": [SERVICES],
}

# Some names collide with the jobs' intermediate columns, and a map cannot be compared or hashed.
EXTRA_COLUMN_VALUES = {
    "Agent.Name": "Ana",
    "phone": 5,
    "old_estado": "x",
    "history": None,
    "tags": {"a": 1},
}


@pytest.fixture
def wide_tables(spark, tables, tmp_path):
    data_dir = tables(
        **ONE_DEBTOR,
        master_servicio=[(1, 1, "A", "s", 40, "911")],
        detalle_moroso=[(1, 1, "911", 1, 1)],
        master_servicio_delta=[
            make_report(day, f"2025-01-0{day}", "s", 30) for day in (1, 2)
        ],
        load_runs=[run(1, "2025-01-01 06:00")],
        partner_files=[
            make_partner_file(
                1, "/in/MASTER_SERVICIO_DELTA_0101.txt", "2025-01-01", b""
            )
        ],
    )
    extra_columns = {
        name: lit(value) for name, value in list(EXTRA_COLUMN_VALUES.items())[:3]
    }
    extra_columns |= {"history": lit(None).cast("date"), "tags": expr("map('a', 1)")}
    for name in (SERVICES, RECORDS):
        wide_df = Tables(spark, data_dir).read(name).withColumns(extra_columns)
        wide_df.write.parquet(f"{tmp_path}/wide/{name}.parquet")
    return [f"{tmp_path}/wide", data_dir]


def get_undeclared_values(table, df):
    (row,) = df.collect()
    return dict(list(row.asDict().items())[6 if table == SERVICES else 5 :])


def test_undeclared_columns_are_published_unchanged(spark, wide_tables, out_dir):
    def run_and_get_undeclared_values(job):
        job_dir = f"{out_dir}/{job}"
        JOBS[job](spark, wide_tables, job_dir)
        readers = Store(spark, job_dir).latest().read, Tables(spark, job_dir).whole
        return [
            get_undeclared_values(table, read(table))
            for table in TABLES_BY_JOB[job]
            for read in readers
        ]

    results = run_concurrently(
        spark, *(partial(run_and_get_undeclared_values, job) for job in TABLES_BY_JOB)
    )

    assert dict(zip(TABLES_BY_JOB, results)) == {
        job: [EXTRA_COLUMN_VALUES] * 2 * len(TABLES_BY_JOB[job])
        for job in TABLES_BY_JOB
    }


def test_chained_jobs_preserve_undeclared_columns(spark, wide_tables, out_dir):
    overrides = {SERVICES: Tables(spark, wide_tables).whole(SERVICES)}
    for _ in range(2):
        JOBS["merge_bucketed_master"](
            spark, [overrides, *wide_tables], f"{out_dir}/one"
        )
    JOBS["refresh_phone_status"](
        spark, [f"{out_dir}/one", *wide_tables], f"{out_dir}/two"
    )

    assert (
        get_undeclared_values(
            SERVICES, Store(spark, f"{out_dir}/two").latest().read(SERVICES)
        )
        == EXTRA_COLUMN_VALUES
    )


def test_streaming_refresh_preserves_undeclared_columns(spark, wide_tables, out_dir):
    live_refresh.stream_delta_refresh(spark, wide_tables, out_dir)

    assert (
        get_undeclared_values(SERVICES, live_refresh.read_services(spark, out_dir))
        == EXTRA_COLUMN_VALUES
    )
    assert (
        get_undeclared_values(RECORDS, live_refresh.read_records(spark, out_dir))
        == EXTRA_COLUMN_VALUES
    )
