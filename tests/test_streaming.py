"""Streaming job tests covering out-of-order input, restarts after every batch, and batch replay."""

from datetime import date, datetime
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from linekeeper.sources.layered import LayeredTable
from linekeeper.sources.tables import Tables
from linekeeper.sources.versions import Store
from linekeeper.streaming import actions, feed, files, live_refresh
from linekeeper.streaming.landing import get_stateful_session
from tests.support.compare import to_sorted_rows
from tests.support.tables import (
    SKEWED_TABLES,
    ONE_DEBTOR,
    make_action,
    make_archive,
    make_partner_file,
    make_report,
    run,
)


@pytest.fixture
def feed_to(spark, tables, tmp_path, out_dir):
    """Provide a helper that writes rows to the landing directory, runs a job and returns its result.

    To check idempotency, it reruns the job as if it had crashed just before the checkpoint commit.
    """
    landing_dir = tmp_path / "landing"
    batch_ids = count()

    def run_batch(job, static_dir=(), **batch_tables):
        source_dir = tables(**batch_tables)
        batch_id = next(batch_ids)
        for table in batch_tables:
            (landing_dir / table).mkdir(parents=True, exist_ok=True)
            Path(source_dir, f"{table}.parquet").rename(
                landing_dir / table / f"{batch_id}.parquet"
            )
        result = to_sorted_rows(
            job(spark, static_dir, out_dir, landing_dir=str(landing_dir))
        )

        for commit_file in (str(batch_id), f".{batch_id}.crc"):
            Path(out_dir, "_checkpoint", "commits", commit_file).unlink()
        assert (
            to_sorted_rows(
                job(spark, static_dir, out_dir, landing_dir=str(landing_dir))
            )
            == result
        )
        return result

    return run_batch


def test_refresh_ignores_stale_reports_and_discards_intermediate_states(
    spark, feed_to, tables, out_dir
):
    static_dir = tables(
        **ONE_DEBTOR,
        master_servicio=[(1, 1, "A", "s", 40, "911")],
        detalle_moroso=[(1, 1, "911", 2, 1)],
    )

    def refresh_states(*reports):
        return feed_to(
            live_refresh.stream_delta_refresh, static_dir, master_servicio_delta=reports
        )

    invalid_report = make_report(2, "2025-01-09", "s", 999)
    assert refresh_states(make_report(1, "2025-01-02", "s", 20), invalid_report) == [
        (1, 2, 7)
    ]
    assert refresh_states(make_report(3, "2025-01-01", "s", None)) == [(1, 2, 7)]
    assert refresh_states(make_report(4, "2025-01-02", "s", 30)) == [(1, 2, 2)]
    assert to_sorted_rows(live_refresh.read_services(spark, out_dir)) == [
        (1, 1, "A", "s", 30, "911")
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{out_dir}/quarantine").select("line_id")
    ) == [(2,)]


def test_incremental_batch_rewrites_only_affected_rows(spark, feed_to, tables, out_dir):
    services = {
        "reported": (40, "911"),
        "same phone": (20, "911 "),
        "apart": (10, "922"),
    }
    static_dir = tables(
        **ONE_DEBTOR,
        master_servicio=[
            (1, 1, "A", service, *rest) for service, rest in services.items()
        ],
        detalle_moroso=[(1, 1, "0911", 2, 1), (2, 1, "922", 1, 1)],
    )

    def refresh_states(*reports):
        return feed_to(
            live_refresh.stream_delta_refresh, static_dir, master_servicio_delta=reports
        )

    assert refresh_states(make_report(1, "2025-01-01", "unknown", 30)) == [
        (1, 2, 7),
        (2, 1, 6),
    ]
    assert refresh_states(make_report(2, "2025-01-02", "reported", 30)) == [
        (1, 2, 8),
        (2, 1, 6),
    ]
    for table in ("master_servicio", "detalle_moroso"):
        assert Store(spark, f"{out_dir}/{table}").latest().read("rows").count() == 1


def test_incremental_batch_does_not_shuffle_unaffected_rows(
    strained, tables, tmp_path, shuffles
):
    static_dir = tables(**SKEWED_TABLES)
    landing_dir = tmp_path / "landing"

    def run_and_get_large_shuffles(line_id, status, expected_state):
        batch_dir = tables(
            master_servicio_delta=[make_report(line_id, "2025-01-01", "s", status)]
        )
        Tables(strained, batch_dir).delta.write.parquet(
            f"{landing_dir}/master_servicio_delta/{line_id}"
        )
        result_df = live_refresh.stream_delta_refresh(
            strained, static_dir, f"{tmp_path}/out", landing_dir=str(landing_dir)
        )
        result_df.write.parquet(f"{tmp_path}/result-{line_id}")
        assert set(to_sorted_rows(result_df)) == {
            (1, 1, expected_state),
            *((n + 2, 1, 1) for n in range(2_000)),
        }
        assert result_df.count() == 2_001
        return [row_count for row_count in shuffles() if row_count > 200]

    # Only the first batch has to look up the person for every record.
    assert run_and_get_large_shuffles(1, status=20, expected_state=7)
    assert run_and_get_large_shuffles(2, status=30, expected_state=8) == []
    assert run_and_get_large_shuffles(3, status=None, expected_state=1) == []


def test_status_change_is_counted_once_across_restart_and_compaction(
    feed_to, tables, monkeypatch
):
    monkeypatch.setattr(
        live_refresh, "LayeredTable", partial(LayeredTable, fold_every=2)
    )
    static_dir = tables(
        **ONE_DEBTOR,
        master_servicio=[(1, 1, "A", service, 20, "911") for service in "stu"],
        detalle_moroso=[(1, 1, "911", 1, 1)],
    )

    def crash_between_writes_and_restart(*args, **kwargs):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Zero"
        ):
            patch.setattr(live_refresh, "cascade_states", lambda *_: 1 / 0)
            live_refresh.stream_delta_refresh(*args, **kwargs)
        return live_refresh.stream_delta_refresh(*args, **kwargs)

    def refresh_states(line_id, service, status, job=live_refresh.stream_delta_refresh):
        reports = [make_report(line_id, "2025-01-01", service, status)]
        return feed_to(job, static_dir, master_servicio_delta=reports)

    assert refresh_states(1, "s", 22) == [(1, 1, 7)]
    assert refresh_states(2, "s", None) == [(1, 1, 7)]
    assert refresh_states(3, "t", 40, crash_between_writes_and_restart) == [(1, 1, 7)]
    assert refresh_states(4, "u", 40) == [(1, 1, 1)]


def test_latest_status_counts_late_reports_without_applying_them(feed_to):
    def update_statuses(*reports):
        return feed_to(feed.stream_latest_status, master_servicio_delta=reports)

    update_statuses(
        make_report(5, "2025-01-05", "s", None), make_report(6, "2025-01-05", "t", 10)
    )

    assert update_statuses(
        make_report(7, "2024-01-01", "s ", 30, arrival="2025-06-01")
    ) == [
        (1, 1, "A", "s", 5, date(2025, 1, 5), None, 2),
        (1, 1, "A", "t", 6, date(2025, 1, 5), 10, 1),
    ]


def test_dedup_drops_duplicate_reports_regardless_of_lateness(feed_to):
    def deduplicate_reports(*reports):
        return feed_to(feed.stream_delta_dedup, master_servicio_delta=reports)

    deduplicate_reports(
        make_report(1, "2025-01-01", "s", None), make_report(2, "2025-01-01", "s", None)
    )
    late_reports = [
        make_report(n, "2025-01-01", "s ", status, "2026-01-01")
        for n, status in [(3, None), (4, 9)]
    ]

    assert deduplicate_reports(*late_reports) == [
        (date(2025, 1, 1), 1, 1, "A", "s", s) for s in (9, None)
    ]


def test_hourly_counts_include_late_data(feed_to):
    def update_counts(*reports):
        return feed_to(feed.stream_delta_hourly_counts, master_servicio_delta=reports)

    update_counts(
        make_report(1, "2025-01-02", "s", 20), make_report(2, "2025-03-01", "s", 30)
    )

    assert update_counts(
        make_report(3, "2025-01-01", None, 20, "2025-01-02 00:59:59.999999")
    ) == [
        (datetime(2025, 1, 2), 1, 2, 1, 1, 1, 0, 0),
        (datetime(2025, 3, 1), 1, 1, 0, 0, 0, 1, 0),
    ]


def test_file_ingest_replaces_path_only_with_newer_version(spark, feed_to, out_dir):
    def ingest_file(file_id, mtime, text):
        content = (
            make_archive(("MASTER_SERVICIO_DELTA_0101.txt", text)) if text else b""
        )
        file = make_partner_file(
            file_id, "/MASTER_SERVICIO_DELTA_0101.zip", mtime, content
        )
        return [
            row[1:3] for row in feed_to(files.stream_file_ingest, partner_files=[file])
        ]

    # The malformed line is synthetic test data.
    assert ingest_file(1, "2025-01-02", b"1|1|A|s|10\njunk\n1|1|A|t|") == [
        (1, 1),
        (3, 1),
    ]
    assert ingest_file(2, "2025-01-01", b"1|1|A|s|20") == [(1, 1), (3, 1)]
    assert ingest_file(3, "2025-01-02", None) == []
    quarantined_rows = to_sorted_rows(spark.read.parquet(f"{out_dir}/quarantine"))
    assert quarantined_rows == [(1, 2, "malformed", "junk"), (3, 0, "unreadable", None)]


def test_pending_runs_survive_restarts_and_are_signalled_once(feed_to):
    def update_readiness(runs, uploads):
        rows = [
            make_partner_file(n, f"/in/{name}", f"2025-01-01 {time}", b"")
            for n, name, time in uploads
        ]
        return feed_to(files.stream_input_readiness, load_runs=runs, partner_files=rows)

    first_signal = (1, 2, datetime(2025, 1, 1, 7), 3600.0)
    assert (
        update_readiness([run(1, "2025-01-01 06:00", "a, b, a")], [(1, "a", "05:00")])
        == []
    )
    assert update_readiness([], [(2, "b", "07:00")]) == [first_signal]
    assert update_readiness([run(2, "2025-01-01 06:30", "b")], [(3, "b", "09:00")]) == [
        first_signal,
        (2, 1, datetime(2025, 1, 1, 7), 1800.0),
    ]


def corrupt_parquet_files(directory):
    """Deliberately corrupt the Parquet files in a directory to prove that they are not read."""
    part_files = list(Path(directory).rglob("*.parquet"))
    assert part_files
    for part_file in part_files:
        part_file.write_bytes(b"spoilt")


def test_readiness_prunes_date_partitions_unaffected_by_batch(spark, feed_to, out_dir):
    def make_upload(file_id, name, mtime):
        return make_partner_file(file_id, f"/in/{name}", mtime, b"")

    runs = [run(day, f"2025-01-0{day} 06:00", "a_$$$, b_$$$") for day in (1, 2, 3)]
    uploads = [make_upload(day, f"a_0{day}01", f"2025-01-0{day}") for day in (1, 2, 3)]
    assert (
        feed_to(files.stream_input_readiness, load_runs=runs, partner_files=uploads)
        == []
    )
    for day in (1, 2):
        corrupt_parquet_files(f"{out_dir}/waiting/run_date=2025-01-0{day}")
    corrupt_parquet_files(f"{out_dir}/arrivals/name_day=101")

    late_file, on_time_file = (
        make_upload(day + 3, f"b_0{day}01", "2025-01-03 07:00") for day in (2, 3)
    )
    signals = feed_to(
        files.stream_input_readiness, partner_files=[late_file, on_time_file]
    )
    assert signals == [(3, 2, datetime(2025, 1, 3, 7), 3600.0)]


def test_late_actions_are_spooled_to_their_report_date_partition(feed_to, out_dir):
    first_action = make_action(1, "2025-01-05 10:00", linea="a\nb")
    late_action = make_action(2, "2025-02-01", fecha_gestion=date(2025, 1, 5))
    feed_to(actions.stream_report_export, gestion=[first_action, first_action])

    assert feed_to(
        actions.stream_report_export, gestion=[late_action, first_action]
    ) == [
        (1, date(2025, 1, 5), "10_20250105.txt", "a\nb", False),
        (2, date(2025, 1, 5), "10_20250105.txt", "", True),
    ]
    assert Path(out_dir, "spool", "report_date=2025-01-05").is_dir()


def test_late_action_merges_two_sessions(feed_to):
    def update_sessions(*attempts):
        rows = [
            make_action(
                action_id,
                f"2025-01-01 {time}",
                moroso=1,
                id_detalle=record_id,
                contacto=action_id == 2,
            )
            for action_id, time, record_id in attempts
        ]
        return [
            row[3:] for row in feed_to(actions.stream_contact_sessions, gestion=rows)
        ]

    initial_attempts = [(1, "10:00", 5), (2, "11:00", 5), (3, "11:30:00.000001", None)]
    assert update_sessions(*initial_attempts) == [
        (1, 1, False),
        (1, 1, True),
        (1, 0, False),
    ]
    assert update_sessions((4, "10:30", 6), initial_attempts[0]) == [
        (3, 2, True),
        (1, 0, False),
    ]


def test_incremental_batch_reads_and_rewrites_only_affected_sessions(
    spark, feed_to, out_dir
):
    action_ids = count()

    def update_sessions(*timestamps):
        rows = [
            make_action(next(action_ids), f"2025-01-{ts}", moroso=1)
            for ts in timestamps
        ]
        return [
            row[1:4] for row in feed_to(actions.stream_contact_sessions, gestion=rows)
        ]

    history = [f"{day:02d} 12:00" for day in range(1, 21)]
    update_sessions(*history, "09 23:20", "09 23:50", "10 00:20", "10 01:20")
    for day in {*range(1, 21)} - {9, 10}:
        corrupt_parquet_files(f"{out_dir}/attempts/day=2025-01-{day:02d}")

    sessions = update_sessions("10 00:50")
    assert len(sessions) == 21
    assert (datetime(2025, 1, 9, 23, 20), datetime(2025, 1, 10, 1, 20), 5) in sessions
    written_df = spark.read.parquet(f"{out_dir}/sessions/rows").filter("layer = 1")
    assert to_sorted_rows(written_df.select("live", "n_actions")) == [
        (False, 1),
        (True, 5),
        (True, 5),
    ]


def test_stateful_session_uses_rocksdb_and_requested_partition_count(spark):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    base_session = spark.newSession()
    base_session.conf.unset(provider_key)

    stateful_session = get_stateful_session(base_session, partitions=37)

    assert "RocksDB" in stateful_session.conf.get(
        provider_key
    ) and "RocksDB" not in base_session.conf.get(provider_key)
    assert stateful_session.conf.get("spark.sql.shuffle.partitions") == "37"


def test_state_partitions_use_session_config_or_fall_back_to_default_parallelism(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    base_session = spark.newSession()
    base_session.conf.unset(partitions_key)
    base_session.conf.set("spark.sql.session.timeZone", "America/Lima")

    stateful_session = get_stateful_session(base_session)

    assert get_stateful_session(spark) is spark
    assert (
        int(stateful_session.conf.get(partitions_key))
        >= spark.sparkContext.defaultParallelism
    )
    assert stateful_session.conf.get("spark.sql.session.timeZone") == "America/Lima"
    assert base_session.conf.get(partitions_key, None) is None


def test_backfill_runs_once_then_switches_to_live_files(
    spark, tables, tmp_path, out_dir
):
    reports = [make_report(day, f"2025-01-0{day}", "s", day) for day in range(1, 7)]
    data_dir = tables(master_servicio_delta=reports)

    for _ in range(2):
        result_df = feed.stream_latest_status(spark, data_dir, out_dir)
        assert to_sorted_rows(result_df) == [
            (1, 1, "A", "s", 6, date(2025, 1, 6), 6, 6)
        ]
    assert len(Store(spark, f"{out_dir}/current_status").numbers()) == 3

    live_df = Tables(
        spark, tables(master_servicio_delta=[make_report(7, "2025-01-07", "s", 7)])
    ).delta
    live_df.write.parquet(f"{tmp_path}/landing/master_servicio_delta/today")
    result_df = feed.stream_latest_status(
        spark, data_dir, out_dir, landing_dir=f"{tmp_path}/landing"
    )
    assert to_sorted_rows(result_df) == [(1, 1, "A", "s", 7, date(2025, 1, 7), 7, 7)]
