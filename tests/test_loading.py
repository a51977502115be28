"""Tests for the daily load: outputs, logging, idempotency and failure recovery."""

from datetime import date
from pathlib import Path

import pytest

from linekeeper.operators import file_contents
from linekeeper.plans import loading, resumable_load, run_log
from linekeeper.sources.failure_log import FailureLog
from linekeeper.sources.versions import Draft, Store
from tests.support.compare import to_sorted_rows
from tests.support.tables import ONE_DEBTOR, make_archive, make_partner_file, run

SERVICE_TABLES = {"master_servicio": [(1, 1, "A", "s", 40, "911")]}


def delta_file(file_id, day, content, hour=5):
    path = f"/in/MASTER_SERVICIO_DELTA_0{day}01.txt"
    return make_partner_file(file_id, path, f"2025-01-0{day} 0{hour}:00", content)


@pytest.fixture(
    params=[file_contents.BROADCAST_ROWS, 1], ids=["roomy bitmap", "crowded bitmap"]
)
def any_number_of_picks(request, monkeypatch):
    monkeypatch.setattr(file_contents, "BROADCAST_ROWS", request.param)


@pytest.mark.usefixtures("any_number_of_picks")
def test_failed_runs_are_logged_once_and_not_applied(spark, tables, out_dir):
    # The malformed lines and the truncated archive are synthetic.
    data_dir = tables(
        **ONE_DEBTOR,
        **SERVICE_TABLES,
        detalle_moroso=[(1, 1, "911", 1, 1)],
        load_runs=[
            run(1, "2025-01-01 06:00"),
            run(2, "2025-01-02 06:00"),
            run(3, "2025-01-03 06:00"),
            run(
                4,
                "2025-01-04 06:00",
                "TRAN_DEUDA_$$$.zip, MASTER_SERVICIO_DELTA_$$$.txt",
            ),
            run(5, "2025-01-05 06:00"),
        ],
        partner_files=[
            delta_file(1, 1, b"junk\n1|1|A|s|30\n"),
            delta_file(2, 2, b"1|1|A|s|10\n1|1|A |s|10\n"),
            delta_file(3, 1, b"junk sent after the run\n1|1|A|s|10\n", hour=9),
            delta_file(4, 4, b"1|1|A|s|10\n"),
            make_partner_file(
                999,
                "/in/TRAN_DEUDA_0401.zip",
                "2025-01-04",
                make_archive(("a", b"b"))[:20],
            ),
            delta_file(5, 5, b"1|1|A|s|20\n"),
            *(
                delta_file(file_id, 1, b"junk, never picked", hour=9)
                for file_id in range(10, 200)
            ),
        ],
    )
    for _ in range(2):
        result = loading.daily_load(spark, data_dir, out_dir, last_day=date(2025, 1, 4))

    version = Store(spark, out_dir).latest()
    assert to_sorted_rows(result) == [(1, 1, "911", 1, 8)]
    assert to_sorted_rows(version.read("master_servicio")) == [
        (1, 1, "A", "s", 30, "911")
    ]
    failures_df = FailureLog(spark, out_dir).read().select("run_id", "stage")
    assert to_sorted_rows(failures_df) == [(2, "service"), (3, "wait"), (4, "unzip")]
    assert to_sorted_rows(version.read("quarantine")) == [
        (1, 1, "malformed", "junk"),
        (2, 1, "duplicate_key", "1|1|A|s|10"),
        (2, 2, "duplicate_key", "1|1|A |s|10"),
        (999, 0, "unreadable", None),
    ]
    sizes_df = version.read("file_sizes").select("file_id", "text_bytes")
    assert to_sorted_rows(sizes_df) == [(1, 16), (2, 23), (4, 11), (999, None)]
    stages = (
        version.read("stage_times").filter("secs > 0").orderBy("start_at").collect()
    )
    assert [row.stage for row in stages] == ["download", "unzip", "service", "phone"]


def test_error_is_logged_with_its_stage_and_nothing_is_published(
    spark, tables, out_dir
):
    data_dir = tables(**SERVICE_TABLES)
    Path(data_dir, "moroso.parquet").unlink()

    with pytest.raises(FileNotFoundError):
        loading.daily_load(spark, data_dir, out_dir)

    (entry,) = FailureLog(spark, out_dir).read().collect()
    assert entry.stage == "phone" and "moroso" in entry.message
    assert Store(spark, out_dir).latest() is None


@pytest.mark.usefixtures("any_number_of_picks")
def test_only_newer_file_versions_are_downloaded(spark, tables, out_dir):
    data_dir = tables(
        load_runs=[run(hour, f"2025-01-01 0{hour}:30") for hour in (2, 3, 5)],
        partner_files=[delta_file(hour, 1, b"", hour) for hour in (1, 2, 5, 8)],
    )
    for _ in range(2):
        fetches_df = loading.fetch_daily_files(spark, data_dir, out_dir)

    version = Store(spark, out_dir).latest()
    expected = [(2, 2, True), (3, 2, False), (5, 5, True)]
    assert (
        to_sorted_rows(fetches_df.select("run_id", "file_id", "downloaded")) == expected
    )
    assert to_sorted_rows(
        spark.read.parquet(f"{out_dir}/landed_files").select("file_id")
    ) == [(2,), (5,)]
    assert to_sorted_rows(version.read("held_copies").select("file_id")) == [(5,)]


def test_download_state_persists_across_fetches(spark, tables, out_dir):
    def fetch(*runs):
        files = [
            delta_file(1, 1, b"a"),
            delta_file(2, 2, b"b"),
            delta_file(3, 1, b"c", hour=8),
        ]
        data_dir = tables(load_runs=runs, partner_files=files)
        fetches_df = loading.fetch_daily_files(spark, data_dir, out_dir)
        local_copies_df = (
            Store(spark, out_dir).latest().read("held_copies").select("file_id")
        )
        return to_sorted_rows(
            fetches_df.select("run_id", "downloaded")
        ), to_sorted_rows(local_copies_df)

    first_run = run(1, "2025-01-01 06:00")
    next_day_run = run(2, "2025-01-02 06:00")
    assert fetch(first_run, next_day_run) == ([(1, True), (2, True)], [(1,), (2,)])
    assert fetch(run(3, "2025-01-01 07:00")) == ([(3, False)], [(1,), (2,)])
    assert fetch(first_run, run(4, "2025-01-01 09:00")) == (
        [(1, True), (4, True)],
        [(2,), (3,)],
    )
    landed_df = spark.read.parquet(f"{out_dir}/landed_files").select("content")
    assert to_sorted_rows(landed_df) == [(b"a",), (b"b",), (b"c",)]


def test_staged_rows_and_outcomes_are_committed_atomically(
    spark, tables, out_dir, monkeypatch
):
    def fail_write(*_, **__):
        raise OSError("stopped")

    monkeypatch.setattr(Draft, "write_all", fail_write)
    files = [delta_file(1, 1, b"1|1|A|s|10")]
    data_dir = tables(load_runs=[run(1, "2025-01-01 06:00")], partner_files=files)
    with pytest.raises(OSError, match="stopped"):
        loading.stage_daily_files(spark, data_dir, out_dir)

    assert loading.read_staged_rows(spark, out_dir).isEmpty()


def test_restaging_a_run_overwrites_only_its_rows(spark, tables, out_dir):
    def stage(second_day_content, **date_range):
        data_dir = tables(
            load_runs=[run(1, "2025-01-01 06:00"), run(2, "2025-01-02 06:00")],
            partner_files=[
                delta_file(1, 1, b"1|1|A|s|10"),
                delta_file(2, 2, second_day_content),
            ],
        )
        loading.stage_daily_files(spark, data_dir, out_dir, **date_range)
        return to_sorted_rows(
            loading.read_staged_rows(spark, out_dir).select("run_id", "cod_estado")
        )

    assert stage(b"1|1|A|s|20\n1|1|A|t|21") == [(1, 10), (2, 20), (2, 21)]
    assert stage(b"1|1|A|s|30", first_day=date(2025, 1, 2)) == [(1, 10), (2, 30)]
    assert stage(b"1||A|s|30", first_day=date(2025, 1, 2)) == [(1, 10)]
    assert list(Path(out_dir).glob("*/*/run_date=2025-01-02"))


@pytest.fixture
def daily_runs(tables):
    """Return a factory for tables with one run per given day, using the day as the status code."""
    return lambda *days: tables(
        **SERVICE_TABLES,
        load_runs=[run(day, f"2025-01-0{day} 06:00") for day in days],
        partner_files=[delta_file(day, day, b"1|1|A|s|%d" % day) for day in days],
    )


def test_restart_ignores_unpublished_version(spark, daily_runs, out_dir):
    data_dir = daily_runs(1, 2, 3)
    restarted_df = resumable_load.daily_load_restart(spark, data_dir, out_dir)
    resumed_df = resumable_load.resume_daily_load(spark, data_dir, out_dir)

    assert (
        to_sorted_rows(restarted_df)
        == to_sorted_rows(resumed_df)
        == [(1, 1, "A", "s", 3, 3, 3)]
    )
    store = Store(spark, out_dir)
    applied_runs_dfs = [
        store.version(number).read("applied_runs") for number in store.numbers()
    ]
    assert [df.count() for df in applied_runs_dfs] == [2, 3]
    assert len(list(Path(out_dir).glob("v000002-*/master_servicio.parquet"))) == 2


def test_late_arriving_run_is_counted_but_does_not_overwrite_newer_status(
    spark, daily_runs, out_dir
):
    resumable_load.resume_daily_load(
        spark, daily_runs(2, 3), out_dir, days_per_commit=1
    )
    services_df = resumable_load.resume_daily_load(spark, daily_runs(1, 2, 3), out_dir)

    assert to_sorted_rows(services_df) == [(1, 1, "A", "s", 3, 3, 3)]
    assert Store(spark, out_dir).numbers() == [1, 2, 3]


def test_failure_log_is_append_only_and_deduplicated(spark, tables, out_dir):
    def make_failed_run(run_id):
        row = run(run_id, "2025-01-01 13:05:09.042")
        return row | {"error_at": row["started_at"], "error_text": "disk full"}

    run_log.append_failure_log(spark, tables(load_runs=[make_failed_run(1)]), out_dir)
    initial_files = {path: path.read_bytes() for path in Path(out_dir).glob("*/part-*")}
    log_df = run_log.append_failure_log(
        spark, tables(load_runs=[make_failed_run(1), make_failed_run(2)]), out_dir
    )

    line = "01:05:09:042 Error: disk full"
    assert to_sorted_rows(log_df.select("run_id", "log_line")) == [(1, line), (2, line)]
    assert initial_files and all(
        path.read_bytes() == data for path, data in initial_files.items()
    )
