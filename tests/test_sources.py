"""Tests for table readers, partner file ingestion and job output sinks."""

import os
import time
import zipfile
from datetime import date, datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from linekeeper.operators.delta_files import DeltaFileError, read_delta_file
from linekeeper.operators.file_contents import prefilter_files
from linekeeper.operators.latest import latest_groups
from linekeeper.plans import deliveries
from linekeeper.session import run_concurrently
from linekeeper.sources import unpack
from linekeeper.sources.deliveries import read_payload_lines, read_delivery_folder
from linekeeper.sources.layered import LAYER, LayeredTable
from linekeeper.sources.logs import append_new, read_log
from linekeeper.sources.scratch import materialise, scratch_scope, get_shared_folder
from linekeeper.sources.tables import Tables
from linekeeper.sources.versions import Store
from linekeeper.streaming.files import stream_file_ingest
from linekeeper.streaming.landing import watch_delivery_folder
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.tables import make_archive, make_partner_file


def test_tables_resolve_to_first_matching_location(spark, tables, out_dir):
    data_dir = tables(moroso=[(1, 100)], core_sistema=[(1,)], luna_control=[(7,)])
    with Store(spark, out_dir).new_version() as version:
        version.write(
            "moroso", spark.createDataFrame([(2, 200)], "moroso long, cod_luna long")
        )
    override_df = spark.createDataFrame([("x", 5)], "name string, COD_SISTEMA short")

    resolved_tables = Tables(spark, [{"core_sistema": override_df}, out_dir, data_dir])

    assert to_sorted_rows(resolved_tables.systems) == [(5,)]
    assert to_sorted_rows(resolved_tables.debtors) == [(2, 200)]
    assert to_sorted_rows(resolved_tables.held_back) == [(7,)]


def test_second_publish_from_same_base_version_fails(spark, out_dir):
    store = Store(spark, out_dir)
    first_draft = store.draft()
    second_draft = store.draft()
    store.publish(first_draft)

    with pytest.raises(FileExistsError):
        store.publish(second_draft)
    assert store.latest().folder == first_draft.folder


def test_store_lists_new_versions_from_other_writers(spark, out_dir):
    reader = Store(spark, out_dir)
    for expected in ([1], [1, 2], [1, 2, 3]):
        writer = Store(spark, out_dir)
        writer.publish(writer.draft())
        assert reader.numbers() == expected


def test_scratch_tables_are_written_to_shared_folder(spark):
    (file,) = materialise(spark.range(3, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_file_path(materialise(spark.range(1)))
    with scratch_scope(spark):
        (scoped_path,) = map(
            get_file_path, run_concurrently(spark, partial(materialise, spark.range(1)))
        )
        assert scoped_path.exists()

    assert unscoped_path.exists() and not scoped_path.exists()


def test_local_mode_defaults_shared_folder_without_changing_config(spark):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    folder = get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))

    assert Path(urlparse(folder).path).is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("day", [None, "day"])
def test_append_new_inserts_only_new_keys(spark, out_dir, day):
    schema = "day date, code int"
    rows = [(date(2025, 1, 1), None), (date(2025, 1, 1), 1), (date(2025, 1, 2), None)]
    for batch in ([], rows[:1], rows[:2], rows, rows):
        append_new(spark.createDataFrame(batch, schema), out_dir, ["day", "code"], day)
        assert_same_rows(read_log(spark, out_dir, schema), batch)


def test_layered_table_compacts_and_ignores_replayed_batches(spark, out_dir):
    schema = "key int, value int"
    resolve = partial(latest_groups, key=["key"], order=[LAYER])
    table = LayeredTable(Store(spark, out_dir), schema, resolve, fold_every=2)
    assert table.read().isEmpty()

    updates = [[(1, 10), (1, 11), (2, 20)], [(1, 12)], [(3, 30)], [(2, 21), (2, 22)]]
    for batch_id, rows in [*enumerate(updates), (3, [(9, 90)])]:
        table.update(spark.createDataFrame(rows, schema), batch_id)

    assert to_sorted_rows(table.read()) == [(1, 12), (2, 21), (2, 22), (3, 30)]
    assert not any("v000001" in file for file in table.read().inputFiles())
    assert to_sorted_rows(table.store.version(2).read("rows").drop(LAYER)) == [
        (1, 12),
        (3, 30),
    ]

    table.update(spark.createDataFrame([(3, 31)], schema))
    assert to_sorted_rows(table.read()) == [(1, 12), (2, 21), (2, 22), (3, 31)]
    layers = {Path(file).parts[-3][:7] for file in table.read().inputFiles()}
    assert layers == {"v000000", "v000004"}


@pytest.mark.parametrize("block_bytes", [1, 4, 1000])
def test_line_numbers_are_independent_of_block_size(spark, tables, block_bytes):
    payload = b"\n\xd1and\xfa \r\n\r\n\x00\r\r\na longer line\n\nlast"
    files = [
        make_partner_file(1, "a.txt", "2025-01-01", payload),
        make_partner_file(
            2,
            "a.zip",
            "2025-01-01",
            make_archive(("b.txt", b"other"), ("x/a.txt", payload)),
        ),
    ]
    lines_df = read_payload_lines(
        Tables(spark, tables(partner_files=files)).files, block_bytes
    )

    expected = [(2, "Ñandú "), (4, "\x00\r"), (5, "a longer line"), (7, "last")]
    assert to_sorted_rows(lines_df) == [
        (file_id, *line) for file_id in (1, 2) for line in expected
    ]


@pytest.mark.parametrize(("held_bytes", "times_inflated"), [(8, 1), (7, 2)])
def test_payload_is_decompressed_once_if_it_fits_in_buffer(
    monkeypatch, held_bytes, times_inflated
):
    input_columns = [
        [1],
        [None],
        ["a.txt"],
        [True],
        [make_archive(("a.txt", b"one\ntwo\n"))],
    ]
    open_calls = []
    original_open = zipfile.ZipFile.open
    monkeypatch.setattr(unpack, "HELD_BYTES", held_bytes)
    monkeypatch.setattr(
        zipfile.ZipFile,
        "open",
        lambda *args: open_calls.append(args) or original_open(*args),
    )

    (batch,) = unpack.open_files([pa.record_batch(input_columns, names=list("abcde"))])

    assert batch["text_bytes"].to_pylist() == [8, None]
    assert batch["block"].to_pylist() == [None, b"one\ntwo\n"]
    assert len(open_calls) == times_inflated


def test_unzip_tolerates_single_byte_corruption(spark, tables, out_dir):
    # Synthetic corruption: invert a different byte in each copy of the archive.
    archive = make_archive(("a.txt", b"one\ntwo\n" * 5))
    corrupt_archives = [
        archive[:i] + bytes([archive[i] ^ 0xFF]) + archive[i + 1 :]
        for i in range(len(archive))
    ]
    files = [
        make_partner_file(i, "a.zip", "2025-01-01", content)
        for i, content in enumerate(corrupt_archives)
    ]

    lines_df = deliveries.read_zipped_files(spark, tables(partner_files=files), out_dir)

    line_counts_df = lines_df.groupBy("file_id", "readable").count()
    assert to_sorted_rows(line_counts_df.drop("file_id").distinct()) == [
        (False, 1),
        (True, 10),
    ]
    quarantine_df = Store(spark, out_dir).latest().read("quarantine")
    assert_same_rows(
        quarantine_df.select("file_id"),
        lines_df.filter("NOT readable").select("file_id"),
    )


def test_delivery_folder_is_read_as_partner_files_table(spark, tmp_path):
    root = tmp_path / "servidor ñ+1"
    files = {
        "/in/zona sur/a+b%20.txt": b"1|1|A|s|10",
        "/in/zona sur/vacío+%20.txt": b"",
        "/in/b.zip": make_archive(("b.txt", b"x")),
    }
    uploaded_at = datetime(2025, 1, 6, 5, 30)
    for path, content in files.items():
        file = Path(f"{root}{path}")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        os.utime(file, (uploaded_at.timestamp(),) * 2)

    files_df = read_delivery_folder(spark, str(root))

    expected = [
        (path, uploaded_at, len(content), content) for path, content in files.items()
    ]
    assert_same_rows(files_df.drop("file_id"), expected)
    assert files_df.select("file_id").distinct().count() == len(files)


def test_prefilter_skips_files_outside_selected_upload_time_range(spark, tmp_path):
    for year in (2023, 2025):
        (tmp_path / f"{year}.txt").write_text(str(year))
        os.utime(tmp_path / f"{year}.txt", (datetime(year, 1, 1).timestamp(),) * 2)
    files_df = read_delivery_folder(spark, str(tmp_path))
    selected_df = materialise(files_df.filter("path = '/2025.txt'").drop("content"))

    (tmp_path / "2023.txt").unlink()

    assert to_sorted_rows(prefilter_files(files_df, selected_df).select("content")) == [
        (b"2025",)
    ]


def test_stream_ingests_new_files_regardless_of_modification_time(
    spark, tmp_path, out_dir
):
    watch_dir = tmp_path / "server"
    watch_dir.mkdir()
    for day, year in ((1, 2025), (2, 2001)):
        name = f"MASTER_SERVICIO_DELTA_0{day}01"
        (watch_dir / f"{name}.zip").write_bytes(
            make_archive((f"{name}.txt", b"1|1|A|s|%d" % day))
        )
        os.utime(watch_dir / f"{name}.zip", (datetime(year, 1, 1).timestamp(),) * 2)
        staged_df = stream_file_ingest(spark, [], out_dir, watch_dir=str(watch_dir))

    assert to_sorted_rows(staged_df.select("path", "cod_estado")) == [
        (f"/MASTER_SERVICIO_DELTA_0{day}01.zip", day) for day in (1, 2)
    ]


def test_modified_or_emptied_file_replaces_its_staged_rows(spark, tmp_path, out_dir):
    file = tmp_path / "server" / "in" / "MASTER_SERVICIO_DELTA_0101.txt"
    file.parent.mkdir(parents=True)
    versions = {"1|1|A|s|10": [(10,)], "1|1|A|s|30": [(30,)], "": []}
    for hour, (text, expected_statuses) in enumerate(versions.items()):
        file.write_text(text)
        os.utime(file, (datetime(2025, 1, 1, hour).timestamp(),) * 2)
        staged_df = stream_file_ingest(
            spark, [], out_dir, watch_dir=str(tmp_path / "server")
        )

        assert to_sorted_rows(staged_df.select("cod_estado")) == expected_statuses


def test_watcher_polls_repeatedly_and_ingests_each_file_version_once(spark, tmp_path):
    (tmp_path / "server").mkdir()
    (tmp_path / "server" / "a.txt").write_text("a")
    query = watch_delivery_folder(
        spark, f"{tmp_path}/server", f"{tmp_path}/landing"
    ).start()
    while query.isActive and len(query.recentProgress) < 2:
        time.sleep(0.1)
    query.stop()

    landing_df = spark.read.parquet(f"{tmp_path}/landing/partner_files")
    assert len(query.recentProgress) >= 2
    assert to_sorted_rows(landing_df.select("path", "content")) == [("/a.txt", b"a")]


def test_uncompressed_delta_file_is_read_in_splits(spark, tmp_path, caplog):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    # The malformed line is synthetic test data.
    lines = [f'200|{client}|Ñ" |s|' for client in range(200)] + ["", "junk"]
    file = tmp_path / "delta.txt"
    file.write_bytes("\r\n".join(lines).encode("latin-1"))

    delta_rows = to_sorted_rows(read_delta_file(session, str(file), date(2025, 1, 6)))

    assert [row[3:] for row in delta_rows] == [
        (200, client, 'Ñ"', "s", None) for client in range(200)
    ]
    assert "1 malformed line(s), such as 'junk'" in caplog.text


# The invalid lines are synthetic test data.
@pytest.mark.parametrize(
    ("text", "verdict"),
    [
        ("x\n" * 11, "malformed"),
        ("1||A|s|1", "null_key"),
        ("1|1|A|s|1\n" * 2, "duplicate_key"),
    ],
)
def test_invalid_uncompressed_delta_file_is_rejected(spark, tmp_path, text, verdict):
    file = tmp_path / "delta.txt"
    file.write_text(text)

    with pytest.raises(DeltaFileError, match=verdict):
        read_delta_file(spark, str(file), date(2025, 1, 6))


def test_file_catalogue_is_partitioned_by_kind(spark, tables, out_dir):
    paths = ["/TRAN_DEUDA_0101.zip", "/MASTER_SERVICIO_DELTA_0101.txt", "/notes.txt"]
    files = [
        make_partner_file(file_id, path, "2025-01-01", b"")
        for file_id, path in enumerate(paths)
    ]
    deliveries.route_partner_files(spark, tables(partner_files=files), out_dir)

    partition_dirs = sorted(path.name for path in Path(out_dir).glob("*/*/kind=*"))
    assert partition_dirs == ["kind=debt", "kind=other", "kind=service"]
