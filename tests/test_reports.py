"""Tests that verify the exact bytes of exported report files."""

from collections import defaultdict
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException

from linekeeper.plans import reports
from linekeeper.sources import report_files
from linekeeper.sources.failure_log import FailureLog
from tests.support.compare import to_sorted_rows
from tests.support.tables import ONE_DEBTOR, make_action, read_table, run


def read_folder_contents(folder):
    return {path.name: path.read_bytes() for path in Path(folder).glob("*")}


def test_daily_report_writes_lines_verbatim(spark, tables, tmp_path):
    friday = "2025-01-03 10:00"
    data_dir = tables(
        gestion=[
            make_action(10, friday, linea=' "año"\nsigue '),
            make_action(9, friday, linea=None),
            *[make_action(-1, friday, linea="😀")] * 2,
            make_action(4, friday, linea="other creditor", gestion_cliente=3),
            make_action(5, "2025-01-05 10:00", linea="sunday"),
        ]
    )
    out_dir = tmp_path / "año 100%"
    outbound_dir = tmp_path / "to partner+"
    reports.export_daily_report(
        spark, data_dir, str(out_dir), outbound_dir=str(outbound_dir)
    )

    expected = {"10_20250103.txt": '😀\r\n😀\r\n\r\n "año"\nsigue \r\n'.encode()}
    assert (
        read_folder_contents(outbound_dir)
        == read_folder_contents(out_dir / "reports")
        == expected
    )


def test_report_preserves_line_order_across_tasks(strained, tables, out_dir):
    ids = Random(1).sample([*range(400), *[77] * 200], 600)
    data_dir = tables(
        gestion=[make_action(id_, "2025-01-07", linea=str(id_)) for id_ in ids]
    )

    lines_df = reports.export_daily_report(
        strained, data_dir, out_dir, run_date=date(2025, 1, 8)
    )

    assert to_sorted_rows(lines_df.select("line_no", "id_gestion")) == list(
        enumerate(sorted(ids), start=1)
    )
    expected_bytes = b"".join(b"%d\r\n" % id_ for id_ in sorted(ids))
    assert read_folder_contents(f"{out_dir}/outbound") == {
        "10_20250107.txt": expected_bytes
    }


def test_rerun_overwrites_file_even_when_report_is_empty(spark, tables, out_dir):
    for actions in ([make_action(1, "2025-01-03", linea="a")], []):
        reports.export_daily_report(spark, tables(gestion=actions), out_dir)

    assert read_folder_contents(f"{out_dir}/outbound") == {"10_20250103.txt": b""}


def test_exports_to_filesystem_accessible_only_via_spark(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(report_files, "LINES_PER_PART", 2)
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.transfer.link./mounted", tmp_path.as_uri())
    out_dir = "viewfs://transfer/mounted/out"
    report_path = tmp_path / "out/outbound/10_20250103.txt"

    for lines in (["ñ", "", "", "a\r\n", *"bcdefghijklmnopqrstuvwxyz", ""], []):
        actions = [
            make_action(id_, "2025-01-03", linea=line) for id_, line in enumerate(lines)
        ]
        reports.export_daily_report(session, tables(gestion=actions[::-1]), out_dir)

        assert (
            report_path.read_bytes()
            == "".join(f"{line}\r\n" for line in lines).encode()
        )
        assert list(report_path.parent.glob("[!.]*")) == [report_path]


def test_export_failure_is_logged_and_raised(spark, tmp_path, out_dir):
    with pytest.raises(FileNotFoundError):
        reports.export_daily_report(spark, str(tmp_path / "nowhere"), out_dir)

    (entry,) = FailureLog(spark, out_dir).read().collect()
    assert entry.stage == "export" and "gestion" in entry.log_line


def test_backfilled_files_match_manifest(spark, data_dir, out_dir):
    content_by_date = defaultdict(bytes)
    for row in sorted(read_table(data_dir, "gestion"), key=lambda row: row.id_gestion):
        if row.gestion_cliente == 15:
            content_by_date[row.fecha_gestion] += f"{row.linea or ''}\r\n".encode()

    manifest = reports.export_report_backfill(spark, data_dir, out_dir).collect()

    assert read_folder_contents(f"{out_dir}/outbound") == {
        r.file_name: content_by_date[r.report_date] for r in manifest
    }
    assert all(row.n_bytes == len(content_by_date[row.report_date]) for row in manifest)


def test_backfill_writes_only_missing_or_stale_files(spark, tables, out_dir):
    data_dir = tables(
        load_runs=[run(day, f"2025-01-0{day}") for day in (2, 3, 4, 6)],
        gestion=[
            make_action(1, "2025-01-01", linea="ñ"),
            make_action(2, "2025-01-03", linea="a\nb"),
        ],
    )
    outbound_dir = Path(out_dir, "outbound")
    outbound_dir.mkdir(parents=True)
    (outbound_dir / "10_20250101.txt").write_bytes("ñ\r\n".encode())
    (outbound_dir / "10_20250103.txt").write_bytes(b"")

    manifest_df = reports.export_report_backfill(spark, data_dir, out_dir)

    assert read_folder_contents(outbound_dir) == {
        "10_20250101.txt": "ñ\r\n".encode(),
        "10_20250102.txt": b"",
        "10_20250103.txt": b"a\nb\r\n",
    }
    assert read_folder_contents(f"{out_dir}/reports").keys() == {
        "10_20250102.txt",
        "10_20250103.txt",
    }
    assert all(
        r.n_bytes == (outbound_dir / r.file_name).stat().st_size
        for r in manifest_df.collect()
    )
    assert to_sorted_rows(manifest_df.drop("report_date")) == [
        ("10_20250101.txt", 1, 1, 4),
        ("10_20250102.txt", 1, 0, 0),
        ("10_20250103.txt", 2, 1, 5),
    ]


def test_report_with_missing_parts_is_not_delivered(spark, out_dir):
    manifest_df = spark.createDataFrame(
        [("report.txt", 3)], "file_name string, n_bytes long"
    )
    lines_df = spark.createDataFrame([], "file_name string, id long, line string")

    with pytest.raises(PythonException, match="0 bytes instead of 3"):
        report_files.write_named_files(manifest_df, lines_df, "id", [out_dir])
    assert not Path(out_dir, "report.txt").exists()


def test_composed_lines_are_written_to_dated_file(spark, tables, out_dir):
    call_action = make_action(
        2, "2025-01-03 09:05:07.9", moroso=1, id_detalle=1, contacto=True, linea="sí"
    )
    data_dir = tables(
        **ONE_DEBTOR,
        detalle_moroso=[(1, 1, " 0911 ", 8, 1), (2, 1, "Main Street 5", 1, 2)],
        gestion=[
            make_action(
                3,
                "2025-01-03 23:59",
                moroso=1,
                id_detalle=2,
                contacto=False,
                linea=" a|b\nc ",
            ),
            call_action,
            call_action,
            make_action(
                1,
                "2025-01-05 08:00",
                fecha_gestion=date(2025, 1, 3),
                moroso=9,
                id_detalle=9,
            ),
            make_action(4, "2025-01-03 10:00", gestion_cliente=3),
            make_action(5, "2025-01-04 10:00"),
        ],
    )
    lines_df = reports.compose_report_lines(spark, data_dir, out_dir)

    expected_lines = [
        "1|20250103|08:00:00||9||||",
        "2|20250103|09:05:07|100|1|911|8|1|sí",
        "3|20250103|23:59:00|100|1||1|0|a b c",
    ]
    assert [row[-1] for row in to_sorted_rows(lines_df)] == expected_lines
    expected_bytes = "".join(f"{line}\r\n" for line in expected_lines).encode()
    assert read_folder_contents(f"{out_dir}/outbound") == {
        "10_20250103.txt": expected_bytes
    }
