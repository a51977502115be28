"""Tests for the on-disk output of jobs that rewrite, copy or export tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from linekeeper.plans import (
    base_tables,
    bucketed_master,
    deliveries,
    feed_checks,
    phone_book,
    service_master,
)
from linekeeper.plans.bucketed_master_sql import MERGE_BUCKETED_MASTER
from linekeeper.sources.schemas import BASE_TABLES
from linekeeper.sources.tables import Tables
from linekeeper.sources.versions import Store
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.tables import ONE_DEBTOR, make_partner_file, make_report, run_sql


def test_merge_clears_statuses_and_ignores_unknown_keys(spark, tables, out_dir):
    data_dir = tables(
        master_servicio=[(1, 1, "A", "s", 10, "911"), (1, 1, "A", "t", 10, None)],
        master_servicio_delta=[
            make_report(1, "2025-01-01", "s  ", None),
            make_report(2, "2025-01-01", "T", 30),
            make_report(3, "2025-01-01", None, 30),
        ],
    )
    service_master.merge_service_status(spark, data_dir, out_dir)

    version = Store(spark, out_dir).latest()
    expected_services = [(1, 1, "A", "s", None, "911"), (1, 1, "A", "t", 10, None)]
    assert to_sorted_rows(version.read("master_servicio")) == expected_services
    assert to_sorted_rows(version.read("quarantine").select("line_id", "verdict")) == [
        (3, "null_key")
    ]


def test_incremental_merge_into_bucketed_master_shuffles_only_delta(
    spark, tables, out_dir, capsys
):
    rows_by_table = generate_edge_case_tables(seed=2)
    # The reports are in random order, so many in the second batch predate those in the first.
    delta_rows = rows_by_table["master_servicio_delta"]
    initial_dir = tables(
        master_servicio=rows_by_table["master_servicio"],
        master_servicio_delta=delta_rows[:300],
    )
    incremental_dir = tables(master_servicio_delta=delta_rows[300:])

    bucketed_master.merge_bucketed_master(spark, initial_dir, out_dir, buckets=5)
    new_session = spark.newSession()
    new_session.sql("CREATE DATABASE knows_no_tables")
    new_session.catalog.setCurrentDatabase("knows_no_tables")
    bucketed_master.merge_bucketed_master(new_session, incremental_dir, out_dir)

    merged_df = Tables(spark, out_dir).services
    assert_same_rows(merged_df, run_sql(tables(**rows_by_table), MERGE_BUCKETED_MASTER))
    assert len(merged_df.inputFiles()) == 5
    services_df = bucketed_master.read_bucketed(Store(spark, out_dir).latest(), 5)
    bucketed_master.merge_by_bucket(
        services_df, Tables(spark, incremental_dir).delta, 5
    ).explain()
    plan_parts = capsys.readouterr().out.partition("SelectedBucketsCount: 5")
    assert plan_parts[1] and "Exchange" not in plan_parts[0]


def test_validation_splits_delta_without_losing_rows(spark, tables, out_dir):
    delta_rows = generate_edge_case_tables(seed=2)["master_servicio_delta"]
    data_dir = tables(master_servicio_delta=delta_rows)
    verdicts_df = feed_checks.validate_service_delta(spark, data_dir, out_dir)

    version = Store(spark, out_dir).latest()
    staged_df = version.read("staged_delta")
    rejected_df = version.read("quarantine")
    assert_same_rows(staged_df.union(rejected_df.select(staged_df.columns)), delta_rows)
    assert_same_rows(
        rejected_df.select(verdicts_df.columns),
        verdicts_df.filter("verdict <> 'valid'"),
    )


def test_upsert_is_idempotent_and_rejects_unknown_accounts(spark, tables, out_dir):
    new_service = make_report(1, "2025-01-01", "new ", 20)
    unknown_account = (2, *new_service[1:5], "B", "s", 20)
    data_dir = tables(
        **ONE_DEBTOR, master_servicio_delta=[new_service, unknown_account]
    )

    first_df = service_master.upsert_service_master(spark, data_dir, out_dir)
    second_df = service_master.upsert_service_master(
        spark, [out_dir, data_dir], out_dir
    )

    assert to_sorted_rows(first_df) == [(1, 1, "A", "new", 20, None, "inserted")]
    assert to_sorted_rows(second_df) == [(1, 1, "A", "new", 20, None, "unchanged")]
    assert Store(spark, out_dir).latest().read("unknown_accounts").first().line_id == 2


def test_export_writes_all_changes_to_files_readable_as_service_delta(
    spark, tables, out_dir
):
    statuses = {"Ñ": 20, '"q': None, "same": 10, "😀": 30, "a|b": 30}
    data_dir = tables(
        master_servicio=[(1, 1, "A", service, 10, None) for service in statuses],
        master_servicio_delta=[
            make_report(line_id, "2025-01-01", *change)
            for line_id, change in enumerate(statuses.items())
        ],
    )
    exported_rows = service_master.export_service_changes(
        spark, data_dir, out_dir
    ).collect()

    content_by_encoding = {
        directory.name.removeprefix("encoding="): b"".join(
            map(Path.read_bytes, directory.glob("part-*"))
        )
        for directory in Path(Store(spark, out_dir).latest().path).glob(
            "net_delta/encoding=*"
        )
    }
    written_lines = "".join(
        content.decode(encoding) for encoding, content in content_by_encoding.items()
    ).splitlines()
    assert len(exported_rows) == 4 and sorted(written_lines) == sorted(
        row.line for row in exported_rows
    )
    exported_file = make_partner_file(
        1,
        "MASTER_SERVICIO_DELTA_0101.txt",
        "2025-01-01",
        content_by_encoding["ISO-8859-1"],
    )
    parsed_df = deliveries.read_service_delta(
        spark, tables(partner_files=[exported_file])
    )
    assert to_sorted_rows(
        parsed_df.select("verdict", "cod_servicio", "cod_estado")
    ) == [
        ("malformed", None, None),
        ("ok", '"q', None),
        ("ok", "Ñ", 20),
    ]


def test_export_with_line_break_in_field_is_not_published(spark, tables, out_dir):
    data_dir = tables(
        master_servicio=[(1, 1, "A", "a\nb", 10, None)],
        master_servicio_delta=[make_report(1, "2025-01-01", "a\nb", 20)],
    )
    with pytest.raises(PySparkException, match="line break"):
        service_master.export_service_changes(spark, data_dir, out_dir)

    assert Store(spark, out_dir).latest() is None


def test_phone_deduplication_is_idempotent(spark, tables, out_dir):
    duplicates = [(1, 1, "0911", 1, 1), (2, 1, "#911 ", None, 1)]
    survivors = [(3, 1, "911", 1, 1), (4, 1, "911", 1, 2), (5, 2, "911", 1, 1)]
    without_debtor = [(6, None, "911", 1, 1), (7, None, "911", 1, 1)]
    without_number = [(8, 1, "", 1, 1), (9, 1, "0", 1, 1)]
    expected = survivors + without_debtor + without_number

    phone_book.merge_duplicate_phones(
        spark, tables(detalle_moroso=duplicates + expected), out_dir
    )

    assert to_sorted_rows(Tables(spark, out_dir).records) == expected
    assert (
        phone_book.merge_duplicate_phones(spark, out_dir)
        .filter("n_records > 1")
        .isEmpty()
    )


def test_snapshots_are_exact_copies_and_retain_previous_versions(
    spark, tables, out_dir
):
    rows_by_table = generate_edge_case_tables(seed=2)
    base_tables.snapshot_base_tables(spark, tables(**rows_by_table), out_dir)
    base_tables.snapshot_base_tables(spark, tables(**ONE_DEBTOR), out_dir)

    assert to_sorted_rows(Tables(spark, out_dir).debtors) == ONE_DEBTOR["moroso"]
    for name in BASE_TABLES:
        assert_same_rows(
            Store(spark, out_dir).version(1).read(name), rows_by_table[name]
        )


@pytest.mark.parametrize(
    "rows",
    [
        {"moroso": [(1, 100), (1, 200)]},
        {"master_servicio": [(1, 1, "A", "s", 10, None), (1, 1, "A", "s", 20, None)]},
    ],
)
def test_snapshot_with_duplicate_keys_is_not_published(spark, tables, out_dir, rows):
    with pytest.raises(base_tables.SnapshotError, match="more than once"):
        base_tables.snapshot_base_tables(spark, tables(**rows), out_dir)

    assert Store(spark, out_dir).latest() is None
