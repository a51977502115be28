"""Tests for the phone status refresh: rule logic on hand-written rows and persisted output."""

from datetime import date
from itertools import product

import pytest

from linekeeper.plans import matching, refresh
from linekeeper.rules import PhonePass, RefreshRules
from linekeeper.sources.versions import Store
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.tables import SKEWED_TABLES, ONE_DEBTOR, make_report

# Expected final states by stored state, indexed by the match bitmask of passes 1, 2 and 3 (000-111).
FINAL_STATES = {
    1: [1, 6, 8, 6, 7, 6, 8, 6],
    2: [2, 2, 2, 2, 7, 6, 8, 6],
    3: [3, 3, 8, 6, 7, 6, 8, 6],
    6: [6, 6, 8, 6, 7, 6, 8, 6],
    7: [7, 6, 8, 6, 7, 6, 8, 6],
    8: [8, 6, 8, 6, 7, 6, 8, 6],
    10: [10, 6, 10, 6, 7, 6, 8, 6],
    None: [None] * 8,
}


@pytest.fixture
def one_line(tables):
    """Return a factory for tables with the given reports and one service matching phone record 1."""

    def build_tables(*reports, state=1, **table_overrides):
        default_tables = {
            "master_servicio": [(1, 1, "A ", "s", 40, "911  ")],
            "detalle_moroso": [(1, 1, " 0911", state, 1), (2, 1, "911", 1, 2)],
            "master_servicio_delta": reports,
        }
        return tables(**(ONE_DEBTOR | default_tables | table_overrides))

    return build_tables


def test_final_state_for_all_state_and_pass_combinations(spark, tables):
    services = [
        (1, 1, "A", f"{mask}-{status}", status, f"9{mask}")
        for mask, pass_matches in enumerate(product((False, True), repeat=3))
        for status, is_match in zip((20, 30, 10), pass_matches, strict=True)
        if is_match
    ]
    cases = list(enumerate(product(FINAL_STATES, range(8))))
    records = [(id_, 1, f"9{mask}", state, 1) for id_, (state, mask) in cases]
    data_dir = tables(**ONE_DEBTOR, master_servicio=services, detalle_moroso=records)

    assert_same_rows(
        refresh.refresh_phone_status(spark, data_dir),
        [(id_, state, FINAL_STATES[state][mask]) for id_, (state, mask) in cases],
    )


@pytest.mark.parametrize(("other_debtor", "final_state"), [(5, 8), (988348, 1)])
def test_excluded_debtor_is_refreshed_only_via_linked_eligible_debtor(
    spark, one_line, other_debtor, final_state
):
    data_dir = one_line(
        make_report(1, "2025-01-01", "s", 30),
        moroso=[(993623, 100), (other_debtor, 100)],
        detalle_moroso=[(1, 993623, "911", 1, 1)],
    )
    assert to_sorted_rows(refresh.refresh_phone_status(spark, data_dir)) == [
        (1, 1, final_state)
    ]


def test_refresh_publishes_both_tables_and_is_idempotent(spark, one_line, out_dir):
    data_dir = one_line(
        make_report(1, "2025-01-02", "s ", 30),
        make_report(2, "2025-01-01", "s", 10),
        make_report(3, "2025-01-03", "s", 256),
    )
    refresh.refresh_phone_status(spark, data_dir, out_dir)
    rerun_df = refresh.refresh_phone_status(spark, [out_dir, data_dir], out_dir)

    assert to_sorted_rows(rerun_df) == [(1, 8, 8), (2, 1, 1)]
    expected_records = [(1, 1, " 0911", 8, 1), (2, 1, "911", 1, 2)]
    for version in map(Store(spark, out_dir).version, (1, 2)):
        assert to_sorted_rows(version.read("master_servicio")) == [
            (1, 1, "A ", "s", 30, "911  ")
        ]
        assert to_sorted_rows(version.read("detalle_moroso")) == expected_records
        quarantine_df = version.read("quarantine").select(
            "line_id", "verdict", "bad_column"
        )
        assert to_sorted_rows(quarantine_df) == [(3, "out_of_range", "cod_estado")]


def test_interrupt_after_service_merge_publishes_nothing(
    spark, one_line, out_dir, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(refresh, "refreshed_records", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        refresh.refresh_phone_status(
            spark, one_line(make_report(1, "2025-01-01", "s", 30)), out_dir
        )

    assert Store(spark, out_dir).latest() is None


def test_cascade_applies_configured_passes(spark, one_line):
    rules = RefreshRules(
        (PhonePass((40,), 4), PhonePass((40, 10), 5, protected_states=(4,)))
    )
    result_df = matching.phone_status_cascade(spark, one_line(), rules=rules)

    assert result_df.columns == [
        "id_detalle",
        "old_estado",
        "after_pass1",
        "tipo_estado",
    ]
    assert to_sorted_rows(result_df) == [(1, 1, 4, 4), (2, 1, 1, 1)]


@pytest.mark.parametrize(
    ("days", "record", "status"),
    [
        ({}, (1, 8, 2, date(2025, 1, 3)), 30),
        ({"first_day": date(2025, 1, 2)}, (1, 2, 0, None), 30),
        ({"last_day": date(2025, 1, 2)}, (1, 7, 1, date(2025, 1, 1)), 20),
        ({"last_day": date(2024, 1, 1)}, (1, 2, 0, None), 40),
    ],
)
def test_replay_applies_state_transitions_within_date_range(
    spark, one_line, out_dir, days, record, status
):
    data_dir = one_line(
        make_report(1, "2025-01-01", "s", 20),
        make_report(2, "2025-01-03", "s", 30),
        state=2,
    )
    result_df = refresh.replay_daily_refresh(spark, data_dir, out_dir, **days)

    assert to_sorted_rows(result_df) == [record, (2, 1, 0, None)]
    version = Store(spark, out_dir).latest()
    assert version.read("master_servicio").first().cod_estado == status
    assert to_sorted_rows(version.read("detalle_moroso"))[0] == (
        1,
        1,
        " 0911",
        record[1],
        1,
    )


def test_replay_rejects_non_idempotent_rules(spark, one_line):
    rules = RefreshRules((PhonePass((10,), 7, (1,)), PhonePass((20,), 8, (7,))))
    with pytest.raises(ValueError, match="no replay"):
        refresh.replay_daily_refresh(spark, one_line(), rules=rules)


def test_incremental_refresh_preserves_unaffected_records(spark, one_line, out_dir):
    data_dir = one_line(
        make_report(1, "2025-01-01", "s", 30),
        master_servicio=[(1, 1, "A", "s", 40, "911"), (1, 1, "A", "t", 20, "922")],
        detalle_moroso=[
            (1, 1, "911", 1, 1),
            (2, 1, "922", 1, 1),
            (3, 1, "911", None, 1),
        ],
    )
    affected_df = refresh.incremental_phone_refresh(spark, data_dir, out_dir)

    assert to_sorted_rows(affected_df) == [(1, 1, 1, 8), (3, 1, None, None)]
    written_df = Store(spark, out_dir).latest().read("detalle_moroso")
    assert to_sorted_rows(written_df) == [
        (1, 1, "911", 8, 1),
        (2, 1, "922", 1, 1),
        (3, 1, "911", None, 1),
    ]


def test_incremental_refresh_shuffles_only_rows_affected_by_delta(
    strained, tables, out_dir, shuffles
):
    accounts = {
        "master_cuenta": [(1, 1, "A "), *((1, 1, f"B{n}") for n in range(2_000))]
    }
    delta = [make_report(1, "2025-01-01", "s", 30)]
    data_dir = tables(**SKEWED_TABLES | accounts, master_servicio_delta=delta)

    affected_df = refresh.incremental_phone_refresh(strained, data_dir, out_dir)

    assert to_sorted_rows(affected_df) == [(1, 1, 1, 8)]
    written_df = Store(strained, out_dir).latest().read("detalle_moroso")
    assert to_sorted_rows(written_df.groupBy("tipo_estado").count()) == [
        (1, 2_000),
        (8, 1),
    ]
    assert max(shuffles()) <= 200


def test_change_log_skips_rerun_and_appends_later_delta(spark, one_line, out_dir):
    first_dir, later_dir = (
        one_line(make_report(line_id, "2025-01-01", "s", 30)) for line_id in (1, 2)
    )
    for data_dir in (first_dir, first_dir, later_dir):
        changes_df = refresh.phone_change_log(spark, data_dir, out_dir)
        assert to_sorted_rows(changes_df) == [(1, 2, 1, 1, 8, 1, True)]

    assert spark.read.parquet(f"{out_dir}/phone_changes").count() == 2


def test_change_log_distinguishes_daily_files_with_same_line_ids(
    spark, one_line, out_dir
):
    for day, (status, old_state, new_state) in enumerate(
        [(30, 1, 8), (20, 8, 7), (30, 7, 8)], start=1
    ):
        for arrival_date in ("2025-02-01", "2025-02-02"):
            data_dir = one_line(
                make_report(1, f"2025-01-0{day}", "s", status, arrival_date),
                state=old_state,
            )
            changes_df = refresh.phone_change_log(spark, data_dir, out_dir)
        assert to_sorted_rows(changes_df.select("from_estado", "to_estado")) == [
            (old_state, new_state)
        ]

    log_rows = (
        spark.read.parquet(f"{out_dir}/phone_changes").orderBy("delta_id").collect()
    )
    assert [(row.from_estado, row.to_estado) for row in log_rows] == [
        (1, 8),
        (8, 7),
        (7, 8),
    ]
