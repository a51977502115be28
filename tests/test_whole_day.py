"""Tests for the full daily cycle: one version per commit, restarts, and late-arriving runs.

The malformed lines in this module are synthetic test data.
"""

from datetime import date

import pytest

from linekeeper.plans.whole_day import whole_day_cycle
from linekeeper.sources.failure_log import FailureLog
from linekeeper.sources.quarantine import read_quarantine
from linekeeper.sources.tables import Tables
from linekeeper.sources.versions import Store
from tests.support.compare import to_sorted_rows
from tests.support.tables import (
    SKEWED_TABLES,
    MOVEMENT_KINDS,
    ONE_DEBTOR,
    make_partner_file,
    run,
)


@pytest.fixture
def days(tables):
    """Provide a factory that builds tables with one run per (start, delta text, debt text).

    Each run's files have arrived by its start time.
    """

    def build_tables(*deliveries):
        runs, files = [], []
        for start, *contents in deliveries:
            run_id = int(start.replace(" ", ""))
            start_time = f"2025-01-{start}:00"
            runs.append(
                run(
                    run_id,
                    start_time,
                    "MASTER_SERVICIO_DELTA_$$$.txt, TRAN_DEUDA_$$$.txt",
                )
            )
            for offset, name in enumerate(["MASTER_SERVICIO_DELTA", "TRAN_DEUDA"]):
                path = f"/in/{name}_{start[:2]}01.txt"
                files.append(
                    make_partner_file(
                        10 * run_id + offset,
                        path,
                        start_time,
                        contents[offset].encode(),
                    )
                )
        return tables(
            **ONE_DEBTOR,
            master_servicio=[(1, 1, "A", "s ", 40, "911"), (1, 1, "A", "t", 40, None)],
            detalle_moroso=[(1, 1, "911", 2, 1)],
            saldo_inicial=[(1, 1, 1, "A", None, 1_000)],
            core_movimiento=MOVEMENT_KINDS,
            load_runs=runs,
            partner_files=files,
        )

    return build_tables


def values(result_df):
    """Return the (old, new) values for the account, the record and the two services."""
    return [row[-2:] for row in to_sorted_rows(result_df)]


def test_restarted_run_matches_uninterrupted_run(spark, days, out_dir, monkeypatch):
    data_dir = days(
        ("01 06", "1|1|A|s|20\njunk", "1|1|A|1.00|cargo"),
        ("02 06", "1|1|A|s|10\n1|1|A|s|10", "1|1|A|0.20|cargo\nfin"),
        ("03 06", "1|1|A|s|30", "1|1|A|0.03|abono"),
    )
    store = Store(spark, out_dir)
    original_publish = Store.publish

    def interrupt_second_publish(self, draft):
        if draft.number == 2:
            raise KeyboardInterrupt
        original_publish(self, draft)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, "publish", interrupt_second_publish)
        whole_day_cycle(spark, data_dir, out_dir, days_per_commit=1)
    first_day_df = whole_day_cycle(spark, data_dir, out_dir, last_day=date(2025, 1, 1))
    assert values(first_day_df) == [(1_000, 1_100), (2, 7), (40, 20), (40, 40)]

    # Status 30 updates the record that started in state 2 only because status 20 was applied first.
    for _ in range(2):
        result_df = whole_day_cycle(spark, data_dir, out_dir)
        assert values(result_df) == [(1_000, 1_117), (2, 8), (40, 30), (40, 40)]
    assert store.numbers() == [1, 2]
    run_outcomes_df = store.latest().read("performed_runs").select("run_id", "outcome")
    assert to_sorted_rows(run_outcomes_df) == [
        (106, "loaded"),
        (206, "bad_key"),
        (306, "loaded"),
    ]
    assert to_sorted_rows(FailureLog(spark, out_dir).read().select("run_id")) == [
        (206,)
    ]
    quarantined_lines = [
        line
        for (line,) in to_sorted_rows(read_quarantine(spark, out_dir).select("line"))
    ]
    assert quarantined_lines == ["1|1|A|s|10", "1|1|A|s|10", "fin", "junk"]


def test_late_arriving_run_does_not_overwrite_newer_values(spark, days, out_dir):
    whole_day_cycle(spark, days(("01 09", "1|1|A|s|", "1|1|A|2.00|cargo")), out_dir)
    late_run_dir = days(("01 06", "1|1|A|s|20\n1|1|A|t|21", "1|1|A|9.99|cargo"))

    result_df = whole_day_cycle(spark, late_run_dir, out_dir)
    assert values(result_df) == [(1_000, 1_200), (2, 2), (40, None), (40, 21)]


def test_commits_do_not_shuffle_unmatched_rows(strained, days, tables, shuffles):
    source_tables = Tables(strained, tables(**SKEWED_TABLES))
    skewed_dfs = {name: source_tables.read(name) for name in SKEWED_TABLES}
    data_dir = days(("01 06", "1|1|A|s|20", ""), ("02 06", "1|1|A|s|30", ""))

    result_df = whole_day_cycle(strained, [skewed_dfs, data_dir], days_per_commit=1)

    assert result_df.count() == 1 + 2 * 2_001
    assert values(result_df.filter("old_value != new_value")) == [(1, 8), (40, 30)]
    assert max(shuffles()) <= 200


def test_unchanged_services_apply_from_first_successful_load_date(spark, days, tables):
    services = [(1, 1, "A", "s", 20, "911"), (1, 1, "A", "t", 30, "911")]
    overrides = {
        "master_servicio": Tables(spark, tables(master_servicio=services)).services
    }
    failed_run = ("01 06", "1|1|A|s|10\n1|1|A|s|10", "")
    noop_run = ("02 06", "1|1|A|unknown|10", "")

    for later_runs in ([], [("03 06", "1|1|A|s|22", "")]):
        result_df = whole_day_cycle(
            spark,
            [overrides, days(failed_run, noop_run, *later_runs)],
            days_per_commit=1,
        )
        assert values(result_df.filter("entity = 'record'")) == [(2, 8)]
