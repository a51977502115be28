"""Small cases with hand-computed results, to catch mistakes shared by a job and its reference SQL."""

from datetime import date, datetime

from linekeeper.plans import (
    debtors,
    loading,
    matching,
    refresh,
    run_log,
    status_history,
)
from tests.support.compare import to_sorted_rows
from tests.support.tables import (
    ONE_DEBTOR,
    make_action,
    make_partner_file,
    make_report,
    run,
)


def make_service(code, status, phone, account="A", client=1, system=1):
    return system, client, account, code, status, phone


def test_cascade_counts_distinguish_matches_updates_and_net_changes(spark, tables):
    data_dir = tables(
        **ONE_DEBTOR,
        master_servicio=[
            make_service("moves", 40, "911"),
            make_service("stays", 30, "911"),
            make_service("cleared", 10, "922"),
            make_service("invalid", 20, "933"),
        ],
        master_servicio_delta=[
            make_report(1, "2025-01-01", "moves", 20),
            make_report(2, "2025-01-01", "stays", 30),
            make_report(3, "2025-01-01", "cleared", None),
            make_report(4, "2025-01-01", "invalid", 256),
            make_report(5, "2025-01-01", "unknown", 10),
        ],
        detalle_moroso=[
            (1, 1, "911", 1, 1),  # State 1 -> 7 -> 8
            (2, 1, "911", 8, 1),  # State 8 -> 7 -> 8 (no net change)
            (3, 1, "911", None, 1),
            (4, 1, "911", 1, 2),
            (5, 1, "922", 1, 1),
            (6, 1, "933", 7, 1),
            (7, 1, "933", 2, 1),  # State 2 -> 7
        ],
    )
    assert to_sorted_rows(refresh.cascade_counts(spark, data_dir)) == [
        (0, 3, 3, 2),
        (1, 5, 3, 1),
        (2, 3, 2, 1),
        (3, 0, 0, 0),
    ]


def test_unmatched_phone_reasons_follow_precedence_order(spark, tables):
    cases = [
        (None, None, "no_debtor"),
        (77, "911", "no_debtor"),
        (2, "", "no_luna"),
        (993623, "#", "no_number"),
        (1, None, "no_number"),
        (993623, "911", "excluded"),
        (3, "911", "no_client"),
        (1, "922", "service_filtered"),
        (1, "0933", "service_filtered"),
        (1, "944", "other_owner"),
        (1, "00911", "unknown_number"),
        (1, " #911", None),
        (988348, "911", None),
    ]
    rows_by_table = ONE_DEBTOR | {
        "moroso": [(1, 100), (988348, 100), (2, None), (993623, 200), (3, 300)],
        "master_servicio": [
            make_service("a", 20, "911 "),
            make_service("b", 40, "922"),
            make_service("c", 20, "933", account="a"),
            make_service("d", 20, "944", client=2),
            make_service("e", 20, "922", client=2),
        ],
        "detalle_moroso": [(n, *case[:2], None, 1) for n, case in enumerate(cases)],
    }
    rows_by_table["detalle_moroso"].append((99, None, "an address", 1, 2))

    expected = [(n, reason) for n, (*_, reason) in enumerate(cases) if reason]
    assert (
        to_sorted_rows(matching.unmatched_phone_reasons(spark, tables(**rows_by_table)))
        == expected
    )


def test_candidate_funnel_drops_one_service_per_filter(spark, tables):
    rows_by_table = ONE_DEBTOR | {
        "moroso": [(1, 100), (2, 101), (993623, 300)],
        "master_cliente": [
            (1, 1, 100),
            (1, 1, 100),
            (1, 1, 101),
            (1, 2, None),
            (1, 3, 300),
        ],
        "master_cuenta": [
            (1, 1, "A "),
            (1, 1, "A"),
            (1, 2, "A"),
            (1, 3, "A"),
            (9, 1, "A"),
        ],
        "master_servicio": [
            make_service("no phone", 20, None),
            make_service("no account", 20, "9", account="a"),
            make_service("no person", 20, "9", client=2),
            make_service("no debtor", 20, "9", client=3),
            make_service("no status", None, "9"),
            make_service("no pass", 40, "9"),
            make_service("through", 21, "", account="A  "),
            make_service("no system", 20, "9", system=9),
        ],
    }
    assert to_sorted_rows(
        matching.candidate_funnel(spark, tables(**rows_by_table))
    ) == [
        (1, 7, 6, 6, 5, 4, 3, 2, 1),
        (9, 1, 1, 0, 0, 0, 0, 0, 0),
    ]


def test_conflicts_require_different_status_groups_for_same_person(spark, tables):
    rows_by_table = ONE_DEBTOR | {
        "moroso": [(1, 100), (2, 100), (3, 200)],
        "master_cliente": [(1, 1, 100), (1, 1, 100), (1, 2, 200)],
        "master_cuenta": [(1, 1, "A"), (1, 2, "A")],
        "master_servicio": [
            *(make_service(f"a{status}", status, "911") for status in (20, 22, 10, 40)),
            *[make_service("b", 30, "922 "), make_service("c", 21, "922")],
            *[
                make_service("d", 20, "933"),
                make_service("e", 25, "933"),
                make_service("f", 30, "933", client=2),
            ],
        ],
        "detalle_moroso": [
            (1, 1, "0911", 1, 1),
            (2, 2, "911", None, 1),
            (3, 3, "911", 1, 1),
        ],
    }
    assert to_sorted_rows(
        matching.conflicting_service_phones(spark, tables(**rows_by_table))
    ) == [
        (100, "911", "101", 3, 2),
        (100, "922", "011", 2, 0),
    ]


def test_as_of_join_uses_latest_dated_report_received_by_action_time(spark, tables):
    timestamps = ["01 23:59:59", "02 00:00", "04 12:00", "06 12:00"]
    phone_actions = [
        make_action(n, f"2025-01-{ts}", id_detalle=1) for n, ts in enumerate(timestamps)
    ]
    data_dir = tables(
        **ONE_DEBTOR,
        master_servicio=[
            make_service("s", 40, "911 "),
            make_service("t", 40, "911"),
            make_service("u", 40, "9"),
        ],
        detalle_moroso=[(1, 1, "0911", 1, 1), (2, 1, "911", 1, 2)],
        master_servicio_delta=[
            make_report(5, "2025-01-02", "s", 20),
            make_report(9, "2025-01-01", "s", 10, arrival="2025-01-03"),
            make_report(6, "2025-01-02", "t", None, arrival="2025-01-05"),
            make_report(7, "2025-01-03", "s", 256),
            make_report(8, "2025-01-03", "u", 30),
        ],
        gestion=[
            *phone_actions * 2,
            make_action(4, "2025-01-09", id_detalle=2),
            make_action(5, "2025-01-09"),
        ],
    )
    assert to_sorted_rows(debtors.action_status_as_of(spark, data_dir)) == [
        (0, None, None, None),
        (1, 5, 20, 0),
        (2, 5, 20, 2),
        (3, 6, None, 4),
        (4, None, None, None),
        (5, None, None, None),
    ]


def test_status_census_tracks_service_counts_across_report_dates(spark, tables):
    data_dir = tables(
        master_servicio=[
            make_service("s", 10, None),
            make_service("t ", 10, None),
            make_service("u", None, None),
        ],
        master_servicio_delta=[
            make_report(2, "2025-01-01", "s", 20),
            make_report(1, "2025-01-01", "s", 30),
            make_report(3, "2025-01-02", "s", 256),
            make_report(4, "2025-01-03", "unknown", 30),
            make_report(5, "2025-01-05", "t", None),
            make_report(6, "2025-01-05", "s", 20),
        ],
    )
    daily_counts = to_sorted_rows(status_history.daily_status_census(spark, data_dir))

    assert [(day.day, *counts) for day, *counts in daily_counts] == [
        *[(1, 10, 1, 0, 1), (1, 20, 1, 1, 0), (1, None, 1, 0, 0)],
        *[(3, 10, 1, 0, 0), (3, 20, 1, 0, 0), (3, None, 1, 0, 0)],
        *[(5, 10, 0, 0, 1), (5, 20, 1, 0, 0), (5, None, 2, 1, 0)],
    ]


def test_outage_ends_at_next_completed_run_for_same_remote_dir(spark, tables):
    def make_timestamp(time):
        return datetime.fromisoformat(f"2025-01-01 {time}")

    runs = [
        run(2, "2025-01-01 06:00", error_at=make_timestamp("06:01")),
        run(1, "2025-01-01 06:00", sql2_end=make_timestamp("06:05")),
        run(3, "2025-01-01 07:00", remote_dir="/in/"),
        run(4, "2025-01-01 07:30", remote_dir="/IN", sql2_end=make_timestamp("07:35")),
        run(
            5,
            "2025-01-01 08:00",
            sql2_end=make_timestamp("08:00:00.5"),
            error_at=make_timestamp("08:00"),
        ),
        run(6, "2025-01-01 09:00"),
        run(7, "2025-01-01 09:00", remote_dir=None),
    ]
    assert to_sorted_rows(run_log.run_outages(spark, tables(load_runs=runs))) == [
        (2, "/in", make_timestamp("06:00"), 2, 1, make_timestamp("08:00:00.5"), 7200.5),
        (6, "/in", make_timestamp("09:00"), 1, 0, None, None),
    ]


def test_run_is_ready_when_first_file_versions_arrive_by_run_date(spark, tables):
    uploads = [
        ("old", "2024-01-01"),
        ("old", "2025-01-05"),
        ("a_0101", "2025-01-01 23:59:59.999999"),
        ("late", "2025-01-02"),
    ]
    file_lists = ["old", "old, a_$$$", "old, late, OLD, late", " , "]
    runs = [
        run(n, "2025-01-01 06:00", file_list) for n, file_list in enumerate(file_lists)
    ]
    runs.append(run(4, "2025-01-01 06:00", "old", remote_dir=None))
    runs.append(run(5, "2025-01-03 06:00", "late", run_date=date(2025, 1, 1)))
    files = [
        make_partner_file(n, f"/in/{name}", mtime, b"")
        for n, (name, mtime) in enumerate(uploads)
    ]

    assert to_sorted_rows(
        loading.input_readiness(spark, tables(load_runs=runs, partner_files=files))
    ) == [
        (0, 1, 0, None, True, datetime(2025, 1, 1, 6)),
        (1, 2, 0, None, True, datetime(2025, 1, 1, 23, 59, 59, 999_999)),
        (2, 4, 3, "late", False, None),
        (3, 0, 0, None, False, None),
        (4, 0, 0, None, False, None),
        (5, 1, 1, "late", False, None),
    ]
