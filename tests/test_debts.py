"""Tests for incremental loads of the debt ledger and the jobs that read it.

All debt lines, corrupt archives and email addresses here are synthetic.
"""

from datetime import date
from pathlib import Path

import pytest

from linekeeper.plans import balance_summary, debts, worklist
from linekeeper.sources.quarantine import read_quarantine
from tests.support.compare import to_sorted_rows
from tests.support.tables import (
    MOVEMENT_KINDS,
    ONE_DEBTOR,
    make_action,
    make_archive,
    make_partner_file,
    run,
)

DATED_FILE_TEMPLATE = "TRAN_DEUDA_$$$.zip"


def make_debt_file(file_id, mtime, *lines, name=None):
    """Build a ``partner_files`` row for a debt archive, named by upload date by default."""
    name = name or f"TRAN_DEUDA_{mtime[8:10]}{mtime[5:7]}"
    content = make_archive((f"{name}.txt", "\n".join(lines).encode("latin-1")))
    return make_partner_file(file_id, f"/in/{name}.zip", mtime, content)


def make_opening_item(id_saldo, account, day, cents):
    return id_saldo, 1, 1, account, day and date.fromisoformat(day), cents


@pytest.fixture
def inputs(tables):
    return lambda runs, files, **extra_tables: tables(
        load_runs=runs,
        partner_files=files,
        core_movimiento=MOVEMENT_KINDS,
        **extra_tables,
    )


@pytest.fixture
def book(spark, inputs, out_dir):
    def load_transactions(*args, **kwargs):
        balances_df = debts.load_debt_transactions(
            spark, inputs(*args, **kwargs), out_dir
        )
        return dict(to_sorted_rows(balances_df.select("cod_cuenta", "balance_cents")))

    return load_transactions


def test_loads_accumulate_and_correction_reverses_file_no_longer_in_source(
    spark, inputs, book, out_dir
):
    first = make_debt_file(
        1, "2025-01-01", "1|1|A|100.00|cargo", "1|1|typo|1.00|cargo", "fin"
    )
    second = make_debt_file(2, "2025-01-02", "1|1|A |5.00|interés")
    corrected = make_debt_file(
        3, "2025-01-01 08:00", "1|1|A|60.00|cargo", "1|1|A|1.00|ajuste"
    )
    initial_runs = [run(1, "2025-01-01 06:00", DATED_FILE_TEMPLATE)]

    opening_items = [
        make_opening_item(1, "B ", None, 7),
        make_opening_item(2, "B", None, None),
    ]
    assert book(initial_runs, [first], saldo_inicial=opening_items) == {
        "A": 10_000,
        "B": 7,
        "typo": 100,
    }
    assert book([run(2, "2025-01-02 06:00", DATED_FILE_TEMPLATE)], [second]) == {
        "A": 10_500,
        "B": 7,
        "typo": 100,
    }
    assert book([run(3, "2025-01-01 09:00", DATED_FILE_TEMPLATE)], [corrected]) == {
        "A": 6_500,
        "B": 7,
    }
    assert book(initial_runs, [first]) == {"A": 6_500, "B": 7}
    assert to_sorted_rows(
        read_quarantine(spark, out_dir).select("file_id", "verdict", "line")
    ) == [
        (1, "malformed", "fin"),
        (3, "unknown_movement", "1|1|A|1.00|ajuste"),
    ]
    next_month_dir = inputs([run(4, "2025-02-01 06:00", DATED_FILE_TEMPLATE)], [])
    aging_df = debts.debt_aging(spark, next_month_dir, books_dir=out_dir)
    assert to_sorted_rows(aging_df) == [
        (1, 1, "A", 6_500, 500, 6_000, 0, 0, date(2025, 1, 1))
    ]


def test_file_is_deduplicated_across_run_dates_but_next_years_file_is_loaded(book):
    runs = [run(day, f"2025-01-0{day} 06:00", "TRAN_DEUDA_0101.zip") for day in (1, 2)]
    assert book(runs, [make_debt_file(1, "2025-01-01", "1|1|A|100.00|cargo")]) == {
        "A": 10_000
    }

    next_year_file = make_debt_file(2, "2026-01-01", "1|1|A|30.00|abono")
    assert book(
        [run(3, "2026-01-01 06:00", DATED_FILE_TEMPLATE)], [next_year_file]
    ) == {"A": 7_000}


def test_balance_summary_and_reconciliation_totals_match_balances(spark, folders):
    data_dir = folders["awkward"]
    balances = debts.load_debt_transactions(spark, data_dir).collect()
    summary = balance_summary.debt_balance_summary(spark, data_dir).collect()
    files = debts.reconcile_debt_files(spark, data_dir).collect()

    total_balance = sum(row.balance_cents for row in balances)
    last_day = max(row[0] for row in summary)
    assert total_balance == sum(
        row.balance_cents for row in summary if row.balance_date == last_day
    )
    net_booked = sum(row.net_cents for row in files if row.outcome == "booked")
    assert total_balance - sum(row.opening_cents for row in balances) == net_booked != 0


def test_reconciliation_classifies_every_file_outcome(spark, inputs):
    charge = "1|1|A|2.00|cargo"
    files = [
        make_debt_file(1, "2025-01-01 01:00", charge),
        make_debt_file(
            2,
            "2025-01-01 03:00",
            charge,
            charge,
            "",
            "1|1|A|0.50|abono",
            "1|1|A|2|cargo",
        ),
        make_partner_file(3, "/in/TRAN_DEUDA_0101.zip", "2025-01-01 05:00", b"cut off"),
        make_debt_file(4, "2025-01-01 07:00"),
        make_partner_file(5, "/in/old_TRAN_DEUDA.ZIP", "2025-01-01", charge.encode()),
        make_partner_file(6, "/TRAN_DEUDA/notes.txt", "2025-01-01", b""),
    ]
    runs = [
        run(hour, f"2025-01-01 0{hour}:00", DATED_FILE_TEMPLATE) for hour in (2, 4, 6)
    ]

    assert to_sorted_rows(debts.reconcile_debt_files(spark, inputs(runs, files))) == [
        (1, "replaced", None, True, 1, 0, 200),
        (2, "booked", date(2025, 1, 1), True, 3, 1, 350),
        (3, "unusable", None, True, 0, 0, 0),
        (4, "not_fetched", None, True, 0, 0, 0),
        (5, "unexpected", None, False, 1, 0, 200),
    ]


def test_payments_settle_undated_and_then_the_oldest_debt(spark, inputs):
    # As of 1 April, these dates are 91, 90, 61, 60, 31, 30 and -1 days old.
    days = "2024-12-31 2025-01-01 2025-01-30 2025-01-31 2025-03-01 2025-03-02 2025-04-02".split()
    entries = [
        *(("bands", day, 10**n) for n, day in enumerate(days)),
        *[("paid", None, 300), ("paid", days[0], 100), ("paid ", days[3], 500)],
        *[("undated", None, 40), ("undated", days[6], -15), ("undated", days[0], 0)],
        *[("even", days[0], 5), ("even", None, -5), ("credit", days[0], -5)],
    ]
    file = make_debt_file(1, "2025-04-01", "1|1|paid|4.50|abono", "1|1|paid|0.07|cargo")
    opening_items = [
        make_opening_item(id_, *entry) for id_, entry in enumerate(entries)
    ]
    data_dir = inputs(
        [run(1, "2025-04-01 06:00", DATED_FILE_TEMPLATE)],
        [file],
        saldo_inicial=opening_items,
    )

    assert [row[2:] for row in to_sorted_rows(debts.debt_aging(spark, data_dir))] == [
        ("bands", 1_111_111, 1_100_000, 11_000, 110, 1, date(2024, 12, 31)),
        ("paid", 457, 7, 450, 0, 0, date(2025, 1, 31)),
        ("undated", 25, 0, 0, 0, 25, None),
    ]


def test_payment_is_attributed_to_latest_contact_within_window(spark, inputs):
    lines = ["1|1|A|1.00|abono", "1|1|A|1.00|abono", "1|1|A|9.00|cargo", ""]
    file = make_debt_file(
        1, "2025-01-31", *lines, "1|2|A|2.00|abono", "1|3|A|3.00|depósito"
    )
    contacted = {"contacto": True}
    data_dir = inputs(
        [run(1, "2025-01-31 06:00", DATED_FILE_TEMPLATE)],
        [file],
        master_cliente=[
            (1, 1, 100),
            (1, 1, 100),
            (1, 1, 101),
            (1, 2, 102),
            (1, 3, 103),
        ],
        moroso=[(1, 100), (2, 100), (3, 101), (4, 102), (5, 103)],
        gestion=[
            make_action(1, "2025-01-30", moroso=1, **contacted),
            *[make_action(2, "2025-01-30", moroso=3, **contacted)] * 2,
            make_action(9, "2025-01-29", moroso=2, **contacted),
            make_action(3, "2025-01-31", moroso=1, contacto=False),
            make_action(4, "2025-01-31", moroso=1, gestion_cliente=3, **contacted),
            make_action(5, "2025-02-01", moroso=1, **contacted),
            make_action(6, "2025-01-01", moroso=4, **contacted),
            make_action(7, "2024-12-31", moroso=5, **contacted),
        ],
    )

    assert to_sorted_rows(
        debts.attribute_payments(spark, data_dir).drop("file_id", "paid_on")
    ) == [
        (1, 100, 2, 3, 1),
        (2, 100, 2, 3, 1),
        (5, 200, 6, 4, 30),
        (6, 300, None, None, None),
    ]


def test_worklist_prefers_confirmed_then_answered_then_newer_phones(spark, inputs):
    table_rows = ONE_DEBTOR | {
        "saldo_inicial": [(client, 1, client, "A", None, 5) for client in range(1, 6)],
        "master_cliente": [
            (1, 1, 100),
            (1, 2, 200),
            (1, 3, 300),
            (1, 4, 400),
            (1, 5, None),
        ],
        "moroso": [(1, 100), (2, 200), (3, 300), (993623, 400)],
        "master_servicio": [(1, 1, "A", "s", 20, "9000001")],
        "detalle_moroso": [
            *(
                (n, debtor, f"900000{n}", 1, 1)
                for n, debtor in enumerate([1, 1, 1, 2, 2, 2])
            ),
            *[(6, 3, "S/N", 1, 1), (7, 993623, "9000007", 1, 1)],
        ],
        "gestion": [
            make_action(n, "2025-01-02", id_detalle=n, contacto=n < 5)
            for n in (2, 3, 4, 5)
        ],
    }
    worklist_df = worklist.collection_worklist(spark, inputs([], [], **table_rows))

    assert to_sorted_rows(
        worklist_df.select("cod_cliente", "obstacle", "id_detalle", "confirmed")
    ) == [
        (1, None, 1, True),
        (2, None, 4, False),
        (3, "no_phone", None, None),
        (4, "no_debtor", None, None),
        (5, "no_person", None, None),
    ]


def test_outbox_queues_each_message_once_and_preserves_its_attachment(
    spark, inputs, out_dir
):
    email_settings = {
        "send_excel_file": " True",
        "emails_cc": "a@x.example, ,A@x.example",
    }
    runs = [
        run(1, "2025-01-06 06:00", DATED_FILE_TEMPLATE, **email_settings),
        run(
            2,
            "2025-01-06 06:00",
            DATED_FILE_TEMPLATE,
            **email_settings | {"send_excel_file": "1"},
        ),
        run(
            3,
            "2025-01-06 06:00",
            DATED_FILE_TEMPLATE,
            **email_settings | {"emails_cc": " , "},
        ),
        run(4, "2025-01-07 06:00", DATED_FILE_TEMPLATE, **email_settings),
    ]
    files = [
        make_debt_file(h, f"2025-01-06 0{h}:00", f"1|1|A|0.0{h}|cargo") for h in (5, 8)
    ]
    opening_items = [make_opening_item(1, "A", None, 100), (2, 2, 1, "A", None, 20)]
    for extra_runs in (
        [],
        [run(5, "2025-01-06 09:00", DATED_FILE_TEMPLATE, **email_settings)],
    ):
        data_dir = inputs(
            runs + extra_runs, files, saldo_inicial=opening_items, **ONE_DEBTOR
        )
        outbox_df = balance_summary.balance_summary_outbox(spark, data_dir, out_dir)

    headers = ("", "a@x.example,A@x.example", "", "RESUMEN DE SALDOS AL 6.01")
    assert to_sorted_rows(outbox_df) == [(1, *headers, 2, 125), (5, *headers, 2, 128)]
    first_message = spark.read.parquet(f"{out_dir}/outbox").filter("run_id = 1").first()
    assert Path(first_message.attachment).read_text().splitlines() == [
        "balance_date,cod_sistema,n_movements,charged_cents,paid_cents,"
        "net_without_account,net_without_person,balance_cents",
        "2025-01-06,1,1,5,0,0,0,105",
        "2025-01-06,2,0,0,0,0,0,20",
    ]
