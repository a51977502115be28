"""Pure-Python reference implementations of jobs that SQL cannot express, mostly due to ZIP extraction.

Each public method is named after its job and computes that job's expected rows with simple loops.
"""

import io
import math
import re
import statistics
import zipfile
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from fractions import Fraction
from functools import cached_property
from itertools import groupby, pairwise

from tests.support.tables import read_table

STAGE_TIMESTAMP_COLUMNS = [
    "download_start",
    "download_end",
    "sql1_start",
    "sql1_end",
    "sql2_end",
]
EXCLUDED_DEBTORS = {993623, 988348, 1244113, 1170435}


def days_between(first: date, last: date) -> list[date]:
    return [first + timedelta(offset) for offset in range((last - first).days + 1)]


def items(text: str | None) -> list[str]:
    return [item for raw in (text or "").split(",") if (item := raw.strip(" \t\r\n"))]


def unzip(content: bytes) -> dict[str, bytes] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            entries = [entry for entry in archive.infolist() if not entry.is_dir()]
            return {
                entry.filename.split("/")[-1]: archive.read(entry) for entry in entries
            }
    except zipfile.BadZipFile:
        return None


def get_file_name(file) -> str:
    return file.path.split("/")[-1]


def payload(file) -> bytes | None:
    if not file.path.endswith(".zip"):
        return file.content
    return (unzip(file.content) or {}).get(get_file_name(file)[:-4] + ".txt")


def numbered_lines(text: bytes | None) -> list[tuple[int, str]]:
    lines = (
        line.removesuffix("\r") for line in (text or b"").decode("latin-1").split("\n")
    )
    return [(line_no, line) for line_no, line in enumerate(lines, start=1) if line]


def is_delta(file) -> bool:
    return bool(
        re.fullmatch(r"MASTER_SERVICIO_DELTA_.*\.(txt|zip)", get_file_name(file))
    )


def parse_delta_line(line: str) -> tuple | None:
    match = re.fullmatch(
        r"([0-9]*)\|([0-9]*)\|([^|]{0,10} *)\|([^|]{0,12} *)\|([0-9]*)", line
    )
    if not match:
        return None
    system, client, status = (int(match[i]) if match[i] else None for i in (1, 2, 5))
    if max(system or 0, status or 0) > 255 or (client or 0) >= 2**31:
        return None
    return (
        system,
        client,
        *(match[i].rstrip(" ") if match[i] else None for i in (3, 4)),
        status,
    )


def parse_delta_file(file) -> list[tuple]:
    """Return (line_no, verdict, five fields) for each line of a delta file, or [] for other files."""
    lines = numbered_lines(payload(file)) if is_delta(file) else []
    parsed = {line_no: parse_delta_line(line) for line_no, line in lines}
    key_counts = Counter(fields[:4] for fields in parsed.values() if fields)
    rows = []
    for line_no, fields in parsed.items():
        if fields is None:
            rows.append((line_no, "malformed", *[None] * 5))
        elif None in fields[:4]:
            rows.append((line_no, "null_key", *fields))
        else:
            rows.append(
                (
                    line_no,
                    "duplicate_key" if key_counts[fields[:4]] > 1 else "ok",
                    *fields,
                )
            )
    return rows


def valid_statuses_by_key(file) -> dict[tuple, int | None]:
    return {line[2:6]: line[6] for line in parse_delta_file(file) if line[1] == "ok"}


def is_debt(file) -> bool:
    return "TRAN_DEUDA" in get_file_name(file)


def debt_totals(amounts: list[int]) -> tuple[int, int, int]:
    return (
        len(amounts),
        sum(max(v, 0) for v in amounts),
        sum(max(-v, 0) for v in amounts),
    )


def get_service_key(row) -> tuple:
    return *account_of(row), row.cod_servicio.rstrip(" ")


def account_of(row) -> tuple:
    return row.cod_sistema, row.cod_cliente, row.cod_cuenta.rstrip(" ")


def normalise_phone(record) -> str | None:
    if record.tipo_detalle != 1 or record.descripcion is None:
        return None
    phone = record.descripcion.strip(" ")
    return phone[1:16].rstrip(" ") if phone.startswith(("0", "#")) else phone


def get_file_kind(name: str) -> str | None:
    if "TRAN_DEUDA" in name:
        return "debt"
    return "service" if "MASTER_SERVICIO" in name else None


def format_time_12h(timestamp: datetime | None) -> str | None:
    return timestamp and f"{timestamp:%I:%M:%S} {'AM' if timestamp.hour < 12 else 'PM'}"


class BruteForce:
    def __init__(self, data_dir: str) -> None:
        self._data_dir = data_dir
        self._files = sorted(
            self._table("partner_files"), key=lambda f: (f.mtime, f.file_id)
        )
        self._runs = sorted(
            self._table("load_runs"), key=lambda r: (r.started_at, r.run_id)
        )
        self._services = self._table("master_servicio")
        self._records = self._table("detalle_moroso")
        self._person_of = {
            debtor.moroso: debtor.cod_luna for debtor in self._table("moroso")
        }
        self._signs = {
            kind.movimiento: kind.signo for kind in self._table("core_movimiento")
        }
        self._versions = defaultdict(list)
        for file in self._files:
            self._versions[file.path].append(file)
        for run in self._runs:
            run.names = self._expected(run)
            run.files = self._picks(run)
            run.outcome = self._outcome(run)

    def read_zipped_files(self) -> Iterator[tuple]:
        for file in (file for file in self._files if file.path.endswith(".zip")):
            members = unzip(file.content)
            if members is None:
                yield file.file_id, "", 0, None, False
            for name, text in (members or {}).items():
                yield from (
                    (file.file_id, name, *line, True) for line in numbered_lines(text)
                )

    def read_service_delta(self) -> list[tuple]:
        return [
            (file.file_id, *line)
            for file in self._files
            for line in parse_delta_file(file)
        ]

    def stream_file_ingest(self) -> Iterator[tuple]:
        for *_, latest_file in self._versions.values():
            for line_no, verdict, *fields in parse_delta_file(latest_file):
                if verdict == "ok":
                    yield latest_file.path, line_no, latest_file.file_id, *fields

    def redelivery_differences(self) -> Iterator[tuple]:
        for versions in self._versions.values():
            for previous, current in pairwise(filter(is_delta, versions)):
                old = valid_statuses_by_key(previous)
                new = valid_statuses_by_key(current)
                n_common = len(old.keys() & new.keys())
                n_unchanged = len(old.items() & new.items())
                counts = (
                    len(new) - n_common,
                    len(old) - n_common,
                    n_common - n_unchanged,
                    n_unchanged,
                )
                yield current.file_id, previous.file_id, *counts

    def fetch_daily_files(self) -> Iterator[tuple]:
        fetched_mtimes = defaultdict(list)
        for run in self._runs:
            for position, file in enumerate(run.files, start=1):
                downloaded = all(
                    mtime < file.mtime for mtime in fetched_mtimes[file.path]
                )
                text = payload(file)
                size = None if text is None else len(text)
                name = run.names[position - 1]
                yield run.run_id, position, name, file.file_id, file.mtime, downloaded, size
            for file in run.files:
                fetched_mtimes[file.path].append(file.mtime)

    def stage_daily_files(self) -> Iterator[tuple]:
        for run in self._runs:
            files = {
                file.file_id: file for file in run.files if run.outcome == "loaded"
            }
            verdict_counts = Counter(
                line[1] for file in files.values() for line in parse_delta_file(file)
            )
            yield run.run_id, run.outcome, verdict_counts["ok"], verdict_counts[
                "malformed"
            ]

    def feed_gaps(self) -> Iterator[tuple]:
        runs_by_dir = defaultdict(list)
        for run in self._runs:
            if run.remote_dir is not None:
                runs_by_dir[run.remote_dir.removesuffix("/")].append(run)
        for remote_dir, runs in runs_by_dir.items():
            dates = [run.run_date for run in runs]
            loaded_dates = {run.run_date for run in runs if run.outcome == "loaded"}
            date_range = days_between(min(dates), max(dates))
            for is_loaded, (*days,) in groupby(date_range, loaded_dates.__contains__):
                if not is_loaded:
                    yield remote_dir, days[0], days[-1], len(days), sum(
                        day in days for day in dates
                    )

    def silent_load_failures(self) -> Iterator[tuple]:
        def get_load_key(run) -> tuple:
            return run.remote_dir and run.remote_dir.removesuffix("/"), run.run_date

        loaded_keys = {
            get_load_key(run) for run in self._runs if run.outcome == "loaded"
        }
        for run in self._runs:
            if run.outcome != "loaded" and run.sql2_end and not run.error_at:
                yield run.run_id, *get_load_key(run), run.outcome, get_load_key(
                    run
                ) in loaded_keys

    def daily_load_restart(self) -> Iterator[tuple]:
        for service in self._services:
            updates = self._touches[get_service_key(service)]
            status, run_id = updates[-1] if updates else (service.cod_estado, None)
            yield *list(vars(service).values())[:4], status, run_id, len(updates)

    def daily_load(self) -> Iterator[tuple]:
        initial_states = [record.tipo_estado for record in self._records]
        states = self._after_passes(
            initial_states, [row[4] for row in self.daily_load_restart()]
        )
        for record, state in zip(self._records, states, strict=True):
            yield record.id_detalle, record.moroso, record.descripcion, record.tipo_estado, state

    def whole_day_cycle(self) -> Iterator[tuple]:
        statuses = [service.cod_estado for service in self._services]
        states = [record.tipo_estado for record in self._records]
        loaded_runs = [run for run in self._runs if run.outcome == "loaded"]
        for day in sorted({run.run_date for run in loaded_runs}):
            files = (
                file for run in loaded_runs if run.run_date == day for file in run.files
            )
            updates = {
                key: status
                for file in files
                for key, status in valid_statuses_by_key(file).items()
            }
            statuses = [
                updates.get(get_service_key(s), old)
                for s, old in zip(self._services, statuses)
            ]
            states = self._after_passes(states, statuses)
        for (
            *account,
            _,
            opening_balance,
            _,
            _,
            _,
            balance,
        ) in self.load_debt_transactions():
            yield "account", *account, None, None, opening_balance, balance
        for service, status in zip(self._services, statuses, strict=True):
            yield "service", *list(vars(service).values())[
                :4
            ], None, service.cod_estado, status
        for record, state in zip(self._records, states, strict=True):
            yield "record", None, None, None, None, record.id_detalle, record.tipo_estado, state

    def load_audit(self) -> Iterator[tuple]:
        for run in self._runs:
            timestamps = [getattr(run, name) for name in STAGE_TIMESTAMP_COLUMNS]
            if None in timestamps or None in map(payload, run.files):
                continue
            start, end, *update_times = (ts.replace(microsecond=0) for ts in timestamps)
            elapsed = int((end - start).total_seconds())
            sizes = [len(payload(file)) for file in run.files]
            for i, size in enumerate(sizes):
                download = (None, None, None)
                update = (None, None, None)
                if sum(sizes):
                    share = Fraction(size, sum(sizes))
                    offset = timedelta(seconds=elapsed * sum(sizes[:i]) // sum(sizes))
                    download = (
                        float(share),
                        round(elapsed * share),
                        format_time_12h(start + offset),
                    )
                if kind := get_file_kind(run.names[i]):
                    update_start, update_end = (
                        update_times[:2] if kind == "debt" else update_times[1:]
                    )
                    polls = [p for p in run.polls or () if p and all(p.values())]
                    poll_times = [
                        poll["polled_at"]
                        for poll in polls
                        if get_file_kind(poll["path"]) == kind
                    ]
                    secs = (update_end - update_start).total_seconds()
                    update = (
                        format_time_12h(update_start),
                        secs,
                        format_time_12h(max(poll_times, default=None)),
                    )
                yield run.run_id, i + 1, run.names[
                    i
                ], *download, f"{size // 1024:,}", *update

    def load_summary_outbox(self) -> Iterator[tuple]:
        lines_by_run = defaultdict(list)
        for (
            run_id,
            _,
            name,
            _,
            secs,
            start,
            size,
            applied_at,
            apply_secs,
            seen_at,
        ) in self.load_audit():
            parts = [
                f"{name}: {size} KB",
                seen_at and f"seen at {seen_at}",
                start and f"fetched in {secs} s from {start}",
                applied_at and f"applied in {apply_secs:.0f} s from {applied_at}",
            ]
            lines_by_run[run_id].append(", ".join(filter(None, parts)))
        for run in self._runs:
            addresses = map(items, (run.emails_to, run.emails_cc, run.emails_bcc))
            recipients = list(map(", ".join, addresses))
            if lines_by_run[run.run_id] and any(recipients):
                subject = f"CARGA DE ARCHIVOS AL {run.run_date:%d.%m}"
                yield run.run_id, *recipients, subject, "\n".join(
                    lines_by_run[run.run_id]
                )

    def load_duration_model(self) -> Iterator[tuple]:
        loads = [
            (
                run.run_id,
                sum(len(payload(file)) for file in run.files),
                (run.sql2_end - run.download_start).total_seconds(),
            )
            for run in self._runs
            if run.files and None not in map(payload, run.files)
            if run.sql2_end and run.download_start and run.sql2_end > run.download_start
        ]
        sizes = [load[1] for load in loads]
        durations = [load[2] for load in loads]
        if len(set(sizes)) > 1:
            slope, intercept = statistics.linear_regression(sizes, durations)
        else:
            slope = 0
            intercept = statistics.fmean(durations or [0])
        for run_id, size, secs in loads:
            expected_secs = intercept + slope * size
            yield run_id, size, secs, expected_secs, secs > 1.5 * expected_secs

    def load_debt_transactions(self) -> Iterator[tuple]:
        for account, (opening_items, movements) in self._accounts.items():
            opening_balance = sum(cents for _, cents in opening_items)
            amounts = [cents for _, cents in movements]
            yield *account, len(opening_items), opening_balance, *debt_totals(
                amounts
            ), opening_balance + sum(amounts)

    def debt_balance_summary(self) -> Iterator[tuple]:
        known_accounts = set(map(account_of, self._table("master_cuenta")))
        for system in {account[0] for account in self._accounts}:
            ledgers = {
                account: e
                for account, e in self._accounts.items()
                if account[0] == system
            }
            opening_balance = sum(
                cents
                for opening_items, _ in ledgers.values()
                for _, cents in opening_items
            )
            movements = [
                (account, *entry)
                for account, (_, entries) in ledgers.items()
                for entry in entries
            ]
            for run_date in {run.run_date for run in self._runs}:
                daily_movements = [
                    (account, cents)
                    for account, day, cents in movements
                    if day == run_date
                ]
                yield (
                    run_date,
                    system,
                    *debt_totals([cents for _, cents in daily_movements]),
                    sum(
                        cents
                        for account, cents in daily_movements
                        if account not in known_accounts
                    ),
                    sum(
                        cents
                        for account, cents in daily_movements
                        if not self._persons[account[:2]]
                    ),
                    opening_balance
                    + sum(cents for _, day, cents in movements if day <= run_date),
                )

    def balance_summary_outbox(self) -> Iterator[tuple]:
        summary = list(self.debt_balance_summary())
        for run in self._runs:
            recipients = list(
                map(
                    ",".join, map(items, (run.emails_to, run.emails_cc, run.emails_bcc))
                )
            )
            send_enabled = (run.send_excel_file or "").strip(
                " \t\r\n"
            ).lower() == "true"
            if run.outcome == "loaded" and send_enabled and any(recipients):
                balances = [row[-1] for row in summary if row[0] == run.run_date]
                subject = f"RESUMEN DE SALDOS AL {run.run_date.day}.{run.run_date:%m}"
                yield run.run_id, *recipients, subject, len(balances), sum(balances)

    def reconcile_debt_files(self) -> Iterator[tuple]:
        selected_ids = {file.file_id for run in self._runs for file in run.files}
        expected_paths = {path for run in self._runs for path in self._paths(run)}
        for file in filter(is_debt, self._files):
            booked_file, day = self._booked.get(file.path, (None, None))
            outcomes = {
                "unusable": payload(file) is None,
                "booked": booked_file is file,
                "replaced": file.file_id in selected_ids,
                "not_fetched": file.path in expected_paths,
                "unexpected": True,
            }
            amounts = [cents for *_, cents in self._movements(file)]
            metrics = (
                len(amounts),
                len(numbered_lines(payload(file))) - len(amounts),
                sum(amounts),
            )
            outcome = next(filter(outcomes.get, outcomes))
            yield file.file_id, outcome, day if booked_file is file else None, bool(
                booked_file
            ), *metrics

    def debt_aging(self) -> Iterator[tuple]:
        as_of_date = max((run.run_date for run in self._runs), default=None)
        for account, (opening_items, movements) in self._accounts.items():
            credit = -sum(min(cents, 0) for _, cents in opening_items + movements)
            buckets, unpaid_dates = [0, 0, 0, 0], []
            for day, cents in sorted(
                opening_items + movements, key=lambda entry: entry[0] or date.min
            ):
                paid = min(credit, max(cents, 0))
                credit -= paid
                if cents > paid:
                    age = (as_of_date - day).days if as_of_date and day else math.inf
                    buckets[sum(age > limit for limit in (30, 60, 90))] += cents - paid
                    unpaid_dates.append(day)
            if unpaid_dates:
                yield *account, sum(buckets), *buckets, min(
                    filter(None, unpaid_dates), default=None
                )

    def collection_worklist(self) -> Iterator[tuple]:
        statuses = self._statuses_by_pair(
            [service.cod_estado for service in self._services]
        )
        person_by_debtor = {
            d: person
            for d, person in self._person_of.items()
            if d not in EXCLUDED_DEBTORS
        }
        contact_dates = defaultdict(list)
        leads = defaultdict(list)
        for action in self._table("gestion"):
            if action.contacto and action.fecha_gestion:
                contact_dates[action.id_detalle].append(action.fecha_gestion)
        for record in self._records:
            phone, person = normalise_phone(record), person_by_debtor.get(record.moroso)
            if len(phone or "") >= 7:
                rank = bool(statuses[person, phone]), max(
                    contact_dates[record.id_detalle], default=None
                )
                leads[person].append((*rank, record.id_detalle, record.moroso, phone))
        debtor_persons = set(person_by_debtor.values())
        for *account, balance, _, _, _, _, oldest_date in self.debt_aging():
            persons = self._persons[account[0], account[1]]
            candidates = [lead for person in persons for lead in leads[person]]
            checks = {
                "no_person": persons,
                "no_debtor": persons & debtor_persons,
                "no_phone": candidates,
            }
            blocked_reason = next(
                (name for name, found in checks.items() if not found), None
            )
            best_lead = max(
                candidates,
                key=lambda x: (x[0], x[1] or date.min, x[2]),
                default=[None] * 5,
            )
            yield *account, balance, oldest_date, blocked_reason, *best_lead

    def attribute_payments(self) -> Iterator[tuple]:
        contacts = defaultdict(list)
        for action in self._table("gestion"):
            if (
                action.gestion_cliente == 15
                and action.contacto
                and action.fecha_gestion
            ):
                entry = action.fecha_gestion, action.id_gestion, action.moroso
                contacts[self._person_of.get(action.moroso)].append(entry)
        for file, day in self._booked.values():
            for line_no, account, cents in self._movements(file):
                if cents < 0:
                    candidates = (
                        c
                        for person in self._persons[account[:2]]
                        for c in contacts[person]
                    )
                    contacts_in_window = (
                        c for c in candidates if 0 <= (day - c[0]).days <= 30
                    )
                    contact_date, *action = max(contacts_in_window, default=[None] * 3)
                    yield file.file_id, line_no, day, -cents, *action, contact_date and (
                        day - contact_date
                    ).days

    def status_forecast(self) -> Iterator[tuple]:
        reports = sorted(
            self._table("master_servicio_delta"), key=lambda row: row.line_id
        )
        daily_statuses = {
            (get_service_key(row), row.file_date): row.cod_estado
            for row in reports
            if None
            not in (row.cod_sistema, row.cod_cliente, row.cod_cuenta, row.cod_servicio)
            if 0 <= row.cod_sistema <= 255 and 0 <= (row.cod_estado or 0) <= 255
            if len(get_service_key(row)[2]) <= 10 and len(get_service_key(row)[3]) <= 12
        }
        dates = {day for _, day in daily_statuses}
        date_range = days_between(min(dates), max(dates)) if dates else []
        transitions, counts = defaultdict(Counter), Counter()
        for service in self._services:
            key, status = get_service_key(service), service.cod_estado
            for day in date_range:
                previous_status, status = status, daily_statuses.get((key, day), status)
                transitions[previous_status][status] += 1
            counts[status] += 1
        transitions = {
            status: transitions[status] or Counter([status])
            for status in {*transitions, *counts}
        }
        for days_ahead in range(1, 31):
            counts = {
                dst: math.fsum(
                    counts[src] * outgoing[dst] / outgoing.total()
                    for src, outgoing in transitions.items()
                )
                for dst in transitions
            }
            yield from ((days_ahead, status, count) for status, count in counts.items())

    def _table(self, name: str) -> list:
        return read_table(self._data_dir, name)

    @staticmethod
    def _expected(run) -> list[str]:
        templates = [] if run.remote_dir is None else items(run.remote_files)
        return [
            template.replace("$$$", f"{run.run_date:%d%m}") for template in templates
        ]

    @staticmethod
    def _paths(run) -> list[str]:
        return [f"{run.remote_dir.removesuffix('/')}/{name}" for name in run.names]

    def _picks(self, run) -> list:
        candidates = [self._versions.get(path) for path in self._paths(run)]
        if not all(
            versions and versions[0].mtime.date() <= run.run_date
            for versions in candidates
        ):
            return []
        ready_at = max(
            [run.started_at, *(versions[0].mtime for versions in candidates)]
        )
        return [
            [file for file in versions if file.mtime <= ready_at][-1]
            for versions in candidates
        ]

    @staticmethod
    def _outcome(run) -> str:
        verdict_counts = [
            Counter(line[1] for line in parse_delta_file(file)) for file in run.files
        ]
        checks = {
            "no_settings": not run.names,
            "missing_input": not run.files,
            "bad_archive": None in map(payload, run.files),
            "bad_key": any(
                count["null_key"] or count["duplicate_key"] for count in verdict_counts
            ),
            "too_many_errors": any(count["malformed"] > 10 for count in verdict_counts),
        }
        return next((outcome for outcome, failed in checks.items() if failed), "loaded")

    def _movements(self, file) -> Iterator[tuple[int, tuple, int]]:
        pattern = r"([0-9]+) *\|([0-9]+) *\|([^|]{0,9}[^| ]) *\|([0-9]{1,9})\.([0-9]{2}) *\|(.*?) *"
        for line_no, line in numbered_lines(payload(file)):
            if (match := re.fullmatch(pattern, line)) and match[6] in self._signs:
                account = int(match[1]), int(match[2]), match[3]
                if account[0] <= 255 and account[1] < 2**31:
                    yield line_no, account, int(match[4] + match[5]) * self._signs[
                        match[6]
                    ]

    @cached_property
    def _booked(self) -> dict[str, tuple]:
        """Map each path to its booked file and date. Assumes test tables span less than six months."""
        candidates = [
            (f, run.run_date) for run in self._runs for f in filter(is_debt, run.files)
        ]
        candidates.sort(
            key=lambda entry: (entry[0].mtime, entry[0].file_id, -entry[1].toordinal())
        )
        return {
            file.path: (file, day)
            for file, day in candidates
            if payload(file) is not None
        }

    @cached_property
    def _accounts(self) -> dict[tuple, tuple[list, list]]:
        """Map each account to its opening items and booked movements, as (day, cents) tuples."""
        accounts = defaultdict(lambda: ([], []))
        for item in self._table("saldo_inicial"):
            accounts[account_of(item)][0].append(
                (item.fecha_origen, item.saldo_cents or 0)
            )
        for file, day in self._booked.values():
            for _, account, cents in self._movements(file):
                accounts[account][1].append((day, cents))
        return accounts

    @cached_property
    def _touches(self) -> dict[tuple, list[tuple]]:
        updates_by_key = defaultdict(list)
        for run in sorted(self._runs, key=lambda run: run.run_date):
            if run.outcome == "loaded":
                statuses = {
                    key: s
                    for file in run.files
                    for key, s in valid_statuses_by_key(file).items()
                }
                for key, status in statuses.items():
                    updates_by_key[key].append((status, run.run_id))
        return updates_by_key

    @cached_property
    def _persons(self) -> dict[tuple, set[int]]:
        persons = defaultdict(set)
        for client in self._table("master_cliente"):
            persons[client.cod_sistema, client.cod_cliente] |= {client.cod_luna} - {
                None
            }
        return persons

    def _after_passes(self, states: list, service_statuses: list) -> list:
        statuses = self._statuses_by_pair(service_statuses)
        updated_states = []
        for record, state in zip(self._records, states, strict=True):
            if state is not None:
                matched_statuses = statuses[
                    self._person_of.get(record.moroso), normalise_phone(record)
                ]
                state = 7 if matched_statuses & {20, 22, 23, 24, 25} else state
                state = 8 if 30 in matched_statuses and state not in (2, 10) else state
                state = (
                    6 if matched_statuses & {10, 21} and state not in (2, 3) else state
                )
            updated_states.append(state)
        return updated_states

    def _statuses_by_pair(self, service_statuses: list) -> dict[tuple, set[int]]:
        eligible_persons = {
            person
            for debtor, person in self._person_of.items()
            if debtor not in EXCLUDED_DEBTORS
        }
        accounts = set(map(account_of, self._table("master_cuenta")))
        systems = {row.cod_sistema for row in self._table("core_sistema")}
        valid_statuses = {row.cod_estado for row in self._table("core_estado_servicio")}
        valid_statuses &= {10, 20, 21, 22, 23, 24, 25, 30}
        statuses = defaultdict(set)
        for service, status in zip(self._services, service_statuses, strict=True):
            has_valid_refs = (
                service.cod_sistema in systems and account_of(service) in accounts
            )
            if (
                has_valid_refs
                and status in valid_statuses
                and service.telefono is not None
            ):
                for person in (
                    self._persons[service.cod_sistema, service.cod_cliente]
                    & eligible_persons
                ):
                    statuses[person, service.telefono.rstrip(" ")].add(status)
        return statuses
