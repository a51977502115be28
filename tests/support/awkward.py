"""Generate random edge-case tables that conform to the declared schemas.

All values, including the corrupted lines and archives, are synthetic. They are drawn from small
pools so that duplicates, ties, key collisions and near matches are common.
"""

from datetime import date, datetime, time, timedelta
from itertools import product
from random import Random

from tests.support.tables import MOVEMENT_KINDS, make_archive

FIRST_DAY = date(2024, 12, 20)
SYSTEMS = [1, 1, 1, 200, 9]
CLIENTS = [100_000_000, 100_000_000, 2, 3, 4, 3_000_000_000]
ACCOUNTS = ["A", "A  ", "a", "Ñ123456789", "", "01"]
SERVICES = ["1", "1 ", "2", "123456789012", "😀"]
STATUSES = [10, 20, 21, 22, 24, 25, 30, 30, 40, 200, None]
PERSONS = [*range(100, 108), 100, 100, None]
NUMBERS = [
    *(
        "9123456",
        "9123457",
        "912345",
        "91234567",
        "9123465",
        "91😀3456",
        "9999999",
        "99999999",
    ),
    *(
        "09123456",
        " 9123456",
        "123456789012345",
        "1234567890123456",
        "S/N",
        "s/n",
        "",
        "0",
    ),
]
PHONE_FORMATS = [
    "{}",
    "{}",
    "0{}",
    "#{}",
    "  {}  ",
    "00{}",
    "0 {}",
    "{}\t",
    "{}\u00a0",
    " #{}  ",
]
NOTES = ["llamó", "", "  padded  ", 'said "no"', "two\nlines", "a|b\r\n", "😀", None]
TEMPLATES = [
    "TRAN_DEUDA_$$$.zip, MASTER_SERVICIO_DELTA_$$$.txt",
    "MASTER_SERVICIO_DELTA_$$$.zip",
    "MASTER_SERVICIO_DELTA_$$$.txt",
    "\tMASTER_SERVICIO_DELTA_$$$.txt\r\n,, MASTER_SERVICIO_DELTA_$$$.zip ,",
    "MASTER_SERVICIO_DELTA_$$$.txt,MASTER_SERVICIO_DELTA_$$$.zip,MASTER_SERVICIO_DELTA_$$$.txt",
    "sub/MASTER_SERVICIO_DELTA_.zip.zip, AVISO_$$$_$$$.txt",
]
# Intentionally malformed. These lines and the debt lines below are synthetic.
BAD_LINES = [
    *(
        "1|2|A|1",
        "1|2|A|1|10|",
        "1;2;A;1;10",
        "256|2|A|1|10",
        "1|2147483648|A|1|10",
        " ",
    ),
    *(
        "1|2|A|1|256",
        "+1|2|A|1|10",
        "1| 2|A|1|10",
        "1|2|A|1|10 ",
        "1|2|A|1|²",
        "1|2|A|1|10\r\r",
    ),
    *(
        "1|2|12345678901|1|10",
        "1|2|A|1234567890123|10",
        "1|99999999999999999999|A|1|10",
    ),
]
DEBT_LINES = [
    *(
        "1|2|A|10.50|cargo   ",
        "1 |02 |A |3.00 |abono",
        "1|3|01|0.05|interés",
        "9|7|Z|2.50|cargo",
    ),
    *("1|100000000|a|7.25|abono", "200|4|A|999999999.99|depósito", "1|3|01|0.00|abono"),
    *(
        "1|2|A|1.005|cargo",
        "1|2|A||cargo",
        "1|2|A|4.00|ajuste",
        "fin",
        "1|2| |1.00|cargo",
    ),
    *(
        "1|2|A|-2.50|cargo",
        "1|2|A|3|abono",
        "1|2|A|1000000000.00|cargo",
        "256|2|A|1.00|cargo",
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    debtors = [993623, 988348, -5, 0, *range(1, 45)]
    return {
        "moroso": [(993623, 107), (988348, 101), *_generate_debtors(rng, debtors[2:])],
        "detalle_moroso": _records(rng, debtors),
        "master_cliente": [
            _pick_from_pools(rng, SYSTEMS, CLIENTS, PERSONS) for _ in range(24)
        ],
        "master_cuenta": [
            _pick_from_pools(rng, SYSTEMS, CLIENTS, ACCOUNTS) for _ in range(70)
        ],
        "master_servicio": _services(rng),
        "master_servicio_delta": _generate_reports(rng),
        "core_sistema": [(1,), (200,), (6,)],
        "core_estado_servicio": [(code,) for code in (10, 20, 21, 22, 25, 30, 40, 60)],
        "luna_control": [(101,), (101,), (None,), (555,)],
        "gestion": _generate_actions(rng, debtors),
        "partner_files": _files(rng),
        "load_runs": [
            _generate_run(rng, run_id) for run_id in rng.sample(range(999), 200)
        ],
        "saldo_inicial": _generate_opening_items(rng),
        "core_movimiento": MOVEMENT_KINDS,
    }


def _pick_from_pools(rng: Random, *pools: list) -> tuple:
    return tuple(rng.choice(pool) for pool in pools)


def _random_day(rng: Random, num_days: int) -> date:
    return FIRST_DAY + timedelta(rng.randrange(num_days))


def _random_timestamp(rng: Random, day: date) -> datetime:
    days, hours, minutes = _pick_from_pools(
        rng, [0, 0, 0, 0, 0, 1, 5, -1], [0, 12, 23], [0, 0, 30, 59]
    )
    micros = rng.choice([0, 0, 0, 1, 999_999, 59_999_999])
    offset = timedelta(days, hours=hours, minutes=minutes, microseconds=micros)
    return datetime.combine(day, time()) + offset


def _generate_debtors(rng: Random, ids: list[int]) -> list[tuple]:
    shared_persons = [person for person in PERSONS if person != 107]
    return [(id_, rng.choice(shared_persons) if id_ < 16 else 500 + id_) for id_ in ids]


def _records(rng: Random, debtors: list[int]) -> list[tuple]:
    def format_phone(number: str) -> str:
        return rng.choice(PHONE_FORMATS).format(number)

    debtor_pool = [*debtors[:20], 1, 1, 1, 777, None]
    rows = [
        (rng.choice(debtor_pool), format_phone(rng.choice(NUMBERS))) for _ in range(300)
    ]
    rows += [(rng.choice(debtor_pool), None) for _ in range(5)]
    rows += [
        (id_, f"5550{id_ + offset:03d}") for id_ in range(20, 40) for offset in (0, 1)
    ]
    rows += [(id_, "1111111") for id_ in range(20, 41)]
    states = [*range(1, 11), None]
    record_types = [1, 1, 1, 1, 1, 2, None]
    return [
        (id_, *row, rng.choice(states), rng.choice(record_types) if id_ < 305 else 1)
        for id_, row in enumerate(rows)
    ]


def _services(rng: Random) -> list[tuple]:
    keys = sorted(set(product(SYSTEMS, CLIENTS, ACCOUNTS, SERVICES)))
    phones = [*NUMBERS, "9123456  ", "  ", "7000001", None]
    return [
        (*key, *_pick_from_pools(rng, [*STATUSES, 300, -1], phones))
        for key in rng.sample(keys, 220)
    ]


def _generate_reports(rng: Random) -> list[tuple]:
    hot_keys = [
        _pick_from_pools(rng, [1], CLIENTS, ACCOUNTS, SERVICES) for _ in range(6)
    ]
    invalid_values = [
        [None, -1, 256],
        [None, -7],
        [None, "12345678901"],
        [None, "1234567890123"],
        [-1, 256],
    ]
    rows = []
    for line_id in rng.sample(range(-50, 5000), 700):
        random_key = _pick_from_pools(rng, SYSTEMS, CLIENTS, ACCOUNTS, SERVICES)
        key = rng.choice([rng.choice(hot_keys), random_key, random_key])
        fields = [*key, rng.choice(STATUSES)]
        while rng.random() < 0.1:
            index = rng.randrange(5)
            fields[index] = rng.choice(invalid_values[index])
        day = FIRST_DAY + timedelta(rng.choice([*range(9), *range(11, 24), 20, 20, 20]))
        rows.append((line_id, day, _random_timestamp(rng, day), *fields))
    return rows


def _generate_actions(rng: Random, debtors: list[int]) -> list[tuple]:
    rows = []
    for id_gestion in rng.sample(range(5000), 400):
        day = rng.choice([_random_day(rng, 20), _random_day(rng, 20), date(2025, 1, 3)])
        debtor = rng.choice([*debtors[:8], 1, 1, 1, 22, 36, 777, None])
        row = (
            id_gestion,
            *_pick_from_pools(rng, [15, 15, 15, 3, None], [day] * 9 + [None]),
            _random_timestamp(rng, day),
            debtor,
            *_pick_from_pools(
                rng, [*range(60), 9999, None], [True, False, False, None], NOTES
            ),
        )
        rows += [row] * rng.choice([1, 1, 1, 1, 2, 7])
    return rng.sample(rows, len(rows))


def _generate_opening_items(rng: Random) -> list[tuple]:
    days = [None, *(FIRST_DAY - timedelta(age) for age in range(-25, 80))]
    amounts = [None, 0, 500, 500, -500, -120, 9_000, 5_000_000_000]
    return [
        (id_, *_pick_from_pools(rng, SYSTEMS, CLIENTS, ACCOUNTS, days, amounts))
        for id_ in range(400)
    ]


def _generate_delta_text(rng: Random) -> bytes:
    keys = list(
        product(
            ["1", "001"], ["2", "100000000"], ["A", "Ñ123456789  ", " "], ["1", "2"]
        )
    )
    sampled_keys = rng.sample(
        keys[:12] if rng.random() < 0.8 else keys, rng.randrange(7)
    )
    lines = [
        "|".join([*key, rng.choice(["10", "020", "30", "255", ""])])
        for key in sampled_keys
    ]
    lines += rng.sample(BAD_LINES, rng.choice([0, 0, 0, 1, 3, 10, 11]))
    lines += rng.choice([[]] * 9 + [[""], ["", ""], ['1|2|"A|\x85|10'], ["1||A|1|10"]])
    rng.shuffle(lines)
    line_ending = rng.choice(["\n", "\r\n"])
    return (line_ending.join(lines) + rng.choice(["", line_ending])).encode("latin-1")


def _generate_archive(rng: Random, name: str, text: bytes) -> bytes:
    member = name.rpartition("/")[2].removesuffix(".zip") + ".txt"
    valid_zip = make_archive((member, text))
    edge_cases = [
        make_archive(
            ("old/", b""),
            (member, b"shadowed"),
            (f"old/{member}", text),
            ("x.zip", valid_zip),
        ),
        make_archive((member, b"shadowed"), (member, text)),
        make_archive(("other.txt", text)),
        make_archive((member, text), ("b.txt", b"intact"), method=0).replace(
            b"intact", b"broken"
        ),
        make_archive(),
        valid_zip[:-9],
        b"",
    ]
    return valid_zip if rng.random() < 0.7 else rng.choice(edge_cases)


def _files(rng: Random) -> list[tuple]:
    templates = sorted(
        {item.strip() for items in TEMPLATES for item in items.split(",")} - {""}
    )
    rows = []
    for folder, offset, template in product(
        ["/in/", "/TRAN_DEUDA/"], range(8), templates
    ):
        day = FIRST_DAY + timedelta(offset)
        name = template.replace("$$$", f"{day:%d%m}")
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 2, 3])):
            debt_text = "\n".join(
                rng.choices(DEBT_LINES, k=rng.choice([0, 9, 9, 300, 300]))
            )
            text = (
                debt_text.encode("latin-1")
                if "DEUDA" in name
                else _generate_delta_text(rng)
            )
            content = (
                _generate_archive(rng, name, text) if name.endswith(".zip") else text
            )
            uploaded_at = _random_timestamp(rng, day - timedelta(rng.choice([0, 0, 1])))
            rows.append((folder + name, uploaded_at, content))
    for suffix, (path, mtime, content) in zip(
        [".part", ".ZIP", " "], rows, strict=False
    ):
        rows += [
            (path + suffix, mtime + timedelta(2), content),
            (suffix, mtime, b"no folder"),
        ]
    ids = iter(rng.sample(range(5000), len(rows)))
    return [
        (next(ids), path, mtime, len(content), content) for path, mtime, content in rows
    ]


def _generate_run(rng: Random, run_id: int) -> tuple:
    day = rng.choice([_random_day(rng, 8)] * 9 + [_random_day(rng, 18)])
    start = _random_timestamp(rng, day)
    stage_timestamps, timestamp = [], start
    for _ in range(5):
        timestamp += timedelta(seconds=rng.choice([0, 1, 2.5, 7, 61.000001, -3, 4000]))
        stage_timestamps.append(rng.choice([timestamp] * 9 + [None]))
    paths = [
        "/in/TRAN_DEUDA_1.zip",
        "/in/MASTER_SERVICIO_1",
        "/TRAN_DEUDA/MASTER_SERVICIO",
        "x",
    ]
    polls = [
        _pick_from_pools(
            rng,
            [*paths, None],
            [_random_timestamp(rng, day), start, None],
            [True, False, None],
        )
        for _ in range(rng.randrange(6))
    ]
    # These email addresses are synthetic.
    addresses = [
        "a@x.example, Á@x.example,a@x.example",
        " ,\t",
        "",
        "no address\r\n",
        None,
    ]
    settings = _pick_from_pools(
        rng,
        [
            "/in",
            "/in",
            "/in/",
            "/in/",
            "/TRAN_DEUDA",
            "/TRAN_DEUDA/",
            "/in//",
            "",
            None,
        ],
        ["C:\\load", "C:\\load\\", " ", None],
        [*TEMPLATES * 3, *TEMPLATES[:1] * 4, " , ", None],
        ["5", " +07\n", "-2147483648", "2147483648", "3e5", "1.0", "", "٣", None],
        ["True", "\tFALSE ", "1", "yes", "t", "falſe", "", None],
        *[addresses] * 3,
        [polls, polls, [*polls, None], None],
    )
    messages = ["disk full", " two\nlines", "", None]
    error = _pick_from_pools(rng, [None, None, _random_timestamp(rng, day)], messages)
    return run_id, day, start, *settings, *stage_timestamps, *error
