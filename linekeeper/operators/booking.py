"""Book debt files: select the effective version of each delivery and apply it to the balances.

Every debt file selected by a ready run is a candidate, even if the run's other files fail to load.
Its date is that of the earliest run that selects it. Only the latest readable candidate for each
path is booked, so retries, resends and corrections are never double-counted.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    datediff,
    expr,
    greatest,
    isnull,
    lit,
    when,
)

from linekeeper.functions.paths import is_debt_file
from linekeeper.functions.times import is_in_date_range
from linekeeper.functions.values import any_null, first_matching_label, total
from linekeeper.operators.candidates import trim_account
from linekeeper.operators.file_contents import prefilter_files
from linekeeper.operators.inputs import VERSION_ORDER
from linekeeper.operators.joins import flag_matching, join_split, semi_join
from linekeeper.operators.running import with_previous_row
from linekeeper.sources.deliveries import read_payload_lines
from linekeeper.sources.layouts import DEBT_LAYOUT, parse_lines
from linekeeper.sources.schemas import ACCOUNT_KEY
from linekeeper.sources.scratch import materialise
from linekeeper.sources.tables import Tables
from linekeeper.sources.versions import Draft, Version

# File names omit the year. A version at least this many days after the previous one is treated as
# next year's file, not a correction.
FILE_NAME_REUSE_DAYS = 183

_FILE_VERSION_KEY = ["remote_path", *VERSION_ORDER]
_MEASURE_COLUMNS = [
    "n_items",
    "opening_cents",
    "n_movements",
    "charged_cents",
    "paid_cents",
]


def parse_debt_lines(files: DataFrame, movement_kinds: DataFrame) -> DataFrame:
    """Parse each nonempty line into a ``verdict`` plus, for movements, account and ``value_cents``.

    The verdict is ok, malformed or unknown_movement; only rejected rows keep the raw ``line``. An
    unusable archive produces line 0 with the verdict unreadable.
    """
    parsed = parse_lines(read_payload_lines(files), DEBT_LAYOUT, padded=True)
    parse_status = first_matching_label(
        {
            "unreadable": col("line").isNull(),
            "malformed": any_null(field.name for field in DEBT_LAYOUT),
            "unknown_movement": col("signo").isNull(),
        },
        otherwise="ok",
    )
    return materialise(
        join_split(parsed, movement_kinds, ["movimiento"], "left").select(
            "file_id",
            "line_no",
            parse_status.alias("verdict"),
            *ACCOUNT_KEY,
            (col("amount_cents") * col("signo")).alias("value_cents"),
            when(parse_status != "ok", col("line")).alias("line"),
        )
    )


def selected_debt_files(picks: DataFrame) -> DataFrame:
    """Return the distinct debt files in ``picks``, with their earliest run date as ``day``."""
    debt_files = picks.filter(is_debt_file("remote_path"))
    return debt_files.groupBy(_FILE_VERSION_KEY).agg(F.min("run_date").alias("day"))


def with_usable_flag(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a ``usable`` flag to each file, based on its :func:`parse_debt_lines` output."""
    flagged = flag_matching(
        files, lines.filter(col("line_no") == 0), ["file_id"], "usable"
    )
    return flagged.withColumn("usable", ~col("usable"))


def with_booked_flag(files: DataFrame) -> DataFrame:
    """Add a ``booked`` flag, true for usable files not superseded by another usable version."""
    file_history = with_previous_row(
        files.filter("usable"), ["remote_path"], VERSION_ORDER, "day"
    )
    is_correction = datediff("day", "previous.day") < FILE_NAME_REUSE_DAYS
    superseded = file_history.filter(is_correction).select("previous.file_id")
    flagged = flag_matching(files, superseded, ["file_id"], "replaced")
    return flagged.withColumn("booked", col("usable") & ~col("replaced")).drop(
        "replaced"
    )


def booked_movements(picks: DataFrame, tables: Tables) -> DataFrame:
    """Return the movements a full rebuild from ``picks`` would book, each with its ``day``."""
    files = materialise(selected_debt_files(picks))
    lines = parse_debt_lines(
        prefilter_files(tables.files, files), tables.movement_kinds
    )
    booked = with_booked_flag(materialise(with_usable_flag(files, lines))).filter(
        "booked"
    )
    return join_split(
        _movements(lines), materialise(booked.select("file_id", "day")), ["file_id"]
    )


def book_debts(
    version: Draft, previous: Version | None, picks: DataFrame, tables: Tables
) -> DataFrame:
    """Book debt files incrementally on top of ``previous``, or the opening balances if it is None.

    Writes ``debt_files`` (the ledger of all files ever selected), ``debt_movements`` (movements
    from files new to the ledger) and ``debt_balances``. Only new files are read. A booked file
    superseded by a correction is reversed using its stored movements, so it no longer needs to be
    in the input. Returns the :func:`parse_debt_lines` output for the new files.
    """
    files = selected_debt_files(picks)
    if previous:
        files = (
            files.unionByName(previous.read("debt_files"), allowMissingColumns=True)
            .groupBy(_FILE_VERSION_KEY)
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("day", "usable", "stored_in", "booked")
                )
            )
        )
    else:
        files = files.withColumns(
            {"stored_in": lit(None).cast("int"), "booked": lit(False)}
        )
    files = materialise(
        files.fillna({"booked": False}).withColumnRenamed("booked", "was_booked")
    )
    new_files = files.filter(isnull("stored_in")).drop("usable")
    lines = parse_debt_lines(
        prefilter_files(tables.files, new_files), tables.movement_kinds
    )
    ingested = with_usable_flag(new_files, lines).withColumn(
        "stored_in", lit(version.number)
    )
    all_files = ingested.unionByName(
        files.dropna(subset="stored_in"), allowMissingColumns=True
    )
    lines = semi_join(lines, new_files, ["file_id"])
    ledger, _ = version.write_all(
        debt_files=with_booked_flag(materialise(all_files)),
        debt_movements=_movements(lines),
    )

    changed_files = ledger.filter(col("booked") != col("was_booked"))
    sign = when(col("booked"), 1).otherwise(-1)
    entries = read_stored_movements(version, changed_files).select(
        *ACCOUNT_KEY,
        *(
            (sign * measure).alias(name)
            for name, measure in movement_measures().items()
        ),
    )
    prior_balances = (
        previous.read("debt_balances") if previous else _opening_entries(tables)
    )
    balances = (
        prior_balances.unionByName(entries, allowMissingColumns=True)
        .groupBy(ACCOUNT_KEY)
        .agg(*(total(name).alias(name) for name in _MEASURE_COLUMNS))
        .filter(col("n_items") + col("n_movements") > 0)
        .withColumn("balance_cents", expr("opening_cents + charged_cents - paid_cents"))
    )
    version.write("debt_balances", balances)
    return lines


def read_movements_since(version: Version, day: date | None) -> DataFrame:
    """Read a version's booked movements and their dates from ``day`` onwards, or all if None."""
    recent_files = version.read("debt_files").filter(
        col("booked") & is_in_date_range("day", day, None)
    )
    return read_stored_movements(version, recent_files)


def read_stored_movements(version: Version, files: DataFrame) -> DataFrame:
    """Read movements for the given ledger files, scanning only the versions that store them."""
    version_numbers = files.agg(collect_set("stored_in")).first()[0]
    source_versions = [
        version,
        *(version.store.version(n) for n in version_numbers if n != version.number),
    ]
    movements = reduce(
        DataFrame.union, (source.read("debt_movements") for source in source_versions)
    )
    return join_split(movements, files.select("file_id", "day", "booked"), ["file_id"])


def movement_measures() -> dict[str, Column]:
    """Return per-movement expressions for the movement count, cents charged and cents paid."""
    return {
        "n_movements": lit(1),
        "charged_cents": greatest(col("value_cents"), lit(0)),
        "paid_cents": greatest(-col("value_cents"), lit(0)),
    }


def _movements(lines: DataFrame) -> DataFrame:
    return lines.filter(col("verdict") == "ok").drop("verdict", "line")


def _opening_entries(tables: Tables) -> DataFrame:
    measures = lit(1).alias("n_items"), col("saldo_cents").alias("opening_cents")
    return trim_account(tables.opening_items).select(*ACCOUNT_KEY, *measures)
