"""Debt jobs: book the partner's daily debt files and analyse account balances.

Amounts are in cents. See :mod:`linekeeper.operators.booking` for which files are booked.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, datediff, least, lit, when

from linekeeper.functions.paths import is_debt_file
from linekeeper.functions.values import first_matching_label, total
from linekeeper.operators.booking import (
    book_debts,
    booked_movements,
    parse_debt_lines,
    read_movements_since,
    selected_debt_files,
    with_booked_flag,
    with_usable_flag,
)
from linekeeper.operators.candidates import client_owners, trim_account
from linekeeper.operators.cascade import with_person_code
from linekeeper.operators.inputs import expected_files, select_file_versions
from linekeeper.operators.joins import flag_matching, join_split
from linekeeper.operators.latest import latest_by
from linekeeper.operators.running import join_as_of
from linekeeper.rules import PARTNER_CREDITOR
from linekeeper.sources.quarantine import append_quarantine
from linekeeper.sources.schemas import ACCOUNT_KEY, CLIENT_KEY
from linekeeper.sources.scratch import materialise
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import Draft, Store

# Aging buckets for unpaid debt with their maximum age in days, plus the bucket for all other debt.
AGING_BUCKETS = {"cents_0_30": 30, "cents_31_60": 60, "cents_61_90": 90}
OLDEST_AGING_BUCKET = "cents_over_90"


def load_debt_transactions(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Apply each debt file selected by a ready run to the account balances exactly once.

    The first call starts from the opening balances, and later calls resume from ``out_dir``.
    Reloading a booked file is a no-op, and a correction supersedes the original file. Publishes
    ``debt_balances``, the ``debt_files`` ledger and the new files' ``debt_movements``, and appends
    rejected lines to ``quarantine``. Returns the balances.
    """
    with Store(spark, out_dir).new_version() as version:
        write_debt_ledger(version, Tables(spark, data_dir))
    return version.read("debt_balances")


def write_debt_ledger(version: Draft, tables: Tables) -> None:
    """Write the output of :func:`load_debt_transactions` to a draft that the caller publishes."""
    selected_files = materialise(select_file_versions(tables.runs, tables.files))
    lines = book_debts(version, version.store.latest(), selected_files, tables)
    append_quarantine(version.store.root, lines, selected_files)


def reconcile_debt_files(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the booking outcome, line counts and net amount of every delivered debt file.

    An unbooked file is unusable, replaced by a newer version, not fetched although a run expected
    its path, or unexpected. ``path_booked`` distinguishes a harmless redelivery from amounts that
    are missing from the ledger.
    """
    tables = Tables(spark, data_dir)
    files = tables.files.filter(is_debt_file("path"))
    lines = parse_debt_lines(files, tables.movement_kinds)
    selected_files = selected_debt_files(
        select_file_versions(tables.runs, tables.files)
    )
    ledger = materialise(
        with_booked_flag(materialise(with_usable_flag(selected_files, lines)))
    )
    is_ok = col("verdict") == "ok"
    is_data_line = col("line_no") > 0
    file_stats = lines.groupBy("file_id").agg(
        bool_or(~is_data_line).alias("unusable"),
        count_if(is_ok).alias("n_movements"),
        count_if(is_data_line & ~is_ok).alias("n_rejected"),
        total("value_cents", is_ok).alias("net_cents"),
    )

    deliveries = files.select("file_id", col("path").alias("remote_path"))
    deliveries = flag_matching(
        deliveries, expected_files(tables.runs), ["remote_path"], "expected"
    )
    deliveries = flag_matching(
        deliveries, ledger.filter("booked"), ["remote_path"], "path_booked"
    )
    outcome = first_matching_label(
        {
            "unusable": col("unusable"),
            "booked": col("booked"),
            "replaced": ~col("booked"),
            "not_fetched": col("expected"),
        },
        otherwise="unexpected",
    )
    return (
        deliveries.join(ledger.select("file_id", "booked", "day"), "file_id", "left")
        .join(file_stats, "file_id", "left")
        .select(
            "file_id",
            outcome.alias("outcome"),
            when(col("booked"), col("day")).alias("booked_day"),
            "path_booked",
            "n_movements",
            "n_rejected",
            "net_cents",
        )
        .fillna(0)
    )


def debt_aging(
    spark: SparkSession, data_dir: DataDir, *, books_dir: str | None = None
) -> DataFrame:
    """Split each account's outstanding balance into aging buckets as of the latest run date.

    Payments and credits are applied oldest debt first (FIFO), starting with undated debt. Undated
    debt falls in the oldest bucket. Movements are read from the ledger in ``books_dir``, which has
    more history than the delivered files. Without it, they are recomputed from those files.
    """
    tables = Tables(spark, data_dir)
    as_of_date = lit(tables.runs.agg(F.max("run_date")).first()[0]).cast("date")
    movements = _movements(tables, books_dir)
    opening_items = trim_account(tables.opening_items).select(
        *ACCOUNT_KEY, "fecha_origen", "saldo_cents"
    )
    amount = col("value_cents")
    daily_totals = (
        movements.select(*ACCOUNT_KEY, "day", amount)
        .union(opening_items)
        .groupBy(*ACCOUNT_KEY, "day")
        .agg(
            total(amount, amount > 0).alias("debt"),
            total(-amount, amount < 0).alias("credit"),
        )
    )
    # Each window partition has at most one row per day, regardless of the account's entry count.
    account_window = Window.partitionBy(ACCOUNT_KEY)
    cumulative_unpaid = F.sum("debt").over(account_window.orderBy("day")) - F.sum(
        "credit"
    ).over(account_window)
    age_days = datediff(as_of_date, "day")
    bucket = first_matching_label(
        {name: age_days <= max_age for name, max_age in AGING_BUCKETS.items()},
        OLDEST_AGING_BUCKET,
    )
    return (
        daily_totals.withColumn("unpaid", least("debt", cumulative_unpaid))
        .filter(col("unpaid") > 0)
        .groupBy(ACCOUNT_KEY)
        .agg(
            F.sum("unpaid").alias("balance_cents"),
            *(
                total("unpaid", bucket == name).alias(name)
                for name in (*AGING_BUCKETS, OLDEST_AGING_BUCKET)
            ),
            F.min("day").alias("oldest_unpaid"),
        )
    )


def attribute_payments(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    creditor: int = PARTNER_CREDITOR,
    window_days: int = 30,
    books_dir: str | None = None,
) -> DataFrame:
    """Attribute each booked payment to the last successful contact with any of the payer's debtors.

    The contact must be for ``creditor`` and at most ``window_days`` before the payment. Payments
    without one have null attribution columns. See :func:`debt_aging` for ``books_dir``.
    """
    tables = Tables(spark, data_dir)
    payments = _movements(tables, books_dir).filter(col("value_cents") < 0)
    contacts = tables.actions.filter(
        col("contacto") & (col("gestion_cliente") == creditor)
    )
    order_cols = ["fecha_gestion", "id_gestion"]
    client_day_key = [*CLIENT_KEY, "day"]
    # Deduplicate both sides to one row per key and day first, to avoid join fan-out.
    daily_contacts = latest_by(
        with_person_code(
            contacts.select(*order_cols, "moroso"), tables.debtors, "inner"
        ),
        ["cod_luna", "fecha_gestion"],
        ["id_gestion"],
    )
    last_contacts = join_as_of(
        join_split(
            payments.select(client_day_key).distinct(),
            client_owners(tables.clients),
            CLIENT_KEY,
        ),
        daily_contacts,
        ["cod_luna"],
        probe_time="day",
        event_time="fecha_gestion",
        ranking=[*order_cols, "moroso"],
    ).withColumn("days_after", datediff("day", "fecha_gestion"))
    attributions = latest_by(
        last_contacts.filter(col("days_after") <= window_days),
        client_day_key,
        order_cols,
    )
    return join_split(payments, attributions, client_day_key, "left").select(
        "file_id",
        "line_no",
        col("day").alias("paid_on"),
        F.abs("value_cents").alias("paid_cents"),
        "id_gestion",
        "moroso",
        "days_after",
    )


def _movements(tables: Tables, books_dir: str | None) -> DataFrame:
    if not books_dir:
        return booked_movements(select_file_versions(tables.runs, tables.files), tables)
    if latest_version := Store(tables.spark, books_dir).latest():
        return read_movements_since(latest_version, None)
    raise FileNotFoundError(f"No debt books have been published in {books_dir}")
