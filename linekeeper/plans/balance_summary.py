"""Build the daily debt balance summary and queue it for delivery to recipients."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    desc,
    explode,
    lit,
    struct,
    to_csv,
    when,
)

from linekeeper.functions.values import list_items, parse_flag, total
from linekeeper.operators.booking import movement_measures, read_movements_since
from linekeeper.operators.candidates import client_owners, trim_account
from linekeeper.operators.intake import Intake
from linekeeper.operators.joins import flag_matching, join_split
from linekeeper.plans.debts import write_debt_ledger
from linekeeper.sources.logs import (
    append_new,
    collect_distinct_days,
    filter_new_rows,
    read_log,
)
from linekeeper.sources.report_files import file_size_agg, write_named_files
from linekeeper.sources.schemas import ACCOUNT_KEY, ADDRESS_LISTS, CLIENT_KEY
from linekeeper.sources.scratch import materialise
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import Store, Version

# Date format patterns, applied to the run date, for the subject line and attachment file name.
# Recipients identify the summary by its subject.
SUBJECT = "'RESUMEN DE SALDOS AL' d.MM"
ATTACHMENT_NAME = "'saldos_'yyyyMMdd'.csv'"


def debt_balance_summary(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Compute movements and the closing balance per billing system and run date.

    First updates the ledger in ``out_dir`` the same way as ``load_debt_transactions``, so the two
    jobs stay consistent and can share that directory. Net changes with no matching account or
    person are reported separately because they cannot be collected. Publishes ``balance_summary``
    with the ledger and returns it.
    """
    tables = Tables(spark, data_dir)
    with Store(spark, out_dir).new_version() as version:
        write_debt_ledger(version, tables)
        return version.write("balance_summary", _build_summary(version, tables))


def balance_summary_outbox(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Queue the daily balance summary for each loaded run that requests it and has recipients.

    Refreshes :func:`debt_balance_summary`, writes one CSV file per day under ``attachments``, and
    appends one message per run to ``outbox``, referencing its file. Queued messages and their
    attachments are immutable. This job does not send anything. Returns the outbox.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    outbox_path = f"{store.root}/outbox"
    summary = debt_balance_summary(spark, data_dir, store.root)
    attachments_dir = f"{store.root}/attachments/{store.latest().folder}"

    recipient_columns = {
        f"{name}_list": concat_ws(",", list_items(c))
        for name, c in ADDRESS_LISTS.items()
    }
    requesting_runs = tables.runs.withColumns(recipient_columns).filter(
        parse_flag("send_excel_file") & (concat(*recipient_columns) != "")
    )
    pending_runs = materialise(
        filter_new_rows(
            requesting_runs.select("run_id", "run_date", *recipient_columns),
            outbox_path,
            ["run_id"],
            "run_date",
        )
    )
    loaded_runs = Intake(
        tables.runs.join(pending_runs, "run_id", "left_semi"), tables.files
    ).loaded_runs
    totals = summary.groupBy(col("balance_date").alias("run_date")).agg(
        count("*").alias("n_systems"), F.sum("balance_cents").alias("balance_cents")
    )
    ready_runs = join_split(
        pending_runs.join(loaded_runs, "run_id", "left_semi"),
        totals,
        ["run_date"],
        "left",
    )
    file_name = date_format("run_date", ATTACHMENT_NAME)
    messages = materialise(
        ready_runs.fillna(0).select(
            "run_id",
            *recipient_columns,
            date_format("run_date", SUBJECT).alias("subject"),
            "n_systems",
            "balance_cents",
            concat(lit(f"{attachments_dir}/"), file_name).alias("attachment"),
            "run_date",
        )
    )
    _write_attachments(summary, messages.select("run_date").distinct(), attachments_dir)
    append_new(messages, outbox_path, ["run_id"], day="run_date")
    return read_log(spark, outbox_path, messages.schema).drop("attachment", "run_date")


def _build_summary(ledger: Version, tables: Tables) -> DataFrame:
    """Derive closing balances backwards from the current balances.

    This avoids reading movements from before the earliest run date.
    """
    run_dates = collect_distinct_days(tables.runs, "run_date")
    movements = read_movements_since(ledger, min(run_dates, default=None))
    movements = flag_matching(
        movements, trim_account(tables.accounts), ACCOUNT_KEY, "has_account"
    )
    movements = flag_matching(
        movements, client_owners(tables.clients), CLIENT_KEY, "has_person"
    )
    measures = movement_measures() | {
        "net_without_account": when(~col("has_account"), col("value_cents")),
        "net_without_person": when(~col("has_person"), col("value_cents")),
    }
    daily_totals = movements.groupBy("cod_sistema", "day").agg(
        *(total(measure).alias(name) for name, measure in measures.items())
    )
    date_spine = (
        ledger.read("debt_balances")
        .groupBy("cod_sistema")
        .agg(F.sum("balance_cents").alias("current"))
        .withColumn("day", explode(lit(run_dates).cast("array<date>")))
    )
    later_days_window = Window.partitionBy("cod_sistema").orderBy(desc("day"))
    later_days_window = later_days_window.rowsBetween(Window.unboundedPreceding, -1)
    later_net_change = F.sum(col("charged_cents") - col("paid_cents")).over(
        later_days_window
    )
    closing_balance = col("current") - coalesce(later_net_change, lit(0))
    return (
        date_spine.join(daily_totals, ["cod_sistema", "day"], "full")
        .withColumns({"balance_date": col("day"), "balance_cents": closing_balance})
        .dropna(subset="current")
        .select("balance_date", "cod_sistema", *measures, "balance_cents")
        .fillna(0)
    )


def _write_attachments(
    summary: DataFrame, run_dates: DataFrame, attachments_dir: str
) -> None:
    """Write one CSV file per ``run_date`` with a header and that date's summary rows."""
    run_dates = run_dates.withColumnRenamed("run_date", "balance_date")
    header = run_dates.withColumn("line", lit(",".join(summary.columns)))
    data_rows = summary.withColumn("line", to_csv(struct("*"))).join(
        run_dates, "balance_date"
    )
    lines = materialise(
        header.unionByName(data_rows, allowMissingColumns=True).withColumn(
            "file_name", date_format("balance_date", ATTACHMENT_NAME)
        )
    )
    # The header has a null cod_sistema, so it sorts first.
    write_named_files(
        lines.groupBy("file_name").agg(file_size_agg()),
        lines,
        "cod_sistema",
        [attachments_dir],
    )
