"""Jobs that track service status changes over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    map_from_entries,
    max_by,
    median,
    struct,
    try_element_at,
    unix_date,
    when,
)

from linekeeper.functions.values import is_distinct_from, total
from linekeeper.operators.delta import (
    MATCH_KEY,
    latest_daily_reports,
    is_valid,
    status_periods,
    with_previous_report,
)
from linekeeper.operators.services import status_flows, status_transitions
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import Store


def service_status_history(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of service statuses for point-in-time lookups.

    Late-arriving reports are ordered by their effective date. Publishes ``status_history``.
    """
    periods = status_periods(Tables(spark, data_dir).delta).drop(
        "key_hash", "next_estado"
    )
    with Store(spark, out_dir).new_version() as version:
        return version.write("status_history", periods)


def service_status_transitions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the frequency of each status transition and the days spent in the prior status."""
    # Durations are whole days, so the exact median keeps one counter per distinct value, not row.
    duration_days = datediff("valid_to", "valid_from")
    total_from_status = F.sum("n_moves").over(Window.partitionBy("from_estado"))
    return (
        status_periods(Tables(spark, data_dir).delta)
        .dropna(subset="valid_to")
        .groupBy(
            col("cod_estado").alias("from_estado"),
            col("next_estado").alias("to_estado"),
        )
        .agg(
            count("*").alias("n_moves"),
            avg(duration_days).alias("mean_days"),
            median(duration_days).alias("median_days"),
        )
        .select(
            "from_estado",
            "to_estado",
            "n_moves",
            (col("n_moves") / total_from_status).alias("move_share"),
            "mean_days",
            "median_days",
        )
    )


def flapping_services(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    window_days: int = 14,
    least_changes: int = 4
) -> DataFrame:
    """Find services with frequent status changes in a sliding window, and their peak window."""
    reports = with_previous_report(latest_daily_reports(Tables(spark, data_dir).delta))
    changes = reports.filter(
        ~col("is_first") & is_distinct_from("cod_estado", "previous_estado")
    )
    epoch_day = unix_date("file_date")
    lookahead = (
        Window.partitionBy(*MATCH_KEY)
        .orderBy(epoch_day)
        .rangeBetween(0, window_days - 1)
    )
    return (
        changes.withColumn("in_window", count("*").over(lookahead))
        .groupBy(*MATCH_KEY)
        .agg(
            F.max("in_window").alias("peak_changes"),
            max_by("file_date", struct("in_window", -epoch_day)).alias("window_start"),
            count("*").alias("n_changes"),
        )
        .filter(col("peak_changes") >= least_changes)
        .drop("key_hash")
    )


def daily_status_census(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return daily service counts per status, with the number that entered and left it.

    Adds a running sum of transitions to the stored counts, to avoid exploding services by day.
    """
    tables = Tables(spark, data_dir)
    flow = col("flow")
    daily_flows = (
        status_flows(status_transitions(tables.services, tables.delta))
        .groupBy("cod_estado", "file_date")
        .agg(count_if(flow > 0).alias("n_entered"), count_if(flow < 0).alias("n_left"))
    )
    initial_counts = tables.services.groupBy("cod_estado").agg(
        count("*").alias("n_stored")
    )
    map_entry = when(
        col("file_date").isNotNull(), struct("file_date", struct("n_entered", "n_left"))
    )
    file_dates = tables.delta.filter(is_valid()).agg(collect_set("file_date")).scalar()
    daily_counts = (
        daily_flows.unionByName(initial_counts, allowMissingColumns=True)
        .groupBy("cod_estado")
        .agg(
            total("n_stored").alias("n_stored"),
            map_from_entries(collect_list(map_entry)).alias("traffic"),
        )
        .withColumn("days", file_dates)
        .withColumn("file_date", explode("days"))
        .withColumn("traffic", try_element_at("traffic", "file_date"))
        .select("file_date", "cod_estado", "n_stored", "traffic.*")
        .fillna(0, subset=["n_entered", "n_left"])
    )
    running_window = Window.partitionBy("cod_estado").orderBy("file_date")
    balance = col("n_stored") + F.sum(col("n_entered") - col("n_left")).over(
        running_window
    )
    return daily_counts.select(
        "file_date", "cod_estado", balance.alias("n_services"), "n_entered", "n_left"
    ).filter((col("n_services") > 0) | (col("n_left") > 0))
