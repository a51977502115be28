"""Sessionise collection actions per debtor using an inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    floor,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from linekeeper.functions.times import add_seconds, date_of, seconds_between
from linekeeper.operators.joins import join_split

SESSION_GAP_MINUTES = 30


def contact_sessions(
    actions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return one row per debtor and session. ``actions`` must already be deduplicated.

    Actions are grouped into time buckets as wide as the gap, so a bucket never contains two
    sessions. Sessions are built from one summary row per bucket, which avoids sending all of a
    debtor's actions to a single task.
    """
    gap_seconds = gap_minutes * 60
    bucket_key = ["moroso", "slot"]
    bucketed = actions.withColumn("slot", _time_bucket(gap_seconds))
    debtor_window = Window.partitionBy("moroso").orderBy("slot")
    idle_seconds = seconds_between(lag("slot_last").over(debtor_window), "slot_first")
    session_starts = (
        bucketed.groupBy(*bucket_key)
        .agg(
            F.min("recorded_at").alias("slot_first"),
            F.max("recorded_at").alias("slot_last"),
        )
        .withColumn(
            "opens_at",
            when(
                idle_seconds.isNull() | (idle_seconds > gap_seconds), col("slot_first")
            ),
        )
        .select(*bucket_key, F.max("opens_at").over(debtor_window).alias("first_at"))
    )
    return (
        join_split(bucketed, session_starts, bucket_key)
        .groupBy("moroso", "first_at")
        .agg(
            F.max("recorded_at").alias("last_at"),
            count("*").alias("n_actions"),
            count_distinct("id_detalle").alias("n_records"),
            (count_if("contacto") > 0).alias("reached"),
        )
    )


def session_merge_intervals(
    actions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return the intervals in which another action would share a session with ``actions``.

    There is at most one interval per debtor and time bucket.
    """
    gap_seconds = gap_minutes * 60
    return (
        actions.groupBy("moroso", _time_bucket(gap_seconds).alias("slot"))
        .agg(
            add_seconds(F.min("recorded_at"), lit(-gap_seconds)).alias("first_at"),
            add_seconds(F.max("recorded_at"), lit(gap_seconds)).alias("last_at"),
        )
        .drop("slot")
    )


def explode_intervals_by_day(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per ``day`` from ``first_at`` through ``last_at``."""
    return intervals.withColumn(
        "day", explode(sequence(date_of("first_at"), date_of("last_at")))
    )


def filter_overlapping(
    df: DataFrame, intervals: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    """Keep rows whose time range overlaps an interval for the same debtor and ``day``."""
    intervals_agg = collect_set(struct("first_at", "last_at")).alias("spans")
    daily_intervals = (
        explode_intervals_by_day(intervals).groupBy("moroso", "day").agg(intervals_agg)
    )

    def overlaps(interval: Column) -> Column:
        return (interval["first_at"] <= col(end_column)) & (
            col(start_column) <= interval["last_at"]
        )

    return (
        join_split(df, daily_intervals, ["moroso", "day"])
        .filter(exists("spans", overlaps))
        .drop("spans")
    )


def _time_bucket(gap_seconds: int) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return floor(seconds_between(epoch, "recorded_at") / gap_seconds).cast("bigint")
