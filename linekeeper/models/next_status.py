"""Predict a service's next reported status with a variable-order Markov chain."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    max_by,
    sqrt,
    struct,
    when,
)

from linekeeper.functions.values import total
from linekeeper.models import DEFAULT_CUTOFF
from linekeeper.operators.delta import latest_daily_reports, key_history_window
from linekeeper.sources.scratch import materialise
from linekeeper.sources.tables import DataDir, Tables

# Margin, in standard errors, that a second-order prediction needs to override the first-order one.
EVIDENCE_THRESHOLD = 2.5

_NO_REPORT = -1


def next_status_model(
    spark: SparkSession, data_dir: DataDir, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on reports before ``cutoff`` and predict the rest from their preceding statuses.

    Predicts the most frequent successor of the last status, unless the last two statuses together
    significantly favour a different one.
    """
    reports = latest_daily_reports(
        Tables(spark, data_dir).delta.dropna(subset="cod_estado")
    )
    examples = materialise(
        reports.select(
            "line_id",
            "file_date",
            lag("cod_estado", 2, _NO_REPORT)
            .over(key_history_window())
            .alias("earlier_estado"),
            lag("cod_estado").over(key_history_window()).alias("previous_estado"),
            col("cod_estado").alias("actual_estado"),
        ).dropna(subset="previous_estado")
    )
    history_cols = ["earlier_estado", "previous_estado"]
    is_train = col("file_date") < cutoff
    counts = materialise(
        examples.filter(is_train)
        .groupBy(*history_cols, "actual_estado")
        .agg(count("*").alias("n"))
    )
    global_mode = _successor_counts(counts).agg(_most_frequent_successor()).scalar()
    first_order = (
        _successor_counts(counts, "previous_estado")
        .groupBy("previous_estado")
        .agg(_most_frequent_successor().alias("after_one"))
    )
    n_top = F.max("n")
    n_baseline = total("n", col("actual_estado") == col("after_one"))
    is_significant = n_top - n_baseline > EVIDENCE_THRESHOLD * sqrt(n_top + n_baseline)
    second_order = (
        counts.join(first_order, "previous_estado")
        .groupBy(*history_cols)
        .agg(when(is_significant, _most_frequent_successor()).alias("after_two"))
    )
    # Safe to broadcast: valid statuses are 0 to 255, so the tables have at most 256 and 257 * 256
    # rows.
    return (
        examples.filter(~is_train)
        .join(broadcast(second_order), history_cols, "left")
        .join(broadcast(first_order), "previous_estado", "left")
        .select(
            "line_id",
            "previous_estado",
            "actual_estado",
            coalesce("after_two", "after_one", global_mode).alias("predicted_estado"),
        )
    )


def _successor_counts(counts: DataFrame, *history_cols: str) -> DataFrame:
    return counts.groupBy(*history_cols, "actual_estado").agg(F.sum("n").alias("n"))


def _most_frequent_successor() -> Column:
    """Return an aggregate for the most frequent successor, breaking ties by lowest status code."""
    return max_by("actual_estado", struct("n", -col("actual_estado")))
