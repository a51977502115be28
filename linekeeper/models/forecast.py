"""Forecast service counts per status with a Markov chain, using observed daily transition rates.

Spark aggregates the services and the feed into transition rates. Valid reports can only lead to the
feed's 257 statuses (0 to 255, or null), so the part of the chain that needs matrix powers stays
small at any data volume. Other stored statuses only have outflows, so Spark computes their decay
in closed form.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    transform,
)

from linekeeper.functions.values import total
from linekeeper.operators.delta import is_valid
from linekeeper.operators.services import status_transitions
from linekeeper.sources.scratch import materialise
from linekeeper.sources.tables import DataDir, Tables

_SCHEMA = pa.schema(
    {
        "days_ahead": pa.int32(),
        "cod_estado": pa.int64(),
        "expected_services": pa.float64(),
    }
)


def status_forecast(
    spark: SparkSession, data_dir: DataDir, *, horizon: int = 30
) -> DataFrame:
    """Project the number of services per status for each of the next ``horizon`` days."""
    tables = Tables(spark, data_dir)
    valid_reports = tables.delta.filter(is_valid())
    first_day, last_day = valid_reports.agg(
        F.min("file_date"), F.max("file_date")
    ).first()
    statuses = materialise(_compute_transition_rates(tables, first_day, last_day))

    outflow_only = statuses.filter(~col("is_entered")).withColumn(
        "days_ahead", explode(sequence(lit(1), lit(horizon)))
    )
    inflows = (
        outflow_only.select("*", inline("exits"))
        .groupBy("days_ahead", "to_estado")
        .agg(F.sum(_expected_remaining(col("days_ahead") - 1) * col("rate")))
    )
    markov_forecast = _project_markov_chain(
        statuses.filter("is_entered"), inflows, horizon
    )
    decay_forecast = outflow_only.select(
        "days_ahead", "cod_estado", _expected_remaining(col("days_ahead"))
    )
    return spark.createDataFrame(markov_forecast).union(decay_forecast)


def _compute_transition_rates(
    tables: Tables, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Return each status's service count on the last day and its daily stay and exit rates.

    Exposure is measured in service-days (``steps``). A transition moves the service's remaining
    days from the old status to the new one, which avoids generating a row per day.
    """
    end_date = lit(last_day).cast("date")
    n_days = (last_day - first_day).days + 1 if last_day else 0
    initial_counts = tables.services.groupBy("cod_estado").agg(
        count("*").alias("services"), (count("*") * n_days).alias("steps")
    )
    transitions = materialise(
        status_transitions(tables.services, tables.delta)
        .groupBy("from_estado", "to_estado")
        .agg(
            count("*").alias("moves"),
            F.sum(datediff(end_date, "file_date")).alias("steps"),
        )
    )
    inflows = transitions.select(
        col("to_estado").alias("cod_estado"),
        col("moves").alias("services"),
        "steps",
        lit(True).alias("is_entered"),
    )
    outflows = transitions.select(
        col("from_estado").alias("cod_estado"),
        (-col("moves")).alias("services"),
        (-col("steps")).alias("steps"),
        struct("to_estado", "moves").alias("exit"),
    )
    totals = (
        initial_counts.unionByName(inflows, allowMissingColumns=True)
        .unionByName(outflows, allowMissingColumns=True)
        .groupBy("cod_estado")
        .agg(
            F.sum("services").alias("services"),
            F.sum("steps").alias("steps"),
            (count("is_entered") > 0).alias("is_entered"),
            total("exit.moves").alias("departures"),
            collect_list("exit").alias("exits"),
        )
    )
    service_days = greatest("steps", lit(1))

    def with_rate(transition: Column) -> Column:
        return transition.withField(
            "rate", transition["moves"] / service_days
        ).dropFields("moves")

    return totals.select(
        "cod_estado",
        "services",
        "is_entered",
        (1 - col("departures") / service_days).alias("stay_rate"),
        transform("exits", with_rate).alias("exits"),
    )


def _expected_remaining(days: Column) -> Column:
    return col("services") * F.pow("stay_rate", days)


def _project_markov_chain(
    target_statuses: DataFrame, inflows: DataFrame, horizon: int
) -> pa.Table:
    """Iterate the Markov chain on the driver over the statuses with inflows (at most 257)."""
    statuses = target_statuses.collect()
    status_index = {status.cod_estado: i for i, status in enumerate(statuses)}
    transition_matrix = np.diag([status.stay_rate for status in statuses])
    for i, status in enumerate(statuses):
        for to_estado, rate in status.exits:
            transition_matrix[i, status_index[to_estado]] = rate
    daily_inflows = np.zeros((horizon + 1, len(statuses)))
    for days_ahead, to_estado, services in inflows.collect():
        daily_inflows[days_ahead, status_index[to_estado]] = services

    counts, rows = np.array([status.services for status in statuses], dtype=float), []
    for days_ahead in range(1, horizon + 1):
        counts = counts @ transition_matrix + daily_inflows[days_ahead]
        rows += [
            {
                "days_ahead": days_ahead,
                "cod_estado": code,
                "expected_services": counts[i],
            }
            for code, i in status_index.items()
        ]
    return pa.Table.from_pylist(rows, _SCHEMA)
