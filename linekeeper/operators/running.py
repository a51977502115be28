"""Skew-tolerant window operations: row numbers, lag, as-of joins and medians.

A SQL window processes each group in a single task, so only non-skewed groups use one directly. Hot
groups are detected by sampling and range-partitioned into slices that are scanned in parallel. Each
slice is then combined with a one-row aggregate of the preceding slices. Sampling only selects the
execution path: both paths give exact results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from linekeeper.operators.joins import join_split
from linekeeper.sources.scratch import materialise

HOT_GROUP_SETTING = "spark.linekeeper.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

_SAMPLES_PER_HOT_GROUP = 100
_HASH, _SLICE = "_group_hash", "_slice"


def with_preceding_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, excluding the current row.

    The first row of a group gets zero totals and null maxima. Null is a valid group key.
    Rows that tie on ``order`` are processed in arbitrary order and cannot be split across slices.
    """
    totals, maxima = totals or {}, maxima or {}
    hot_groups = _find_hot_groups(df, group)
    with_measures = df.withColumns({**totals, **maxima})
    if hot_groups.isEmpty():
        return _exclusive_scan(with_measures, group, order, totals, maxima)

    hot_groups = materialise(hot_groups)
    n_slices = min(
        int(hot_groups.agg(F.sum("slices")).first()[0] or 0) + 1,
        _max_parallelism(df.sparkSession),
    )
    hashed = with_measures.withColumn(_HASH, xxhash64(*group))
    hot_rows, regular_rows = (
        join_split(hashed, hot_groups, [_HASH], how).drop(_HASH)
        for how in ("left_semi", "left_anti")
    )
    sliced = materialise(
        hot_rows.repartitionByRange(n_slices, *group, *order).withColumn(
            _SLICE, spark_partition_id()
        )
    )
    regular_result = _exclusive_scan(regular_rows, group, order, totals, maxima)
    return regular_result.unionByName(
        _scan_slices(sliced, group, order, totals, maxima)
    )


def with_row_number(
    df: DataFrame, group: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted = with_preceding_aggregates(df, group, order, totals={name: lit(1)})
    return counted.withColumn(name, col(name) + 1)


def with_previous_row(
    df: DataFrame, group: Sequence[str], order: Sequence[str], *value_columns: str
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order`` columns and ``value_columns``."""
    return with_preceding_aggregates(
        df, group, order, maxima={"previous": struct(*order, *value_columns)}
    )


def join_as_of(
    probes: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    *,
    probe_time: str,
    event_time: str,
    ranking: Sequence[str],
) -> DataFrame:
    """Add the ``ranking`` columns of the top-ranked matching event as of each probe's time.

    Events at or before the probe time are compared by the ``ranking`` columns in order, and the
    maximum is selected. Both inputs are unioned into one timeline per key, so the cost is linear in
    the number of probes and events. Probes with no matching event, or with a null key or time, get
    nulls.
    """
    event_rows = events.dropna(subset=[*on, event_time]).select(
        *on,
        col(event_time).alias("_time"),
        lit(False).alias("_is_probe"),
        xxhash64(*ranking).alias("_tie"),
        struct(*ranking).alias("_event"),
    )
    probe_rows = probes.withColumns(
        {
            "_time": col(probe_time),
            "_is_probe": lit(True),
            "_tie": xxhash64(*probes.columns),
        }
    )
    timeline = with_preceding_aggregates(
        materialise(probe_rows.unionByName(event_rows, allowMissingColumns=True)),
        on,
        ["_time", "_is_probe", "_tie"],
        maxima={"_event": col("_event")},
    )
    return timeline.filter("_is_probe").select(*probes.columns, "_event.*")


def exact_medians(
    df: DataFrame, group: Sequence[str], value_column: str, name: str
) -> DataFrame:
    """Return the exact median of ``value_column`` per group. Group keys must not be null.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory.
    """
    value_counts = materialise(
        df.dropna(subset=value_column).groupBy(*group, value_column).count()
    )
    group_sizes = value_counts.groupBy(*group).agg(F.sum("count").alias("_size"))
    ranked = with_preceding_aggregates(
        value_counts, group, [value_column], totals={"_below": col("count")}
    )
    at_most_half_below = col("_below") * 2 <= col("_size")
    at_most_half_above = (col("_below") + col("count")) * 2 >= col("_size")
    middle_values = join_split(ranked, group_sizes, group).filter(
        at_most_half_below & at_most_half_above
    )
    return middle_values.groupBy(*group).agg(
        avg(value_column).cast("double").alias(name)
    )


def _find_hot_groups(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the hash and required ``slices`` of groups estimated to be too large for one task."""
    row_threshold = int(
        df.sparkSession.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_GROUP / row_threshold)
    return (
        df.select(xxhash64(*group).alias(_HASH))
        .sample(fraction=fraction, seed=0)
        .groupBy(_HASH)
        .agg((count("*") / fraction / row_threshold).alias("slices"))
        .filter(col("slices") > 1)
    )


def _max_parallelism(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _exclusive_scan(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """Replace each measure with its aggregate over the preceding rows in the group."""
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: coalesce(F.sum(name).over(preceding_window), lit(0)) for name in totals}
        | {name: F.max(name).over(preceding_window) for name in maxima}
    )


def _scan_slices(
    sliced: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    slice_aggregates = sliced.groupBy(*group, _SLICE).agg(
        *(F.sum(name).alias(name) for name in totals),
        *(F.max(name).alias(name) for name in maxima),
    )
    slice_key = struct(*group, _SLICE)
    prefix_aggregates = _exclusive_scan(
        slice_aggregates, group, [_SLICE], totals, maxima
    ).select(slice_key.alias("_place"), struct(*totals, *maxima).alias("_carry"))
    local_scan = _exclusive_scan(sliced, [*group, _SLICE], order, totals, maxima)
    return (
        local_scan.join(materialise(prefix_aggregates), slice_key == col("_place"))
        .withColumns(
            {name: col(name) + col("_carry")[name] for name in totals}
            | {name: greatest(name, col("_carry")[name]) for name in maxima}
        )
        .drop(_SLICE, "_place", "_carry")
    )
