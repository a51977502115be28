"""Approximate aggregations using mergeable sketches. Each scans once and shuffles only sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nullif,
    percentile_approx,
    unix_date,
    xxhash64,
)

from linekeeper.functions.phones import normalise_service_number
from linekeeper.functions.times import seconds_between, is_in_date_range
from linekeeper.sources.schemas import CLIENT_KEY
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import Store

# 2^14 registers give distinct counts a standard error of 0.8 percent, at 16 kB per sketch.
HLL_LG_CONFIG_K = 14

# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def approx_distinct_phones(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the distinct phone number and client counts per system and status."""
    phone = nullif(normalise_service_number("telefono"), lit(""))
    return (
        Tables(spark, data_dir)
        .services.groupBy("cod_sistema", "cod_estado")
        .agg(
            count("*").alias("n_services"),
            hll_sketch_estimate(_hll_sketch(phone)).alias("est_phones"),
            hll_sketch_estimate(_hll_sketch(col("cod_cliente"))).alias("est_clients"),
        )
    )


def approx_reported_clients(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Estimate the feed's daily, rolling seven-day and cumulative distinct client counts.

    Publishes one sketch per day as ``client_sketches``. This job and
    :func:`estimate_distinct_clients` merge them over date ranges without rescanning the feed.
    """
    sketches = (
        Tables(spark, data_dir)
        .delta.dropna(subset=CLIENT_KEY)
        .groupBy("file_date")
        .agg(
            count("*").alias("n_rows"),
            _hll_sketch(xxhash64(*CLIENT_KEY)).alias("clients"),
        )
    )
    with Store(spark, out_dir).new_version() as version:
        stored_sketches = version.write("client_sketches", sketches)
    # The unpartitioned window holds only one row per calendar day.
    date_window = Window.orderBy(unix_date("file_date"))
    merged_sketch = hll_union_agg("clients")
    return stored_sketches.select(
        "file_date",
        "n_rows",
        hll_sketch_estimate("clients").alias("est_day"),
        hll_sketch_estimate(merged_sketch.over(date_window.rangeBetween(-6, 0))).alias(
            "est_week"
        ),
        hll_sketch_estimate(merged_sketch.over(date_window)).alias("est_to_date"),
    )


def estimate_distinct_clients(
    spark: SparkSession, out_dir: str, start_date: date, end_date: date
) -> int:
    """Estimate distinct clients in a date range from the latest :func:`approx_reported_clients` sketches."""
    version = Store(spark, out_dir).latest()
    if version is None:
        raise FileNotFoundError(f"No sketches have been published in {out_dir}")
    sketches = version.read("client_sketches").filter(
        is_in_date_range("file_date", start_date, end_date)
    )
    return sketches.agg(hll_sketch_estimate(hll_union_agg("clients"))).first()[0]


def approx_delivery_lag(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate delivery lag percentiles per system, in seconds from the start of the file date."""
    lag = floor(seconds_between(col("file_date").cast("timestamp_ntz"), "received_at"))
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "lag", [percent / 100 for percent in percentiles], RANK_ACCURACY
    )
    return (
        Tables(spark, data_dir)
        .delta.withColumn("lag", lag.cast("bigint"))
        .groupBy("cod_sistema")
        .agg(
            count("*").alias("n_rows"),
            *(
                quantiles[i].alias(f"p{percent}_secs")
                for i, percent in enumerate(percentiles)
            ),
            F.max("lag").alias("max_secs"),
        )
    )


def approx_frequent_phones(
    spark: SparkSession, data_dir: DataDir, *, one_in: int = 1_000
) -> DataFrame:
    """Detect placeholder phone numbers: values that occur in more than ``1 / one_in`` of services.

    The fixed-size frequent-items sketch has an error below 25% of that threshold. Filtering at 75%
    of the threshold therefore keeps every value above it and none below half of it.
    """
    top_k = lit(2 * one_in)
    max_items_tracked = lit(16 * one_in)
    frequent_items = call_function(
        "approx_top_k", col("phone"), top_k, max_items_tracked
    )
    return (
        Tables(spark, data_dir)
        .services.select(normalise_service_number("telefono").alias("phone"))
        .dropna()
        .agg(frequent_items.alias("frequent"), count("*").alias("n_total"))
        .select(inline("frequent").alias("phone", "est_services"), "n_total")
        .filter(col("est_services") * one_in >= col("n_total") * 0.75)
    )


def _hll_sketch(value: Column) -> Column:
    return hll_sketch_agg(value, HLL_LG_CONFIG_K)
