"""Model load duration as a linear function of input size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, coalesce, col, lit, regr_slope, struct

from linekeeper.functions.times import seconds_between
from linekeeper.operators.intake import select_files_with_sizes
from linekeeper.sources.scratch import materialise
from linekeeper.sources.tables import DataDir, Tables


def load_duration_model(
    spark: SparkSession, data_dir: DataDir, *, slow_factor: float = 1.5
) -> DataFrame:
    """Regress run time on uncompressed bytes and flag runs over ``slow_factor`` times the fit."""
    tables = Tables(spark, data_dir)
    runs = tables.runs.filter(col("sql2_end") > col("download_start"))
    duration_secs = seconds_between("download_start", "sql2_end").cast("double")
    loads = materialise(
        select_files_with_sizes(runs, tables.files)
        .groupBy("run_id")
        .agg(
            F.sum("text_bytes").alias("total_bytes"),
            bool_and(col("text_bytes").isNotNull()).alias("all_unpacked"),
        )
        .filter("all_unpacked")
        .join(runs, "run_id")
        .select("run_id", "total_bytes", duration_secs.alias("actual_secs"))
    )
    # The slope is undefined when input size has zero variance, so fall back to the mean duration.
    fit = loads.agg(
        struct(
            coalesce(regr_slope("actual_secs", "total_bytes"), lit(0.0)).alias("slope"),
            avg("total_bytes").alias("mean_bytes"),
            avg("actual_secs").alias("mean_secs"),
        )
    ).scalar()
    expected_secs = fit["mean_secs"] + fit["slope"] * (
        col("total_bytes") - fit["mean_bytes"]
    )
    return loads.withColumn("expected_secs", expected_secs).withColumn(
        "is_slow", col("actual_secs") > col("expected_secs") * slow_factor
    )
