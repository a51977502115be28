"""Run metadata: stage timestamps and file polling history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, when

from linekeeper.functions.paths import file_kind

# Run stages in execution order, mapped to the timestamp column written when each completes.
STAGE_END_COLUMNS = {
    "wait": "download_start",
    "download": "download_end",
    "unzip": "sql1_start",
    "debt": "sql1_end",
    "service": "sql2_end",
}


def summarise_file_polls(runs: DataFrame) -> DataFrame:
    """Return poll counts, hit counts and first and last seen times per run and file kind."""
    found_at = when(col("found"), col("polled_at"))
    return (
        runs.select("run_id", inline("polls"))
        .withColumn("kind", file_kind("path"))
        .dropna(subset=["kind", "polled_at"])
        .groupBy("run_id", "kind")
        .agg(
            count("*").alias("n_polls"),
            count(found_at).alias("n_found"),
            F.min(found_at).alias("first_seen"),
            F.max(found_at).alias("last_seen"),
        )
    )
