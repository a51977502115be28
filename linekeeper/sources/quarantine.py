"""Persistent quarantine table for rejected lines and archives from deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linekeeper.functions.times import date_of
from linekeeper.operators.joins import join_split
from linekeeper.sources.logs import append_new, read_log
from linekeeper.sources.scratch import materialise

_SCHEMA = "file_id bigint, line_no bigint, verdict string, line string, remote_path string, uploaded date"


def append_quarantine(out_dir: str, lines: DataFrame, picks: DataFrame) -> None:
    """Append rejected lines to ``quarantine`` under ``out_dir``, skipping those already there."""
    rejected = lines.filter(col("verdict") != "ok").select(
        "file_id", "line_no", "verdict", "line"
    )
    files = picks.select(
        "file_id", "remote_path", date_of("mtime").alias("uploaded")
    ).distinct()
    entries = materialise(join_split(rejected, files, ["file_id"]))
    append_new(entries, f"{out_dir}/quarantine", ["file_id", "line_no"], day="uploaded")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read rejected lines with their source and failure reason. Line 0 denotes a whole archive."""
    return read_log(spark, f"{out_dir}/quarantine", _SCHEMA)
