"""Persistent failure log, stored in ``failure_log`` under a job's output directory."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, localtimestamp

from linekeeper.functions.times import format_log_time
from linekeeper.sources.logs import append_new, read_log

log = logging.getLogger(__name__)

_SCHEMA = "run_id bigint, stage string, error_at timestamp_ntz, message string, log_line string"


class FailureLog:
    """An append-only log of job and run failures."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._spark = spark
        self._path = f"{out_dir}/failure_log"

    def read(self) -> DataFrame:
        """Return all entries. ``run_id`` is null for job-level failures."""
        return read_log(self._spark, self._path, _SCHEMA)

    def append(self, failures: DataFrame, key: Sequence[str]) -> None:
        """Append failures (run_id, stage, error_at, message) whose ``key`` is not yet logged."""
        line = concat(format_log_time("error_at"), lit(" Error: "), "message")
        entries = failures.select(
            "run_id", "stage", "error_at", "message", line.alias("log_line")
        )
        append_new(entries, self._path, key)

    @contextmanager
    def watching(self, stage: str) -> Iterator[None]:
        """Log and re-raise any exception raised inside the block."""
        try:
            yield
        except Exception as error:
            self._append_error(stage, error)
            raise

    def _append_error(self, stage: str, error: Exception) -> None:
        try:
            failure = self._spark.range(1).select(
                lit(None).cast("bigint").alias("run_id"),
                lit(stage).alias("stage"),
                localtimestamp().alias("error_at"),
                lit(f"{type(error).__name__}: {error}").alias("message"),
            )
            self.append(failure, key=["stage", "error_at"])
        except Exception:
            # A logging failure must not mask the original exception.
            log.exception("Could not write to %s", self._path)
