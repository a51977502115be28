"""Parse delivered service delta files into typed rows, each with a validation verdict."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    localtimestamp,
    nullif,
    when,
)

from linekeeper.functions.paths import is_delta_file
from linekeeper.functions.values import any_null, first_matching_label
from linekeeper.operators.joins import join_split
from linekeeper.sources.deliveries import read_payload_lines, read_plain_file_lines
from linekeeper.sources.layouts import DELTA_LAYOUT, join_fields, parse_lines
from linekeeper.sources.schemas import SERVICE_KEY
from linekeeper.sources.scratch import materialise

log = logging.getLogger(__name__)

DELTA_FIELDS = [field.name for field in DELTA_LAYOUT]

# Maximum number of malformed lines to skip per file before the file is rejected.
MAX_MALFORMED_LINES = 10

_LINE_KEY = ["file_id", *SERVICE_KEY]


class DeltaFileError(Exception):
    """Raised when a delta file fails validation and cannot be loaded."""


class DeltaLines:
    """Numbered text lines, parsed once and materialised for reuse.

    ``parsed`` holds the row-level verdicts. ``repeated`` lists the keys duplicated within a file.
    Rows that hold a file's ``text_bytes`` instead of a line pass through with a null verdict.
    """

    def __init__(self, text: DataFrame) -> None:
        verdict = first_matching_label(
            {
                "unreadable": col("line").isNull(),
                "malformed": col("malformed"),
                "null_key": any_null(SERVICE_KEY),
            },
            otherwise="ok",
        )
        size_columns = [name for name in text.columns if name == "text_bytes"]
        parsed = parse_lines(text, DELTA_LAYOUT).select(
            "file_id",
            "line_no",
            (when(isnull("text_bytes"), verdict) if size_columns else verdict).alias(
                "verdict"
            ),
            *DELTA_FIELDS,
            # Store the raw text only if it cannot be reconstructed from the parsed fields.
            nullif("line", _reconstruct_line()).alias("line"),
            *size_columns,
        )
        self.parsed = materialise(parsed)
        key_counts = valid_lines(self.parsed).groupBy(*_LINE_KEY).count()
        self.repeated = materialise(key_counts.filter(col("count") > 1))

    @property
    def checked(self) -> DataFrame:
        """The lines with their raw text and final verdict, including the duplicate_key check."""
        verdict = when(col("count") > 1, "duplicate_key").otherwise(col("verdict"))
        raw_line = when(col("line_no") > 0, coalesce("line", _reconstruct_line()))
        return join_split(self.parsed, self.repeated, _LINE_KEY, "left").select(
            "file_id",
            "line_no",
            verdict.alias("verdict"),
            *DELTA_FIELDS,
            raw_line.alias("line"),
        )


def validate_delta_lines(files: DataFrame) -> DataFrame:
    """Return ``file_id``, ``line_no``, ``verdict`` and the five fields of each delta file line.

    The verdict is malformed, null_key, duplicate_key (within the file) or ok. A corrupt archive,
    or one missing its payload, yields line 0 with the verdict unreadable. ``line`` is the raw text.
    The files are read once, eagerly, so the result can be reused without rereading them.
    """
    return DeltaLines(read_payload_lines(files.filter(is_delta_file("path")))).checked


def read_delta_file(
    spark: SparkSession,
    path: str,
    file_date: date,
    max_malformed: int = MAX_MALFORMED_LINES,
) -> DataFrame:
    """Read a plain-text delta file of any size into the ``master_servicio_delta`` schema.

    As in the daily load, up to ``max_malformed`` malformed lines are skipped, here with a warning.
    Exceeding that limit, or any null or duplicate key, raises :class:`DeltaFileError`.
    """
    lines = DeltaLines(read_plain_file_lines(spark, path)).checked
    errors = (
        rejected_lines(lines)
        .groupBy("verdict")
        .agg(count("*"), F.min("line"))
        .collect()
    )
    for verdict, n_lines, example in errors:
        message = f"{path} has {n_lines} {verdict} line(s), such as {example!r}"
        if verdict != "malformed" or n_lines > max_malformed:
            raise DeltaFileError(message)
        log.warning(message)
    return valid_lines(lines).select(
        col("line_no").alias("line_id"),
        lit(file_date).alias("file_date"),
        localtimestamp().alias("received_at"),
        *DELTA_FIELDS,
    )


def valid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation, without the verdict and raw text columns."""
    return lines.filter(col("verdict") == "ok").drop("verdict", "line")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the location, verdict and raw text of each invalid line, for quarantine."""
    return lines.filter(col("verdict") != "ok").select(
        "file_id", "line_no", "verdict", "line"
    )


def _reconstruct_line() -> Column:
    return join_fields(*map(col, DELTA_FIELDS))
