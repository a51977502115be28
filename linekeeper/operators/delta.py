"""Validation, deduplication and history of the status reports in the delta feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    rtrim,
    when,
    xxhash64,
)

from linekeeper.functions.values import is_distinct_from
from linekeeper.operators.latest import latest_by
from linekeeper.sources.layouts import DELTA_LAYOUT, Number, Text
from linekeeper.sources.schemas import SERVICE_KEY

# Join key for services. Sorting and merging is much faster with the hash as the leading column
# than with the billing system, which has very low cardinality.
MATCH_KEY = ["key_hash", *SERVICE_KEY]

# Sort order that determines the latest report for a service. Arrival time is ignored.
REPORT_ORDER = ["file_date", "line_id"]

# Staged reports may have any client number; its size limit applies only to delivered files.
_CHECKED_FIELDS = [field for field in DELTA_LAYOUT if field.name != "cod_cliente"]


def match_key_columns() -> dict[str, Column]:
    """Return expressions that derive the ``MATCH_KEY`` columns from a stored service key."""
    key_columns = {
        "cod_sistema": col("cod_sistema"),
        "cod_cliente": col("cod_cliente"),
        "cod_cuenta": rtrim("cod_cuenta"),
        "cod_servicio": rtrim("cod_servicio"),
    }
    return {"key_hash": xxhash64(*key_columns.values()), **key_columns}


def delta_id(delta: DataFrame) -> str:
    """Build an ID for a delta from its date range and a checksum of its reports.

    Arrival times are excluded, so the ID is stable across reloads.
    """
    hashes = xxhash64(*REPORT_ORDER, *SERVICE_KEY, "cod_estado").cast("decimal(28,0)")
    start, end, checksum = delta.agg(
        F.min("file_date"), F.max("file_date"), F.sum(hashes)
    ).first()
    return (
        "empty" if checksum is None else f"{start}_{end}_{int(checksum) % 2**64:016x}"
    )


def is_valid() -> Column:
    """Return whether a report has a complete key and conforms to the feed layout. Never null."""
    valid = lit(True)
    for name in SERVICE_KEY:
        valid &= col(name).isNotNull()
    for field in _CHECKED_FIELDS:
        value = col(field.name)
        fits_layout = field.fits(value)
        valid &= (
            fits_layout if field.name in SERVICE_KEY else value.isNull() | fits_layout
        )
    return valid


def with_validation_verdict(delta: DataFrame) -> DataFrame:
    """Add ``verdict`` (null_key, out_of_range, too_long or valid) and the first ``bad_column``."""
    checks = [("null_key", name, col(name).isNull()) for name in SERVICE_KEY]
    for verdict, field_type in (("out_of_range", Number), ("too_long", Text)):
        fields = (field for field in _CHECKED_FIELDS if isinstance(field, field_type))
        checks += [
            (verdict, field.name, ~field.fits(col(field.name))) for field in fields
        ]
    return delta.withColumns(
        {
            "verdict": coalesce(
                *(when(bad, label) for label, _, bad in checks), lit("valid")
            ),
            "bad_column": coalesce(*(when(bad, column) for _, column, bad in checks)),
        }
    )


def rejected_reports(delta: DataFrame) -> DataFrame:
    """Return the invalid reports as staged, with their validation verdict."""
    return with_validation_verdict(delta.filter(~is_valid()))


def valid_reports(delta: DataFrame) -> DataFrame:
    """Return the valid reports, keyed by ``MATCH_KEY``."""
    return delta.filter(is_valid()).withColumns(match_key_columns())


def latest_reports(delta: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest valid report for each service key."""
    return latest_by(_select_statuses(delta), MATCH_KEY, REPORT_ORDER, *aggregates)


def latest_daily_reports(delta: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest valid report for each service key and day.

    The result has at most one row per key and calendar day, so window partitions stay small even
    for hot keys.
    """
    return latest_by(
        _select_statuses(delta), [*MATCH_KEY, "file_date"], ["line_id"], *aggregates
    )


def key_history_window() -> Window:
    """Return a per-key window ordered by date, for use with :func:`latest_daily_reports`."""
    return Window.partitionBy(*MATCH_KEY).orderBy("file_date")


def with_previous_report(daily_reports: DataFrame) -> DataFrame:
    """Add ``is_first`` and ``previous_estado`` to the output of :func:`latest_daily_reports`."""
    return daily_reports.withColumns(
        {
            "is_first": lag("file_date").over(key_history_window()).isNull(),
            "previous_estado": lag("cod_estado").over(key_history_window()),
        }
    )


def status_periods(delta: DataFrame) -> DataFrame:
    """Collapse each key's consecutive daily reports with the same status into one period.

    ``valid_to`` is exclusive; it and ``next_estado`` are null for the period that is still open.
    """
    daily = with_previous_report(latest_daily_reports(delta)).withColumns(
        {
            "position": row_number().over(key_history_window()),
            "n_days": count("*").over(Window.partitionBy(*MATCH_KEY)),
        }
    )
    starts = daily.filter(
        col("is_first") | is_distinct_from("cod_estado", "previous_estado")
    )
    next_position = coalesce(
        lead("position").over(key_history_window()), col("n_days") + 1
    )
    return starts.select(
        *MATCH_KEY,
        col("file_date").alias("valid_from"),
        lead("file_date").over(key_history_window()).alias("valid_to"),
        "cod_estado",
        (next_position - col("position")).alias("n_reports"),
        lead("cod_estado").over(key_history_window()).alias("next_estado"),
    )


def _select_statuses(delta: DataFrame) -> DataFrame:
    return valid_reports(delta).select(*MATCH_KEY, *REPORT_ORDER, "cod_estado")
