"""Column expressions for business days, durations and time formatting.

Timestamps are local times without a time zone. These expressions avoid built-ins that convert such
values through the session time zone, so results are the same in every session.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_format,
    date_part,
    date_sub,
    floor,
    lit,
    lpad,
    make_dt_interval,
    minute,
    second,
    weekday,
    when,
)

from linekeeper.functions.values import ColumnOrName, as_column

# Day-of-week numbers as returned by Spark's weekday().
MONDAY, FRIDAY, SUNDAY = 0, 4, 6


def previous_business_day(day: ColumnOrName) -> Column:
    """Return the previous Friday for a Monday, otherwise the day before. Ignores holidays."""
    return date_sub(day, when(weekday(day) == MONDAY, 3).otherwise(1))


def last_run_reporting(day: ColumnOrName) -> Column:
    """Return the latest date whose previous business day is ``day``, or null for a Sunday."""
    days_ahead = when(weekday(day) == FRIDAY, 3).when(weekday(day) != SUNDAY, 1)
    return date_add(day, days_ahead)


def report_file_name(day: ColumnOrName) -> Column:
    """Return the file name the partner expects for a day's report."""
    return concat(lit("10_"), date_format(day, "yyyyMMdd"), lit(".txt"))


def is_in_date_range(
    day: ColumnOrName, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether a date is in an inclusive range. A ``None`` bound leaves that end open."""
    in_range = lit(True)
    if start_date:
        in_range &= as_column(day) >= start_date
    if end_date:
        in_range &= as_column(day) <= end_date
    return in_range


def date_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def is_after_day(timestamp: ColumnOrName, day: ColumnOrName) -> Column:
    """Check whether a timestamp falls on a later date than ``day``."""
    return date_of(timestamp) > as_column(day)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return signed seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def add_seconds(timestamp: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add a signed number of seconds to a timestamp."""
    return as_column(timestamp) + make_dt_interval(secs=seconds)


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return date_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(timestamp)
    )


def truncate_to_second(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the second."""
    return add_seconds(timestamp, -_fractional_seconds(timestamp))


def format_summary_time(timestamp: ColumnOrName) -> Column:
    """Format the time of day for the load summary, e.g. ``01:05:09 PM``."""
    am_pm = when(F.hour(timestamp) < 12, " AM").otherwise(" PM")
    return concat(_format_12_hour_time(timestamp), am_pm)


def format_log_time(timestamp: ColumnOrName) -> Column:
    """The time of day that opens a log line, with milliseconds: ``01:05:09:042``."""
    milliseconds = floor(_fractional_seconds(timestamp) * 1000)
    return concat(_format_12_hour_time(timestamp), lit(":"), _zero_pad(milliseconds, 3))


def _fractional_seconds(timestamp: ColumnOrName) -> Column:
    return date_part(lit("SECOND"), timestamp) % 1


def _format_12_hour_time(timestamp: ColumnOrName) -> Column:
    hour = (F.hour(timestamp) + 11) % 12 + 1
    colon = lit(":")
    return concat(
        _zero_pad(hour),
        colon,
        _zero_pad(minute(timestamp)),
        colon,
        _zero_pad(second(timestamp)),
    )


def _zero_pad(number: Column, width: int = 2) -> Column:
    return lpad(number.cast("string"), width, "0")
