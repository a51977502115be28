"""General-purpose expressions for comparing, classifying and parsing loosely typed text."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    lit,
    split,
    transform,
    when,
)

ColumnOrName = Column | str

_WHITESPACE = " \t\r\n"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def literally(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check null-safe inequality, like SQL ``IS DISTINCT FROM``. The result is never null."""
    return ~as_column(left).eqNullSafe(as_column(right))


def any_null(column_names: Iterable[str]) -> Column:
    """Check whether any of the named columns is null."""
    has_null = lit(False)
    for name in column_names:
        has_null |= col(name).isNull()
    return has_null


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning zero instead of null."""
    filtered_value = (
        as_column(value) if where is None else when(where, as_column(value))
    )
    return coalesce(F.sum(filtered_value), lit(0))


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(_WHITESPACE))


def list_items(text: ColumnOrName) -> Column:
    """Split a comma-separated string into stripped, non-empty items, preserving order."""
    return array_remove(transform(split(text, ","), strip_whitespace), "")


def parse_int(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, or return null if invalid."""
    stripped = strip_whitespace(text)
    return when(stripped.rlike(r"\A[+-]?[0-9]+\z"), stripped.try_cast("int"))


def parse_flag(text: ColumnOrName) -> Column:
    """Parse "true" or "false" (ASCII case-insensitive) as a boolean, or return null if invalid."""
    stripped = strip_whitespace(text)
    return when(stripped.rlike(r"(?i)\A(true|false)\z"), stripped.try_cast("boolean"))
