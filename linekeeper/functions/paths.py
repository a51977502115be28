"""Column expressions for the names and paths of partner files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    substring_index,
    when,
)

from linekeeper.functions.values import ColumnOrName, as_column, first_matching_label

# File name substrings that identify each kind of file, in order of precedence.
KIND_MARKERS = {"debt": "TRAN_DEUDA", "service": "MASTER_SERVICIO"}
DELTA_FILE_PREFIX = "MASTER_SERVICIO_DELTA_"

# The date placeholder in file name templates, and the date format used to fill it.
DATE_PLACEHOLDER = "$$$"
DATE_PATTERN = "ddMM"


def base_name(path: ColumnOrName) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def folder_of(path: ColumnOrName) -> Column:
    """Return the path up to and including the last slash, or an empty string if it has none."""
    return left(path, length(path) - length(base_name(path)))


def remove_suffix(text: ColumnOrName, suffix: str) -> Column:
    """Remove one trailing occurrence of ``suffix``, if present."""
    text = as_column(text)
    return when(
        text.endswith(suffix), left(text, length(text) - len(suffix))
    ).otherwise(text)


def join_path(folder: ColumnOrName, name: ColumnOrName, separator: str = "/") -> Column:
    """Join a folder (trailing separator optional) and a name. Return null if either is null."""
    return concat(remove_suffix(folder, separator), lit(separator), name)


def fill_date_placeholders(
    template: ColumnOrName, day: ColumnOrName, pattern: str = DATE_PATTERN
) -> Column:
    """Replace every date placeholder in a file name template with the formatted date."""
    return replace(template, lit(DATE_PLACEHOLDER), date_format(day, pattern))


def is_zipped(name: ColumnOrName) -> Column:
    """Check whether a file name or path has a ``.zip`` extension."""
    return as_column(name).endswith(".zip")


def unzipped_name(name: ColumnOrName) -> Column:
    """Return a delivered file's name after extraction, with ``.zip`` replaced by ``.txt``."""
    return replace(name, lit(".zip"), lit(".txt"))


def payload_member(path: ColumnOrName) -> Column:
    """Return the name of an archive's data member: the ``.txt`` file with the same stem."""
    return concat(remove_suffix(base_name(path), ".zip"), lit(".txt"))


def file_kind(name: ColumnOrName, otherwise: str | None = None) -> Column:
    """Classify a file by name as debt transactions or service statuses."""
    name = as_column(name)
    return first_matching_label(
        {kind: name.contains(marker) for kind, marker in KIND_MARKERS.items()},
        otherwise,
    )


def is_delta_file(path: ColumnOrName) -> Column:
    """Check whether a path names a completed service delta file, plain or zipped."""
    path = as_column(path)
    return base_name(path).startswith(DELTA_FILE_PREFIX) & (
        path.endswith(".txt") | is_zipped(path)
    )


def is_debt_file(path: ColumnOrName) -> Column:
    """Check whether a path names a debt transaction file."""
    return base_name(path).contains(KIND_MARKERS["debt"])


def extract_date_digits(path: ColumnOrName) -> Column:
    """Extract a file name's last four digits (usually ``ddMM``) as an integer, or -1 if absent."""
    digits = regexp_extract(path, r"([0-9]{4})[^0-9/]*\z", 1)
    return coalesce(digits.try_cast("int"), lit(-1))
