"""Column expressions that normalise agent-entered phone numbers for matching in the refresh."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    length,
    lit,
    overlay,
    rtrim,
    sequence,
    substring,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from linekeeper.functions.values import ColumnOrName, as_column

# Prefix characters entered before a number, and the maximum length kept after a prefix.
DIALLING_PREFIXES = ("0", "#")
LENGTH_AFTER_PREFIX = 15

# Anything shorter is an extension or a placeholder rather than a subscriber's number.
MIN_VALID_NUMBER_LENGTH = 7


def extract_dialling_prefix(typed: ColumnOrName) -> Column:
    """Return the dialling prefix of an agent-entered number, or null if it has none."""
    first_char = substring(trim(typed), 1, 1)
    return when(first_char.isin(*DIALLING_PREFIXES), first_char)


def record_number(typed: ColumnOrName) -> Column:
    """Normalise an agent-entered number into the phone record's join key.

    Surrounding spaces and one dialling prefix are removed. Tabs, dashes and a second prefix are
    preserved, because the partner does not clean its own numbers either.
    """
    trimmed = trim(typed)
    after_prefix = rtrim(substring(trimmed, 2, LENGTH_AFTER_PREFIX))
    return when(
        substring(trimmed, 1, 1).isin(*DIALLING_PREFIXES), after_prefix
    ).otherwise(trimmed)


def normalise_service_number(number: ColumnOrName) -> Column:
    """Return a service's join key: its stored number without trailing spaces."""
    return rtrim(number)


def number_shape(number: ColumnOrName) -> Column:
    """Return a format mask: ASCII digits become 9, ASCII letters A, and the rest is unchanged."""
    mask_chars = "9" * len(string.digits) + "A" * len(string.ascii_letters)
    return translate(number, string.digits + string.ascii_letters, mask_chars)


def deletion_signatures(number: ColumnOrName) -> Column:
    """Return the hashes of a number and of each of its single-character deletions.

    Two numbers that differ by one insertion, deletion or substitution share a signature, so an
    equi-join on signatures finds every such pair without a cross join.
    """
    number = as_column(number)
    # Deleting at the position past the end yields the original number.
    positions = sequence(lit(1), length(number) + 1)
    return array_distinct(
        transform(positions, lambda pos: xxhash64(overlay(number, lit(""), pos, 1)))
    )
