"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    concat_ws,
    get,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    transform,
    translate,
    when,
)

from linekeeper.functions.values import literally


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def valid_text(text: Column | str) -> Column:
    """Apply :func:`null_to_empty` and replace invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def passthrough_columns(
    keep: Sequence[str], result_names: Iterable[str]
) -> list[Column]:
    """Return the ``keep`` columns by exact name, excluding any that collide with a result name."""
    reserved_names = {name.lower() for name in result_names}
    return [literally(name) for name in keep if name.lower() not in reserved_names]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation inside lambdas."""
    return transform(array(value), body)[0]


def index_range(count: Column) -> Column:
    """Return the array 0 .. count - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def prefix_sums(numbers: Column) -> Column:
    """Return inclusive prefix sums. Doubling the stride is O(n log n); appending is O(n^2)."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        num_levels = ceil(log2(size(values))).cast("int")
        return aggregate(index_range(num_levels), values, scan_step)

    return let(numbers, scan)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")
