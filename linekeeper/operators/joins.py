"""Skew-tolerant joins, for data in which one key holds a large share of the rows.

Only a fixed-size bitmap is explicitly broadcast. Any other join side is broadcast if Spark finds
its size under the broadcast threshold, and shuffled otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

LONGEST_INLINED_LIST = 1_000


def join_split(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` that has few rows per key.

    Adaptive query execution splits a skewed join partition across tasks, but only if each side
    comes directly from a shuffle and nothing downstream relies on the join's partitioning. A plain
    join to an aggregate on the same key does not qualify, so the hot key stays in one task.
    Prefixing the join key with its hash gives the join its own shuffles, so the split always
    applies. The hash is also a cheap and selective sort prefix.
    """
    if any(rows.schema[name].dataType != lookup.schema[name].dataType for name in on):
        raise TypeError(
            f"Equal keys of different types hash differently; cast {list(on)} first."
        )
    key_hash = xxhash64(*on)
    joined = rows.withColumn("_tag", key_hash).join(
        lookup.withColumn("_tag", key_hash), ["_tag", *on], how
    )
    return joined.select(*rows.columns, *(joined.columns[len(rows.columns) + 1 :]))


def semi_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``. Both sides may be skewed."""
    return join_split(rows, other.select(*on).distinct(), on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``. Both sides may be skewed."""
    return join_split(rows, other.select(*on).distinct(), on, "left_anti")


def flag_matching(
    rows: DataFrame, other: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether the row's key exists in ``other``."""
    keys = other.select(*on).distinct().withColumn(flag_col, lit(True))
    return join_split(rows, keys, on, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def bitmap_prefilter(
    rows: DataFrame, other: DataFrame, on: Sequence[str], words: int
) -> DataFrame:
    """Approximate a semi join to ``other`` without shuffling ``rows``, allowing false positives.

    The keys of ``other`` are hashed into a bitmap of ``words`` 64-bit words, and the nonzero words
    are broadcast. The false positive rate equals the fraction of bits that are set.
    """
    hashed = xxhash64(*(col(name).cast(rows.schema[name].dataType) for name in on))
    word_index = shiftrightunsigned(hashed, 6) % words
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), hashed.bitwiseAND(63).cast("int")
    )
    bitmap = other.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    is_bit_set = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return rows.join(broadcast(bitmap), is_bit_set, "left_semi")


def is_in_code_list(code_list: DataFrame, name: str) -> Column:
    """Return whether the value of column ``name`` appears in the same column of ``code_list``.

    A short list is inlined as literals, which avoids a join and is pushed down to the Parquet scan.
    A longer list remains a subquery.
    """
    codes = code_list.select(name).dropna()
    collected_codes = [
        row[0] for row in codes.limit(LONGEST_INLINED_LIST + 1).collect()
    ]
    allowed = collected_codes if len(collected_codes) <= LONGEST_INLINED_LIST else codes
    return col(name).isNotNull() & col(name).isin(allowed)
