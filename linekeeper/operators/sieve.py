"""Bloom filter that excludes non-matching rows from a join's shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from linekeeper.functions.values import ColumnOrName

# Eight bits per key, for a false positive rate of about 1 in 35.
WORDS_PER_BLOCK = 4
KEYS_PER_BLOCK = 32

# Caps the broadcast bitset at 32 MB. Additional keys only increase the false positive rate.
MOST_BLOCKS = 1_000_000


class BloomFilter:
    """A Bloom filter over a table's keys, used to filter other DataFrames without shuffling them.

    There are no false negatives, but false positives are possible, so an exact join must follow.
    Rows with equal keys always get the same result. ``keys`` is counted eagerly and read again when
    the filter is evaluated, so it should be a stored table or cheap to derive from one.
    """

    def __init__(self, keys: DataFrame, on: Sequence[ColumnOrName]) -> None:
        self._on = on
        self._types = self._key_types(keys)
        n_blocks = min(keys.count() // KEYS_PER_BLOCK + 1, MOST_BLOCKS)
        # Each word in a block uses six hash bits to select a bit; the rest select the block.
        key_hash = xxhash64(*on)
        one = lit(1).cast("bigint")
        block_index = shiftrightunsigned(key_hash, 6 * WORDS_PER_BLOCK) % n_blocks
        bit_positions = (
            shiftright(key_hash, 6 * word).bitwiseAND(63)
            for word in range(WORDS_PER_BLOCK)
        )
        bit_masks = {
            f"_word_{word}": call_function("shiftleft", one, position.cast("int"))
            for word, position in enumerate(bit_positions)
        }
        words = (bit_or(mask).alias(word) for word, mask in bit_masks.items())
        self._blocks = broadcast(keys.groupBy(block_index.alias("_block")).agg(*words))
        self._is_marked = [
            block_index == col("_block"),
            *(mask.bitwiseAND(col(word)) != 0 for word, mask in bit_masks.items()),
        ]

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._sift(df, "left_semi")

    def apply(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to the rows that may match.

        All other rows bypass it and get nulls in any columns it adds.
        """
        unmatched = self._sift(df, "left_anti")
        return transform(self.keep(df)).unionByName(unmatched, allowMissingColumns=True)

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        if self._key_types(df) != self._types:
            raise TypeError(
                f"Equal keys of different types hash differently; cast {self._on}."
            )
        return df.join(self._blocks, self._is_marked, how)

    def _key_types(self, df: DataFrame) -> list[str]:
        return [dtype for _, dtype in df.select(*self._on).dtypes]
