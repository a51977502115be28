"""Fuzzy-match typed numbers to a person's known phones at an edit distance of one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, levenshtein

from linekeeper.functions.phones import deletion_signatures
from linekeeper.operators.joins import join_split
from linekeeper.sources.scratch import materialise

# Up to this many phones per person, direct comparison is cheaper than a signature lookup.
MAX_DIRECT_COMPARE_PHONES = 16


def match_phones_one_edit_apart(
    typed_numbers: DataFrame,
    known_phones: DataFrame,
    max_direct_phones: int = MAX_DIRECT_COMPARE_PHONES,
) -> DataFrame:
    """Match each (cod_luna, typed_number) to the (cod_luna, phone) rows at edit distance one.

    Both inputs must be deduplicated; the output may contain duplicate pairs. Most people have only
    a few phones, which are compared directly. The rest are joined on deletion signatures, so the
    cost per number does not grow with the person's phone count. Both paths give exact results.
    """
    hot_keys = materialise(
        known_phones.groupBy("cod_luna")
        .count()
        .filter(col("count") > max_direct_phones)
        .drop("count")
    )
    direct_phones = join_split(known_phones, hot_keys, ["cod_luna"], "left_anti")
    direct_candidates = join_split(typed_numbers, direct_phones, ["cod_luna"])

    typed_numbers, known_phones = (
        join_split(df, hot_keys, ["cod_luna"], "left_semi")
        for df in (typed_numbers, known_phones)
    )
    signature_candidates = _explode_signatures(
        typed_numbers, "typed_number", known_phones, "phone"
    ).join(
        _explode_signatures(known_phones, "phone", typed_numbers, "typed_number"),
        ["signature", "cod_luna"],
    )
    return direct_candidates.unionByName(signature_candidates.drop("signature")).filter(
        levenshtein("typed_number", "phone", threshold=1) == 1
    )


def _explode_signatures(
    df: DataFrame, number_column: str, other_df: DataFrame, other_column: str
) -> DataFrame:
    """Return one row per deletion signature, skipping values too long to match ``other_df``."""
    max_length = other_df.agg(F.max(length(other_column))).scalar()
    return df.filter(length(number_column) <= max_length + 1).withColumn(
        "signature", explode(deletion_signatures(number_column))
    )
