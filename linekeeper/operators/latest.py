"""Select the latest rows per key using aggregation, so that hot keys are reduced map-side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from linekeeper.operators.joins import join_split


def latest_by(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, plus any ``aggregates`` over the key's rows."""
    value_columns = [name for name in rows.columns if name not in (*key, *order)]
    latest = F.max(struct(*order, *value_columns)).alias("_newest")
    grouped = rows.groupBy(*key).agg(latest, *aggregates)
    return grouped.select(*key, "_newest.*", *grouped.columns[len(key) + 1 :])


def latest_groups(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return all rows tied for the maximum ``order`` per ``key``. Neither may contain nulls."""
    latest = latest_by(rows.select(*key, *order), key, order)
    return join_split(rows, latest, [*key, *order], "left_semi")
