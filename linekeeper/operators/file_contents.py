"""Read selected files using scan-side filters, so that file contents are never shuffled."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    date_sub,
    lit,
    pmod,
    xxhash64,
)

from linekeeper.functions.times import date_of
from linekeeper.operators.joins import bitmap_prefilter
from linekeeper.sources.logs import filter_new_rows
from linekeeper.sources.scratch import materialise
from linekeeper.sources.versions import write_parquet

# Maximum number of rows, at 16 bytes each, in any broadcast from this module.
BROADCAST_ROWS = 1 << 22


def prefilter_files(files: DataFrame, picks: DataFrame) -> DataFrame:
    """Filter the delivered files to those in ``picks``, allowing rare false positives.

    Join any derived rows to ``picks`` for an exact result. The selected IDs are hashed into a
    fixed-size bitmap, whose nonzero words are broadcast. With a million selected files, the false
    positive rate is 1 in 270 among other files uploaded in the same date range.
    """
    return bitmap_prefilter(
        files.filter(_selection_range_filter(picks)), picks, ["file_id"], BROADCAST_ROWS
    )


def land_files(files: DataFrame, picks: DataFrame, path: str) -> None:
    """Append exactly the files in ``picks`` to the log at ``path``, skipping any already there.

    The missing IDs are computed first, without reading file contents, then broadcast in batches.
    """
    selected = picks.select("file_id", "mtime").distinct()
    missing = materialise(filter_new_rows(selected, path, ["file_id"]))
    n_batches = math.ceil(2 * missing.count() / BROADCAST_ROWS)
    for batch_no in range(n_batches):
        ids = missing.filter(pmod(xxhash64("file_id"), lit(n_batches)) == batch_no)
        batch = files.filter(_selection_range_filter(ids)).join(
            broadcast(ids), "file_id", "left_semi"
        )
        write_parquet(batch, path, mode="append")


def _selection_range_filter(picks: DataFrame) -> Column:
    """Build ID and upload time range predicates that push down to the scan to skip other days."""
    min_id, max_id, start_date, end_date = picks.agg(
        F.min("file_id"),
        F.max("file_id"),
        # Pad the range by a day on each side so that clock changes cannot affect the bounds.
        date_sub(F.min(date_of("mtime")), 1),
        date_add(F.max(date_of("mtime")), 2),
    ).first()
    in_date_range = col("mtime").between(lit(start_date), lit(end_date))
    return col("file_id").between(lit(min_id), lit(max_id)) & in_date_range
