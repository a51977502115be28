"""Update an input table while preserving columns that are not in its declared schema.

Extra columns are packed into one struct during a job to avoid name collisions with intermediate
columns. A job may also add note columns with row metadata, such as the value before the update.
Notes are stored in the same files, so the table is written once, but are hidden from other jobs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from linekeeper.functions.values import literally
from linekeeper.sources.schemas import declared_columns
from linekeeper.sources.versions import NOTE_PREFIX, Draft, Version

OTHER_COLUMNS = "_other_columns"


def pack_extra_columns(table: str, df: DataFrame) -> DataFrame:
    """Select declared columns and unprefixed notes, and pack the rest into ``OTHER_COLUMNS``."""
    declared_cols = declared_columns(table)
    note_cols = [name for name in df.columns if name.startswith(NOTE_PREFIX)]
    extra_cols = [
        literally(name)
        for name in df.columns
        if name.lower() not in declared_cols + note_cols
    ]
    return df.select(
        *declared_cols,
        *([struct(*extra_cols).alias(OTHER_COLUMNS)] if extra_cols else []),
        *(col(name).alias(name.removeprefix(NOTE_PREFIX)) for name in note_cols),
    )


def unpack_extra_columns(table: str, rows: DataFrame) -> DataFrame:
    """Reverse :func:`pack_extra_columns`. Columns added by the job become note columns."""
    declared_cols = declared_columns(table)
    note_cols = [
        name for name in rows.columns if name not in (*declared_cols, OTHER_COLUMNS)
    ]
    return rows.select(
        *declared_cols,
        *([f"{OTHER_COLUMNS}.*"] if OTHER_COLUMNS in rows.columns else []),
        *(col(name).alias(NOTE_PREFIX + name) for name in note_cols),
    )


def unpack_without_notes(table: str, rows: DataFrame) -> DataFrame:
    """Apply :func:`unpack_extra_columns` and drop the note columns."""
    unpacked_df = unpack_extra_columns(table, rows)
    return unpacked_df.drop(
        *(name for name in unpacked_df.columns if name.startswith(NOTE_PREFIX))
    )


def write_back(version: Draft, table: str, rows: DataFrame) -> DataFrame:
    """Write an updated table to a draft version and read it back."""
    version.write(table, unpack_extra_columns(table, rows))
    return read_back(version, table)


def read_back(version: Version, table: str) -> DataFrame:
    """Read a table in the packed form passed to :func:`write_back`, including note columns."""
    return pack_extra_columns(table, version.read(table, with_notes=True))
