"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from linekeeper.sources.filesystem import TemporaryFolder

_PREFIX = "linekeeper-scratch"
_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    The directory must be configured unless Spark runs in local mode. Local sessions fall back to
    Spark's own temporary directory, which is cleaned up when the session ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{SparkFiles.getRootDirectory()}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path in the shared directory."""
    return out_dir or f"{get_shared_folder(spark)}/linekeeper-output-{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the :func:`scratch_scope` or application ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Intended for long-running applications."""
    with TemporaryFolder(spark, get_shared_folder(spark), _PREFIX) as path:
        token = _scope_folder.set(path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Unlike cached blocks, the table survives executor loss. It also truncates the lineage, allows
    column pruning downstream, and gives the planner an accurate size for choosing join strategies.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    if parent not in _application_folders:
        _application_folders[parent] = TemporaryFolder(spark, parent, _PREFIX).path
    return _application_folders[parent]
