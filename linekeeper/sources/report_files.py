"""Write text files with fixed names and line order for consumers outside the cluster."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
)

from linekeeper.functions.paths import remove_suffix
from linekeeper.functions.values import total
from linekeeper.sources.assemble import (
    PART_NAME,
    assemble_files,
    can_reach,
    validate_file_size,
)
from linekeeper.sources.filesystem import Folder, TemporaryFolder
from linekeeper.sources.scratch import new_scratch_path

LINE_END = "\r\n"
LINES_PER_PART = 100_000


def file_size_agg() -> Column:
    """Return an aggregate for ``n_bytes``, the size of a file containing each row's ``line``."""
    return total(octet_length("line") + len(LINE_END)).alias("n_bytes")


def write_named_files(
    names: DataFrame, lines: DataFrame, order: str, folders: Sequence[str]
) -> None:
    """Write one UTF-8 file for each ``file_name`` in ``names`` into each of ``folders``.

    Each file contains the ``line`` values of its rows in ``lines``, sorted by ``order`` ascending,
    or is empty if it has no rows. Lines are sorted and written in parallel as consecutive part
    files. Only the final concatenation requires a single writer per file.
    A file whose size does not match its ``n_bytes`` in ``names`` is not delivered.

    ``lines`` must be read directly from a table, so a retried task sees the same row order.
    """
    spark = lines.sparkSession
    parts_path = new_scratch_path(spark)
    (
        # Use the scan position as a tiebreaker so skewed sort keys can span several partitions.
        lines.select(
            "file_name", order, "line", monotonically_increasing_id().alias("position")
        )
        .repartitionByRange("file_name", order, "position")
        .sortWithinPartitions("file_name", order)
        .select("file_name", "line")
        .write.partitionBy("file_name")
        .option("maxRecordsPerFile", LINES_PER_PART)
        .text(parts_path, compression="none", lineSep=LINE_END)
    )
    parts_uri, *folder_uris = (
        Folder(spark, path).uri for path in (parts_path, *folders)
    )
    if all(map(can_reach, (parts_uri, *folder_uris))):
        _stream_parts(names, parts_uri, folder_uris)
    else:
        for folder in folders:
            _rewrite_parts(names, parts_path, folder)


def _stream_parts(names: DataFrame, parts_uri: str, folder_uris: Sequence[str]) -> None:
    """Concatenate part files on the executors in constant memory, without shuffling their data."""
    assemble = partial(assemble_files, parts_uri=parts_uri, folder_uris=folder_uris)
    num_partitions = names.sparkSession.sparkContext.defaultParallelism
    manifest = names.select("file_name", "n_bytes").repartition(num_partitions)
    manifest.mapInArrow(assemble, manifest.schema).write.format("noop").mode(
        "append"
    ).save()


def _rewrite_parts(names: DataFrame, parts_path: str, folder: str) -> None:
    """Concatenate part files in order with Spark's writer, for filesystems Arrow cannot access."""
    spark = names.sparkSession
    parts = spark.read.text(parts_path, wholetext=True, recursiveFileLookup=True)
    target_name = regexp_extract(
        "_metadata.file_path", r"/file_name=([^/]+)/[^/]+\z", 1
    )
    part_numbers = (
        regexp_extract("_metadata.file_name", PART_NAME.pattern, i) for i in (1, 2)
    )
    sort_key = array(*(number.cast("int") for number in part_numbers))
    with TemporaryFolder(spark, folder, "_unfinished") as staging_dir:
        (
            parts.select(
                "value", target_name.alias("file_name"), sort_key.alias("place")
            )
            .repartition("file_name")
            .sortWithinPartitions("file_name", "place")
            .select("file_name", remove_suffix("value", LINE_END).alias("lines"))
            .write.partitionBy("file_name")
            .text(f"{staging_dir}/files", compression="none", lineSep=LINE_END)
        )
        for name, n_bytes in names.select("file_name", "n_bytes").toLocalIterator():
            path = f"{staging_dir}/files/file_name={name}"
            partition_dir = Folder(spark, path)
            if not partition_dir.exists():
                partition_dir.create_text("empty", "")
            (file,) = partition_dir.names()
            validate_file_size(name, partition_dir.size_of(file), n_bytes)
            Folder(spark, folder).replace(name, f"{path}/{file}")
