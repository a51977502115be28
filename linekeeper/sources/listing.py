"""Executor-side helper that scans directories for empty files, which Spark's readers skip."""

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

from linekeeper.sources.assemble import resolve_filesystem

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Path relative to the root, and modification time in epoch milliseconds (null for directories).
ENTRY_SCHEMA = pa.schema({"path": pa.string(), "millis": pa.int64()})


def look_inside(
    batches: Iterable[pa.RecordBatch], root_uri: str, to_any_depth: bool
) -> Iterator[pa.RecordBatch]:
    """Expand each directory entry into its empty files and any subdirectories left to scan."""
    filesystem, root = resolve_filesystem(root_uri)
    root = root.rstrip("/")
    for batch in batches:
        yield batch.filter(batch["millis"].is_valid()).cast(ENTRY_SCHEMA)
        for folder in batch["path"].filter(batch["millis"].is_null()).to_pylist():
            entries = []
            for entry in filesystem.get_file_info(
                fs.FileSelector(root + folder, False, to_any_depth)
            ):
                path = entry.path.removeprefix(root)
                if entry.is_file and entry.size == 0:
                    entries.append(
                        {"path": path, "millis": entry.mtime_ns // 1_000_000}
                    )
                elif entry.type == fs.FileType.Directory and not to_any_depth:
                    entries.append({"path": path})
            yield pa.RecordBatch.from_pylist(entries, ENTRY_SCHEMA)
