"""Executor-side helper that concatenates sorted part files into a single named file."""

import re
import shutil
import sys
from collections.abc import Iterable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_NAME = re.compile(r"part-(\d+)-.*c(\d+)\.txt")
_COPY_BUFFER_BYTES = 8 << 20


def can_reach(uri: str) -> bool:
    """Return whether PyArrow can access the filesystem at ``uri``."""
    try:
        filesystem, path = resolve_filesystem(uri)
        filesystem.get_file_info(path)
    except (OSError, pa.ArrowException):
        return False
    return True


def assemble_files(
    batches: Iterable[pa.RecordBatch], parts_uri: str, folder_uris: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Concatenate the part files of each ``file_name`` into every target directory, in order.

    Each file is written to a hidden temporary path, checked against ``n_bytes`` and then renamed,
    so task retries and reruns replace it atomically and readers never see a partial file.
    """
    source_fs, parts_root = resolve_filesystem(parts_uri)
    targets = [resolve_filesystem(uri) for uri in folder_uris]
    for batch in batches:
        for name, n_bytes in zip(
            batch["file_name"].to_pylist(), batch["n_bytes"].to_pylist()
        ):
            parts = _list_sorted_parts(source_fs, f"{parts_root}/file_name={name}")
            for target_fs, folder in targets:
                target_fs.create_dir(folder)
                temp_path = f"{folder}/.{uuid4().hex}.part"
                with target_fs.open_output_stream(temp_path) as output_stream:
                    for part in parts:
                        with source_fs.open_input_stream(part) as input_stream:
                            shutil.copyfileobj(
                                input_stream, output_stream, _COPY_BUFFER_BYTES
                            )
                validate_file_size(
                    name, target_fs.get_file_info(temp_path).size, n_bytes
                )
                target_fs.move(temp_path, f"{folder}/{name}")
        yield batch


def validate_file_size(name: str, actual: int, expected: int) -> None:
    """Raise ``OSError`` on a file size mismatch, such as one caused by missing part files."""
    if actual != expected:
        raise OSError(
            f"{name} came to {actual} bytes instead of {expected} and was not delivered."
        )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a PyArrow filesystem and a path within it."""
    # Hadoop and Arrow use different URI schemes for S3.
    return fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))


def _list_sorted_parts(filesystem: fs.FileSystem, folder: str) -> list[str]:
    entries = filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    indexed_parts = (
        (int(match[1]), int(match[2]), entry.path)
        for entry in entries
        if (match := PART_NAME.fullmatch(entry.base_name))
    )
    return [path for _, _, path in sorted(indexed_parts)]
