"""Executor-side helpers for reading delivered files, since Spark has no zip archive reader.

Each task keeps one file and a bounded amount of its decompressed content in memory at a time.
"""

import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20
# An archive is fully verified before any of its lines are emitted. Up to this many decompressed
# bytes are buffered during verification; only members that do not fit are decompressed again.
HELD_BYTES = 128 << 20

BLOCK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "member_name": pa.string(),
        "lines_before": pa.int64(),
        "block": pa.binary(),
        "text_bytes": pa.int64(),
    }
)

# Errors raised by zipfile and its codecs for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Maps each member name to its uncompressed size and content stream.
_Members = dict[str, tuple[int, BinaryIO]]


def open_files(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Emit a ``text_bytes`` row for each file, followed by blocks of lines if ``is_wanted`` is set.

    The input columns match the parameters of :func:`_iter_file_blocks`. ``text_bytes`` is null for
    unreadable files.
    """
    buffered_rows, buffered_bytes = [], 0
    for batch in batches:
        for input_row in zip(*batch.columns, strict=True):
            for row in _iter_file_blocks(
                *(scalar.as_py() for scalar in input_row), block_bytes
            ):
                buffered_rows.append(row)
                buffered_bytes += len(row[3] or b"") + 64
                if buffered_bytes >= block_bytes:
                    yield _to_record_batch(buffered_rows)
                    buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield _to_record_batch(buffered_rows)


def _iter_file_blocks(
    file_id: int,
    plain_bytes: int | None,
    member: str | None,
    is_wanted: bool,
    content: bytes | None,
    block_bytes: int,
) -> Iterator[tuple]:
    if plain_bytes is not None:
        members = {"": (plain_bytes, io.BytesIO(content))}
    elif (
        members := _open_archive(content, member, HELD_BYTES if is_wanted else 0)
    ) is None:
        yield file_id, "", 0, None, None
        return
    yield file_id, "", 0, None, sum(size for size, _ in members.values())
    for name, (_, stream) in members.items():
        lines_before = 0
        with stream:
            while is_wanted and (block := stream.read(block_bytes) + stream.readline()):
                yield file_id, name, lines_before, block, None
                lines_before += block.count(b"\n")


def _open_archive(
    content: bytes, wanted: str | None, buffer_budget: int
) -> _Members | None:
    """Open the member named ``wanted``, or all members if it is None.

    Return None if the requested member is missing or any member is corrupt.
    """
    members = {}
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for entry in archive.infolist():
            if not entry.filename.endswith("/"):
                size, data = _verify_and_read_member(archive, entry, buffer_budget)
                name = entry.filename.rpartition("/")[2]
                if wanted in (None, name):
                    members[name] = size, (
                        archive.open(entry) if data is None else io.BytesIO(data)
                    )
                    buffer_budget -= len(data or b"")
    except _CORRUPT_ARCHIVE_ERRORS:
        return None
    return members if members or wanted is None else None


def _verify_and_read_member(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, buffer_budget: int
) -> tuple[int, bytes | None]:
    """Verify a member's checksum. Return its size, and its content if within ``buffer_budget``."""
    size, chunks = 0, []
    with archive.open(entry) as stream:
        while chunk := stream.read(BLOCK_BYTES):
            size += len(chunk)
            if size <= buffer_budget:
                chunks.append(chunk)
    return size, b"".join(chunks) if size <= buffer_budget else None


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(list, zip(*rows, strict=True))), schema=BLOCK_SCHEMA
    )
