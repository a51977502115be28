"""Read delivered files into DataFrames and split their text into numbered lines.

Python only decompresses archives and splits the text into blocks. The blocks are rebalanced across
the cluster before decoding and line splitting, so a single large file is parsed in parallel.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    decode,
    encode,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    parse_url,
    posexplode_outer,
    raise_error,
    replace,
    split,
    substr,
    timestamp_millis,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from linekeeper.functions.paths import is_zipped, payload_member, remove_suffix
from linekeeper.sources import listing, unpack
from linekeeper.sources.filesystem import Folder
from linekeeper.sources.scratch import materialise

FEED_ENCODING = "ISO-8859-1"


def read_delivery_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under ``root``, including empty ones, with the ``partner_files`` schema.

    ``root`` mirrors the partner's server: ``root/in/a.txt`` gets the path ``/in/a.txt``. The file
    ID is a hash of the path, upload time and size, so it is stable across listings and changes
    when the file is replaced.
    """
    root_uri = Folder(spark, root).uri.rstrip("/")
    file_path = _decode_path(col("_metadata.file_path"))
    scanned = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    files = scanned.select(
        substr(file_path, length(_decode_path(lit(root_uri))) + 1).alias("path"),
        col("_metadata.file_modification_time").alias("uploaded"),
        "length",
        "content",
    ).union(_list_empty_files(spark, root_uri))
    return files.select(
        xxhash64("path", "uploaded", "length").alias("file_id"),
        "path",
        col("uploaded").cast("timestamp_ntz").alias("mtime"),
        col("length").alias("size_bytes"),
        "content",
    )


def read_plain_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_payload_lines`, but read one uncompressed file in splits, with no size limit.

    Here ``line_no`` is a unique ID rather than the actual line number.
    """
    # The text reader does not validate the encoding, so casting to binary recovers the raw bytes.
    text = decode(col("value").cast("binary"), FEED_ENCODING)
    lines = spark.read.text(path, lineSep="\n").select(
        lit(0).cast("bigint").alias("file_id"),
        (monotonically_increasing_id() + 1).alias("line_no"),
        remove_suffix(text, "\r").alias("line"),
    )
    return lines.where(col("line") != "")


def get_payload_sizes(files: DataFrame) -> DataFrame:
    """Return ``file_id`` and ``text_bytes``, the size of each plain file or archive payload.

    The size is null if the archive is corrupt or has no member matching the archive's name.
    """
    blocks = _read_blocks(files, payload_member("path"), lit(False), unpack.BLOCK_BYTES)
    return blocks.select("file_id", "text_bytes")


def read_payload_lines(
    files: DataFrame, block_bytes: int = unpack.BLOCK_BYTES
) -> DataFrame:
    """Return ``file_id``, ``line_no`` and ``line`` for the nonempty lines of each file or payload.

    An archive that is corrupt or missing its payload produces one row: line 0, with null text.
    """
    blocks = _read_blocks(files, payload_member("path"), lit(True), block_bytes)
    return _split_into_lines(blocks.where(isnull("text_bytes"))).drop(
        "member_name", "text_bytes"
    )


def read_lines_and_sizes(files: DataFrame, wanted: Column) -> DataFrame:
    """Read the ``wanted`` files' lines and every file's ``text_bytes`` (as line 0) in one pass."""
    blocks = _read_blocks(files, payload_member("path"), wanted, unpack.BLOCK_BYTES)
    return _split_into_lines(blocks).drop("member_name")


def read_member_lines(
    archives: DataFrame, block_bytes: int = unpack.BLOCK_BYTES
) -> DataFrame:
    """Like :func:`read_payload_lines`, but read every archive member and add ``member_name``."""
    blocks = _read_blocks(archives, lit(None).cast("string"), lit(True), block_bytes)
    return _split_into_lines(blocks.where(isnull("text_bytes"))).drop("text_bytes")


def write_feed_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column to text files partitioned by ``encoding``.

    Lines use the feed encoding, falling back to UTF-8 if they contain unsupported characters. An
    embedded newline fails the write, because the line would be read back as two.
    """
    line = col("line")
    needs_utf8 = line.rlike(r"[^\x00-\xFF]")
    error = raise_error(
        concat(lit("A feed file cannot carry the line break in "), line)
    )
    encoded = (
        when(line.contains("\n"), error)
        .when(needs_utf8, encode(line, "UTF-8"))
        .otherwise(encode(line, FEED_ENCODING))
    )
    encoding = when(needs_utf8, "UTF-8").otherwise(FEED_ENCODING).alias("encoding")
    # The text writer copies string bytes without validation, so the encoding is preserved.
    lines.select(encoded.cast("string"), encoding).write.partitionBy("encoding").text(
        path
    )


def _list_empty_files(spark: SparkSession, root_uri: str) -> DataFrame:
    """Find empty files by listing the root in one task, then its subdirectories in parallel."""
    schema = from_arrow_schema(listing.ENTRY_SCHEMA)
    entries = spark.range(1).select(lit("").alias("path")).to(schema)
    for recursive in (False, True):
        list_entries = partial(
            listing.look_inside, root_uri=root_uri, to_any_depth=recursive
        )
        num_partitions = spark.sparkContext.defaultParallelism if recursive else 1
        entries = entries.repartition(num_partitions).mapInArrow(list_entries, schema)
    # Spark's readers treat names starting with a dot or an underscore as hidden.
    visible = materialise(entries.where(~col("path").rlike("/[._]")))
    return visible.select(
        "path", timestamp_millis("millis"), lit(0).cast("long"), lit(b"")
    )


def _read_blocks(
    files: DataFrame, member: Column, wanted: Column, block_bytes: int
) -> DataFrame:
    zipped = is_zipped("path")
    requests = files.select(
        "file_id",
        when(~zipped, length("content")).alias("plain_bytes"),
        member.alias("member"),
        wanted.alias("is_wanted"),
        when(zipped | wanted, col("content")).alias("content"),
    )
    open_files = partial(unpack.open_files, block_bytes=block_bytes)
    return requests.mapInArrow(open_files, from_arrow_schema(unpack.BLOCK_SCHEMA))


def _split_into_lines(blocks: DataFrame) -> DataFrame:
    raw_lines = split(decode("block", FEED_ENCODING), "\n")
    lines = blocks.hint("rebalance").select(
        "*", posexplode_outer(raw_lines).alias("offset", "raw")
    )
    return lines.where(col("raw").isNull() | ~col("raw").isin("", "\r")).select(
        "file_id",
        "member_name",
        coalesce(col("lines_before") + col("offset") + 1, lit(0)).alias("line_no"),
        remove_suffix("raw", "\r").alias("line"),
        "text_bytes",
    )


def _decode_path(uri: Column) -> Column:
    # url_decode converts "+" to a space, but "+" is literal in a path, so escape it first.
    return url_decode(replace(parse_url(uri, lit("PATH")), lit("+"), lit("%2B")))
