"""Jobs that process the partner's delivered files, including files no run requested."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    inline,
    length,
    sha2,
    struct,
    unhex,
    when,
)

from linekeeper.functions.paths import (
    base_name,
    file_kind,
    folder_of,
    is_delta_file,
    is_zipped,
    unzipped_name,
)
from linekeeper.functions.times import date_of
from linekeeper.functions.values import is_distinct_from
from linekeeper.operators.delta_files import (
    rejected_lines,
    validate_delta_lines,
    valid_lines,
)
from linekeeper.operators.file_contents import prefilter_files
from linekeeper.operators.inputs import VERSION_ORDER
from linekeeper.operators.joins import join_split
from linekeeper.operators.running import with_row_number, with_previous_row
from linekeeper.sources.deliveries import read_member_lines
from linekeeper.sources.schemas import SERVICE_KEY
from linekeeper.sources.scratch import materialise
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import Store


def route_partner_files(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Classify delivered files as debt, service or other, and number the versions of each path.

    Publishes ``file_catalogue`` partitioned by kind. File contents are not read.
    """
    files = Tables(spark, data_dir).files.select("file_id", "path", "mtime")
    file_versions = with_row_number(files, ["path"], VERSION_ORDER, "version_no")
    catalogue = join_split(
        file_versions, files.groupBy("path").count(), ["path"]
    ).select(
        "file_id",
        "path",
        base_name("path").alias("file_name"),
        file_kind("path", otherwise="other").alias("kind"),
        when(is_zipped("path"), unzipped_name(base_name("path"))).alias("text_name"),
        col("version_no").cast("int"),
        (col("version_no") == col("count")).alias("is_newest"),
    )
    with Store(spark, out_dir).new_version() as version:
        return version.write("file_catalogue", catalogue, partition_by="kind").drop(
            "path"
        )


def read_zipped_files(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Extract every delivered archive into numbered text lines.

    A corrupt archive yields a single row with ``readable`` set to false and does not fail the job.
    Publishes ``unpacked_lines``, and the list of corrupt archives as ``quarantine``.
    """
    archives = Tables(spark, data_dir).files.filter(is_zipped("path"))
    extracted = read_member_lines(archives).withColumn(
        "readable", col("line").isNotNull()
    )
    with Store(spark, out_dir).new_version() as version:
        lines = version.write("unpacked_lines", extracted)
        corrupt = lines.filter(~col("readable"))
        version.write(
            "quarantine", archives.drop("content").join(corrupt, "file_id", "left_semi")
        )
    return lines


def read_service_delta(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Parse every delivered delta file and return each line with its validation result.

    Publishes the rejected lines, with their raw text, as ``quarantine``.
    """
    lines = validate_delta_lines(Tables(spark, data_dir).files)
    with Store(spark, out_dir).new_version() as version:
        version.write("quarantine", rejected_lines(lines))
    return lines.filter(col("line_no") > 0).drop("line")


def redelivery_differences(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the keys added, removed, changed and unchanged between consecutive delta file versions.

    This distinguishes corrections from duplicates. Files delivered only once are not extracted.
    """
    files = Tables(spark, data_dir).files.filter(is_delta_file("path"))
    version_pairs = materialise(
        with_previous_row(
            files.select("file_id", "path", "mtime"), ["path"], VERSION_ORDER
        )
        .withColumn("new_id", col("file_id"))
        .dropna(subset="previous")
    )
    exploded_pairs = version_pairs.select(
        "new_id", inline(array(struct(*VERSION_ORDER), "previous"))
    )
    lines = valid_lines(validate_delta_lines(prefilter_files(files, exploded_pairs)))

    is_new = col("file_id") == col("new_id")
    in_new = col("in_new")
    in_old = col("in_old")
    changed = col("changed")
    statuses = (
        F.max(when(condition, col("cod_estado"))) for condition in (is_new, ~is_new)
    )
    diff_counts = (
        join_split(lines, exploded_pairs, ["file_id"])
        .groupBy("new_id", *SERVICE_KEY)
        .agg(
            bool_or(is_new).alias("in_new"),
            bool_or(~is_new).alias("in_old"),
            is_distinct_from(*statuses).alias("changed"),
        )
        .groupBy("new_id")
        .agg(
            count_if(~in_old).alias("n_added"),
            count_if(~in_new).alias("n_removed"),
            count_if(in_new & in_old & changed).alias("n_changed"),
            count_if(in_new & in_old & ~changed).alias("n_same"),
        )
    )
    return (
        version_pairs.select(
            "new_id", col("previous.file_id").alias("previous_file_id")
        )
        .join(diff_counts, "new_id", "left")
        .fillna(0)
        .withColumnRenamed("new_id", "file_id")
    )


def stale_deliveries(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Detect old files redelivered under a new name, which means a day's data is missing.

    Contents are read once and compared by SHA-256 digest, so they are never shuffled.
    """
    files = Tables(spark, data_dir).files.filter(length("content") > 0)
    content_key = {"folder": folder_of("path"), "digest": unhex(sha2("content", 256))}
    digests = materialise(files.withColumns(content_key).drop("content", "size_bytes"))
    file_version = struct(*VERSION_ORDER, "path")
    originals = (
        digests.groupBy(*content_key)
        .agg(F.min(file_version).alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        join_split(digests, originals, list(content_key))
        .filter(col("path") != col("original.path"))
        .select(
            "file_id",
            "path",
            col("original.file_id").alias("original_file_id"),
            datediff(date_of("mtime"), date_of("original.mtime")).alias("days_later"),
        )
    )
