"""Streaming sources that read from a landing directory or replay a stored table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from linekeeper.operators.file_contents import land_files
from linekeeper.session import STATE_STORE_SETTINGS, run_concurrently
from linekeeper.sources.deliveries import read_delivery_folder
from linekeeper.sources.filesystem import Folder
from linekeeper.sources.schemas import SCHEMAS
from linekeeper.sources.scratch import scratch_scope
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import Store

REPLAY_BATCHES = 3
MIN_STATE_PARTITIONS = 8

# File source options. Cap the batch size when processing a backlog, and raise maxFileAge so that
# old files are never skipped (Spark's default is one week).
STREAM_OPTIONS = {
    "recursiveFileLookup": True,
    "maxBytesPerTrigger": 100 << 30,
    "maxFileAge": "36500d",
}

# The arrival timestamp column of each streamed table.
ARRIVAL_TIME_COLUMNS = {
    "master_servicio_delta": "received_at",
    "gestion": "recorded_at",
    "partner_files": "mtime",
    "load_runs": "started_at",
}

StreamWriterFactory = Callable[..., DataStreamWriter]


def read_landing(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Read the Parquet files under ``landing_dir/table`` recursively as a stream."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**STREAM_OPTIONS)
        .parquet(f"{landing_dir}/{table}")
    )


def land_deliveries(spark: SparkSession, root: str, landing_dir: str) -> None:
    """Ingest new versions of the raw files under ``root`` into the ``partner_files`` landing table.

    Spark's file source reads each path only once and skips empty files. This function re-ingests a
    file whenever its modification time or size changes, even if it is truncated to zero bytes.
    """
    Folder(spark, landing_dir).create("partner_files")
    with scratch_scope(spark):
        files = read_delivery_folder(spark, root)
        land_files(files, files, f"{landing_dir}/partner_files")


def watch_delivery_folder(
    spark: SparkSession, root: str, landing_dir: str
) -> DataStreamWriter:
    """Return a writer that runs :func:`land_deliveries` on every trigger."""
    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return foreach_batch_writer(
        trigger_stream,
        f"{landing_dir}/_watch",
        lambda *_: land_deliveries(spark, root, landing_dir),
    )


def get_stateful_session(
    spark: SparkSession, partitions: int | None = None
) -> SparkSession:
    """Return ``spark``, or a copy with any configuration needed for stateful streaming.

    State is stored in RocksDB unless the session configures another provider. The number of state
    ``partitions`` cannot change after the query first starts. It defaults to the session's shuffle
    partitions if set, otherwise to one per core, since each partition writes files in every batch.
    """
    partitions_key = "spark.sql.shuffle.partitions"
    default_partitions = max(
        spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS
    )
    defaults = STATE_STORE_SETTINGS | {partitions_key: default_partitions}
    overrides = {
        name: value
        for name, value in defaults.items()
        if not spark.conf.get(name, None)
    }
    if partitions:
        overrides[partitions_key] = partitions
    if not overrides:
        return spark
    session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for name, value in (inherited_conf | overrides).items():
        session.conf.set(name, value)
    return session


def foreach_batch_writer(
    stream: DataFrame, out_dir: str, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return an update-mode ``foreachBatch`` writer that checkpoints under ``out_dir``."""

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(process_in_scratch_scope)
    )


def process_available_data(
    spark: SparkSession,
    tables: Sequence[str],
    build_writer: StreamWriterFactory,
    *,
    data_dir: DataDir,
    out_dir: str,
    landing_dir: str | None,
    batches: int = REPLAY_BATCHES,
) -> None:
    """Call ``build_writer`` with one stream per table and run the query on all available data.

    If ``landing_dir`` is set, process the files that arrived since the last call. Otherwise,
    backfill from the stored tables: split them by arrival time into ``batches`` parts under
    ``out_dir`` and replay these in order, restarting the query from its checkpoint between parts.
    Each ``out_dir`` is backfilled once and can then continue from a ``landing_dir``.
    """
    if landing_dir:
        _run_available_now(spark, tables, build_writer, landing_dir)
        return

    store = Store(spark, f"{out_dir}/_replay")
    if (replay_version := store.latest()) is None:
        source_tables = Tables(spark, data_dir)
        with store.new_version() as replay_version:
            write_tasks = (
                partial(
                    _write_replay_batches,
                    source_tables,
                    table,
                    batches,
                    replay_version.path,
                )
                for table in tables
            )
            run_concurrently(spark, *write_tasks)
    folder = Folder(spark, replay_version.path)
    for batch_index in range(batches):
        for table in tables:
            pending_path = f"waiting/{table}/batch={batch_index}"
            folder.create(f"landing/{table}")
            if folder.exists(pending_path):
                folder.rename(pending_path, f"landing/{table}/{batch_index}")
        _run_available_now(
            spark, tables, build_writer, f"{replay_version.path}/landing"
        )


def _run_available_now(
    spark: SparkSession,
    tables: Sequence[str],
    build_writer: StreamWriterFactory,
    landing_dir: str,
) -> None:
    streams = (read_landing(spark, landing_dir, table) for table in tables)
    build_writer(*streams).trigger(availableNow=True).start().awaitTermination()


def _write_replay_batches(
    stored: Tables, table: str, batches: int, folder: str
) -> None:
    """Write a table's rows unchanged, partitioned into arrival-time ranges of similar row count."""
    df = stored.read(table)
    arrival_time = col(ARRIVAL_TIME_COLUMNS[table])
    quantiles = [i / batches for i in range(1, batches + 1)]
    upper_bounds = df.agg(percentile_approx(arrival_time, quantiles, 100)).scalar()
    batch_index = sum(
        ((arrival_time > upper_bounds[i]).cast("int") for i in range(batches - 1)),
        lit(0),
    )
    df.withColumn("batch", batch_index).write.partitionBy("batch").parquet(
        f"{folder}/waiting/{table}"
    )
