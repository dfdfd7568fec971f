"""Helpers for reading input tables as streams and writing streams to tables in micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from siteledger.sources.files import get_fingerprint, is_file, read_status, write_status
from siteledger.sources.schemas import to_ddl
from siteledger.sources.tables import TableFolder

BatchHandler = Callable[[DataFrame, int], None]

# Maximum bytes read from a feed per micro-batch, unless a single file is larger.
BATCH_BYTES = 16 << 30
# Split even a small backlog into this many batches, so that a failure loses only part of the work.
MIN_BATCHES = 3

# State partitions cannot be added later, so keep their initial input small to allow for growth.
FEED_BYTES_PER_STATE_PARTITION = 256 << 20

_STREAM_START_LOCK = Lock()

# State that grows with the data is kept on disk in RocksDB rather than on the executor heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric costs an extra read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    inputs: TableFolder,
    table_name: str,
    columns: Sequence[str],
    work_dir: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read the given columns of an input table as a stream, using its declared schema.

    A directory is streamed in place. A single file is first split into chunks, so that a failure
    requires reprocessing only one chunk rather than the whole file.
    """
    spark = inputs.spark
    schema = inputs.schemas[table_name]
    source_path = inputs.path(table_name)
    if is_file(spark, source_path):
        chunks_dir = f"{work_dir}/pieces/{table_name}"
        num_chunks = max(
            MIN_BATCHES, ceil(get_fingerprint(spark, source_path).size / batch_bytes)
        )
        _split_file_if_needed(
            getattr(inputs, table_name).select(*columns),
            source_path,
            chunks_dir,
            num_chunks,
        )
        source_path = chunks_dir
    max_bytes = min(
        batch_bytes, get_fingerprint(spark, source_path).size // MIN_BATCHES + 1
    )
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "maxBytesPerTrigger", max_bytes
    )
    return reader.parquet(source_path).select(*columns)


def compute_state_partitions(inputs: TableFolder, table_name: str) -> int:
    """Compute the number of state partitions from the feed size, with at least one per core."""
    partitions_by_size = ceil(
        get_fingerprint(inputs.spark, inputs.path(table_name)).size
        / FEED_BYTES_PER_STATE_PARTITION
    )
    return max(partitions_by_size, inputs.spark.sparkContext.defaultParallelism)


def _split_file_if_needed(
    df: DataFrame, source_path: str, chunks_dir: str, num_chunks: int
) -> None:
    """Split a file into chunks in row order, unless an earlier run has already split it."""
    spark = df.sparkSession
    status_path = f"{chunks_dir}/_cut_from"
    current_fingerprint = get_fingerprint(spark, source_path)._asdict()
    saved_fingerprint = read_status(spark, status_path)
    if saved_fingerprint is None:
        writer = df.write.option("maxRecordsPerFile", ceil(df.count() / num_chunks))
        writer.parquet(chunks_dir, mode="overwrite")
        write_status(spark, status_path, current_fingerprint)
    elif saved_fingerprint != current_fingerprint:
        raise ValueError(
            f"{source_path} has changed; a feed that grows has to be a folder of files"
        )


def run_feed(stream_df: DataFrame, work_dir: str, apply_batch: BatchHandler) -> None:
    """Call ``apply_batch`` with each micro-batch and its ID until all available input is processed.

    The last batch is replayed after an interruption, so ``apply_batch`` must be idempotent.
    """
    _await_and_stop(_build_stream_writer(stream_df, work_dir, apply_batch).start())


def run_aggregate(
    stream_df: DataFrame,
    work_dir: str,
    apply_batch: BatchHandler,
    state_partitions: int,
    large_state: bool = False,
) -> None:
    """Run a streaming aggregation like ``run_feed``. Each batch contains only the updated groups.

    Batches are staged as Parquet first. This keeps repeated reads from updating the state twice,
    and lets joins use adaptive query execution, which Spark disables in stateful streams.
    The number of ``state_partitions`` is fixed by the first run in ``work_dir``.
    """
    spark = stream_df.sparkSession
    staging_dir = f"{work_dir}/batch"

    def stage_and_apply(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(staging_dir, mode="overwrite")
        apply_batch(spark.read.schema(batch_df.schema).parquet(staging_dir), batch_id)

    partition_settings = {"spark.sql.shuffle.partitions": str(state_partitions)}
    with _override_settings(
        spark, partition_settings, defaults=LARGE_STATE_SETTINGS if large_state else {}
    ):
        query = (
            _build_stream_writer(stream_df, work_dir, stage_and_apply)
            .outputMode("update")
            .start()
        )
    _await_and_stop(query)


def _build_stream_writer(
    stream_df: DataFrame, work_dir: str, apply_batch: BatchHandler
) -> DataStreamWriter:
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{work_dir}/checkpoint"
    )
    return writer.trigger(availableNow=True).foreachBatch(apply_batch)


def _await_and_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _override_settings(
    spark: SparkSession, required: Mapping[str, str], defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a streaming query copies them at startup."""
    with _STREAM_START_LOCK:
        previous_settings = {
            name: spark.conf.get(name, None) for name in (*required, *defaults)
        }
        for name, value in previous_settings.items():
            spark.conf.set(name, required.get(name) or value or defaults[name])
        try:
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
