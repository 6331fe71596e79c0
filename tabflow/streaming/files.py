"""Parquet file sources and sinks for Structured Streaming."""

import threading
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabflow.runtime.storage import (
    exists,
    materialize,
    publish,
    scratch_folder,
    scratch_scope,
    ship_package,
)

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a plain path to be a directory, but a glob pattern can match a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def deduplicate_stream(stream: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate a stream by key, however late duplicates arrive. Rows with the same key must be identical.

    No watermark is safe for unbounded lateness, so the state retains every key. Rows are also deduplicated
    before the shuffle, which Spark does not do on its own, so that a hot key cannot overload a task.
    """
    ship_package(stream.sparkSession)
    return stream.mapInArrow(_deduplicate_batches, stream.schema).dropDuplicates(
        [key_col]
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval`` or, if unset, processes the available data and stops.

    State is stored off-heap in RocksDB unless the session already configures a state store provider.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger)
    with _start_lock:
        if spark.conf.get(_STATE_STORE, None):
            return writer.start()
        spark.conf.set(_STATE_STORE, _ROCKSDB)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_STATE_STORE)


def start_to_folder(
    stream: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet directory. The file sink's commit log hides uncommitted batches."""
    writer = stream.writeStream.format("parquet").option("path", output_dir)
    return start(stream.sparkSession, writer, checkpoint_dir, trigger_interval)


def start_batches_to_folder(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Transform each micro-batch and write it to ``<output_dir>/batch=<id>``. Replays are idempotent.

    Unlike a streaming query plan, ``transform`` can inspect the batch before deciding what else to read.
    """
    spark = stream.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Consume replayed batches too, since that is what updates the streaming state.
            scratch_path = scratch_folder(spark, "batch")
            output_path = f"{output_dir}/batch={batch_id}"
            materialize(
                batch_df.coalesce(spark.sparkContext.defaultParallelism), scratch_path
            )
            if not exists(spark, output_path):
                # A stateful query's own session has AQE disabled, so it would not size tasks to the batch.
                input_df = spark.read.schema(batch_df.schema).parquet(scratch_path)
                publish(spark, output_path, transform(input_df).write.parquet)

    return start(
        spark,
        stream.writeStream.foreachBatch(write_batch),
        checkpoint_dir,
        trigger_interval,
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()
