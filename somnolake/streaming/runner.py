"""Shared helpers for streaming jobs: sources, triggers and exactly-once writes."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from somnolake.sources.landing import file_stream_reader
from somnolake.storage.folders import Folder, shared_folder

DEFAULT_INTERVAL_MINUTES = 5
MAX_BATCH_BYTES = 32 * 1024**3

BatchHandler = Callable[[DataFrame, str], object]


def read_arrivals(
    spark: SparkSession,
    path: str,
    schema: str,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read Parquet files under `path` recursively as a stream.

    A backlog is processed in micro-batches of at most `max_batch_bytes`; None disables the limit.
    """
    reader = (
        file_stream_reader(spark).schema(schema).option("recursiveFileLookup", True)
    )
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that poll for their input."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )


def start_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: Folder,
    every_minutes: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler(batch_df, batch_label)` for each micro-batch.

    The query triggers at the `every_minutes` interval, or uses `availableNow` if that is None.

    An interrupted batch is retried with the same label, which tables use as an idempotency key.
    The label also identifies the checkpoint, so a table can reject batches from a different one.
    Each batch is first materialized to storage, so it can be read repeatedly and has a known size.
    """
    shared_dir = shared_folder(stream_df.sparkSession)
    checkpoint_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with shared_dir.work_folder() as work_dir:
            handler(work_dir.keep(batch_df), f"{checkpoint_id.result()}.{batch_id}")

    trigger = (
        {"availableNow": True}
        if every_minutes is None
        else {"processingTime": f"{round(every_minutes * 60)} seconds"}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .start()
    )
    checkpoint_id.set_result(str(query.id))
    return query
