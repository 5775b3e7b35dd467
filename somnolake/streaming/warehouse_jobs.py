"""Streaming jobs that load raw tables as files arrive and refresh the mart as rows arrive."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from somnolake.feeds import FEEDS, INCREMENTAL_FEEDS, Feed
from somnolake.ingestion.audit import find_unaudited_files
from somnolake.ingestion.loader import load
from somnolake.plans.refresh import ingest_appointments
from somnolake.plans.run import run_pipeline
from somnolake.sources.landing import FILE_COLUMNS, has_deliveries, read_landing_folder
from somnolake.streaming.runner import create_trigger_stream, start_stream
from somnolake.warehouse import Warehouse

CHECKPOINTS = "checkpoints"


def start_ingest(
    warehouse: Warehouse,
    landing: DataFrame | str,
    every_minutes: float | None = None,
    feeds: Sequence[Feed] = INCREMENTAL_FEEDS,
) -> StreamingQuery:
    """Load and audit files as they arrive.

    `landing` is a landing directory path, or a stream of files whose micro-batches contain complete
    deliveries. The loader skips audited files and resumes unaudited ones, so reprocessing a batch
    is idempotent.
    """

    def ingest(files: DataFrame) -> None:
        load(warehouse, files, feeds)

    return _start_file_stream(
        warehouse, landing, feeds, ingest, "ingest", every_minutes
    )


def start_pipeline_runs(
    warehouse: Warehouse,
    landing: DataFrame | str,
    every_minutes: float | None = None,
    today: date | None = None,
) -> StreamingQuery:
    """Run the full pipeline, from ingestion to validation, as files arrive (see `start_ingest`)."""

    def run(files: DataFrame) -> None:
        run_pipeline(warehouse, files, today or date.today())

    return _start_file_stream(
        warehouse, landing, list(FEEDS.values()), run, "runs", every_minutes
    )


def start_refresh(
    warehouse: Warehouse,
    appointments: DataFrame,
    every_minutes: float | None = None,
    today: date | None = None,
) -> StreamingQuery:
    """Append a stream of typed appointments and refresh the mart and validation result.

    Late-arriving rows are always accepted. Failed checks are recorded but do not stop the job.
    """

    def refresh(batch_df: DataFrame, batch_label: str) -> None:
        ingest_appointments(warehouse, batch_df, batch_label, today or date.today())

    checkpoint = warehouse.root / CHECKPOINTS / "refresh"
    return start_stream(appointments, refresh, checkpoint, every_minutes)


def _start_file_stream(
    warehouse: Warehouse,
    landing: DataFrame | str,
    feeds: Sequence[Feed],
    process_files: Callable[[DataFrame], None],
    job_name: str,
    every_minutes: float | None,
) -> StreamingQuery:
    """Call `process_files` on the feeds' files in each batch, failing if any remain unaudited.

    Errors such as a full disk leave files unaudited; failing the batch retries them on restart.
    Spark's file source skips empty and overwritten files, so a directory is instead listed on every
    trigger, as in a batch load, and the audit log determines whether any files are new.
    """
    spark = warehouse.spark
    checkpoint_root = warehouse.root / CHECKPOINTS
    feed_filter = F.col("feed").isin([feed.name for feed in feeds])

    def has_unaudited_files(files: DataFrame) -> bool:
        return not find_unaudited_files(warehouse, files.select(FILE_COLUMNS)).isEmpty()

    def process_batch(files: DataFrame, batch_label: str) -> None:
        process_files(files)
        if has_unaudited_files(files):
            raise RuntimeError(
                "some files could not be stored; start the job again to retry them"
            )

    def poll_landing_dir(trigger_df: DataFrame, batch_label: str) -> None:
        if has_deliveries(spark, landing):
            files = read_landing_folder(spark, landing).filter(feed_filter)
            if has_unaudited_files(files):
                process_batch(files, batch_label)

    if isinstance(landing, str):
        return start_stream(
            create_trigger_stream(spark),
            poll_landing_dir,
            checkpoint_root / f"{job_name}_clock",
            every_minutes,
        )
    return start_stream(
        landing.filter(feed_filter),
        process_batch,
        checkpoint_root / job_name,
        every_minutes,
    )
