"""Backfills that replay a data directory through a streaming job and return its output table.

The job is restarted between batches, so each backfill also exercises checkpoint recovery.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.feeds import APPOINTMENTS, FEEDS, INCREMENTAL_FEEDS
from somnolake.functions.dates import REPORTING_DATE
from somnolake.operators.frames import union_all
from somnolake.plans.build import build
from somnolake.plans.mart import sort_mart
from somnolake.plans.schemas import MART
from somnolake.sources.extracts import read_extract
from somnolake.sources.landing import read_text_files
from somnolake.storage.folders import scratch_folder
from somnolake.streaming.alerts import SevereStudyAlerts
from somnolake.streaming.billing_match import BillingMatch
from somnolake.streaming.bookings import DailyBookings
from somnolake.streaming.episodes import CareEpisodes
from somnolake.streaming.quality_monitor import QualityMonitor
from somnolake.streaming.replay import replay
from somnolake.streaming.runner import read_arrivals
from somnolake.streaming.warehouse_jobs import start_ingest, start_refresh
from somnolake.warehouse import BUILT_AT, Warehouse


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files into the four incremental raw tables and return their records."""
    warehouse = Warehouse.scratch(spark)
    read_full_deliveries = partial(read_arrivals, max_batch_bytes=None)
    landing = read_text_files(spark, data_dir)
    replay(
        [landing],
        partial(start_ingest, warehouse),
        "delivered_at",
        read=read_full_deliveries,
    )
    return union_all(
        warehouse.read(feed.name).select(
            F.lit(feed.name).alias("feed"),
            F.col(feed.key).alias("record_id"),
            "patient_id",
            F.col(feed.cursor).alias("cursor_at"),
            F.col("_file_id").alias("file_id"),
        )
        for feed in INCREMENTAL_FEEDS
    )


def stream_refresh(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Stream appointments into a warehouse, refresh and validate it per batch, and return the mart.

    Older history is replayed as a single backlog, followed by the last two weeks as one batch each.
    """
    static_feeds = [name for name in FEEDS if name != APPOINTMENTS.name]
    warehouse = Warehouse.over_extracts(spark, data_dir, static_feeds)
    start_job = partial(start_refresh, warehouse, today=today)
    appointments = _read_extracts(spark, data_dir, "appointments")
    if not replay(appointments, start_job, period_length=timedelta(weeks=1)):
        build(warehouse, today)
    return sort_mart(warehouse.read(MART).drop(BUILT_AT))


def stream_daily_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running appointment counts per clinic and day."""
    job = DailyBookings(scratch_folder(spark))
    replay(_read_extracts(spark, data_dir, "appointments"), job.start)
    return job.table.read()


def stream_severe_study_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per severe sleep study result, deduplicating redelivered rows."""
    job = SevereStudyAlerts(
        scratch_folder(spark), read_extract(spark, data_dir, "clinics")
    )
    replay(_read_extracts(spark, data_dir, "sleep_studies"), job.start)
    return job.table.read()


def stream_billing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match charges to completed appointments, regardless of arrival order."""
    job = BillingMatch(scratch_folder(spark))
    replay(_read_extracts(spark, data_dir, "appointments", "billing"), job.start)
    return job.table.read()


def stream_care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's visits into episodes, split by gaps of more than 30 days."""
    job = CareEpisodes(scratch_folder(spark))
    replay(_read_extracts(spark, data_dir, "appointments"), job.start)
    return job.table.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, invalid statuses and unknown IDs per nightly appointments extract."""
    job = QualityMonitor(
        scratch_folder(spark), *_read_extracts(spark, data_dir, "patients", "clinics")
    )
    replay(_read_extracts(spark, data_dir, "appointments"), job.start)
    return job.table.read()


def _read_extracts(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_extract(spark, data_dir, table) for table in tables]
