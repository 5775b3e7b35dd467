"""Predefined ingestion jobs that load a data directory into a new warehouse or report on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake import feeds
from somnolake.functions.dates import timestamp_ntz_literal
from somnolake.ingestion import audit, monitoring
from somnolake.ingestion.backfill import backfill
from somnolake.ingestion.loader import load, load_activity, load_lists, store_new_files
from somnolake.ingestion.raw_tables import cluster_rows
from somnolake.ingestion.typed_batches import (
    validate_and_write_batches,
    find_rule_violations,
)
from somnolake.operators.frames import union_all
from somnolake.session import run_concurrently
from somnolake.sources.extracts import EXTRACT_SCHEMAS, read_extract
from somnolake.sources.landing import (
    read_landing_tables,
    read_text_files,
    read_workbooks,
)
from somnolake.sources.records import list_validation_errors
from somnolake.storage.folders import scratch_folder, shared_folder
from somnolake.storage.tables import Table
from somnolake.warehouse import AUDIT_TABLE, Warehouse


def load_reference_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the clinic and clinician tables from the latest valid delivery of each."""
    warehouse = Warehouse.scratch(spark)
    load_lists(warehouse, read_text_files(spark, data_dir))
    return union_all(
        warehouse.read(feed.name).select(F.lit(feed.name).alias("feed"), *feed.columns)
        for feed in feeds.REFERENCE_FEEDS
    )


def ingest_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load patient CSV deliveries incrementally by `updated_at` and return the raw table."""
    return _load_and_read_table(read_text_files(spark, data_dir), feeds.PATIENTS)


def ingest_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load appointment JSON deliveries incrementally by `created_at` and return the raw table."""
    return _load_and_read_table(read_text_files(spark, data_dir), feeds.APPOINTMENTS)


def ingest_sleep_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sleep study CSV deliveries incrementally by `created_at` and return the raw table."""
    return _load_and_read_table(read_text_files(spark, data_dir), feeds.SLEEP_STUDIES)


def ingest_clinician_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clinical note JSON deliveries incrementally by `created_at` and return the raw table."""
    return _load_and_read_table(read_text_files(spark, data_dir), feeds.CLINICIAN_NOTES)


def ingest_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid delivery of billing workbooks and return the raw table."""
    return _load_and_read_table(read_workbooks(spark, data_dir), feeds.BILLING)


def ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five activity feeds and summarize files, rows and status per delivery and source."""
    warehouse = Warehouse.scratch(spark).create()
    entries = load_activity(warehouse, read_landing_tables(spark, data_dir))
    return audit.summarize(entries, ["delivered_at", "source_name"])


def ingest_resume_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery and return the audit log, which lists every file exactly once.

    The first load stops at the worst point: after writing the first delivery but before auditing
    it. A second load then resumes using only the state in the warehouse directory.
    """
    landing = read_text_files(spark, data_dir)
    first_delivered_at = timestamp_ntz_literal(
        landing.agg(F.min("delivered_at")).first()[0]
    )
    interrupted = Warehouse.scratch(spark)
    with shared_folder(spark).work_folder() as work_dir:
        first_delivery = landing.filter(F.col("delivered_at") == first_delivered_at)
        store_new_files(interrupted, first_delivery, feeds.INCREMENTAL_FEEDS, work_dir)

    resumed = Warehouse(spark, interrupted.root.path, interrupted.name)
    load(resumed, landing, feeds.INCREMENTAL_FEEDS)
    return resumed.read(AUDIT_TABLE).select(
        "file_id",
        "source_name",
        "file_name",
        "rows_ingested",
        "status",
        "error_message",
    )


def file_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation errors that source systems must fix, without loading the files."""
    landing = read_landing_tables(spark, data_dir)
    return union_all(
        list_validation_errors(landing, feed) for feed in feeds.FEEDS.values()
    )


def backfill_skipped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incremental feeds, then backfill and return the skipped late-arriving records."""
    warehouse = Warehouse.scratch(spark)
    landing = read_text_files(spark, data_dir)
    load(warehouse, landing, feeds.INCREMENTAL_FEEDS)
    backfill(warehouse, landing, feeds.INCREMENTAL_FEEDS)
    return union_all(
        warehouse.read(feed.name)
        .filter(F.isnull("_file_id"))
        .select(
            F.lit(feed.name).alias("feed"),
            F.col(feed.key).alias("record_id"),
            F.col(feed.cursor).alias("cursor_at"),
        )
        for feed in feeds.INCREMENTAL_FEEDS
    )


def raw_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid typed extracts to their raw tables and return the rule violations in the rest."""
    batches = {
        feed: read_extract(spark, data_dir, name) for name, feed in feeds.FEEDS.items()
    }
    validate_and_write_batches(Warehouse.scratch(spark).create(), batches)
    return union_all(find_rule_violations(df, feed) for feed, df in batches.items())


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three dated extracts clustered by date and clinic, and count rows per pair."""
    root = scratch_folder(spark)

    def write_and_count(feed: feeds.Feed) -> DataFrame:
        clustered_df = cluster_rows(read_extract(spark, data_dir, feed.name), feed)
        stored_df = Table(root / feed.name, EXTRACT_SCHEMAS[feed.name]).replace(
            clustered_df
        )
        period_col, clinic_col = feed.cluster_by
        counts = stored_df.groupBy(period_col, clinic_col).agg(
            F.count("*").alias("row_count")
        )
        return counts.select(
            F.lit(feed.name).alias("table_name"),
            F.col(period_col).cast("string").alias("period"),
            clinic_col,
            "row_count",
        )

    clustered_feeds = [feed for feed in feeds.ACTIVITY_FEEDS if feed.cluster_by]
    return union_all(run_concurrently(spark, write_and_count, clustered_feeds))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each nightly extract's high watermark and how many rows it would silently skip."""
    return monitoring.count_skipped_rows(*_load_cursors_and_watermarks(spark, data_dir))


def look_back_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lookback period each feed would need to recover its skipped rows."""
    return monitoring.compute_lookback_coverage(
        *_load_cursors_and_watermarks(spark, data_dir)
    )


def load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily attempts, failures, volume and freshness per source."""
    return monitoring.summarize_daily_health(read_extract(spark, data_dir, AUDIT_TABLE))


def load_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consecutive load failures and recovery times per source."""
    return monitoring.find_outages(read_extract(spark, data_dir, AUDIT_TABLE))


def _load_cursors_and_watermarks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the incremental feeds' cursors and watermarks.

    The watermarks are materialized so that Spark has size statistics for them.
    """
    cursors = union_all(
        monitoring.select_cursors(read_extract(spark, data_dir, feed.name), feed)
        for feed in feeds.INCREMENTAL_FEEDS
    )
    return cursors, scratch_folder(spark).keep(
        monitoring.compute_prior_watermarks(cursors)
    )


def _load_and_read_table(landing: DataFrame, feed: feeds.Feed) -> DataFrame:
    warehouse = Warehouse.scratch(landing.sparkSession)
    load(warehouse, landing, [feed])
    return warehouse.read(feed.name).select(
        *feed.columns, F.col("_file_id").alias("file_id")
    )
