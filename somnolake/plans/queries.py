"""Entry points that build models from a data directory. Tables are published, then read back."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.feeds import FEEDS, REFERENCE_FEEDS
from somnolake.functions.dates import REPORTING_DATE, timestamp_ntz_literal
from somnolake.plans.build import build, count_model_rows_and_ids, publish
from somnolake.plans.incremental import StoredMart, with_change_type
from somnolake.plans.mart import sort_mart
from somnolake.plans.run import run_pipeline
from somnolake.plans.schemas import MART
from somnolake.plans.star import Star, latest_version_reader, read_staged
from somnolake.sources.extracts import read_extract
from somnolake.sources.landing import read_landing_tables
from somnolake.storage.folders import run_with_work_folder, scratch_folder
from somnolake.warehouse import BUILT_AT, Warehouse

LAST_MART_REFRESH = datetime(2024, 12, 1)


def stg_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage patients: trim text, normalize gender and email case, default `is_active` to true."""
    return read_staged(spark, data_dir, "patients")


def stg_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage appointments: lowercase type and status, and fill null durations with a default."""
    return read_staged(spark, data_dir, "appointments")


def stg_sleep_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage sleep studies: lowercase type and status, and replace NaN scores with null."""
    return read_staged(spark, data_dir, "sleep_studies")


def stg_clinician_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage clinical notes that have a patient id: lowercase the type and trim the content."""
    return read_staged(spark, data_dir, "clinician_notes")


def stg_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage positive charges: trim text and normalize the case of code and status."""
    return read_staged(spark, data_dir, "billing")


def dim_clinics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clinic dimension."""
    return _publish_model(spark, data_dir, "dim_clinics")


def dim_clinicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clinician dimension, with full names and home clinic keys."""
    return _publish_model(spark, data_dir, "dim_clinicians")


def dim_patients(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Build the patient dimension, with age and hashed email and phone."""
    return _publish_model(spark, data_dir, "dim_patients", today)


def fct_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the appointment facts, with dimension keys and the 30-day follow-up flag."""
    return _publish_model(spark, data_dir, "fct_appointments")


def fct_sleep_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sleep study facts, with dimension keys, severity and report turnaround."""
    return _publish_model(spark, data_dir, "fct_sleep_studies")


def mart_clinic_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volumes, completion rates, follow-up compliance and revenue per clinic and month."""
    return sort_mart(_publish_model(spark, data_dir, MART))


def mart_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the latest row per id, so updates and duplicates do not inflate it."""
    read_raw = partial(read_extract, spark, data_dir)
    return run_with_work_folder(
        spark, lambda work_dir: Star(latest_version_reader(read_raw, work_dir))[MART]
    )


def mart_incremental_refresh(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_MART_REFRESH
) -> DataFrame:
    """Store the mart as of `last_refresh`, apply rows received since, and flag the changes."""
    read_raw = partial(read_extract, spark, data_dir)
    is_new = F.col("received_at") >= timestamp_ntz_literal(last_refresh)

    def read_existing(feed: str) -> DataFrame:
        return (
            read_raw(feed)
            if FEEDS[feed] in REFERENCE_FEEDS
            else read_raw(feed).filter(~is_new)
        )

    mart = StoredMart(scratch_folder(spark))
    mart.rebuild(read_existing)
    old_mart = mart.read()
    mart.take_in(read_existing, new=lambda feed: read_raw(feed).filter(is_new))
    return with_change_type(mart.read(), old_mart)


def build_analytics(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Publish all eleven models, and count the rows and distinct ids of each."""
    warehouse = Warehouse.over_extracts(spark, data_dir)
    build(warehouse, today)
    return count_model_rows_and_ids(warehouse)


def files_to_checked_mart(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Run the pipeline on the landing files and return the mart, regardless of run status."""
    warehouse = Warehouse.scratch(spark)
    run_pipeline(warehouse, read_landing_tables(spark, data_dir), today)
    return sort_mart(spark.table(warehouse.qualified(MART)).drop(BUILT_AT))


def _publish_model(
    spark: SparkSession, data_dir: str, model: str, today: date = REPORTING_DATE
) -> DataFrame:
    return publish(
        Warehouse.scratch(spark), Star.over_extracts(spark, data_dir, today), model
    )
