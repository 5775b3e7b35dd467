"""Predefined merge and history queries over a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.feeds import APPOINTMENTS, BILLING, CLINICIANS, PATIENTS, Feed
from somnolake.functions.dates import timestamp_ntz_literal
from somnolake.history.current import (
    CurrentTable,
    with_correction_flag,
    with_correction_action,
    with_merge_action,
)
from somnolake.history.patients import (
    build_patient_history,
    with_home_clinic_at_booking,
)
from somnolake.history.refreshes import (
    get_accepted_snapshots,
    diff_billing_snapshots,
    build_roster_history,
)
from somnolake.plans.star import read_staged
from somnolake.sources.extracts import read_extract
from somnolake.sources.landing import read_text_files, read_workbooks
from somnolake.storage.folders import scratch_folder
from somnolake.storage.tables import Table

LAST_MERGE = datetime(2024, 7, 1)


def patient_upsert(
    spark: SparkSession, data_dir: str, last_merge: datetime = LAST_MERGE
) -> DataFrame:
    """Write the latest patient records as of `last_merge`, then upsert all rows received since."""
    _, merged_df = _merge_since(spark, data_dir, PATIENTS, last_merge)
    return merged_df


def merge_late_appointments(
    spark: SparkSession, data_dir: str, last_merge: datetime = LAST_MERGE
) -> DataFrame:
    """Upsert appointments by id, including late and amended rows a high-water mark would skip."""
    before_df, merged_df = _merge_since(spark, data_dir, APPOINTMENTS, last_merge)
    return with_merge_action(merged_df, before_df, APPOINTMENTS)


def billing_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per bill, then upsert finance corrections instead of doing a full reload."""
    billing_table = CurrentTable.of_corrected_bills(scratch_folder(spark))
    billing_table.merge(
        with_correction_flag(
            read_extract(spark, data_dir, "billing"), corrections=False
        )
    )
    before_df = billing_table.read()
    billing_table.merge(
        with_correction_flag(
            read_extract(spark, data_dir, "billing_corrections"), corrections=True
        )
    )
    return with_correction_action(billing_table.read(), before_df)


def billing_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills added, removed or changed by each accepted workbook delivery."""
    landing_df = read_workbooks(spark, data_dir)
    return diff_billing_snapshots(
        get_accepted_snapshots(landing_df, BILLING, scratch_folder(spark))
    )


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the SCD Type 2 history of patient records."""
    return _stored(build_patient_history(read_extract(spark, data_dir, "patients")))


def clinician_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the SCD Type 2 history of clinician transfers, specialties and departures."""
    landing_df = read_text_files(spark, data_dir)
    return _stored(
        build_roster_history(
            get_accepted_snapshots(landing_df, CLINICIANS, scratch_folder(spark))
        )
    )


def home_clinic_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each appointment with the patient's home clinic as of the booking time."""
    appointments_df = read_staged(spark, data_dir, "appointments")
    return with_home_clinic_at_booking(
        appointments_df, read_extract(spark, data_dir, "patients")
    )


def _merge_since(
    spark: SparkSession, data_dir: str, feed: Feed, last_merge: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return a feed's current table before and after merging rows received since `last_merge`."""
    extract_df = read_extract(spark, data_dir, feed.name)
    is_new = F.col("received_at") >= timestamp_ntz_literal(last_merge)
    table = CurrentTable.of_feed(scratch_folder(spark), feed)
    table.merge(extract_df.filter(~is_new))
    before_df = table.read()
    table.merge(extract_df.filter(is_new))
    return before_df, table.read()


def _stored(history_df: DataFrame) -> DataFrame:
    table = Table(
        scratch_folder(history_df.sparkSession), history_df.schema.toNullable().toDDL()
    )
    return table.replace(history_df)
