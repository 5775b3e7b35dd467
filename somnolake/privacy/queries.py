"""Predefined masking and erasure jobs that run on a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.feeds import FEEDS, Feed
from somnolake.functions.dates import REPORTING_DATE
from somnolake.ingestion.raw_tables import prepare_raw_rows
from somnolake.operators.frames import literal_frame, union_all
from somnolake.plans.build import build
from somnolake.plans.schemas import model_columns
from somnolake.plans.star import Star
from somnolake.privacy.erasure import erase, count_table_rows
from somnolake.privacy.export import export_by_clinic, build_export_manifest
from somnolake.privacy.roles import STANDARD_ROLES, publish_views, read_as_role
from somnolake.session import run_concurrently
from somnolake.sources.extracts import read_extract
from somnolake.storage.folders import scratch_folder, shared_folder
from somnolake.warehouse import Warehouse


def role_views(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str] = STANDARD_ROLES,
    today: date = REPORTING_DATE,
) -> DataFrame:
    """Publish each role's views and return the patient dimension as each role sees it."""
    warehouse = Warehouse.over_extracts(spark, data_dir, ["patients", "clinics"])
    build(warehouse, today, ["dim_clinics", "dim_patients"])
    publish_views(warehouse, *roles)
    return union_all(
        read_as_role(warehouse, role, "dim_patients").select(
            F.lit(role).alias("role"), *model_columns("dim_patients")
        )
        for role in roles
    )


def clinic_scoped_export(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Write the per-clinic exports and return a manifest of their row counts."""
    star = Star.over_extracts(spark, data_dir, today)
    with shared_folder(spark).work_folder() as work_dir:
        export_dir = export_by_clinic(
            star.with_facts_kept(work_dir), scratch_folder(spark)
        )
    return build_export_manifest(export_dir, star["dim_clinics"])


def erase_patients(
    spark: SparkSession,
    data_dir: str,
    patient_ids: DataFrame | None = None,
    today: date = REPORTING_DATE,
) -> DataFrame:
    """Build a scratch warehouse, erase the given patients, and return row counts before and after.

    `patient_ids` defaults to the patients who are inactive in every version of their record.
    """
    warehouse = Warehouse.scratch(spark)

    def load_feed(feed: Feed) -> None:
        warehouse.append(
            feed.name, prepare_raw_rows(read_extract(spark, data_dir, feed.name), feed)
        )

    run_concurrently(spark, load_feed, FEEDS.values())
    build(warehouse, today)
    if patient_ids is None:
        always_inactive = F.bool_and(F.col("is_active").eqNullSafe(False)).alias(
            "inactive"
        )
        patient_statuses = (
            warehouse.read("patients").groupBy("patient_id").agg(always_inactive)
        )
        patient_ids = patient_statuses.filter("inactive")

    before = count_table_rows(warehouse)
    erase(warehouse, patient_ids, today)
    counts = [
        (name, before[name], after)
        for name, after in count_table_rows(warehouse).items()
    ]
    return literal_frame(
        spark, counts, "table_name string, rows_before bigint, rows_after bigint"
    )
