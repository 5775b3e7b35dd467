"""Predefined data quality and profiling queries that run on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.feeds import ACTIVITY_FEEDS
from somnolake.functions.dates import REPORTING_DATE
from somnolake.operators.frames import union_all
from somnolake.plans.star import Star
from somnolake.quality import violations
from somnolake.quality.catalog import ORPHAN_CHECKS, get_checks_by_type
from somnolake.quality.checks import AcceptedValues, NotNull, Relationship, Unique
from somnolake.quality.profiling import find_heavy_hitters, profile_columns
from somnolake.quality.suite import find_failing_values, run_checks
from somnolake.quality.visit_links import find_link_conflicts
from somnolake.sources.extracts import read_extract
from somnolake.storage.folders import run_with_work_folder


def check_suite(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Run all 73 checks and return the failure count for each."""
    star = Star.over_extracts(spark, data_dir, today)
    return run_with_work_folder(
        spark, lambda work_dir: run_checks(star.with_facts_kept(work_dir))
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model rows with a null in a required column."""
    return violations.find_null_rows(
        Star.over_extracts(spark, data_dir), get_checks_by_type(NotNull)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated natural and surrogate keys."""
    return find_failing_values(
        Star.over_extracts(spark, data_dir), get_checks_by_type(Unique)
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes that are not among their column's accepted values."""
    return find_failing_values(
        Star.over_extracts(spark, data_dir), get_checks_by_type(AcceptedValues)
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose surrogate or natural key has no matching patient, clinic or clinician."""
    checks = [*get_checks_by_type(Relationship), *ORPHAN_CHECKS]
    return violations.find_orphan_rows(Star.over_extracts(spark, data_dir), checks)


def check_no_future_appointments(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Return appointment facts dated after `today`."""
    facts = Star.over_extracts(spark, data_dir, today)["fct_appointments"]
    return violations.find_future_appointments(facts, today)


def visit_link_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notes and bills whose patient, clinician, clinic or date differs from their visit's."""
    tables = "appointments", "clinician_notes", "billing"
    return find_link_conflicts(
        *(read_extract(spark, data_dir, table) for table in tables)
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five feeds: nulls, max length and approximate distinct count."""
    return union_all(
        profile_columns(read_extract(spark, data_dir, feed.name)).select(
            F.lit(feed.name).alias("feed"), "*"
        )
        for feed in ACTIVITY_FEEDS
    )


def heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hot keys found in at least 1% of appointments, such as a shared walk-in account."""
    appointments = read_extract(spark, data_dir, "appointments")
    return find_heavy_hitters(appointments, ["patient_id", "clinic_id", "clinician_id"])
