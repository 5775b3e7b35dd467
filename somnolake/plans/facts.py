"""The appointment and sleep study fact tables.

A fact appears once per combination of matching dimension rows. That multiplicity is stored as a
row weight (see `operators.weights`), so every join stays many-to-one even when the dimensions
contain duplicate ids.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.feeds import APPOINTMENTS
from somnolake.functions import clinical
from somnolake.functions.dates import days_between, month_start
from somnolake.functions.text import surrogate_key
from somnolake.operators.next_day import next_day_by_heats, next_day_by_window
from somnolake.operators.skew import HotKeys
from somnolake.operators.weights import WEIGHT_COLUMN, weight

DIMENSION_KEYS = ("patient_sk", "clinic_sk", "clinician_sk")

# Tie-breakers for a patient's same-day appointments, so results never depend on input order.
SAME_DAY_ORDER = tuple(
    name
    for name in APPOINTMENTS.columns
    if name not in ("patient_id", "appointment_date")
)


class Dimensions(NamedTuple):
    """The three dimensions that the fact tables reference."""

    patients: DataFrame
    clinics: DataFrame
    clinicians: DataFrame


def build_appointment_facts(
    appointments: DataFrame, dimensions: Dimensions, hot_keys: HotKeys
) -> DataFrame:
    """Build weighted appointment facts with dimension keys, status flags and days to next visit.

    The next visit is the patient's following appointment, regardless of clinic, type or status.
    `hot_keys` identifies the patients with too many appointments for a single task.
    """
    window_args = "patient_id", "appointment_date", SAME_DAY_ORDER
    regular_df, skewed_df = hot_keys.split(appointments)
    regular_df = next_day_by_window(regular_df, *window_args)
    if hot_keys:
        skewed_df = next_day_by_heats(skewed_df, *window_args)
    days_to_next = days_between(F.col("appointment_date"), F.col("next_day"))
    return _with_dimension_keys(regular_df, skewed_df, hot_keys, dimensions).select(
        surrogate_key("appointment_id").alias("appointment_sk"),
        "appointment_id",
        *DIMENSION_KEYS,
        "appointment_date",
        month_start("appointment_date").alias("appointment_month"),
        "appointment_type",
        "status",
        "duration_minutes",
        clinical.is_completed().alias("is_completed"),
        clinical.is_follow_up().alias("is_follow_up"),
        F.col("next_day").alias("next_appointment_date"),
        days_to_next.alias("days_to_next_appointment"),
        clinical.within_follow_up_period(days_to_next).alias(
            "has_follow_up_within_30d"
        ),
        "created_at",
        WEIGHT_COLUMN,
    )


def build_study_facts(
    studies: DataFrame, dimensions: Dimensions, hot_keys: HotKeys
) -> DataFrame:
    """Build weighted sleep study facts with dimension keys, severity and days to report."""
    return _with_dimension_keys(*hot_keys.split(studies), hot_keys, dimensions).select(
        surrogate_key("study_id").alias("study_sk"),
        "study_id",
        *DIMENSION_KEYS,
        "study_date",
        month_start("study_date").alias("study_month"),
        "study_type",
        "status",
        clinical.is_completed().alias("is_completed"),
        *clinical.SCORE_COLUMNS,
        clinical.severity_category(F.col("ahi_score")).alias("severity_category"),
        "report_generated_at",
        days_between(F.col("study_date"), F.col("report_generated_at")).alias(
            "days_to_report"
        ),
        "created_at",
        WEIGHT_COLUMN,
    )


def _with_dimension_keys(
    regular_df: DataFrame,
    skewed_df: DataFrame,
    hot_keys: HotKeys,
    dimensions: Dimensions,
) -> DataFrame:
    """Union the regular and skewed facts, adding the three surrogate keys and the row weight."""
    patient_lookup = _build_key_lookup(dimensions.patients, "patient")
    facts = _with_surrogate_key(regular_df, patient_lookup, "patient")
    if hot_keys:
        facts = facts.unionByName(
            _scale_weight_by_matches(hot_keys.look_up(skewed_df, patient_lookup))
        )
    for entity, dimension in (
        ("clinic", dimensions.clinics),
        ("clinician", dimensions.clinicians),
    ):
        facts = _with_surrogate_key(facts, _build_key_lookup(dimension, entity), entity)
    return facts


def _build_key_lookup(dimension: DataFrame, entity: str) -> DataFrame:
    """Return one row per dimension id, with its surrogate key and row count."""
    return (
        dimension.groupBy(f"{entity}_id")
        .agg(F.count("*").alias("matches"))
        .withColumn(f"{entity}_sk", surrogate_key(f"{entity}_id"))
    )


def _with_surrogate_key(facts: DataFrame, lookup: DataFrame, entity: str) -> DataFrame:
    return _scale_weight_by_matches(facts.join(lookup, f"{entity}_id", "left"))


def _scale_weight_by_matches(joined_df: DataFrame) -> DataFrame:
    scaled_weight = weight(joined_df) * F.coalesce("matches", F.lit(1))
    return joined_df.withColumn(WEIGHT_COLUMN, scaled_weight).drop("matches")
