"""SCD Type 2 history and point-in-time lookups for patient records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.operators.latest import row_precedence
from somnolake.operators.skew import HotKeys
from somnolake.operators.timeline import (
    with_window_measures,
    as_of_join,
    lead_struct,
    row_number_in_key,
    lag_struct,
)
from somnolake.plans.staging import stage_patients

TRACKED_ATTRIBUTES = (
    "first_name",
    "last_name",
    "date_of_birth",
    "gender",
    "email",
    "phone",
    "clinic_id",
    "is_active",
)


def build_patient_history(patients_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from a patients extract, with one row per patient version.

    An update creates a version only if a tracked attribute changes after cleaning. Ties on
    `updated_at` are resolved by the latest `received_at`. `valid_to` is exclusive.
    """
    valid_df = patients_df.dropna(subset=["patient_id", "updated_at"])
    precedence = row_precedence(valid_df.columns, "patient_id", ["received_at"])
    updates_df = stage_patients(
        valid_df.groupBy("patient_id", "updated_at")
        .agg(F.max(precedence).alias("save"))
        .select("patient_id", "save.*")
    )

    hot_keys = HotKeys.find(valid_df, "patient_id")
    order_cols = ["updated_at"]
    lagged_df = with_window_measures(
        updates_df, hot_keys, order_cols, {"before": lag_struct(*TRACKED_ATTRIBUTES)}
    )
    changes_df = lagged_df.filter(
        ~F.struct(*TRACKED_ATTRIBUTES).eqNullSafe(F.col("before"))
    )
    measures = {"version": row_number_in_key(), "next": lead_struct("updated_at")}
    return with_window_measures(
        changes_df.drop("before"), hot_keys, order_cols, measures
    ).select(
        "patient_id",
        F.col("version").cast("int"),
        *TRACKED_ATTRIBUTES,
        F.col("updated_at").alias("valid_from"),
        F.col("next.updated_at").alias("valid_to"),
        F.isnull("next").alias("is_current"),
    )


def with_home_clinic_at_booking(
    appointments_df: DataFrame, patients_df: DataFrame
) -> DataFrame:
    """Join each staged appointment to the patient's home clinic as of the booking time."""
    bookings_df = appointments_df.select(
        "appointment_id", "patient_id", "clinic_id", "created_at"
    )
    patient_versions_df = patients_df.select(
        "patient_id", "updated_at", "received_at", "clinic_id"
    )
    joined_df = as_of_join(
        bookings_df,
        patient_versions_df,
        "patient_id",
        "created_at",
        "updated_at",
        into="chart",
    )
    return joined_df.select(
        *bookings_df.columns,
        F.col("chart.updated_at").alias("version_at"),
        F.col("chart.clinic_id").alias("home_clinic_id"),
        (F.col("clinic_id") != F.col("chart.clinic_id")).alias("is_away"),
    )
