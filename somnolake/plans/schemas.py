"""Schemas of the published analytics tables, which dashboards and exports depend on."""

from __future__ import annotations

from somnolake.plans.staging import STAGING_MODELS

MART = "mart_clinic_monthly_metrics"

ANALYTICS_SCHEMAS = {
    "dim_clinics": (
        "clinic_sk string, clinic_id string, clinic_name string, city string, province string, "
        "is_active boolean"
    ),
    "dim_clinicians": (
        "clinician_sk string, clinician_id string, first_name string, last_name string, "
        "full_name string, specialty string, clinic_id string, clinic_sk string, is_active boolean"
    ),
    "dim_patients": (
        "patient_sk string, patient_id string, first_name string, last_name string, "
        "full_name string, date_of_birth date, age int, gender string, email_hash string, "
        "phone_hash string, clinic_id string, clinic_sk string, is_active boolean, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "fct_appointments": (
        "appointment_sk string, appointment_id string, patient_sk string, clinic_sk string, "
        "clinician_sk string, appointment_date date, appointment_month date, "
        "appointment_type string, status string, duration_minutes bigint, is_completed boolean, "
        "is_follow_up boolean, next_appointment_date date, days_to_next_appointment int, "
        "has_follow_up_within_30d boolean, created_at timestamp_ntz"
    ),
    "fct_sleep_studies": (
        "study_sk string, study_id string, patient_sk string, clinic_sk string, "
        "clinician_sk string, study_date date, study_month date, study_type string, "
        "status string, is_completed boolean, ahi_score double, odi_score double, "
        "spo2_nadir double, severity_category string, report_generated_at timestamp_ntz, "
        "days_to_report int, created_at timestamp_ntz"
    ),
    MART: (
        "clinic_sk string, clinic_id string, clinic_name string, city string, province string, "
        "month_date date, month_year string, total_appointments bigint, "
        "completed_appointments bigint, cancelled_appointments bigint, "
        "no_show_appointments bigint, appointment_completion_rate double, total_studies bigint, "
        "completed_studies bigint, study_completion_rate double, "
        "patients_with_followup_30d bigint, patients_needing_followup bigint, "
        "followup_compliance_rate double, total_billed_amount double, "
        "total_collected_amount double"
    ),
}

# The natural key column used to look up rows in each of the eleven models.
NATURAL_IDS = {
    **{name: model.feed.key for name, model in STAGING_MODELS.items()},
    "dim_clinics": "clinic_id",
    "dim_clinicians": "clinician_id",
    "dim_patients": "patient_id",
    "fct_appointments": "appointment_id",
    "fct_sleep_studies": "study_id",
    MART: "clinic_id",
}


def model_columns(model: str) -> list[str]:
    """Return the column names of an analytics table, excluding the build timestamp."""
    return [column.split()[0] for column in ANALYTICS_SCHEMAS[model].split(",")]
