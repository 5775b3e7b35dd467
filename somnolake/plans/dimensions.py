"""The clinic, clinician and patient dimensions.

Dimensions are not deduplicated: duplicate ids are preserved for the uniqueness checks to report.
Use `history.current` to reduce the inputs to one row per id where needed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.functions.dates import age_in_years, date_literal
from somnolake.functions.text import email_hash, full_name, phone_hash, surrogate_key


def build_clinic_dimension(raw_clinics: DataFrame) -> DataFrame:
    """Build the clinic dimension from the raw clinics, adding a surrogate key."""
    return raw_clinics.filter(F.col("clinic_id").isNotNull()).select(
        surrogate_key("clinic_id").alias("clinic_sk"),
        "clinic_id",
        "clinic_name",
        "city",
        "province",
        F.lit(True).alias("is_active"),
    )


def build_clinician_dimension(
    raw_clinicians: DataFrame, dim_clinics: DataFrame
) -> DataFrame:
    """Build the clinician dimension with trimmed names and the home clinic key."""
    valid_clinicians = raw_clinicians.filter(F.col("clinician_id").isNotNull())
    first_name = F.trim("first_name")
    last_name = F.trim("last_name")
    return _with_home_clinic(valid_clinicians, dim_clinics).select(
        surrogate_key("clinician_id").alias("clinician_sk"),
        "clinician_id",
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        full_name(first_name, last_name).alias("full_name"),
        "specialty",
        "clinic_id",
        "clinic_sk",
        F.lit(True).alias("is_active"),
    )


def build_patient_dimension(
    patients: DataFrame, dim_clinics: DataFrame, today: date
) -> DataFrame:
    """Build the dimension from staged patients, with age, home clinic key and hashed contacts."""
    return _with_home_clinic(patients, dim_clinics).select(
        surrogate_key("patient_id").alias("patient_sk"),
        "patient_id",
        "first_name",
        "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        "date_of_birth",
        age_in_years("date_of_birth", date_literal(today)).alias("age"),
        "gender",
        email_hash("email").alias("email_hash"),
        phone_hash("phone").alias("phone_hash"),
        "clinic_id",
        "clinic_sk",
        "is_active",
        "created_at",
        "updated_at",
    )


def _with_home_clinic(df: DataFrame, dim_clinics: DataFrame) -> DataFrame:
    return df.join(dim_clinics.select("clinic_id", "clinic_sk"), "clinic_id", "left")
