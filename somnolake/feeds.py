"""Schemas, constraints and load strategies for the seven source feeds."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A feed column and the constraints its values must satisfy to be loaded."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Feed:
    """A file-based source dataset, loaded into a raw table of the same name.

    A feed with a `cursor` column is loaded incrementally by appending rows past the high-water
    mark. A feed without one is fully refreshed by each delivery. `source_name` identifies the feed
    in the audit log, and `cluster_by` lists the raw table's clustering columns.
    """

    name: str
    source_name: str
    file_format: str
    fields: tuple[Field, ...]
    cursor: str | None = None
    cluster_by: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The name of the natural key column."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


CLINICS = Feed(
    name="clinics",
    source_name="load_clinics",
    file_format="csv",
    fields=(
        Field("clinic_id", "string", 10, required=True),
        Field("clinic_name", "string", 100, required=True),
        Field("city", "string", 50),
        Field("province", "string", 50),
    ),
)

CLINICIANS = Feed(
    name="clinicians",
    source_name="load_clinicians",
    file_format="csv",
    fields=(
        Field("clinician_id", "string", 36, required=True),
        Field("first_name", "string", 50),
        Field("last_name", "string", 50),
        Field("specialty", "string", 100),
        Field("clinic_id", "string", 10),
    ),
)

PATIENTS = Feed(
    name="patients",
    source_name="ingest_patients",
    file_format="csv",
    cursor="updated_at",
    fields=(
        Field("patient_id", "string", 36, required=True),
        Field("first_name", "string", 50),
        Field("last_name", "string", 50),
        Field("date_of_birth", "date"),
        Field("gender", "string", 10),
        Field("email", "string", 150),
        Field("phone", "string", 30),
        Field("clinic_id", "string", 10),
        Field("is_active", "boolean"),
        Field("created_at", "timestamp_ntz"),
        Field("updated_at", "timestamp_ntz"),
    ),
)

APPOINTMENTS = Feed(
    name="appointments",
    source_name="ingest_appointments",
    file_format="json",
    cursor="created_at",
    cluster_by=("appointment_date", "clinic_id"),
    fields=(
        Field("appointment_id", "string", 36, required=True),
        Field("patient_id", "string", 36),
        Field("clinic_id", "string", 10),
        Field("clinician_id", "string", 36),
        Field("appointment_date", "date"),
        Field("appointment_type", "string", 50),
        Field("status", "string", 20),
        Field("duration_minutes", "bigint"),
        Field("created_at", "timestamp_ntz"),
    ),
)

SLEEP_STUDIES = Feed(
    name="sleep_studies",
    source_name="ingest_sleep_studies",
    file_format="csv",
    cursor="created_at",
    cluster_by=("study_date", "clinic_id"),
    fields=(
        Field("study_id", "string", 36, required=True),
        Field("patient_id", "string", 36),
        Field("clinic_id", "string", 10),
        Field("clinician_id", "string", 36),
        Field("study_date", "date"),
        Field("study_type", "string", 30),
        Field("status", "string", 20),
        Field("ahi_score", "double"),
        Field("odi_score", "double"),
        Field("spo2_nadir", "double"),
        Field("report_generated_at", "timestamp_ntz"),
        Field("created_at", "timestamp_ntz"),
    ),
)

CLINICIAN_NOTES = Feed(
    name="clinician_notes",
    source_name="ingest_clinician_notes",
    file_format="json",
    cursor="created_at",
    fields=(
        Field("note_id", "string", 36, required=True),
        Field("patient_id", "string", 36),
        Field("clinician_id", "string", 36),
        Field("appointment_id", "string", 36),
        Field("note_date", "timestamp_ntz"),
        Field("note_type", "string", 50),
        Field("content", "string", 4000),
        Field("created_at", "timestamp_ntz"),
    ),
)

BILLING = Feed(
    name="billing",
    source_name="ingest_billing",
    file_format="xlsx",
    cluster_by=("billing_month", "clinic_id"),
    fields=(
        Field("billing_id", "string", 36, required=True),
        Field("patient_id", "string", 36),
        Field("clinic_id", "string", 10),
        Field("appointment_id", "string", 36),
        Field("service_date", "date"),
        Field("service_code", "string", 10),
        Field("service_description", "string", 100),
        Field("amount", "double"),
        Field("insurance_provider", "string", 100),
        Field("billing_status", "string", 20),
        Field("billing_month", "string", 7),
        Field("created_at", "timestamp_ntz"),
    ),
)

REFERENCE_FEEDS = (CLINICS, CLINICIANS)
INCREMENTAL_FEEDS = (PATIENTS, APPOINTMENTS, SLEEP_STUDIES, CLINICIAN_NOTES)
ACTIVITY_FEEDS = (*INCREMENTAL_FEEDS, BILLING)
FEEDS = {feed.name: feed for feed in (*REFERENCE_FEEDS, *ACTIVITY_FEEDS)}
