"""Staging models: normalize text, fill in defaults and filter out invalid raw rows.

Duplicate rows, duplicate ids and unexpected codes are kept for the quality checks to report. The
rules are SQL expressions, so one definition works for DataFrames, streams and catalog views.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from somnolake import feeds

TRIMMED = "trim({})"
# Without the collation, case conversion would depend on the JVM locale.
LOWER_CASE = "CAST(lower(trim({}) COLLATE UNICODE) AS string)"
UPPER_CASE = "CAST(upper(trim({}) COLLATE UNICODE) AS string)"
NAN_TO_NULL = "nanvl({}, CAST(NULL AS double))"

DEFAULT_DURATION_MINUTES = 30


@dataclass(frozen=True)
class StagingModel:
    """Cleaning rules for one feed. Call it on a raw DataFrame to get the staged rows.

    A row must have a non-null key and satisfy every condition in `requires`.
    """

    feed: feeds.Feed
    cleaning: Mapping[str, str]
    requires: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"stg_{self.feed.name}"

    def __call__(self, raw: DataFrame) -> DataFrame:
        return raw.filter(self._condition()).selectExpr(*self._columns())

    def select_from(self, table: str) -> str:
        """Return the equivalent SELECT statement, for defining a view over a catalog table."""
        return f"SELECT {', '.join(self._columns())} FROM {table} WHERE {self._condition()}"

    def _condition(self) -> str:
        return " AND ".join([f"{self.feed.key} IS NOT NULL", *self.requires])

    def _columns(self) -> list[str]:
        return [
            (
                f"{self.cleaning[name].format(name)} AS {name}"
                if name in self.cleaning
                else name
            )
            for name in self.feed.columns
        ]


stage_patients = StagingModel(
    feeds.PATIENTS,
    cleaning={
        "first_name": TRIMMED,
        "last_name": TRIMMED,
        "gender": UPPER_CASE,
        "email": LOWER_CASE,
        "phone": TRIMMED,
        "is_active": "coalesce({}, true)",
    },
)

stage_appointments = StagingModel(
    feeds.APPOINTMENTS,
    cleaning={
        "appointment_type": LOWER_CASE,
        "status": LOWER_CASE,
        "duration_minutes": f"coalesce({{}}, {DEFAULT_DURATION_MINUTES})",
    },
)

stage_sleep_studies = StagingModel(
    feeds.SLEEP_STUDIES,
    cleaning={
        "study_type": LOWER_CASE,
        "status": LOWER_CASE,
        "ahi_score": NAN_TO_NULL,
        "odi_score": NAN_TO_NULL,
        "spo2_nadir": NAN_TO_NULL,
    },
)

stage_clinician_notes = StagingModel(
    feeds.CLINICIAN_NOTES,
    cleaning={"note_type": LOWER_CASE, "content": TRIMMED},
    requires=("patient_id IS NOT NULL",),
)

stage_billing = StagingModel(
    feeds.BILLING,
    cleaning={
        "service_code": UPPER_CASE,
        "service_description": TRIMMED,
        "insurance_provider": TRIMMED,
        "billing_status": LOWER_CASE,
        "billing_month": TRIMMED,
    },
    requires=("amount > 0", "NOT isnan(amount)"),
)

STAGING_MODELS = {
    model.name: model
    for model in (
        stage_patients,
        stage_appointments,
        stage_sleep_studies,
        stage_clinician_notes,
        stage_billing,
    )
}
