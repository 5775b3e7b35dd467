"""The 73 data quality checks that every build must pass."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from somnolake.functions import clinical
from somnolake.functions.dates import date_literal
from somnolake.plans.mart import RATES
from somnolake.plans.schemas import MART
from somnolake.plans.staging import STAGING_MODELS
from somnolake.quality.checks import (
    AcceptedValues,
    BusinessRule,
    Check,
    NotNull,
    Relationship,
    Unique,
)

# The parent dimension referenced by each surrogate key and natural key.
PARENT_MODELS = {
    "patient_sk": "dim_patients",
    "patient_id": "dim_patients",
    "clinic_sk": "dim_clinics",
    "clinic_id": "dim_clinics",
    "clinician_id": "dim_clinicians",
}


def dated_after(today: date) -> Column:
    """Return a predicate for appointments dated after `today`, regardless of status."""
    return F.col("appointment_date") > date_literal(today)


def any_rate_out_of_range() -> Column:
    """Return a predicate for mart rows with any rate below 0 or above 1."""
    return reduce(or_, (~F.col(name).between(0, 1) for name in RATES))


def _build_model_checks(
    model: str,
    keys: Iterable[str] = (),
    required: Iterable[str] = (),
    references: Iterable[str] = (),
    codes: Mapping[str, tuple[str, ...]] | None = None,
) -> Iterator[Check]:
    """Yield the checks for a model.

    `keys` must be non-null and unique; `references` must be non-null and exist in the parent model.
    """
    yield from (NotNull(model, column) for column in (*keys, *references, *required))
    yield from (Unique(model, column) for column in keys)
    yield from (
        Relationship(model, column, PARENT_MODELS[column]) for column in references
    )
    yield from (
        AcceptedValues(model, column, values)
        for column, values in (codes or {}).items()
    )


CHECKS: tuple[Check, ...] = (
    *_build_model_checks(
        "stg_patients",
        keys=["patient_id"],
        required=["clinic_id", "date_of_birth"],
        codes={"gender": clinical.GENDERS},
    ),
    *_build_model_checks(
        "stg_appointments",
        keys=["appointment_id"],
        required=["patient_id", "clinic_id", "appointment_date"],
        codes={"status": clinical.APPOINTMENT_STATUSES},
    ),
    *_build_model_checks(
        "stg_sleep_studies",
        keys=["study_id"],
        required=["patient_id"],
        codes={"study_type": clinical.STUDY_TYPES, "status": clinical.STUDY_STATUSES},
    ),
    *_build_model_checks(
        "stg_clinician_notes", keys=["note_id"], required=["patient_id", "clinician_id"]
    ),
    *_build_model_checks(
        "stg_billing",
        keys=["billing_id"],
        required=["patient_id", "amount"],
        codes={"billing_status": clinical.BILLING_STATUSES},
    ),
    *_build_model_checks(
        "dim_patients",
        keys=["patient_sk", "patient_id"],
        references=["clinic_sk"],
        required=["date_of_birth"],
        codes={"gender": clinical.GENDERS},
    ),
    *_build_model_checks(
        "dim_clinics", keys=["clinic_sk", "clinic_id"], required=["clinic_name"]
    ),
    *_build_model_checks(
        "dim_clinicians",
        keys=["clinician_sk", "clinician_id"],
        references=["clinic_sk"],
    ),
    *_build_model_checks(
        "fct_appointments",
        keys=["appointment_sk", "appointment_id"],
        references=["patient_sk", "clinic_sk"],
        required=[
            "clinician_sk",
            "appointment_date",
            "status",
            "is_completed",
            "has_follow_up_within_30d",
        ],
        codes={"status": clinical.APPOINTMENT_STATUSES},
    ),
    *_build_model_checks(
        "fct_sleep_studies",
        keys=["study_sk", "study_id"],
        references=["patient_sk", "clinic_sk"],
        required=["severity_category"],
        codes={"severity_category": clinical.SEVERITY_CATEGORIES},
    ),
    *_build_model_checks(MART, required=["clinic_sk", "clinic_id", "month_date"]),
    BusinessRule("fct_appointments", None, "no_future_appointments", dated_after),
    BusinessRule(MART, None, "rates_valid", lambda today: any_rate_out_of_range()),
)

# An unknown id becomes a null surrogate key, which passes the relationship checks above. These
# extra checks identify the orphaned ids. They are diagnostic only and don't affect pass/fail status.
ORPHAN_CHECKS: tuple[Relationship, ...] = tuple(
    Relationship(name, column, PARENT_MODELS[column])
    for name, model in STAGING_MODELS.items()
    for column in model.feed.columns
    if column in PARENT_MODELS
)


def get_checks_by_type(check_type: type[Check]) -> list[Check]:
    """Return the checks in `CHECKS` of the given type."""
    return [check for check in CHECKS if isinstance(check, check_type)]
