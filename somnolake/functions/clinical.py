"""Clinical code lists and business rules, expressed over cleaned columns."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source system codes, after trimming and case normalization.
GENDERS = ("M", "F", "OTHER")
APPOINTMENT_STATUSES = ("scheduled", "completed", "cancelled", "no_show")
FOLLOW_UP_TYPES = ("follow_up", "cpap_followup")
STUDY_TYPES = ("polysomnography", "home_sleep_test")
STUDY_STATUSES = ("pending", "completed", "failed")
NOTE_TYPES = ("assessment", "treatment_plan", "follow_up", "progress_note")
BILLING_STATUSES = ("pending", "approved", "denied", "paid")
COLLECTED_STATUSES = ("paid", "approved")

# Severity categories and their exclusive upper bounds on the apnea-hypopnea index (events/hour).
SEVERITY_CATEGORIES = ("normal", "mild", "moderate", "severe", "unknown")
SEVERITY_THRESHOLDS = {"normal": 5, "mild": 15, "moderate": 30}

# Inclusive (min, max) range of plausible device readings for each sleep study score.
PLAUSIBLE_SCORE_RANGES = {
    "ahi_score": (0, 200),
    "odi_score": (0, 200),
    "spo2_nadir": (50, 100),
}
SCORE_COLUMNS = tuple(PLAUSIBLE_SCORE_RANGES)

FOLLOW_UP_DAYS = 30


def has_status(*statuses: str) -> Column:
    """Check whether an appointment or study has one of `statuses`; null if its status is null."""
    return F.col("status").isin(*statuses)


def is_completed() -> Column:
    """Check whether an appointment or study is completed."""
    return has_status("completed")


def is_follow_up() -> Column:
    """Check whether an appointment is a follow-up; null if its type is null."""
    return F.col("appointment_type").isin(*FOLLOW_UP_TYPES)


def within_follow_up_period(days_to_next: Column) -> Column:
    """Check whether there is a next appointment within `FOLLOW_UP_DAYS`; never null."""
    return F.coalesce(days_to_next <= FOLLOW_UP_DAYS, F.lit(False))


def collected_amount() -> Column:
    """Return a bill's amount if it is paid or approved, otherwise null."""
    return F.when(F.col("billing_status").isin(*COLLECTED_STATUSES), F.col("amount"))


def is_plausible(*score_cols: str) -> Column:
    """Check whether all given score columns are non-null and within their plausible ranges."""
    return reduce(
        and_,
        (
            F.col(col_name).between(*PLAUSIBLE_SCORE_RANGES[col_name])
            for col_name in score_cols
        ),
    )


def severity_category(ahi: Column) -> Column:
    """Map an apnea-hypopnea index to a severity category. NaN must be replaced with null first."""
    category = F.when(ahi.isNull(), "unknown")
    for name, threshold in SEVERITY_THRESHOLDS.items():
        category = category.when(ahi < threshold, name)
    return category.otherwise("severe")
