"""Patient care reports. All inputs are staged DataFrames unless stated otherwise.

Where possible, a patient's events are deduplicated by day or month before sorting. This bounds
the row count per patient, even for a skewed key such as a shared walk-in account.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnolake.functions.clinical import (
    FOLLOW_UP_DAYS,
    collected_amount,
    has_status,
    is_completed,
    is_follow_up,
)
from somnolake.functions.dates import (
    date_literal,
    days_between,
    month_number,
    month_start,
)
from somnolake.functions.measures import money_sum, rate
from somnolake.operators.frames import union_all
from somnolake.operators.skew import HotKeys
from somnolake.operators.timeline import with_window_measures, lead_struct
from somnolake.plans.facts import SAME_DAY_ORDER

STUDY_STEP = "sleep_study"

# Care funnel steps, in order, mapped to the event type that completes each one.
FUNNEL_STEPS = {
    "consulted": "initial_consult",
    "studied": STUDY_STEP,
    "reviewed": "sleep_study_review",
    "treated": "cpap_followup",
}


def visits(appointments: DataFrame) -> DataFrame:
    """Return completed appointments with a non-null patient ID and date."""
    return appointments.filter(is_completed()).dropna(
        subset=["patient_id", "appointment_date"]
    )


def with_next_appointment(appointments: DataFrame) -> DataFrame:
    """Return each appointment with the date and type of the patient's next one, of any status.

    The next type depends on same-day ordering, so hot patient keys are range-partitioned to sort.
    """
    lead_cols = ["appointment_date", "appointment_type"]
    order_by = [
        F.asc_nulls_last(name) for name in ("appointment_date", *SAME_DAY_ORDER)
    ]
    hot_keys = HotKeys.find(appointments, "patient_id")
    return with_window_measures(
        appointments, hot_keys, order_by, {"next": lead_struct(*lead_cols)}
    ).select(
        "appointment_id",
        "patient_id",
        *lead_cols,
        *(F.col(f"next.{name}").alias(f"next_{name}") for name in lead_cols),
    )


def compute_follow_up_compliance(appointments: DataFrame) -> DataFrame:
    """Compute the share of patients followed up 1 to 30 days after a visit, per clinic and month.

    Only completed follow-ups count. This is stricter than the mart metric, which counts
    appointments and accepts any next booking.
    """
    epoch_day = F.unix_date("appointment_date")
    later_days_window = (
        Window.partitionBy("patient_id")
        .orderBy(epoch_day.desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    next_follow_up = F.min(F.when(F.col("has_follow_up"), epoch_day)).over(
        later_days_window
    )
    seen_count = F.count("*")
    followed_up_count = F.count_if("followed_up")
    return (
        visits(appointments)
        .groupBy("patient_id", "clinic_id", "appointment_date")
        .agg(F.bool_or(is_follow_up()).alias("has_follow_up"))
        .withColumn("followed_up", next_follow_up - epoch_day <= FOLLOW_UP_DAYS)
        .groupBy(
            "patient_id",
            "clinic_id",
            month_start("appointment_date").alias("month_date"),
        )
        .agg(F.bool_or("followed_up").alias("followed_up"))
        .groupBy("clinic_id", "month_date")
        .agg(
            seen_count.alias("patients_seen"),
            followed_up_count.alias("patients_followed_up"),
            rate(followed_up_count, seen_count).alias("compliance_rate"),
        )
    )


def build_recall_list(
    appointments: DataFrame, current_patients: DataFrame, today: date
) -> DataFrame:
    """Return active patients last seen over 30 days ago with no upcoming appointment."""
    appt_date = F.col("appointment_date")
    as_of = date_literal(today)
    overdue_patients = (
        appointments.filter(appt_date.isNotNull())
        .groupBy("patient_id")
        .agg(
            F.max(F.when(is_completed() & (appt_date <= as_of), appt_date)).alias(
                "last_visit_date"
            ),
            F.count_if(has_status("scheduled") & (appt_date >= as_of)).alias("booked"),
        )
        .withColumn(
            "days_overdue",
            days_between(F.col("last_visit_date"), as_of) - FOLLOW_UP_DAYS,
        )
        .filter((F.col("days_overdue") > 0) & (F.col("booked") == 0))
    )
    return (
        current_patients.filter("is_active")
        .join(overdue_patients, "patient_id")
        .select("patient_id", "clinic_id", "last_visit_date", "days_overdue")
    )


def build_care_funnel(appointments: DataFrame, studies: DataFrame) -> DataFrame:
    """Count patients who reach each of the `FUNNEL_STEPS` in order, by month of first consult."""
    visit_types = [
        event_type for event_type in FUNNEL_STEPS.values() if event_type != STUDY_STEP
    ]
    visit_events = appointments.filter(
        is_completed() & F.col("appointment_type").isin(visit_types)
    ).select(
        "patient_id",
        F.col("appointment_type").alias("kind"),
        F.col("appointment_date").alias("day"),
    )
    study_events = studies.filter(is_completed()).select(
        "patient_id", F.lit(STUDY_STEP).alias("kind"), F.col("study_date").alias("day")
    )
    events = visit_events.unionByName(study_events).dropna().distinct()

    is_in_sequence = F.lit(True)
    for step, event_type in FUNNEL_STEPS.items():
        first_date = F.min(
            F.when((F.col("kind") == event_type) & is_in_sequence, F.col("day"))
        )
        events = events.withColumn(
            step, first_date.over(Window.partitionBy("patient_id"))
        )
        is_in_sequence = F.col("day") >= F.col(step)

    is_consult = F.col("kind") == FUNNEL_STEPS["consulted"]
    return (
        events.filter(is_consult & (F.col("day") == F.col("consulted")))
        .groupBy(month_start("consulted").alias("cohort_month"))
        .agg(*(F.count(step).alias(step) for step in FUNNEL_STEPS))
    )


def compute_cohort_retention(appointments: DataFrame) -> DataFrame:
    """Compute monthly patient retention, with cohorts defined by month of first visit."""
    cohort_month = F.min("month").over(Window.partitionBy("patient_id"))
    months_since = month_number("month") - month_number("cohort_month")
    # Every patient is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_patients").over(Window.partitionBy("cohort_month"))
    return (
        visits(appointments)
        .select("patient_id", month_start("appointment_date").alias("month"))
        .distinct()
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_patients"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_patients",
        )
        .withColumn(
            "retention_rate", rate(F.col("active_patients"), F.col("cohort_size"))
        )
    )


def summarize_patients(
    patients: DataFrame,
    appointments: DataFrame,
    studies: DataFrame,
    notes: DataFrame,
    bills: DataFrame,
) -> DataFrame:
    """Aggregate visits, studies, notes and revenue for each registered patient.

    The five feeds are unioned and aggregated together, using one shuffle instead of four joins.
    """
    sources = {
        "chart": patients.select("patient_id"),
        "appointment": appointments.select("patient_id", "status", "appointment_date"),
        "study": studies.select("patient_id", "ahi_score"),
        "note": notes.select("patient_id"),
        "bill": bills.select("patient_id", "amount", "billing_status"),
    }
    record_type = F.col("kind")
    return (
        union_all(df.withColumn("kind", F.lit(name)) for name, df in sources.items())
        .groupBy("patient_id")
        .agg(
            F.bool_or(record_type == "chart").alias("is_registered"),
            F.count_if(record_type == "appointment").alias("total_appointments"),
            F.count_if(is_completed()).alias("completed_appointments"),
            F.count_if(has_status("no_show")).alias("no_show_appointments"),
            F.max(F.when(is_completed(), F.col("appointment_date"))).alias(
                "last_visit_date"
            ),
            F.count_if(record_type == "study").alias("total_studies"),
            F.max("ahi_score").alias("max_ahi"),
            F.count_if(record_type == "note").alias("total_notes"),
            money_sum(F.col("amount")).alias("total_billed_amount"),
            money_sum(collected_amount()).alias("total_collected_amount"),
        )
        .filter("is_registered")
        .drop("is_registered")
    )
