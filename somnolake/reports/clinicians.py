"""Clinician workload and documentation reports. Inputs are staged DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnolake.functions.clinical import is_completed
from somnolake.functions.dates import days_between, month_start
from somnolake.functions.measures import rate, sum_or_zero
from somnolake.operators.frames import union_all


def build_scorecard(appointments: DataFrame, studies: DataFrame) -> DataFrame:
    """Build clinician metrics, ranked by completed visit minutes within each clinic and month."""
    group_keys = ["clinic_id", "month_date", "clinician_id"]
    is_appointment = F.isnotnull("appointment_date")
    is_visit = is_appointment & is_completed()
    booked_count = F.count_if(is_appointment)
    completed_count = F.count_if(is_visit)
    rank_window = Window.partitionBy("clinic_id", "month_date").orderBy(
        F.desc("visit_minutes")
    )
    return (
        union_all([appointments, studies])
        .withColumn(
            "month_date", month_start(F.coalesce("appointment_date", "study_date"))
        )
        .dropna(subset=group_keys)
        .groupBy(group_keys)
        .agg(
            booked_count.alias("total_appointments"),
            completed_count.alias("completed_appointments"),
            F.count_if(~is_appointment & is_completed()).alias("completed_studies"),
            sum_or_zero(F.when(is_visit, F.col("duration_minutes"))).alias(
                "visit_minutes"
            ),
            rate(completed_count, booked_count).alias("appointment_completion_rate"),
        )
        .withColumn("workload_rank", F.rank().over(rank_window))
    )


def compute_note_coverage(appointments: DataFrame, notes: DataFrame) -> DataFrame:
    """Compute each clinician's share of visits with a note and mean days to the first note.

    Both sides are deduplicated before the join, so each appointment ID has one aggregated notes
    row and at most one visit per clinician and date.
    """
    visits = (
        appointments.filter(is_completed())
        .select("appointment_id", "clinician_id", "appointment_date")
        .dropna()
        .distinct()
    )
    first_notes = notes.groupBy("appointment_id").agg(
        F.lit(True).alias("has_note"), F.min("created_at").alias("first_signed")
    )
    days_to_note = days_between(F.col("appointment_date"), F.col("first_signed"))
    return (
        visits.join(first_notes, "appointment_id", "left")
        .groupBy("clinician_id")
        .agg(
            F.count("*").alias("visits"),
            F.count("has_note").alias("noted_visits"),
            rate(F.count("has_note"), F.count("*")).alias("coverage_rate"),
            F.avg(days_to_note).alias("mean_days_to_note"),
        )
    )
