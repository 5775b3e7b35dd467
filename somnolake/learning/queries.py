"""Predefined ML jobs over a data directory. Trained models are saved, then loaded for scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.functions.clinical import BILLING_STATUSES, has_status
from somnolake.functions.dates import date_literal
from somnolake.learning import note_types
from somnolake.learning.regression import estimate_missing_ahi, forecast_demand
from somnolake.learning.risk import CLAIM_DENIAL, NO_SHOW, RiskModel
from somnolake.learning.segments import segment_studies
from somnolake.plans.star import read_staged
from somnolake.sources.extracts import read_extract
from somnolake.storage.folders import scratch_folder

TRAINING_CUTOFF = date(2024, 7, 1)
FIRST_HISTORY_MONTH = date(2023, 1, 1)


def no_show_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a no-show model on appointments before `cutoff` and score those on or after it."""
    appointments = read_staged(spark, data_dir, "appointments")
    eligible_appointments = appointments.filter(
        has_status("completed", "no_show", "scheduled")
    )
    return _train_then_score(
        NO_SHOW, eligible_appointments, "appointment_date", cutoff
    ).select(
        "appointment_id",
        "appointment_date",
        NO_SHOW.outcome().alias("is_no_show"),
        "risk",
    )


def claim_denial_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a denial model on claims before `cutoff` and score those on or after it."""
    bills = read_staged(spark, data_dir, "billing")
    claims = bills.filter(F.col("billing_status").isin(*BILLING_STATUSES))
    return _train_then_score(CLAIM_DENIAL, claims, "service_date", cutoff).select(
        "billing_id", "service_date", CLAIM_DENIAL.outcome().alias("is_denied"), "risk"
    )


def note_type_suggestion(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on labeled notes created before `cutoff` and suggest a type for all other notes."""
    notes = read_staged(spark, data_dir, "clinician_notes").filter(
        F.col("content") != ""
    )
    is_before_cutoff = F.coalesce(
        F.col("created_at").cast("date") < date_literal(cutoff), F.lit(False)
    )
    scoring_df = notes.filter(~(is_before_cutoff & note_types.has_valid_type()))
    model_path = scratch_folder(spark).path
    if note_types.train(notes.filter(is_before_cutoff), model_path):
        scoring_df = note_types.predict_note_types(scoring_df, model_path)
    else:
        scoring_df = scoring_df.withColumn("suggested_type", F.lit(None).cast("string"))
    return scoring_df.select("note_id", "note_type", "suggested_type")


def ahi_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing apnea-hypopnea index (AHI) values from each study's two oxygen scores."""
    return estimate_missing_ahi(read_staged(spark, data_dir, "sleep_studies"))


def study_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sleep studies into four segments using all three scores."""
    return segment_studies(read_staged(spark, data_dir, "sleep_studies"))


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_HISTORY_MONTH,
    history_months: int = 24,
    months_ahead: int = 3,
) -> DataFrame:
    """Forecast each clinic's monthly appointment volume from its historical trend."""
    appointments = read_staged(spark, data_dir, "appointments")
    clinics = read_extract(spark, data_dir, "clinics")
    return forecast_demand(
        appointments, clinics, first_month, history_months, months_ahead
    )


def _train_then_score(
    model: RiskModel, rows: DataFrame, day: str, cutoff: date
) -> DataFrame:
    is_before_cutoff = F.col(day) < date_literal(cutoff)
    model_path = scratch_folder(rows.sparkSession).path
    model.train(rows.filter(is_before_cutoff), model_path)
    return model.score(rows.filter(~is_before_cutoff), model_path)
