"""Predefined report queries over a data directory."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from somnolake.feeds import ACTIVITY_FEEDS, PATIENTS
from somnolake.functions.dates import REPORTING_DATE
from somnolake.history.current import get_latest_bills, get_latest_records
from somnolake.plans.schemas import MART
from somnolake.plans.staging import stage_billing, stage_patients
from somnolake.plans.star import Star, clinic_scoped_reader, read_staged
from somnolake.reports import care, clinicians, dashboard, reach, revenue, studies
from somnolake.sources.extracts import read_extract
from somnolake.storage.folders import run_with_work_folder, scratch_folder
from somnolake.storage.tables import Table

DEFAULT_CLINIC = "ST001"
FIRST_REPORTED_DAY = date(2023, 1, 1)
LAST_REPORTED_DAY = date(2024, 12, 31)


def kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline volumes and rates for each clinic and for the whole chain."""
    return dashboard.compute_headline_kpis(_mart(spark, data_dir))


def monthly_trend(
    spark: SparkSession, data_dir: str, clinic_id: str | None = None
) -> DataFrame:
    """Return monthly volumes and rates for the chain or one clinic."""
    return dashboard.compute_monthly_trend(_mart(spark, data_dir, clinic_id), clinic_id)


def clinic_slice(
    spark: SparkSession, data_dir: str, clinic_id: str = DEFAULT_CLINIC
) -> DataFrame:
    """Return the monthly mart filtered to one clinic."""
    return dashboard.filter_mart_by_clinic(_mart(spark, data_dir, clinic_id), clinic_id)


def province_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly metrics per clinic, with province subtotals and chain totals."""
    return dashboard.compute_yearly_rollup(_mart(spark, data_dir))


def rolling_clinic_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing three-month rates and year-over-year volume for each clinic."""
    return dashboard.compute_rolling_kpis(_mart(spark, data_dir))


def next_appointment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each appointment with the date and type of the patient's next one."""
    return care.with_next_appointment(read_staged(spark, data_dir, "appointments"))


def patient_follow_up_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return follow-up compliance as a share of patients, counting only completed follow-ups."""
    return care.compute_follow_up_compliance(
        read_staged(spark, data_dir, "appointments")
    )


def overdue_follow_ups(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Return active patients last seen over 30 days ago with no upcoming appointment."""
    appointments = read_staged(spark, data_dir, "appointments")
    return care.build_recall_list(
        appointments, _current_patients(spark, data_dir), today
    )


def care_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new patients who progress from consult to study, review and therapy follow-up."""
    return care.build_care_funnel(
        *_staged(spark, data_dir, "appointments", "sleep_studies")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly patient retention by first-visit cohort."""
    return care.compute_cohort_retention(read_staged(spark, data_dir, "appointments"))


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient with visit, study, note and revenue totals."""
    feed_names = [feed.name for feed in ACTIVITY_FEEDS]
    return care.summarize_patients(*_staged(spark, data_dir, *feed_names))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HLL sketches per clinic and month, then estimate distinct patients for each rollup."""
    sketches = reach.build_patient_sketches(
        read_staged(spark, data_dir, "appointments")
    )
    sketch_table = Table(scratch_folder(spark), reach.SKETCH_SCHEMA)
    return reach.estimate_distinct_patients(sketch_table.replace(sketches))


def study_review_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days from each sleep study report to the patient's next review visit."""
    return studies.compute_review_lag(
        *_staged(spark, data_dir, "sleep_studies", "appointments")
    )


def severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the apnea severity distribution by gender and age decade."""
    staged_studies = read_staged(spark, data_dir, "sleep_studies")
    return studies.compute_severity_by_demographics(
        staged_studies, _current_patients(spark, data_dir)
    )


def report_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and p90 days from study to report, per clinic and month."""
    return studies.compute_report_turnaround(
        read_staged(spark, data_dir, "sleep_studies")
    )


def report_backlog(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_REPORTED_DAY,
    end_date: date = LAST_REPORTED_DAY,
) -> DataFrame:
    """Return the daily count of studies awaiting a report at each clinic."""
    staged_studies = read_staged(spark, data_dir, "sleep_studies")
    return studies.compute_report_backlog(
        staged_studies, read_extract(spark, data_dir, "clinics"), start_date, end_date
    )


def ahi_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's change in AHI and severity from first to latest scored study."""
    return studies.compare_first_and_last_scores(
        read_staged(spark, data_dir, "sleep_studies")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the three sleep scores per clinic."""
    return studies.compute_score_quantiles(
        read_staged(spark, data_dir, "sleep_studies")
    )


def clinician_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly workload and completion rate per clinician, ranked within each clinic."""
    return clinicians.build_scorecard(
        *_staged(spark, data_dir, "appointments", "sleep_studies")
    )


def note_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinician's share of visits with a note and mean days to the first note."""
    return clinicians.compute_note_coverage(
        *_staged(spark, data_dir, "appointments", "clinician_notes")
    )


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all raw billing rows against the mart, with reasons for any exclusions."""
    raw_dfs = [read_extract(spark, data_dir, table) for table in ("billing", "clinics")]
    return revenue.reconcile_billing(
        *raw_dfs, *_staged(spark, data_dir, "appointments", "sleep_studies")
    )


def insurer_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed, collected and denied amounts and the denial rate per insurer and service."""
    return revenue.summarize_collections_by_insurer(
        read_staged(spark, data_dir, "billing")
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Return pending charges by clinic, insurer and aging bucket, after billing corrections."""
    raw_dfs = [
        read_extract(spark, data_dir, table)
        for table in ("billing", "billing_corrections")
    ]
    return revenue.compute_receivables_aging(
        stage_billing(get_latest_bills(*raw_dfs)), today
    )


def unbilled_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed visits without a charge, and charges without a completed visit."""
    return revenue.find_billing_gaps(
        *_staged(spark, data_dir, "appointments", "billing")
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits charged more than once for the same service and amount."""
    return revenue.find_duplicate_charges(read_staged(spark, data_dir, "billing"))


def _mart(
    spark: SparkSession, data_dir: str, clinic_id: str | None = None
) -> DataFrame:
    """Build the mart. `clinic_id` prunes the inputs, so only that clinic's rows are complete."""
    read_raw = partial(read_extract, spark, data_dir)
    if clinic_id is None:
        return Star(read_raw)[MART]
    return run_with_work_folder(
        spark,
        lambda work_dir: Star(clinic_scoped_reader(read_raw, clinic_id, work_dir))[
            MART
        ],
    )


def _staged(spark: SparkSession, data_dir: str, *feed_names: str) -> list[DataFrame]:
    return [read_staged(spark, data_dir, feed_name) for feed_name in feed_names]


def _current_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_patients(
        get_latest_records(read_extract(spark, data_dir, "patients"), PATIENTS)
    )
