"""Sleep study results and report and review turnaround times. Inputs are staged DataFrames."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnolake.functions.clinical import (
    SCORE_COLUMNS,
    has_status,
    is_completed,
    severity_category,
)
from somnolake.functions.dates import (
    age_in_years,
    date_literal,
    days_between,
    month_start,
)
from somnolake.functions.measures import sum_or_zero
from somnolake.operators.timeline import as_of_join

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def compute_review_lag(studies: DataFrame, appointments: DataFrame) -> DataFrame:
    """Compute the days from each study report to the patient's next review visit at any clinic."""
    reported_studies = studies.filter(
        is_completed() & F.isnotnull("report_generated_at")
    ).select(
        "study_id",
        "patient_id",
        "clinic_id",
        F.col("report_generated_at").cast("date").alias("report_date"),
    )
    is_review = is_completed() & (F.col("appointment_type") == "sleep_study_review")
    reviews = appointments.filter(is_review).selectExpr(
        "patient_id", "appointment_date AS day"
    )
    joined_df = as_of_join(
        reported_studies,
        reviews,
        "patient_id",
        "report_date",
        "day",
        into="review",
        forward=True,
    )
    review_date = F.col("review.day")
    return joined_df.select(
        *reported_studies.columns,
        review_date.alias("review_date"),
        days_between(F.col("report_date"), review_date).alias("days_to_review"),
    )


def compute_severity_by_demographics(
    studies: DataFrame, current_patients: DataFrame
) -> DataFrame:
    """Compute the severity distribution of completed studies by gender and age decade at study.

    Studies are pre-aggregated by patient, year and severity to avoid skew in the join.
    """
    counts_by_patient = (
        studies.filter(is_completed())
        .groupBy(
            "patient_id",
            F.trunc("study_date", "year").alias("study_year"),
            severity_category(F.col("ahi_score")).alias("severity_category"),
        )
        .agg(F.count("*").alias("studies"))
    )
    age = age_in_years("date_of_birth", "study_year")
    decade = F.when(age >= 0, age - age % 10)
    demographic_window = Window.partitionBy("gender", "age_decade")
    return (
        counts_by_patient.join(current_patients, "patient_id", "left")
        .groupBy("gender", decade.alias("age_decade"), "severity_category")
        .agg(F.sum("studies").alias("studies"))
        .withColumn(
            "share", F.col("studies") / F.sum("studies").over(demographic_window)
        )
    )


def compute_report_turnaround(studies: DataFrame) -> DataFrame:
    """Summarize the days from a completed study to its report, per clinic and month.

    The median and 90th percentile are exact. They are computed from a histogram of whole days,
    so no task has to hold all of a clinic's studies.
    """
    group_keys = ["clinic_id", "month_date"]
    days = F.col("days")
    count = F.col("count")
    reported_count = F.when(days >= 0, count)
    month_window = Window.partitionBy(group_keys)

    def percentile(percent: int) -> Column:
        meets_threshold = (
            F.col("reported_so_far") * 100 >= F.col("reported_in_all") * percent
        )
        return F.min(F.when(meets_threshold, days))

    return (
        studies.filter(is_completed() & F.isnotnull("study_date"))
        .groupBy(
            "clinic_id",
            month_start("study_date").alias("month_date"),
            days_between(F.col("study_date"), F.col("report_generated_at")).alias(
                "days"
            ),
        )
        .count()
        .withColumn(
            "reported_so_far", F.sum(reported_count).over(month_window.orderBy("days"))
        )
        .withColumn("reported_in_all", F.sum(reported_count).over(month_window))
        .groupBy(group_keys)
        .agg(
            sum_or_zero(reported_count).alias("reported"),
            sum_or_zero(F.when(days.isNull(), count)).alias("unreported"),
            sum_or_zero(F.when(days < 0, count)).alias("misdated"),
            (F.sum(reported_count * days) / F.sum(reported_count)).alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )


def compute_report_backlog(
    studies: DataFrame, clinics: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count studies awaiting a report for each known clinic and each day in the date range.

    Each study emits +1 on its study date and -1 on its report date. The backlog is the running
    sum of these deltas, so the cost does not depend on how long studies stay open.
    """
    start = date_literal(start_date)
    end = date_literal(end_date)
    study_date = F.col("study_date")
    report_date = F.col("report_generated_at").cast("date")
    was_open = study_date.isNotNull() & (
        report_date.isNull() | (report_date > study_date)
    )
    deltas = F.stack(F.lit(2), study_date, F.lit(1), report_date, F.lit(-1)).alias(
        "day", "move"
    )
    daily_deltas = (
        studies.filter(has_status("completed", "pending") & was_open)
        .select("clinic_id", deltas)
        .filter(F.col("day") <= end)
        .groupBy("clinic_id", F.greatest("day", start).alias("backlog_date"))
        .agg(F.sum("move").alias("move"))
    )
    date_spine = F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).alias(
        "backlog_date"
    )
    cumulative_window = Window.partitionBy("clinic_id").orderBy("backlog_date")
    return (
        clinics.select("clinic_id")
        .dropna()
        .distinct()
        .select("clinic_id", date_spine)
        .join(daily_deltas, ["clinic_id", "backlog_date"], "left")
        .withColumn("open_studies", F.zeroifnull(F.sum("move").over(cumulative_window)))
        .drop("move")
    )


def compare_first_and_last_scores(studies: DataFrame) -> DataFrame:
    """Compare each patient's AHI on the first and last scored dates, using each date's maximum."""
    first_study = F.min(
        F.struct("study_date", (-F.col("ahi_score")).alias("worst_first"), "ahi_score")
    )
    last_study = F.max(F.struct("study_date", "ahi_score"))

    def flatten_study(prefix: str) -> list[Column]:
        score = F.col(f"{prefix}.ahi_score")
        return [
            F.col(f"{prefix}.study_date").alias(f"{prefix}_date"),
            score.alias(f"{prefix}_ahi"),
            severity_category(score).alias(f"{prefix}_severity"),
        ]

    return (
        studies.filter(is_completed())
        .dropna(subset=["patient_id", "study_date", "ahi_score"])
        .groupBy("patient_id")
        .agg(first_study.alias("first"), last_study.alias("last"))
        .select("patient_id", *flatten_study("first"), *flatten_study("last"))
        .filter(F.col("first_date") < F.col("last_date"))
        .withColumn("ahi_change", F.col("last_ahi") - F.col("first_ahi"))
    )


def compute_score_quantiles(studies: DataFrame) -> DataFrame:
    """Compute approximate percentiles of each score per clinic, over completed studies."""
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        studies.filter(is_completed())
        .unpivot("clinic_id", list(SCORE_COLUMNS), "score", "value")
        .filter(F.isnotnull("value"))
        .groupBy("clinic_id", "score")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
