"""The monthly mart: volumes, rates and revenue per clinic and month.

Each input is pre-aggregated to clinic-month grain, so downstream data size is bounded by the
number of clinics and months, and a high-volume clinic causes no skew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.functions.clinical import collected_amount, has_status
from somnolake.functions.dates import month_label, month_start
from somnolake.functions.measures import money_sum, rate, sum_or_zero
from somnolake.operators.frames import union_all
from somnolake.operators.weights import weight
from somnolake.plans.schemas import MART, model_columns

COUNT_COLUMNS = (
    "total_appointments",
    "completed_appointments",
    "cancelled_appointments",
    "no_show_appointments",
    "total_studies",
    "completed_studies",
    "patients_with_followup_30d",
    "patients_needing_followup",
)
AMOUNT_COLUMNS = ("total_billed_amount", "total_collected_amount")

# Maps each rate to its (numerator, denominator) count columns.
RATES = {
    "appointment_completion_rate": ("completed_appointments", "total_appointments"),
    "study_completion_rate": ("completed_studies", "total_studies"),
    "followup_compliance_rate": (
        "patients_with_followup_30d",
        "patients_needing_followup",
    ),
}


def mart_rate(name: str, total: Callable[[str], Column] = F.col) -> Column:
    """Compute one of `RATES`. Rates cannot be averaged, so roll-ups pass `total` to sum counts."""
    numerator, denominator = RATES[name]
    return rate(total(numerator), total(denominator)).alias(name)


def aggregate_monthly_appointments(facts: DataFrame) -> DataFrame:
    """Count appointments by outcome per clinic and month.

    The two `patients_` columns count appointments, not distinct patients.
    """
    is_completed = F.col("is_completed")
    return _count_by_month(
        facts,
        "appointment_month",
        total_appointments=F.lit(True),
        completed_appointments=is_completed,
        cancelled_appointments=has_status("cancelled"),
        no_show_appointments=has_status("no_show"),
        patients_with_followup_30d=is_completed & F.col("has_follow_up_within_30d"),
        patients_needing_followup=is_completed,
    )


def aggregate_monthly_studies(facts: DataFrame) -> DataFrame:
    """Count total and completed sleep studies per clinic and month."""
    return _count_by_month(
        facts,
        "study_month",
        total_studies=F.lit(True),
        completed_studies=F.col("is_completed"),
    )


def aggregate_monthly_billing(bills: DataFrame, dim_clinics: DataFrame) -> DataFrame:
    """Sum staged bills by clinic and service month, once per matching clinic dimension row."""
    totals = bills.groupBy(
        "clinic_id", month_start("service_date").alias("month_date")
    ).agg(
        money_sum(F.col("amount")).alias("total_billed_amount"),
        money_sum(collected_amount()).alias("total_collected_amount"),
    )
    joined_df = totals.join(dim_clinics.select("clinic_id", "clinic_sk"), "clinic_id")
    return joined_df.select("clinic_sk", "month_date", *AMOUNT_COLUMNS)


def monthly_mart(
    appointment_facts: DataFrame,
    study_facts: DataFrame,
    bills: DataFrame,
    dim_clinics: DataFrame,
) -> DataFrame:
    """Build the mart: one row per clinic dimension row and month with an appointment or study.

    Billing alone creates no row. Facts with a null date produce a row with a null month and empty
    measures, which the not-null check then reports.
    """
    partials = build_partial_aggregates(
        appointment_facts, study_facts, bills, dim_clinics
    )
    return build_mart_from_partials(partials, dim_clinics)


def build_partial_aggregates(
    appointment_facts: DataFrame,
    study_facts: DataFrame,
    bills: DataFrame,
    dim_clinics: DataFrame,
) -> DataFrame:
    """Union each input's partial `COUNT_COLUMNS` and `AMOUNT_COLUMNS` per clinic and month."""
    return union_all(
        [
            aggregate_monthly_appointments(appointment_facts),
            aggregate_monthly_studies(study_facts),
            aggregate_monthly_billing(bills, dim_clinics),
        ]
    )


def build_mart_from_partials(partials: DataFrame, dim_clinics: DataFrame) -> DataFrame:
    """Build the mart by summing partial aggregates (see `build_partial_aggregates`)."""
    has_month = F.col("month_date").isNotNull()
    monthly_totals = partials.groupBy("clinic_sk", "month_date").agg(
        F.count(F.coalesce("total_appointments", "total_studies")).alias("fact_tables"),
        *(
            sum_or_zero(F.when(has_month, F.col(name))).alias(name)
            for name in COUNT_COLUMNS
        ),
        *(
            money_sum(F.when(has_month, F.col(name))).alias(name)
            for name in AMOUNT_COLUMNS
        ),
    )
    return (
        monthly_totals.filter(F.col("fact_tables") > 0)
        .join(dim_clinics, "clinic_sk")
        .select(
            "*", month_label("month_date").alias("month_year"), *map(mart_rate, RATES)
        )
        .select(model_columns(MART))
    )


def sort_mart(mart: DataFrame) -> DataFrame:
    """Sort the mart by clinic, then by month with nulls last."""
    return mart.orderBy("clinic_id", F.asc_nulls_last("month_date"))


def _count_by_month(
    facts: DataFrame, month_column: str, **conditions: Column
) -> DataFrame:
    row_weight = weight(facts)
    return facts.groupBy("clinic_sk", F.col(month_column).alias("month_date")).agg(
        *(
            sum_or_zero(F.when(condition, row_weight)).alias(name)
            for name, condition in conditions.items()
        )
    )
