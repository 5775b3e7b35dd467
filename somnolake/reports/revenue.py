"""Finance reports. Inputs are staged DataFrames unless stated otherwise."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.functions.clinical import (
    COLLECTED_STATUSES,
    collected_amount,
    is_completed,
)
from somnolake.functions.dates import date_literal, days_between, month_start
from somnolake.functions.measures import money_sum, rate, without_nan
from somnolake.operators.frames import union_all

# Receivables aging buckets, mapped to their inclusive upper bound in days.
AGING_BUCKETS = {"0_30": 30, "31_60": 60, "61_90": 90}


def reconcile_billing(
    raw_billing: DataFrame,
    clinics: DataFrame,
    appointments: DataFrame,
    studies: DataFrame,
) -> DataFrame:
    """Count all raw billing rows by clinic, month and reconciliation status.

    `fate` is the first reason a row is excluded from the mart, or `in_mart` if it is included.
    """
    keys = ["clinic_id", "month_date"]
    amount = F.zeroifnull(without_nan("amount"))
    validation_error = F.when(F.isnull("billing_id"), "no_id").when(
        amount <= 0, "not_positive"
    )
    totals = raw_billing.groupBy(
        "clinic_id",
        month_start("service_date").alias("month_date"),
        validation_error.alias("own_fault"),
    ).agg(F.count("*").alias("bills"), money_sum(amount).alias("total_amount"))

    known_clinics = clinics.select(
        "clinic_id", F.lit(True).alias("is_listed")
    ).distinct()
    active_months = (
        union_all([appointments, studies])
        .withColumn(
            "month_date", month_start(F.coalesce("appointment_date", "study_date"))
        )
        .select(*keys, F.lit(True).alias("is_active"))
        .distinct()
    )
    match_status = (
        F.when(F.isnull("is_listed"), "unknown_clinic")
        .when(F.isnull("month_date"), "undated")
        .when(F.isnull("is_active"), "idle_month")
        .otherwise("in_mart")
    )
    return (
        totals.join(known_clinics, "clinic_id", "left")
        .join(active_months, keys, "left")
        .groupBy(*keys, F.coalesce("own_fault", match_status).alias("fate"))
        .agg(
            F.sum("bills").alias("bills"),
            money_sum(F.col("total_amount")).alias("total_amount"),
        )
    )


def summarize_collections_by_insurer(bills: DataFrame) -> DataFrame:
    """Compute billed, collected and denied amounts and the denial rate per insurer and service."""
    status = F.col("billing_status")
    amount = F.col("amount")
    is_denied = status == "denied"
    is_settled = status.isin(*COLLECTED_STATUSES, "denied")
    return bills.groupBy("insurance_provider", "service_code").agg(
        F.count("*").alias("bills"),
        money_sum(amount).alias("billed_amount"),
        money_sum(collected_amount()).alias("collected_amount"),
        money_sum(F.when(is_denied, amount)).alias("denied_amount"),
        rate(F.count_if(is_denied), F.count_if(is_settled)).alias("denial_rate"),
    )


def compute_receivables_aging(latest_bills: DataFrame, today: date) -> DataFrame:
    """Aggregate pending bills per clinic and insurer, bucketed by days since the service date."""
    age_days = days_between(F.col("service_date"), date_literal(today))
    bucket = F.when(age_days.isNull(), "undated")
    for label, max_days in AGING_BUCKETS.items():
        bucket = bucket.when(age_days <= max_days, label)
    return (
        latest_bills.filter(F.col("billing_status") == "pending")
        .groupBy(
            "clinic_id",
            "insurance_provider",
            bucket.otherwise("over_90").alias("age_band"),
        )
        .agg(
            F.count("*").alias("bills"), money_sum(F.col("amount")).alias("open_amount")
        )
    )


def find_billing_gaps(appointments: DataFrame, bills: DataFrame) -> DataFrame:
    """Find appointment IDs that were completed but never billed, or billed but never completed.

    The two feeds are unioned and aggregated by ID to avoid join fan-out from duplicate keys.
    """
    is_bill = F.isnotnull("billing_id")
    has_bill = F.bool_or(is_bill)
    has_appointment = F.bool_or(~is_bill)
    has_completed_visit = F.count_if(is_completed()) > 0
    gap_type = (
        F.when(has_completed_visit & ~has_bill, "unbilled")
        .when(has_bill & ~has_appointment, "unknown_appointment")
        .when(has_bill & ~has_completed_visit, "not_completed")
    )
    event_date = F.when(is_completed(), F.col("appointment_date")).otherwise(
        F.col("service_date")
    )
    return (
        union_all([appointments, bills.filter(F.isnotnull("appointment_id"))])
        .groupBy("appointment_id")
        .agg(
            gap_type.alias("finding"),
            F.min(event_date).alias("first_date"),
            money_sum(F.col("amount")).alias("billed_amount"),
        )
        .filter(F.isnotnull("finding"))
    )


def find_duplicate_charges(bills: DataFrame) -> DataFrame:
    """Find visits charged for the same service and amount under more than one billing ID."""
    charge_keys = ["appointment_id", "service_code", "amount"]
    earliest_bill = F.min(F.struct(F.isnull("created_at"), "created_at", "billing_id"))
    return (
        bills.dropna(subset=charge_keys)
        .groupBy(*charge_keys, "billing_id")
        .agg(F.min("created_at").alias("created_at"))
        .groupBy(charge_keys)
        .agg(
            F.count("*").alias("charges"),
            earliest_bill["billing_id"].alias("first_billing_id"),
        )
        .filter(F.col("charges") > 1)
        .withColumn("excess_amount", F.col("amount") * (F.col("charges") - 1))
    )
