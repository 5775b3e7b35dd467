"""Dashboard metrics from the monthly mart. Rates are always recomputed from summed counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnolake.functions.dates import month_number
from somnolake.functions.measures import money_sum, sum_or_zero
from somnolake.operators.frames import literal_frame, union_all
from somnolake.plans.mart import (
    AMOUNT_COLUMNS,
    COUNT_COLUMNS,
    RATES,
    sort_mart,
    mart_rate,
)

TRAILING_MONTHS = 3


def compute_headline_kpis(mart: DataFrame) -> DataFrame:
    """Compute volumes and rates per clinic, plus a chain-wide total with a null `clinic_id`."""
    scopes = F.explode(F.array("clinic_id", F.lit(None)))
    default_total_row = literal_frame(mart.sparkSession, [(None,)], "clinic_id string")
    scoped_df = union_all([mart.withColumn("clinic_id", scopes), default_total_row])
    return scoped_df.groupBy("clinic_id").agg(*_volumes_and_rates())


def compute_monthly_trend(mart: DataFrame, clinic_id: str | None = None) -> DataFrame:
    """Compute monthly volumes and rates for one clinic or the whole chain."""
    scoped_df = (
        mart if clinic_id is None else mart.filter(F.col("clinic_id") == clinic_id)
    )
    return (
        scoped_df.filter(F.isnotnull("month_date"))
        .groupBy("month_date", "month_year")
        .agg(*_volumes_and_rates())
        .orderBy("month_date")
    )


def filter_mart_by_clinic(mart: DataFrame, clinic_id: str) -> DataFrame:
    """Return one clinic's mart rows, sorted by month."""
    return sort_mart(mart.filter(F.col("clinic_id") == clinic_id))


def compute_yearly_rollup(mart: DataFrame) -> DataFrame:
    """Roll up yearly metrics at the clinic, province and chain levels."""
    group_keys = ["report_year", "province", "clinic_id"]
    level = (
        F.when(F.grouping("province") == 1, "chain")
        .when(F.grouping("clinic_id") == 1, "province")
        .otherwise("clinic")
    )
    totals = (
        mart.filter(F.isnotnull("month_date"))
        .withColumn("report_year", F.year("month_date"))
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            level.alias("level"),
            *_volumes_and_rates(),
            *(money_sum(F.col(name)).alias(name) for name in AMOUNT_COLUMNS),
        )
    )
    return totals.select(
        "level", *totals.drop("level", "study_completion_rate").columns
    )


def compute_rolling_kpis(mart: DataFrame) -> DataFrame:
    """Compute trailing three-calendar-month rates and prior-year volume per clinic and month."""
    clinic_window = Window.partitionBy("clinic_id").orderBy("month_number")

    def trailing_sum(col_name: str) -> Column:
        return F.sum(col_name).over(clinic_window.rangeBetween(1 - TRAILING_MONTHS, 0))

    prior_year_volume = F.max("total_appointments").over(
        clinic_window.rangeBetween(-12, -12)
    )
    return (
        mart.filter(F.isnotnull("month_date"))
        .select("clinic_id", "month_date", *COUNT_COLUMNS)
        .distinct()
        .withColumn("month_number", month_number("month_date"))
        .select(
            "clinic_id",
            "month_date",
            "total_appointments",
            trailing_sum("total_appointments").alias("appointments_3m"),
            mart_rate("appointment_completion_rate", trailing_sum).alias(
                "completion_rate_3m"
            ),
            mart_rate("followup_compliance_rate", trailing_sum).alias(
                "followup_rate_3m"
            ),
            prior_year_volume.alias("appointments_year_before"),
        )
    )


def _volumes_and_rates() -> list[Column]:
    volumes = [
        sum_or_zero(name).alias(name)
        for name in ("total_appointments", "total_studies")
    ]
    return [*volumes, *(mart_rate(name, F.sum) for name in RATES)]
