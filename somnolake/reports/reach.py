"""Approximate distinct patient counts.

Distinct counts are not additive across clinics or months. HyperLogLog (HLL) sketches are
mergeable, so a small summary table supports any rollup without rescanning the appointments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.functions.dates import month_start
from somnolake.functions.sketches import distinct_sketch

SKETCH_SCHEMA = (
    "clinic_id string, month_date date, total_appointments bigint, patients binary"
)


def build_patient_sketches(appointments: DataFrame) -> DataFrame:
    """Count staged appointments and build an HLL sketch of patient IDs per clinic and month."""
    return (
        appointments.dropna(subset=["patient_id", "clinic_id", "appointment_date"])
        .groupBy("clinic_id", month_start("appointment_date").alias("month_date"))
        .agg(
            F.count("*").alias("total_appointments"),
            distinct_sketch(F.col("patient_id")).alias("patients"),
        )
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients over a cube of clinic and month. A null key means "all"."""
    return sketches.cube("clinic_id", "month_date").agg(
        F.sum("total_appointments").alias("total_appointments"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
    )
