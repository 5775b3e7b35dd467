"""Find notes and bills that conflict with their appointment, such as a note on the wrong patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.feeds import BILLING, CLINICIAN_NOTES, Feed
from somnolake.operators.skew import HotKeys, salted_join
from somnolake.storage.folders import Folder, run_with_work_folder

# Maps each feed's denormalized visit columns to the corresponding appointment columns.
VISIT_COLUMN_MAPPINGS = {
    CLINICIAN_NOTES: {
        "patient_id": "patient_id",
        "clinician_id": "clinician_id",
        "note_date": "appointment_date",
    },
    BILLING: {
        "patient_id": "patient_id",
        "clinic_id": "clinic_id",
        "service_date": "appointment_date",
    },
}
VISIT_COLUMNS = ["patient_id", "clinician_id", "clinic_id", "appointment_date"]
VISIT_ATTRIBUTE_KEY = ["appointment_id", "position", "value"]


def find_link_conflicts(
    appointments: DataFrame, notes: DataFrame, bills: DataFrame
) -> DataFrame:
    """Return one row for each raw note or bill value that matches no version of its appointment.

    Nulls never conflict. `visit_value` is the minimum value across the appointment's versions.
    Each appointment is first aggregated to its per-column minimums, which most records match. Only
    the mismatches are then checked against all versions, which avoids join fan-out.
    """
    visit_values = F.array(*(F.col(name).cast("string") for name in VISIT_COLUMNS))
    min_values = appointments.groupBy("appointment_id").agg(
        F.array(*(F.min(name).cast("string") for name in VISIT_COLUMNS)).alias("least")
    )
    records = _with_visit_attributes(notes, CLINICIAN_NOTES).unionByName(
        _with_visit_attributes(bills, BILLING)
    )
    mismatches = (
        salted_join(
            records, min_values, HotKeys.find(records, "appointment_id"), "inner"
        )
        .select("feed", "record_id", "appointment_id", "least", F.inline("claims"))
        .withColumn("visit_value", F.col("least")[F.col("position")])
        .filter("value <> visit_value")
        .drop("least")
    )

    def find_unmatched(work_dir: Folder) -> DataFrame:
        candidates = work_dir.keep(mismatches)
        versions = appointments.select(
            "appointment_id", F.posexplode(visit_values)
        ).toDF(*VISIT_ATTRIBUTE_KEY)
        matches = versions.join(
            work_dir.keep(candidates.select(VISIT_ATTRIBUTE_KEY).distinct()),
            VISIT_ATTRIBUTE_KEY,
            "semi",
        )
        return candidates.join(
            work_dir.keep(matches.distinct()), VISIT_ATTRIBUTE_KEY, "anti"
        ).select(
            "feed", "record_id", "appointment_id", "column_name", "value", "visit_value"
        )

    return run_with_work_folder(appointments.sparkSession, find_unmatched)


def _with_visit_attributes(records: DataFrame, feed: Feed) -> DataFrame:
    """Return each record's ids with an array of its denormalized visit attributes."""
    attributes = []
    for feed_column, visit_column in VISIT_COLUMN_MAPPINGS[feed].items():
        value = (
            F.col(feed_column).cast("date")
            if visit_column == "appointment_date"
            else F.col(feed_column)
        )
        attributes.append(
            F.struct(
                F.lit(feed_column).alias("column_name"),
                F.lit(VISIT_COLUMNS.index(visit_column)).alias("position"),
                value.cast("string").alias("value"),
            )
        )
    return records.dropna(subset=[feed.key, "appointment_id"]).select(
        F.lit(feed.name).alias("feed"),
        F.col(feed.key).alias("record_id"),
        "appointment_id",
        F.array(*attributes).alias("claims"),
    )
