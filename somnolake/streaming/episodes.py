"""Sessionize each patient's visits into care episodes, split by gaps of more than 30 days.

A late-arriving visit can merge two historical episodes. Spark's session windows support that only
by emitting every session on every batch, so the stored episodes serve as the state instead, and
each batch recomputes episodes only for the patients it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from somnolake.plans.staging import stage_appointments
from somnolake.reports.care import visits
from somnolake.storage.folders import Folder
from somnolake.storage.tables import KeyedTable
from somnolake.streaming.runner import start_stream

MAX_GAP_DAYS = 30
SCHEMA = "patient_id string, start_date date, end_date date, visits bigint"


def merge_episodes(intervals: DataFrame) -> DataFrame:
    """Merge each patient's date intervals that overlap or are at most 30 days apart."""
    window = Window.partitionBy("patient_id").orderBy("start_date", "end_date")
    max_prior_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_gap", F.datediff("start_date", max_prior_end) > MAX_GAP_DAYS
        )
        .withColumn("episode", F.count_if("after_gap").over(window))
        .groupBy("patient_id", "episode")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("visits").alias("visits"),
        )
        .drop("episode")
    )


class CareEpisodes:
    """Maintains every patient's episodes, including open ones, in `table`."""

    def __init__(self, root: Folder):
        self.root = root
        self.table = KeyedTable(root / "episodes", SCHEMA, ["patient_id"])

    def start(
        self, appointments: DataFrame, every_minutes: float | None = None
    ) -> StreamingQuery:
        """Process a raw appointments stream at an interval, or with `availableNow` if None."""
        visits_df = visits(stage_appointments(appointments)).select(
            "patient_id", "appointment_date"
        )
        return start_stream(
            visits_df, self.take_in, self.root / "checkpoint", every_minutes
        )

    def take_in(self, new_visits: DataFrame, batch_label: str) -> None:
        """Merge new visits into the stored episodes.

        Visits are pre-aggregated, so each patient adds at most one interval per calendar day.
        """
        daily_visits = (
            new_visits.groupBy(
                "patient_id", F.col("appointment_date").alias("start_date")
            )
            .agg(F.count("*").alias("visits"))
            .withColumn("end_date", F.col("start_date"))
        )
        self.table.upsert(
            merge_episodes(daily_visits.unionByName(self.table.rows_for(new_visits))),
            batch_label,
        )
