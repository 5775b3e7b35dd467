"""Running appointment counts per clinic and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from somnolake.functions.clinical import has_status
from somnolake.plans.staging import stage_appointments
from somnolake.storage.folders import Folder
from somnolake.storage.tables import KeyedTable
from somnolake.streaming.runner import start_stream

KEYS = ["clinic_id", "appointment_date"]
COUNTED_STATUSES = ("completed", "cancelled", "no_show")
SCHEMA = (
    "clinic_id string, appointment_date date, total_appointments bigint, "
    "completed_appointments bigint, cancelled_appointments bigint, no_show_appointments bigint, "
    "booked_minutes bigint"
)


def daily_counts(appointments: DataFrame) -> DataFrame:
    """Count raw appointments by clinic, day and status, from a batch or streaming DataFrame."""
    return (
        stage_appointments(appointments)
        .filter(F.isnotnull("appointment_date"))
        .groupBy(KEYS)
        .agg(
            F.count("*").alias("total_appointments"),
            *(
                F.count_if(has_status(status)).alias(f"{status}_appointments")
                for status in COUNTED_STATUSES
            ),
            F.sum("duration_minutes").alias("booked_minutes"),
        )
    )


class DailyBookings:
    """Streaming aggregation with one state row per clinic and day; upserts changes into `table`."""

    def __init__(self, root: Folder):
        self.root = root
        self.table = KeyedTable(root / "daily_bookings", SCHEMA, KEYS)

    def start(
        self, appointments: DataFrame, every_minutes: float | None = None
    ) -> StreamingQuery:
        """Process a raw appointments stream at an interval, or with `availableNow` if None."""
        counts = daily_counts(appointments)
        checkpoint = self.root / "checkpoint"
        return start_stream(
            counts, self.table.upsert, checkpoint, every_minutes, "update"
        )
