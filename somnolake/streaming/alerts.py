"""Emit one alert per severe sleep study result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from somnolake.functions.clinical import severity_category
from somnolake.plans.staging import stage_sleep_studies
from somnolake.storage.folders import Folder
from somnolake.storage.tables import LogTable
from somnolake.streaming.runner import start_stream

RESULT_COLUMNS = ["study_id", "patient_id", "clinic_id", "study_date", "ahi_score"]
SCHEMA = (
    "study_id string, patient_id string, clinic_id string, study_date date, ahi_score double, "
    "clinic_name string"
)


class SevereStudyAlerts:
    """Appends each severe result to `table` in the micro-batch where it first appears.

    A duplicate row never triggers an alert, however late it arrives; a new score for the study
    does. State holds one entry per alert, so use the RocksDB state store for large feeds.
    """

    def __init__(self, root: Folder, clinics: DataFrame):
        self.root = root
        self.table = LogTable(root / "alerts", SCHEMA)
        self.names = clinics.groupBy("clinic_id").agg(
            F.min("clinic_name").alias("clinic_name")
        )

    def start(
        self, studies: DataFrame, every_minutes: float | None = None
    ) -> StreamingQuery:
        """Process a stream of raw studies at a trigger interval, or until it is drained."""
        is_severe = severity_category(F.col("ahi_score")) == "severe"
        severe_studies = stage_sleep_studies(studies).filter(is_severe)
        unique_results = severe_studies.select(RESULT_COLUMNS).dropDuplicates()
        return start_stream(
            unique_results, self.raise_alerts, self.root / "checkpoint", every_minutes
        )

    def raise_alerts(self, batch_df: DataFrame, label: str) -> None:
        """Append a micro-batch of deduplicated results, enriched with clinic names."""
        self.table.append(batch_df.join(self.names, "clinic_id", "left"), label)
