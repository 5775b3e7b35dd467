"""Streaming data quality metrics for each nightly appointments extract."""

from __future__ import annotations

from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from somnolake.functions.clinical import APPOINTMENT_STATUSES
from somnolake.functions.measures import sum_or_zero
from somnolake.functions.text import folded
from somnolake.operators.frames import union_all
from somnolake.operators.layout import range_partition_and_sort, prefilter_by_keys
from somnolake.storage.folders import Folder
from somnolake.storage.tables import KeyedTable
from somnolake.streaming.runner import start_stream

REQUIRED_COLUMNS = ("appointment_id", "patient_id", "clinic_id", "appointment_date")
METRIC_COLUMNS = (
    "rows_received",
    "missing_values",
    "bad_status",
    "unknown_patient",
    "unknown_clinic",
)
SCHEMA = "received_at timestamp_ntz, " + ", ".join(
    f"{name} bigint" for name in METRIC_COLUMNS
)


class QualityMonitor:
    """Maintains the `METRIC_COLUMNS` of each extract in `table`; an extract may span batches."""

    def __init__(self, root: Folder, patients: DataFrame, clinics: DataFrame):
        self.root = root
        self.table = KeyedTable(root / "extract_quality", SCHEMA, ["received_at"])
        self.parents = {"patient": patients, "clinic": clinics}

    def start(
        self, appointments: DataFrame, every_minutes: float | None = None
    ) -> StreamingQuery:
        """Process a raw appointments stream at an interval, or with `availableNow` if None."""
        flagged_df = appointments.select(
            "received_at",
            "patient_id",
            "clinic_id",
            reduce(or_, map(F.isnull, REQUIRED_COLUMNS)).alias("lacks_value"),
            (~folded("status").isin(*APPOINTMENT_STATUSES)).alias("has_bad_status"),
        )
        return start_stream(
            flagged_df, self.count, self.root / "checkpoint", every_minutes
        )

    def count(self, flagged_df: DataFrame, batch_label: str) -> None:
        """Add a batch's metrics to the stored totals for the same extracts."""
        batch_metrics = flagged_df.groupBy("received_at").agg(
            F.count("*").alias("rows_received"),
            F.count_if("lacks_value").alias("missing_values"),
            F.count_if("has_bad_status").alias("bad_status"),
        )
        orphan_counts = [self._orphans(flagged_df, entity) for entity in self.parents]
        combined_df = union_all(
            [self.table.rows_for(flagged_df), batch_metrics, *orphan_counts]
        )
        totals = [sum_or_zero(name).alias(name) for name in METRIC_COLUMNS]
        self.table.upsert(combined_df.groupBy("received_at").agg(*totals), batch_label)

    @cached_property
    def _known_ids(self) -> dict[str, DataFrame]:
        """Distinct IDs per parent table, written once and sorted so batches can skip most data."""
        ids_by_entity = {}
        for entity, parent_df in self.parents.items():
            key = f"{entity}_id"
            table = KeyedTable(self.root / f"known_{key}s", f"{key} string", [key])
            ids_by_entity[entity] = table.replace(
                range_partition_and_sort(
                    parent_df.select(key).dropna().distinct(), [key]
                )
            )
        return ids_by_entity

    def _orphans(self, flagged_df: DataFrame, entity: str) -> DataFrame:
        """Count rows whose non-null foreign key is missing from the parent table.

        Aggregating before the join reduces a hot key to one row per extract.
        """
        join_key = f"{entity}_id"
        known_ids = prefilter_by_keys(self._known_ids[entity], flagged_df, join_key)
        return (
            flagged_df.filter(F.isnotnull(join_key))
            .groupBy("received_at", join_key)
            .agg(F.count("*").alias(f"unknown_{entity}"))
            .join(known_ids, join_key, "anti")
        )
