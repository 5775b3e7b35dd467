"""Dependency graph of the eleven models."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.feeds import FEEDS
from somnolake.functions.dates import REPORTING_DATE
from somnolake.history.current import get_latest_records
from somnolake.operators.frames import join_null_safe
from somnolake.operators.skew import HotKeys
from somnolake.operators.weights import (
    WEIGHT_COLUMN,
    expand_weights,
    rebalance_weighted_rows,
)
from somnolake.plans.dimensions import (
    build_clinic_dimension,
    build_clinician_dimension,
    build_patient_dimension,
)
from somnolake.plans.facts import Dimensions, build_appointment_facts, build_study_facts
from somnolake.plans.mart import monthly_mart
from somnolake.plans.staging import STAGING_MODELS
from somnolake.session import run_concurrently
from somnolake.sources.extracts import read_extract
from somnolake.storage.folders import Folder

TableReader = Callable[[str], DataFrame]

FACT_FEEDS = ("appointments", "sleep_studies")


class Star:
    """Lazily built models over one set of raw tables, accessed by name.

    `raw` returns the raw table for a feed name. Both fact tables are weighted (see
    `operators.weights`). Assigning a model, such as its published copy, overrides it for any
    downstream models built afterwards.
    """

    def __init__(self, raw: TableReader, today: date = REPORTING_DATE):
        self.raw = cache(raw)
        self.today = today
        self._models: dict[str, DataFrame] = {}
        self._hot: dict[str, HotKeys] = {}

    @classmethod
    def over_extracts(
        cls, spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
    ) -> Star:
        """Create a star schema that uses the typed extracts in `data_dir` as its raw tables."""
        return cls(partial(read_extract, spark, data_dir), today)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._models:
            self._models[name] = self.assemble(name)
        return self._models[name]

    def __setitem__(self, name: str, rows: DataFrame) -> None:
        self._models[name] = rows

    def assemble(self, name: str) -> DataFrame:
        """Build a new DataFrame for a model from its upstream models and raw tables."""
        match name:
            case "dim_clinics":
                return build_clinic_dimension(self.raw("clinics"))
            case "dim_clinicians":
                return build_clinician_dimension(
                    self.raw("clinicians"), self["dim_clinics"]
                )
            case "dim_patients":
                return build_patient_dimension(
                    self["stg_patients"], self["dim_clinics"], self.today
                )
            case "fct_appointments":
                hot_keys = self._hot_patients("appointments")
                return build_appointment_facts(
                    self["stg_appointments"], self._dimensions(), hot_keys
                )
            case "fct_sleep_studies":
                hot_keys = self._hot_patients("sleep_studies")
                return build_study_facts(
                    self["stg_sleep_studies"], self._dimensions(), hot_keys
                )
            case "mart_clinic_monthly_metrics":
                facts = self["fct_appointments"], self["fct_sleep_studies"]
                return monthly_mart(*facts, self["stg_billing"], self["dim_clinics"])
            case _:
                staging_model = STAGING_MODELS[name]
                return staging_model(self.raw(staging_model.feed.name))

    def with_facts_kept(self, folder: Folder) -> Star:
        """Materialize both fact tables in `folder`, for jobs that read both them and the mart."""

        def materialize_fact(feed: str) -> None:
            self[f"fct_{feed}"] = folder.keep(self[f"fct_{feed}"])

        run_concurrently(folder.spark, materialize_fact, FACT_FEEDS)
        return self

    def unweighted(self, rows: DataFrame) -> DataFrame:
        """Expand a model's weighted rows into individual output rows.

        If a patient has a very large number of versions, a few fact rows expand into much of the
        table, so the rows are rebalanced first to spread the expansion across all tasks.
        """
        if WEIGHT_COLUMN in rows.columns and self._hot_patients("patients"):
            rows = rebalance_weighted_rows(rows)
        return expand_weights(rows)

    def _hot_patients(self, feed: str) -> HotKeys:
        if feed not in self._hot:
            self._hot[feed] = HotKeys.find(self.raw(feed), "patient_id")
        return self._hot[feed]

    def _dimensions(self) -> Dimensions:
        return Dimensions(
            self["dim_patients"], self["dim_clinics"], self["dim_clinicians"]
        )


def latest_version_reader(
    raw: TableReader, work_dir: Folder | None = None
) -> TableReader:
    """Wrap `raw` to return the latest record per id. The tables must have a `received_at` column.

    Each fact table reads its feed more than once, so if `work_dir` is given, the two fact feeds are
    deduplicated once and materialized there.
    """

    def read_latest(feed: str) -> DataFrame:
        rows = get_latest_records(raw(feed), FEEDS[feed])
        return work_dir.keep(rows) if work_dir and feed in FACT_FEEDS else rows

    return read_latest


def clinic_scoped_reader(
    raw: TableReader, clinic_id: str, work_dir: Folder
) -> TableReader:
    """Wrap `raw` to return only the rows needed to build one clinic's mart rows.

    These are the clinic's own studies and bills, plus its patients' appointments at any clinic,
    since a visit elsewhere also counts as a follow-up.
    """
    is_target_clinic = F.col("clinic_id") == clinic_id

    def read_scoped(feed: str) -> DataFrame:
        rows = raw(feed)
        if feed == "appointments":
            patient_ids = work_dir.keep(
                rows.filter(is_target_clinic).select("patient_id").distinct()
            )
            return work_dir.keep(
                join_null_safe(rows, patient_ids, ["patient_id"], "semi")
            )
        return (
            rows.filter(is_target_clinic)
            if feed in ("sleep_studies", "billing")
            else rows
        )

    return read_scoped


def read_staged(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's typed extract and clean it with its staging model."""
    return STAGING_MODELS[f"stg_{feed}"](read_extract(spark, data_dir, feed))
