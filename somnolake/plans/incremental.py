"""Compute incremental updates to the facts and the mart from a small subset of existing rows.

A new appointment changes at most one existing fact: the same patient's preceding appointment.
A new version of a patient record changes the weight of all of that patient's facts. The facts are
therefore built twice over only the affected rows, with and without the new ones, and the delta is
added to the mart. History is scanned to find those rows, but is neither sorted nor rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnolake.feeds import FEEDS
from somnolake.functions.dates import utc_now
from somnolake.operators.frames import empty_frame, join_null_safe, union_all
from somnolake.operators.layout import collect_distinct_months, month_range_filter
from somnolake.operators.weights import negate_weights, sum_weights
from somnolake.plans.facts import SAME_DAY_ORDER
from somnolake.plans.mart import (
    AMOUNT_COLUMNS,
    COUNT_COLUMNS,
    aggregate_monthly_billing,
    build_mart_from_partials,
    build_partial_aggregates,
)
from somnolake.plans.schemas import ANALYTICS_SCHEMAS, MART, model_columns
from somnolake.plans.staging import STAGING_MODELS
from somnolake.plans.star import FACT_FEEDS, Star, TableReader
from somnolake.storage.folders import Folder, shared_folder
from somnolake.storage.tables import KeyedTable
from somnolake.warehouse import BUILT_AT, TABLE_SCHEMAS

INCREMENTAL_FEEDS = ("patients", "appointments", "sleep_studies", "billing")
MART_KEY = ["clinic_id", "month_date"]
PATIENT_DAY_KEY = ["patient_id", "appointment_date"]


class IncrementalChange:
    """The delta from appending `new` rows, keyed by feed, to the existing raw tables.

    `reached` holds the existing staged rows that must be reprocessed. `facts` holds each fact
    table's delta as weighted rows, with negative weights for deletions. Intermediate results are
    materialized in `work_dir`.
    """

    def __init__(
        self, read_existing: TableReader, new: Mapping[str, DataFrame], work_dir: Folder
    ):
        self.work = work_dir
        self.old = Star(read_existing)
        self.new = {feed: self._nothing_of(feed) for feed in INCREMENTAL_FEEDS} | {
            feed: STAGING_MODELS[f"stg_{feed}"](df) for feed, df in new.items()
        }
        self.reached = self._reached_rows(charts_changed="patients" in new)

        combined = {
            feed: df.unionByName(self.new[feed]) for feed, df in self.reached.items()
        }
        before, after = (
            Star(_override_tables(read_existing, tables))
            for tables in (self.reached, combined)
        )
        self.facts = {}
        for feed in FACT_FEEDS:
            fact_name = f"fct_{feed}"
            if feed in new or "patients" in new:
                self.facts[fact_name] = after[fact_name].unionByName(
                    negate_weights(before[fact_name])
                )
            else:
                self.facts[fact_name] = empty_frame(
                    work_dir.spark, ANALYTICS_SCHEMAS[fact_name]
                )

    def net_facts(self, fact_name: str) -> DataFrame:
        """Materialize and return a fact table's delta, dropping rows whose weights net to zero."""
        self.facts[fact_name] = self.work.keep(sum_weights(self.facts[fact_name]))
        return self.facts[fact_name]

    def applied_to(self, old_mart: DataFrame) -> DataFrame:
        """Apply the delta to `old_mart` and return the mart over both existing and new rows."""
        clinics = self.old["dim_clinics"]
        join_keys = ["clinic_sk", "month_date"]
        delta = self.work.keep(
            build_partial_aggregates(*self.facts.values(), self.new["billing"], clinics)
        )
        existing = old_mart.select(
            *join_keys, *COUNT_COLUMNS, *AMOUNT_COLUMNS
        ).distinct()

        # Billing alone creates no mart row, so a new clinic-month may need older bills backfilled.
        new_months = delta.dropna(subset=join_keys).join(existing, join_keys, "anti")
        month_filter = month_range_filter(
            "service_date", collect_distinct_months(new_months, "month_date")
        )
        backfill = aggregate_monthly_billing(
            self.old["stg_billing"].filter(month_filter), clinics
        )
        return build_mart_from_partials(
            union_all([existing, delta, backfill.join(new_months, join_keys, "semi")]),
            clinics,
        )

    def _reached_rows(self, charts_changed: bool) -> dict[str, DataFrame]:
        materialize = self.work.keep
        appointments = self.old["stg_appointments"]
        visits = self._neighbours(appointments)
        studies = self._nothing_of("sleep_studies")
        if charts_changed:
            changed_ids = materialize(
                self.new["patients"].select("patient_id").distinct()
            )
            changed_patient_visits = appointments.join(
                changed_ids, "patient_id", "semi"
            )
            visits = visits.join(changed_ids, "patient_id", "anti").unionByName(
                changed_patient_visits
            )
            studies = materialize(
                self.old["stg_sleep_studies"].join(changed_ids, "patient_id", "semi")
            )

        patient_id_dfs = (
            self.new[feed].select("patient_id")
            for feed in INCREMENTAL_FEEDS
            if feed != "billing"
        )
        affected_ids = materialize(union_all(patient_id_dfs).distinct())
        patients = self.old["stg_patients"].join(affected_ids, "patient_id", "semi")
        return {
            "patients": materialize(patients),
            "appointments": materialize(visits),
            "sleep_studies": studies,
        }

    def _neighbours(self, appointments: DataFrame) -> DataFrame:
        """Return the last existing appointment on each patient-day at or adjacent to a new one.

        Adjacent means the patient's previous and next appointment dates. Earlier rows of a day
        have a same-day successor, so they are unaffected. The next date is included only as a
        successor: its own fact is identical in both builds.
        """
        new_days = self.new["appointments"].select(
            *PATIENT_DAY_KEY, F.lit(True).alias("is_new")
        )
        patient_ids = self.work.keep(new_days.select("patient_id").distinct())
        old_days = join_null_safe(
            appointments.select(PATIENT_DAY_KEY), patient_ids, ["patient_id"], "semi"
        )
        date_window = Window.partitionBy("patient_id").orderBy(
            F.asc_nulls_last("appointment_date")
        )
        affected_days = self.work.keep(
            union_all([old_days, new_days])
            .groupBy(PATIENT_DAY_KEY)
            .agg(F.bool_or("is_new").alias("is_new"))
            .withColumn(
                "is_near", F.bool_or("is_new").over(date_window.rowsBetween(-1, 1))
            )
            .filter("is_near")
            .select(PATIENT_DAY_KEY)
        )
        month_filter = month_range_filter(
            "appointment_date",
            collect_distinct_months(affected_days, "appointment_date"),
        )
        desc_order = map(F.desc_nulls_first, SAME_DAY_ORDER)
        row_number = F.row_number().over(
            Window.partitionBy(PATIENT_DAY_KEY).orderBy(*desc_order)
        )
        candidates = join_null_safe(
            appointments.filter(month_filter), affected_days, PATIENT_DAY_KEY, "semi"
        )
        return (
            candidates.withColumn("place", row_number).filter("place = 1").drop("place")
        )

    def _nothing_of(self, feed: str) -> DataFrame:
        return empty_frame(self.work.spark, FEEDS[feed].schema)


class StoredMart:
    """A mart table keyed by month. Supports raw appends; reference data changes need a `rebuild`.

    Each write is labelled with the total number of raw rows processed so far.
    """

    def __init__(self, root: Folder):
        self.table = KeyedTable(root, TABLE_SCHEMAS[MART], keys=["month_date"])

    def read(self) -> DataFrame:
        """Return a snapshot of the mart as of this call."""
        return self.table.read().drop(BUILT_AT)

    def rebuild(self, read_raw: TableReader) -> None:
        """Overwrite all months with a full build from the raw tables."""
        self.table.replace(
            Star(read_raw)[MART].withColumn(BUILT_AT, utc_now()),
            str(_count_raw_rows(read_raw)),
        )

    def take_in(self, read_existing: TableReader, new: TableReader) -> None:
        """Upsert the months changed by the `new` rows into the mart built from the existing rows.

        Other months are not rewritten, and replaying already processed rows is a no-op.
        """
        row_count = _count_raw_rows(read_existing, new)
        if row_count <= int(self.table.last_label() or 0):
            return
        with shared_folder(self.table.spark).work_folder() as work_dir:
            change = IncrementalChange(
                read_existing, {feed: new(feed) for feed in INCREMENTAL_FEEDS}, work_dir
            )
            diff_df = work_dir.keep(
                with_change_type(change.applied_to(self.read()), self.read())
            )
            changed_months = diff_df.filter(F.col("change") != "same").select(
                "month_date"
            )
            updates_df = join_null_safe(diff_df, changed_months, ["month_date"], "semi")
            self.table.upsert(
                updates_df.withColumn(BUILT_AT, utc_now()), str(row_count)
            )


def with_change_type(mart: DataFrame, old_mart: DataFrame) -> DataFrame:
    """Add a `change` column marking each clinic-month as `added`, `changed` or `same`."""
    measures = F.struct(*COUNT_COLUMNS, *AMOUNT_COLUMNS)
    previous_df = old_mart.select(*MART_KEY, measures.alias("before")).distinct()
    change_type = (
        F.when(F.isnull("before"), "added")
        .when(measures != F.col("before"), "changed")
        .otherwise("same")
    )
    joined_df = join_null_safe(mart, previous_df, MART_KEY, "left")
    return joined_df.select(*model_columns(MART), change_type.alias("change"))


def _override_tables(
    read_raw: TableReader, overrides: Mapping[str, DataFrame]
) -> TableReader:
    return lambda feed: overrides[feed] if feed in overrides else read_raw(feed)


def _count_raw_rows(*readers: TableReader) -> int:
    feed_dfs = (
        read(feed).select("patient_id")
        for read in readers
        for feed in INCREMENTAL_FEEDS
    )
    return union_all(feed_dfs).count()
