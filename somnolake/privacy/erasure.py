"""Erase patient records from the raw tables and everything published from them."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.feeds import ACTIVITY_FEEDS, BILLING, CLINICIAN_NOTES, Feed
from somnolake.ingestion.raw_tables import cluster_rows
from somnolake.operators.frames import union_all
from somnolake.operators.sieve import KeyBloomFilter
from somnolake.plans.build import build
from somnolake.privacy.export import EXPORTS, export_by_clinic
from somnolake.session import run_concurrently
from somnolake.storage.folders import shared_folder
from somnolake.storage.tables import list_stale_paths, remove_superseded
from somnolake.warehouse import LAYERS, Warehouse

ERASED_TABLES = (*(feed.name for feed in ACTIVITY_FEEDS), *LAYERS["analytics"])

# In these feeds, a record with a null patient_id still belongs to its appointment's patient.
VISIT_LINKED_FEEDS = (CLINICIAN_NOTES, BILLING)


def erase(warehouse: Warehouse, patient_ids: DataFrame, today: date) -> list[str]:
    """Delete the records of the patients in the `patient_id` column and republish all models.

    Any clinic exports are rewritten too. An interrupted erasure is safe to retry, because
    appointments are deleted only after the records looked up through them. Source files are not
    modified, so reloading them would restore the records.

    Superseded versions written by this process are removed. Returns the paths of those written by
    other processes: they may still contain the records, so the erasure is complete only once they
    are deleted.
    """
    spark = warehouse.spark
    with shared_folder(spark).work_folder() as work_dir:
        patient_filter = KeyBloomFilter.of(patient_ids, "patient_id", work_dir)
        patient_appointments = patient_filter.pick(warehouse.read("appointments"))
        appointment_ids = work_dir.keep(
            patient_appointments.select("appointment_id").distinct()
        )
        erase_from_feed = partial(
            _erase_from_feed, warehouse, patient_filter, appointment_ids
        )
        run_concurrently(spark, erase_from_feed, VISIT_LINKED_FEEDS)
        run_concurrently(
            spark, erase_from_feed, set(ACTIVITY_FEEDS) - set(VISIT_LINKED_FEEDS)
        )

    star = build(warehouse, today)
    exports = warehouse.root / EXPORTS
    if exports.names():
        export_by_clinic(star, exports)
    roots = [exports, *(warehouse.table(name).root for name in ERASED_TABLES)]
    for root in roots:
        remove_superseded(root)
    return [path for root in roots for path in list_stale_paths(root)]


def count_table_rows(warehouse: Warehouse) -> dict[str, int]:
    """Return the current row count of each table in `ERASED_TABLES`."""
    counts = (
        warehouse.read(name).select(
            F.lit(name).alias("name"), F.count("*").alias("rows")
        )
        for name in ERASED_TABLES
    )
    return dict(union_all(counts).collect())


def _erase_from_feed(
    warehouse: Warehouse, listed: KeyBloomFilter, visits: DataFrame, feed: Feed
) -> None:
    def drop_patient_records(df: DataFrame) -> DataFrame:
        if feed not in VISIT_LINKED_FEEDS:
            return cluster_rows(listed.drop(df), feed)
        with_patient_id = listed.drop(df.filter(F.isnotnull("patient_id")))
        without_patient_id = df.filter(F.isnull("patient_id")).join(
            visits, "appointment_id", "anti"
        )
        return cluster_rows(with_patient_id.unionByName(without_patient_id), feed)

    warehouse.table(feed.name).rewrite(drop_patient_records)
    warehouse.register(feed.name)
