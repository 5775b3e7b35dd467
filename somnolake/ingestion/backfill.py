"""Backfill late-arriving records that incremental loads skipped.

A load skips every record whose cursor is not after the high watermark. Most are already stored,
because deliveries overlap. The rest arrived late or have a null cursor, and would never be loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.feeds import Feed
from somnolake.ingestion.audit import LOADED
from somnolake.ingestion.loader import FILE_KEY
from somnolake.ingestion.raw_tables import exclude_stored_records
from somnolake.ingestion.typed_batches import validate_and_write_batches
from somnolake.session import run_concurrently
from somnolake.sources.records import read_records
from somnolake.storage.folders import shared_folder
from somnolake.warehouse import AUDIT_TABLE, Warehouse


def find_missing_records(
    warehouse: Warehouse, landing: DataFrame, feed: Feed
) -> DataFrame:
    """Return distinct records from loaded files whose (key, cursor) is not in the raw table."""
    loaded_files = warehouse.read(AUDIT_TABLE).filter(
        (F.col("source_name") == feed.source_name) & (F.col("outcome") == LOADED)
    )
    delivered_records = read_records(landing.join(loaded_files, FILE_KEY, "semi"), feed)
    records = (
        delivered_records.dropna(subset="record_number").select(feed.columns).distinct()
    )
    return exclude_stored_records(records, warehouse.read(feed.name), feed)


def backfill(
    warehouse: Warehouse, landing: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Append each incremental feed's missing records as one batch and return the audit rows.

    These records never advance the watermark, so later loads are unaffected. A rerun finds no
    missing records.
    """
    with shared_folder(warehouse.spark).work_folder() as work_dir:
        missing_records = run_concurrently(
            warehouse.spark,
            lambda feed: work_dir.keep(find_missing_records(warehouse, landing, feed)),
            feeds,
        )
        return validate_and_write_batches(
            warehouse, dict(zip(feeds, missing_records, strict=True))
        )
