"""Compact the small files produced by frequent loads without changing the data."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.feeds import FEEDS, Feed
from somnolake.functions.measures import sum_or_zero
from somnolake.ingestion.raw_tables import cluster_rows
from somnolake.storage.folders import Folder
from somnolake.storage.tables import Table, remove_superseded
from somnolake.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 2**20

# Files averaging at least this fraction of the target size are not worth compacting.
MIN_FILL_RATIO = 0.25


class DiskUsage(NamedTuple):
    """Data file count and total size in bytes."""

    files: int
    size: int


def get_disk_usage(folder: Folder) -> DiskUsage:
    """Return the count and total size of committed data files under a folder, recursively."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
    files = folder.spark.read.load(folder.path, "binaryFile", **options)
    return DiskUsage(*files.agg(F.count("*"), sum_or_zero("length")).first())


def compact_table(
    table: Table, feed: Feed | None, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite a table as one batch of files near the target size, using the feed's clustering.

    The new version is committed atomically, so an interrupted compaction changes nothing. Loads
    must not run concurrently. Superseded files are then removed if this process wrote them;
    `list_stale_paths` reports the rest. Tiny files are mostly overhead, which inflates the size
    estimate, so a second pass may be needed.
    """

    def repartition_to_target_size(df: DataFrame) -> DataFrame:
        num_files = max(1, math.ceil(usage.size / target_bytes))
        return (
            cluster_rows(df, feed, num_files)
            if feed and feed.cluster_by
            else df.repartition(num_files)
        )

    while batches := table.batches():
        usage = get_disk_usage(table.location())
        if len(batches) == 1 and usage.files <= 1 + usage.size / (
            MIN_FILL_RATIO * target_bytes
        ):
            break
        table.rewrite(repartition_to_target_size)
    remove_superseded(table.root)


def compact(
    warehouse: Warehouse, table_name: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Run `compact_table` on one of the warehouse's raw tables and re-register it."""
    compact_table(warehouse.table(table_name), FEEDS.get(table_name), target_bytes)
    warehouse.register(table_name)
