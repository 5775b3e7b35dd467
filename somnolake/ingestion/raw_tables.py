"""Writing the raw tables, and reading their high-water marks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.feeds import Feed
from somnolake.functions.dates import timestamp_ntz_literal, utc_now
from somnolake.functions.measures import without_nan
from somnolake.operators.frames import join_null_safe
from somnolake.operators.layout import range_partition_and_sort
from somnolake.storage.tables import Table


def cluster_rows(rows: DataFrame, feed: Feed, files: int | None = None) -> DataFrame:
    """The rows laid out by the feed's date and clinic, so that filters on them skip most files."""
    return (
        range_partition_and_sort(rows, [*feed.cluster_by, feed.key], files)
        if feed.cluster_by
        else rows
    )


def prepare_raw_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    """Rows ready for the feed's raw table: NaN cleared, stamped and clustered.

    The stamps are the load time and, for rows that came from files, the file and delivery.
    """
    from_files = "file_id" in rows.columns
    doubles = {
        name: without_nan(name) for name, kind in rows.dtypes if kind == "double"
    }
    stamped = rows.withColumns(doubles).select(
        *feed.columns,
        (F.col("file_id") if from_files else F.lit(None).cast("bigint")).alias(
            "_file_id"
        ),
        (F.col("delivered_at") if from_files else timestamp_ntz_literal(None)).alias(
            "_delivered_at"
        ),
        utc_now().alias("_ingested_at"),
    )
    return cluster_rows(stamped, feed)


def exclude_stored_records(
    records: DataFrame, stored: DataFrame, feed: Feed
) -> DataFrame:
    """The records of an incremental feed whose id the stored rows lack with that cursor."""
    version = [feed.key, feed.cursor]
    return join_null_safe(records, stored.select(version).distinct(), version, "anti")


def get_high_watermark(table: Table, cursor: str) -> datetime | None:
    """The greatest cursor in a table, or None if it has none.

    The newest batch nearly always holds it. The older batches are only asked for anything
    greater, which Parquet's statistics answer without reading their rows.
    """
    batches = table.batches()
    mark = None
    for paths in (batches[-1:], batches[:-1]):
        if paths:
            later = table.scan(paths).filter(
                is_after_watermark(F.col(cursor), timestamp_ntz_literal(mark))
            )
            mark = later.agg(F.max(cursor)).first()[0] or mark
    return mark


def is_after_watermark(cursor: Column, mark: Column) -> Column:
    """Whether a record is new. Without a mark all are; with one, equal and null cursors are not."""
    return mark.isNull() | (cursor > mark)
