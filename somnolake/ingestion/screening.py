"""Validate files and deliveries before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from somnolake.feeds import CLINICIANS, CLINICS, Feed
from somnolake.functions.dates import timestamp_ntz_literal
from somnolake.operators.frames import union_all
from somnolake.sources.landing import FILE_COLUMNS
from somnolake.sources.records import read_records

DELIVERY_KEY = ["feed", "delivered_at"]

# A reference feed is held back when the feed it depends on is invalid in the same delivery.
PREREQUISITES = {CLINICIANS: CLINICS}


def delivery_order_window() -> WindowSpec:
    """Return a per-feed window in delivery order. Expects one row per feed and delivery."""
    return Window.partitionBy("feed").orderBy("delivered_at")


def validate_files(records: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per file with its `records` count, `newest_cursor` and first `problem`."""
    error_position = F.when(
        F.isnotnull("problem"), F.coalesce("record_number", F.lit(0))
    )
    return records.groupBy(FILE_COLUMNS).agg(
        F.count("record_number").alias("records"),
        F.max(feed.cursor or timestamp_ntz_literal(None)).alias("newest_cursor"),
        F.min_by("problem", error_position).alias("problem"),
    )


def validate_full_refreshes(
    files: DataFrame, feed: Feed, landing: DataFrame
) -> DataFrame:
    """Return one row per delivery of a full-refresh feed, with `held_back` and `accepted` flags.

    One invalid file blocks the whole delivery, since the other files would be mistaken for a
    complete snapshot. An empty delivery sets neither flag: it succeeds and keeps the existing rows.
    """
    validation_results = files.select(*DELIVERY_KEY, "records", "problem")
    if feed in PREREQUISITES:
        prerequisite_records = read_records(landing, PREREQUISITES[feed]).withColumn(
            "feed", F.lit(feed.name)
        )
        validation_results = union_all(
            [validation_results, prerequisite_records.select(*DELIVERY_KEY, "problem")]
        )
    is_held_back = F.count("problem") > 0
    has_records = F.count_if(F.col("records") > 0) > 0
    return validation_results.groupBy(DELIVERY_KEY).agg(
        is_held_back.alias("held_back"), (has_records & ~is_held_back).alias("accepted")
    )
