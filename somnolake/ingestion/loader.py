"""Load files from the landing area that are not yet in the audit log.

A load has two atomic steps: write each feed's records, then audit the files. Raw rows record
their source file, so a load interrupted between the steps is safe to rerun: it writes no
duplicates and audits the rows already stored.

Regardless of how many deliveries are pending, each file is parsed once and each table is written
once, with the same result as loading the deliveries sequentially.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnolake.feeds import ACTIVITY_FEEDS, FEEDS, REFERENCE_FEEDS, Feed
from somnolake.functions.dates import timestamp_ntz_literal
from somnolake.ingestion import audit
from somnolake.ingestion.raw_tables import (
    prepare_raw_rows,
    get_high_watermark,
    exclude_stored_records,
    is_after_watermark,
)
from somnolake.ingestion.screening import (
    DELIVERY_KEY,
    delivery_order_window,
    validate_files,
    validate_full_refreshes,
)
from somnolake.operators.frames import empty_frame, literal_frame, union_all
from somnolake.session import run_concurrently
from somnolake.sources.landing import FILE_COLUMNS
from somnolake.sources.records import read_records
from somnolake.storage.folders import Folder, shared_folder
from somnolake.warehouse import Warehouse

log = logging.getLogger(__name__)

FILE_KEY = ["delivered_at", "file_id"]


def load_lists(warehouse: Warehouse, landing: DataFrame) -> DataFrame:
    """Refresh the clinic and clinician reference tables, which are optional in a delivery."""
    return load(warehouse, landing, REFERENCE_FEEDS)


def load_activity(warehouse: Warehouse, landing: DataFrame) -> DataFrame:
    """Load the five activity feeds required in every delivery."""
    return load(warehouse, landing, ACTIVITY_FEEDS, expected=ACTIVITY_FEEDS)


def load_all_feeds(warehouse: Warehouse, landing: DataFrame) -> DataFrame:
    """Load the reference and activity feeds in a single run."""
    return load(warehouse, landing, list(FEEDS.values()), expected=ACTIVITY_FEEDS)


def load(
    warehouse: Warehouse,
    landing: DataFrame,
    feeds: Sequence[Feed],
    expected: Sequence[Feed] = (),
) -> DataFrame:
    """Load new files for the given feeds and return the new audit rows.

    Failures are isolated per feed and recorded in the audit log instead of raised. An `expected`
    feed with no file in a delivery is recorded as failed.
    """
    with shared_folder(warehouse.spark).work_folder() as work_dir:
        outcomes = store_new_files(warehouse, landing, feeds, work_dir)
        if expected:
            outcomes = union_all([outcomes, _find_missing_feeds(landing, expected)])
        return audit.record_outcomes(
            warehouse, audit.filter_changed_outcomes(warehouse, outcomes)
        )


def store_new_files(
    warehouse: Warehouse, landing: DataFrame, feeds: Sequence[Feed], work_dir: Folder
) -> DataFrame:
    """Run the first step of a load: update the raw tables and return each file's outcome.

    Each feed is read only from its earliest delivery with an unaudited file onwards. The result
    reads from `work_dir`, which must exist until the files are audited.
    """
    pending_files = audit.find_unaudited_files(warehouse, landing.select(FILE_COLUMNS))
    backlog = pending_files.groupBy("feed").agg(
        F.min("delivered_at"), F.bool_or("rewritten")
    )
    backlog_by_feed = {
        feed: rest
        for feed, *rest in backlog.filter(F.col("feed").isin(*FEEDS)).collect()
    }

    def load_feed(feed: Feed) -> DataFrame:
        since, any_rewritten = backlog_by_feed[feed.name]
        recent_files = landing.filter(
            F.col("delivered_at") >= timestamp_ntz_literal(since)
        )
        try:
            if feed.cursor:
                rewritten_files = (
                    pending_files.filter("rewritten") if any_rewritten else None
                )
                return _append_incremental(
                    warehouse, feed, recent_files, since, rewritten_files, work_dir
                )
            return _apply_full_refresh(warehouse, feed, recent_files, work_dir)
        except Exception as error:
            log.exception(
                "loading %s failed; its files stay unaudited for the next run",
                feed.name,
            )
            outcome = (
                feed.name,
                None,
                None,
                _default_file_name(feed),
                0,
                audit.ERROR,
                repr(error),
            )
            return literal_frame(warehouse.spark, [outcome], audit.OUTCOME_SCHEMA)

    pending_feeds = [feed for feed in feeds if feed.name in backlog_by_feed]
    outcomes = run_concurrently(warehouse.spark, load_feed, pending_feeds)
    return union_all([empty_frame(warehouse.spark, audit.OUTCOME_SCHEMA), *outcomes])


def _append_incremental(
    warehouse: Warehouse,
    feed: Feed,
    landing: DataFrame,
    since: datetime,
    rewritten_files: DataFrame | None,
    work_dir: Folder,
) -> DataFrame:
    """Append records from valid files whose cursor is after their delivery's watermark.

    Skipped records never exceed the watermark, so a delivery's watermark is the running maximum
    cursor over the table and the valid files of earlier deliveries. The watermark may have moved
    past a file that was rewritten after its first load, so any other records from that file that
    are missing from the table are appended too.
    """
    cursor = F.col(feed.cursor)
    stored_watermark = timestamp_ntz_literal(
        get_high_watermark(warehouse.table(feed.name), feed.cursor)
    )
    records = read_records(landing, feed)
    if rewritten_files is None:
        # Null out the data of records certain to be skipped; only their validation result is needed.
        is_new = is_after_watermark(cursor, stored_watermark)
        records = records.withColumns(
            {name: F.when(is_new, F.col(name)) for name in feed.columns}
        )
    records = work_dir.keep(records)

    files = validate_files(records, feed)
    is_valid = F.isnull("problem")
    prior_deliveries = delivery_order_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        files.groupBy(DELIVERY_KEY)
        .agg(F.max(F.when(is_valid, F.col("newest_cursor"))).alias("newest"))
        .select(
            *DELIVERY_KEY,
            F.greatest(stored_watermark, F.max("newest").over(prior_deliveries)).alias(
                "mark"
            ),
        )
    )
    files = work_dir.keep(files.join(watermarks, DELIVERY_KEY))

    files_to_load = files.filter(is_valid).join(
        _count_rows_per_file(warehouse, feed, since), FILE_KEY, "anti"
    )
    candidates = records.filter(F.isnotnull("record_number")).join(
        files_to_load.select(*FILE_KEY, "mark"), FILE_KEY
    )
    exceeds_watermark = is_after_watermark(cursor, F.col("mark"))
    new_records = candidates.filter(exceeds_watermark)
    if rewritten_files is not None:
        skipped_records = candidates.filter(~exceeds_watermark.eqNullSafe(True)).join(
            rewritten_files, FILE_KEY, "semi"
        )
        new_records = new_records.unionByName(
            exclude_stored_records(skipped_records, warehouse.read(feed.name), feed)
        )
    warehouse.append(feed.name, prepare_raw_rows(new_records, feed))

    return files.join(
        _count_rows_per_file(warehouse, feed, since), FILE_KEY, "left"
    ).select(
        *FILE_COLUMNS,
        "rows_ingested",
        F.when(is_valid, audit.LOADED).otherwise(audit.INVALID).alias("outcome"),
        F.col("problem").alias("error_message"),
    )


def _apply_full_refresh(
    warehouse: Warehouse, feed: Feed, landing: DataFrame, work_dir: Folder
) -> DataFrame:
    """Overwrite the table with the latest accepted delivery, unless it already has a newer one.

    Earlier accepted deliveries are audited with their record counts but not written, since they
    would be overwritten immediately.
    """
    records = work_dir.keep(read_records(landing, feed))
    files = validate_files(records, feed)
    files = work_dir.keep(
        files.join(validate_full_refreshes(files, feed, landing), DELIVERY_KEY)
    )

    latest_delivered_at = files.filter("accepted").agg(F.max("delivered_at")).first()[0]
    newer_rows = warehouse.read(feed.name).filter(
        F.col("_delivered_at") > timestamp_ntz_literal(latest_delivered_at)
    )
    if latest_delivered_at and newer_rows.isEmpty():
        delivery = records.filter(
            F.col("delivered_at") == timestamp_ntz_literal(latest_delivered_at)
        )
        warehouse.replace(
            feed.name, prepare_raw_rows(delivery.dropna(subset="record_number"), feed)
        )

    is_invalid = F.isnotnull("problem")
    is_held_back = F.col("held_back")
    failure_outcome = F.when(is_invalid, audit.INVALID).when(
        is_held_back, audit.HELD_BACK
    )
    error_message = F.coalesce(
        "problem", F.when(is_held_back, "another file of the delivery is bad")
    )
    return files.select(
        *FILE_COLUMNS,
        F.when(F.col("accepted"), F.col("records")).alias("rows_ingested"),
        failure_outcome.otherwise(audit.LOADED).alias("outcome"),
        error_message.alias("error_message"),
    )


def _count_rows_per_file(
    warehouse: Warehouse, feed: Feed, since: datetime
) -> DataFrame:
    """Count the raw table's current rows for each file delivered at or after `since`."""
    return (
        warehouse.read(feed.name)
        .filter(F.col("_delivered_at") >= timestamp_ntz_literal(since))
        .groupBy(
            F.col("_delivered_at").alias("delivered_at"),
            F.col("_file_id").alias("file_id"),
        )
        .agg(F.count("*").alias("rows_ingested"))
    )


def _find_missing_feeds(landing: DataFrame, expected: Sequence[Feed]) -> DataFrame:
    """Return a `MISSING` outcome for each delivery and expected feed that has no file."""
    feed_checks = [
        F.struct(
            F.lit(feed.name).alias("feed"),
            F.lit(_default_file_name(feed)).alias("file_name"),
            F.bool_and(F.col("feed") != feed.name).alias("absent"),
        )
        for feed in expected
    ]
    return (
        landing.groupBy("delivered_at")
        .agg(F.array(feed_checks).alias("feeds"))
        .select("delivered_at", F.inline("feeds"))
        .filter("absent")
        .select(
            *DELIVERY_KEY,
            "file_name",
            F.lit(audit.MISSING).alias("outcome"),
            F.lit("the delivery has no file of this feed").alias("error_message"),
        )
    )


def _default_file_name(feed: Feed) -> str:
    return f"{feed.name}.{feed.file_format}"
