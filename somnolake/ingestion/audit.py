"""Audit log of ingestion outcomes, also used to track which files have been processed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.feeds import FEEDS, Feed
from somnolake.functions.dates import utc_now
from somnolake.functions.measures import sum_or_zero
from somnolake.operators.frames import empty_frame, join_null_safe, union_all
from somnolake.warehouse import AUDIT_TABLE, Warehouse

SUCCESS = "success"
FAILED = "failed"

# Possible file outcomes. Only LOADED counts as a success.
LOADED = "loaded"
INVALID = "invalid"
HELD_BACK = "held_back"
MISSING = "missing"
ERROR = "error"

OUTCOME_SCHEMA = (
    "feed string, delivered_at timestamp_ntz, file_id bigint, file_name string, "
    "rows_ingested bigint, outcome string, error_message string"
)
AUDIT_KEY = ["source_name", "delivered_at", "file_id"]
MAX_FILE_NAME_LENGTH = 255
MAX_ERROR_LENGTH = 2000


def source_name() -> Column:
    """Map the `feed` column to the source name used in the audit log."""
    pairs = [
        F.lit(name) for feed in FEEDS.values() for name in (feed.name, feed.source_name)
    ]
    return F.try_element_at(F.create_map(pairs), F.col("feed"))


def find_unaudited_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return files with no audit row, flagged as `rewritten` if they overwrite an audited file."""
    audit_log = _read_delivery_audit(warehouse)
    join_keys = ["source_name", "delivered_at", "file_name"]
    audited_files = audit_log.filter(F.isnotnull("file_id")).select(
        *join_keys, F.lit(True).alias("rewritten")
    )
    return (
        files.withColumn("source_name", source_name())
        .join(audit_log.select(AUDIT_KEY), AUDIT_KEY, "anti")
        .join(audited_files.distinct(), join_keys, "left")
        .fillna({"rewritten": False})
        .drop("source_name")
    )


def filter_changed_outcomes(warehouse: Warehouse, outcomes: DataFrame) -> DataFrame:
    """Return outcomes that differ from the latest audit row for the same file or missing feed."""
    latest_outcomes = (
        _read_delivery_audit(warehouse).groupBy(AUDIT_KEY).agg(_latest_outcome())
    )
    new_outcomes = outcomes.withColumn("source_name", source_name())
    return join_null_safe(
        new_outcomes, latest_outcomes, latest_outcomes.columns, "anti"
    ).drop("source_name")


def get_failing_sources(warehouse: Warehouse, feeds: Iterable[Feed]) -> set[str]:
    """Return the source names of feeds whose latest delivery has an unresolved failure."""
    audit_log = _read_delivery_audit(warehouse).filter(
        F.col("source_name").isin([feed.source_name for feed in feeds])
    )
    latest_deliveries = audit_log.groupBy("source_name").agg(
        F.max("delivered_at").alias("delivered_at")
    )
    outcome = F.col("outcome")
    is_failing = F.bool_or(outcome.isin(INVALID, HELD_BACK)) | F.bool_and(
        outcome == MISSING
    )
    sources = (
        audit_log.join(F.broadcast(latest_deliveries), latest_deliveries.columns)
        .groupBy("source_name", "file_name")
        .agg(_latest_outcome())
        .groupBy("source_name")
        .agg(is_failing.alias("failing"))
    )
    return {row.source_name for row in sources.filter("failing").collect()}


def get_last_log_id(warehouse: Warehouse) -> int:
    """Return the highest log ID, or 0 if the audit log is empty."""
    audit_table = warehouse.table(AUDIT_TABLE)
    latest_batch = audit_table.batches()[-1:]
    return (
        audit_table.scan(latest_batch).agg(F.max("log_id")).first()[0]
        if latest_batch
        else 0
    )


def record_outcomes(warehouse: Warehouse, outcomes: DataFrame) -> DataFrame:
    """Append outcomes with `OUTCOME_SCHEMA` columns to the audit log and return the new rows.

    Log IDs are unique and increase across calls, but may have gaps.
    """
    conformed = union_all([empty_frame(warehouse.spark, OUTCOME_SCHEMA), outcomes])
    entries = conformed.hint("rebalance", "file_id").withColumns(
        {
            "log_id": F.monotonically_increasing_id()
            + (get_last_log_id(warehouse) + 1),
            "source_name": source_name(),
            "file_name": F.substring("file_name", 1, MAX_FILE_NAME_LENGTH),
            "rows_ingested": F.zeroifnull("rows_ingested"),
            "ingested_at": utc_now(),
            "status": F.when(F.col("outcome") == LOADED, SUCCESS).otherwise(FAILED),
            "error_message": F.substring("error_message", 1, MAX_ERROR_LENGTH),
        }
    )
    return warehouse.append(AUDIT_TABLE, entries)


def summarize(entries: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Aggregate file counts, row counts and status per group. Any failure marks a group failed."""
    any_failed = F.bool_or(F.col("status") == FAILED)
    return entries.groupBy(*group_by).agg(
        F.count("file_id").alias("files"),
        F.count_if(F.col("outcome") == INVALID).alias("bad_files"),
        sum_or_zero("rows_ingested").alias("rows_ingested"),
        F.when(any_failed, FAILED).otherwise(SUCCESS).alias("status"),
    )


def _read_delivery_audit(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(AUDIT_TABLE).filter(F.isnotnull("delivered_at"))


def _latest_outcome() -> Column:
    return F.max_by("outcome", "log_id").alias("outcome")
