"""Select the latest record per key at query time, or maintain it in a table with upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.feeds import BILLING, REFERENCE_FEEDS, PATIENTS, Feed
from somnolake.operators.latest import latest_per_key, row_precedence
from somnolake.sources.extracts import EXTRACT_SCHEMAS
from somnolake.storage.folders import Folder
from somnolake.storage.tables import KeyedTable

# A correction takes precedence over a bill received at the same time, but not over a later one.
BILL_PRECEDENCE = ("received_at", "is_correction")


def get_precedence_columns(feed: Feed) -> tuple[str, ...]:
    """Return the ordering columns that determine the latest record for a key.

    Patients are ordered by `updated_at` first, so a stale version that arrives late never
    overwrites a newer one.
    """
    if feed in REFERENCE_FEEDS:
        return ()
    return ("updated_at", "received_at") if feed is PATIENTS else ("received_at",)


def get_latest_records(extract_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest record for each non-null key in a feed's typed extract."""
    return latest_per_key(extract_df, feed.key, get_precedence_columns(feed))


def with_correction_flag(df: DataFrame, *, corrections: bool) -> DataFrame:
    """Add an `is_correction` flag to distinguish finance corrections from original bills."""
    return df.withColumn("is_correction", F.lit(corrections))


def get_latest_bills(billing_df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the latest record per billing id after applying finance corrections."""
    combined_df = with_correction_flag(billing_df, corrections=False).unionByName(
        with_correction_flag(corrections, corrections=True)
    )
    return latest_per_key(combined_df, BILLING.key, BILL_PRECEDENCE)


class CurrentTable:
    """A table holding the latest record per key, maintained by upserting extracts.

    An incoming row replaces the existing one only if it has higher precedence, so merges are
    idempotent and order-independent.
    """

    def __init__(
        self, root: Folder, schema: str, key: str, precedence_cols: Sequence[str]
    ):
        self.table = KeyedTable(root, schema, [key])
        self.key = key
        self.ranked_by = precedence_cols

    @classmethod
    def of_feed(cls, root: Folder, feed: Feed) -> CurrentTable:
        """Create a table for a feed's typed extract."""
        return cls(
            root, EXTRACT_SCHEMAS[feed.name], feed.key, get_precedence_columns(feed)
        )

    @classmethod
    def of_corrected_bills(cls, root: Folder) -> CurrentTable:
        """Create a table for billing rows flagged by `with_correction_flag`."""
        schema = f"{EXTRACT_SCHEMAS[BILLING.name]}, is_correction boolean"
        return cls(root, schema, BILLING.key, BILL_PRECEDENCE)

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of this call."""
        return self.table.read()

    def merge(self, extract_df: DataFrame) -> None:
        """Upsert an extract, writing only rows with a new key or higher precedence."""
        source_df = latest_per_key(
            extract_df.select(self.read().columns), self.key, self.ranked_by
        )
        if not self.table.batches():
            self.table.upsert(source_df)
            return
        with self.table.root.work_folder() as work_dir:
            source_df = work_dir.keep(source_df)
            precedence = row_precedence(source_df.columns, self.key, self.ranked_by)
            existing_df = self.table.rows_for(source_df).select(
                self.key, precedence.alias("_stored")
            )
            should_upsert = F.isnull("_stored") | (precedence > F.col("_stored"))
            self.table.upsert(
                source_df.join(existing_df, self.key, "left")
                .filter(should_upsert)
                .drop("_stored")
            )


def with_merge_action(
    merged_df: DataFrame, before_df: DataFrame, feed: Feed
) -> DataFrame:
    """Add an `action` column marking each merged row as inserted, updated or unchanged."""
    values = F.struct(feed.columns)
    action = (
        F.when(F.isnull("_before"), "inserted")
        .when(values != F.col("_before"), "updated")
        .otherwise("unchanged")
    )
    previous_values_df = before_df.select(feed.key, values.alias("_before"))
    return merged_df.join(previous_values_df, feed.key, "left").select(
        *merged_df.columns, action.alias("action")
    )


def with_correction_action(merged_df: DataFrame, before_df: DataFrame) -> DataFrame:
    """Add an `action` column marking each bill as inserted, updated or kept after corrections."""
    action = (
        F.when(F.isnull("_known"), "inserted")
        .when(F.col("is_correction"), "updated")
        .otherwise("kept")
    )
    existing_keys_df = before_df.select(BILLING.key, F.lit(True).alias("_known"))
    labelled_df = merged_df.join(existing_keys_df, BILLING.key, "left").withColumn(
        "action", action
    )
    return labelled_df.drop("_known", "is_correction")
