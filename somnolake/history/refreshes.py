"""Change data capture for full-refresh feeds, based on diffing accepted snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnolake.feeds import BILLING, Feed
from somnolake.functions.measures import money_sum
from somnolake.ingestion.screening import (
    delivery_order_window,
    validate_files,
    validate_full_refreshes,
)
from somnolake.sources.records import read_records
from somnolake.storage.folders import Folder


def get_accepted_snapshots(
    landing_df: DataFrame, feed: Feed, scratch_dir: Folder
) -> DataFrame:
    """Return the records of each full-refresh delivery that passes the loader's validation.

    `snapshot` is the delivery's sequence number, and `replaced_at` is the time of the next accepted
    delivery, if any.
    """
    records_df = scratch_dir.keep(read_records(landing_df, feed))
    accepted_df = validate_full_refreshes(
        validate_files(records_df, feed), feed, landing_df
    ).filter("accepted")
    snapshots_df = accepted_df.select(
        "delivered_at",
        F.row_number().over(delivery_order_window()).alias("snapshot"),
        F.lead("delivered_at").over(delivery_order_window()).alias("replaced_at"),
    )
    return (
        records_df.filter(F.isnotnull("record_number"))
        .join(scratch_dir.keep(snapshots_df), "delivered_at")
        .select(*snapshots_df.columns, *feed.columns)
    )


def build_roster_history(rosters_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each clinician's clinic and specialty.

    Expects rosters from `get_accepted_snapshots`. Uses gaps-and-islands grouping: the snapshot
    number minus the row number is constant across consecutive snapshots with the same assignment.
    """
    assignments_df = rosters_df.groupBy(
        "clinician_id", "snapshot", "delivered_at", "replaced_at"
    ).agg(F.max(F.struct("clinic_id", "specialty")).alias("post"))
    assignment_window = Window.partitionBy("clinician_id", "post").orderBy("snapshot")
    return (
        assignments_df.withColumn(
            "run", F.col("snapshot") - F.row_number().over(assignment_window)
        )
        .groupBy("clinician_id", "post", "run")
        .agg(
            F.min("delivered_at").alias("valid_from"),
            F.max_by("replaced_at", "snapshot").alias("valid_to"),
        )
        .select(
            "clinician_id",
            "valid_from",
            "valid_to",
            "post.*",
            F.isnull("valid_to").alias("is_current"),
        )
    )


def diff_billing_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return the bills added, removed or changed in each snapshot from `get_accepted_snapshots`.

    Each record is emitted as the after image for its own delivery and the before image for the
    next, so two aggregations compare all deliveries at once.
    """
    diff_sides = F.stack(
        F.lit(2), "delivered_at", F.lit(True), "replaced_at", F.lit(False)
    )
    records_df = (
        snapshots_df.select(*BILLING.columns, diff_sides.alias("compared_at", "is_new"))
        .filter(F.isnotnull("compared_at"))
        .groupBy("compared_at", *BILLING.columns)
        .agg(
            F.bool_or(~F.col("is_new")).alias("before"),
            F.bool_or("is_new").alias("after"),
        )
    )
    amounts = {
        side: F.when(F.col(side), F.col("amount")) for side in ("before", "after")
    }
    change_type = (
        F.when(~F.bool_or("before"), "added")
        .when(~F.bool_or("after"), "removed")
        .when(F.bool_or(F.col("before") != F.col("after")), "changed")
    )
    return (
        records_df.groupBy(F.col("compared_at").alias("delivered_at"), "billing_id")
        .agg(
            change_type.alias("change"),
            *(
                F.when(F.count(amount) > 0, money_sum(amount)).alias(f"amount_{side}")
                for side, amount in amounts.items()
            ),
        )
        .filter(F.isnotnull("change"))
    )
