"""Ingestion monitoring: rows skipped by watermarks and health metrics per source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnolake.feeds import Feed
from somnolake.functions.dates import days_between
from somnolake.functions.measures import rate, sum_or_zero
from somnolake.ingestion.audit import SUCCESS
from somnolake.ingestion.raw_tables import is_after_watermark
from somnolake.operators.skew import HotKeys
from somnolake.operators.timeline import with_window_measures, last_non_null

EXTRACT_KEY = ["feed", "received_at"]


def select_cursors(df: DataFrame, feed: Feed) -> DataFrame:
    """Select `feed`, `received_at` and `cursor` for each row of a typed extract."""
    cursor = F.col(feed.cursor).alias("cursor")
    return df.select(F.lit(feed.name).alias("feed"), "received_at", cursor)


def compute_prior_watermarks(cursors: DataFrame) -> DataFrame:
    """Compute each extract's watermark as the maximum cursor in the feed's earlier extracts.

    `cursors` is the output of `select_cursors`.
    """
    prior_extracts = (
        Window.partitionBy("feed")
        .orderBy("received_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        cursors.groupBy(EXTRACT_KEY)
        .agg(F.max("cursor").alias("newest"))
        .select(*EXTRACT_KEY, F.max("newest").over(prior_extracts).alias("mark"))
    )


def count_skipped_rows(cursors: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Count the rows per extract that an incremental load would ingest or skip, by skip reason."""
    cursor, watermark = F.col("cursor"), F.col("mark")
    return (
        cursors.join(watermarks, EXTRACT_KEY)
        .groupBy(*EXTRACT_KEY, "mark")
        .agg(
            F.count("*").alias("rows_received"),
            F.count_if(is_after_watermark(cursor, watermark)).alias("rows_loaded"),
            F.count_if(cursor == watermark).alias("skipped_equal"),
            F.count_if(cursor < watermark).alias("skipped_older"),
            F.count_if(cursor.isNull() & watermark.isNotNull()).alias("skipped_null"),
        )
    )


def compute_lookback_coverage(cursors: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Count the skipped rows per feed that each lookback period would recover.

    An n-day lookback includes every cursor from the start of the nth day before the watermark
    date. Rows with a null cursor are excluded because no lookback can recover them.
    """
    cursor, watermark = F.col("cursor"), F.col("mark")
    feed_window = Window.partitionBy("feed")
    rows_recovered = F.sum("rows_skipped").over(feed_window.orderBy("look_back_days"))
    return (
        cursors.join(watermarks, EXTRACT_KEY)
        .filter(cursor <= watermark)
        .groupBy("feed", days_between(cursor, watermark).alias("look_back_days"))
        .agg(F.count("*").alias("rows_skipped"))
        .withColumn("rows_recovered", rows_recovered)
        .withColumn(
            "share_recovered",
            rate(rows_recovered, F.sum("rows_skipped").over(feed_window)),
        )
    )


def summarize_daily_health(audit_log: DataFrame) -> DataFrame:
    """Aggregate attempts, failures and rows per source and day, with the last success to date."""
    succeeded = _succeeded()
    source_window = Window.partitionBy("source_name").orderBy("load_date")
    return (
        audit_log.filter(F.isnotnull("ingested_at"))
        .groupBy("source_name", F.col("ingested_at").cast("date").alias("load_date"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(~succeeded).alias("failures"),
            sum_or_zero(F.when(succeeded, F.col("rows_ingested"))).alias(
                "rows_ingested"
            ),
            F.max(F.when(succeeded, F.col("ingested_at"))).alias("last_success_at"),
        )
        .withColumn("last_success_at", F.max("last_success_at").over(source_window))
    )


def find_outages(audit_log: DataFrame) -> DataFrame:
    """Return each run of consecutive failed attempts per source, with its recovery time.

    Failures belong to the same outage when they share the same next successful attempt.
    """
    attempts = audit_log.filter(F.isnotnull("ingested_at")).select(
        "source_name", "ingested_at", "log_id", _succeeded().alias("succeeded")
    )
    attempt = F.struct("ingested_at", "log_id")
    with_recovery = with_window_measures(
        attempts,
        HotKeys.find(attempts, "source_name"),
        [F.desc("ingested_at"), F.desc("log_id")],
        {"recovery": last_non_null(F.when(F.col("succeeded"), attempt))},
    )
    return (
        with_recovery.filter(~F.col("succeeded"))
        .groupBy("source_name", "recovery")
        .agg(
            F.min(attempt)["log_id"].alias("first_log_id"),
            F.min("ingested_at").alias("started_at"),
            F.max("ingested_at").alias("last_failed_at"),
            F.count("*").alias("failed_attempts"),
        )
        .withColumn("recovered_at", F.col("recovery.ingested_at"))
        .drop("recovery")
    )


def _succeeded() -> Column:
    return F.col("status").eqNullSafe(SUCCESS)
