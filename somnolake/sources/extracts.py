"""Typed extracts: a directory with one `<table>.parquet` per feed, not yet validated or cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnolake.feeds import ACTIVITY_FEEDS, BILLING, REFERENCE_FEEDS

RECEIVED_AT_DDL = "received_at timestamp_ntz"

LOAD_HISTORY_SCHEMA = (
    "log_id bigint, source_name string, file_name string, rows_ingested bigint, "
    "ingested_at timestamp_ntz, status string, error_message string"
)

EXTRACT_SCHEMAS = {
    **{feed.name: feed.schema for feed in REFERENCE_FEEDS},
    **{feed.name: f"{feed.schema}, {RECEIVED_AT_DDL}" for feed in ACTIVITY_FEEDS},
    "billing_corrections": f"{BILLING.schema}, {RECEIVED_AT_DDL}",
    "ingestion_log": LOAD_HISTORY_SCHEMA,
    "extract_files": (
        "file_id bigint, feed string, file_name string, delivered_at timestamp_ntz, body string"
    ),
    "billing_workbooks": (
        "file_id bigint, file_name string, delivered_at timestamp_ntz, body binary"
    ),
}


def extract_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an extract table, using an explicit schema to skip schema inference."""
    return spark.read.schema(EXTRACT_SCHEMAS[table]).parquet(
        extract_path(data_dir, table)
    )
