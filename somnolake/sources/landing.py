"""Readers for the landing zone, where source systems deliver their files.

Regardless of the storage backend, loaders get one row per file with `LANDING_SCHEMA`. Files with
the same `delivered_at` form a delivery. In a folder, a file is identified by its delivery, name,
length and modification time, so a rewritten file is treated as new. A file too large for a single
binary value has a null `body`, and its location is stored in the extra `LARGE_FILE` column.
"""

from __future__ import annotations

from datetime import datetime
from fnmatch import fnmatchcase
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from somnolake.feeds import BILLING, FEEDS
from somnolake.functions.dates import timestamp_ntz_literal, utc_now
from somnolake.operators.frames import literal_frame, union_all
from somnolake.sources.extracts import read_extract
from somnolake.storage.folders import Folder

LANDING_SCHEMA = "file_id bigint, feed string, file_name string, delivered_at timestamp_ntz, body binary"
FILE_COLUMNS = ["feed", "delivered_at", "file_id", "file_name"]

LARGE_FILE = "large_file"
MAX_TEXT_BODY_BYTES = 256 * 2**20
MAX_BODY_SETTING = "spark.sql.sources.binaryFile.maxLength"

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
DELIVERY_FOLDER_GLOB = "????-??-??T??????"
DELIVERY_TIME_FORMAT = "yyyy-MM-dd'T'HHmmss"
FEED_FILE_GLOB = (
    "{" + ",".join(f"{feed.name}*.{feed.file_format}" for feed in FEEDS.values()) + "}"
)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for files of any age. By default, Spark skips those over a week old."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV and JSON files from a table-backed landing zone."""
    files = read_extract(spark, data_dir, "extract_files")
    return files.withColumn("body", F.col("body").cast("binary"))


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the finance workbooks from a table-backed landing zone."""
    workbooks = read_extract(spark, data_dir, "billing_workbooks")
    return workbooks.withColumn("feed", F.lit(BILLING.name))


def read_landing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all files from a table-backed landing zone."""
    return read_text_files(spark, data_dir).unionByName(read_workbooks(spark, data_dir))


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Files laid out like `<path>/2025-01-31T020000/patients_001.csv`.

    The folder names the delivery, and a file's name starts with its feed's. Both come from file
    metadata, so filters on them skip files unopened.
    """
    folder_name = F.regexp_extract("uri", "([^/]+)/[^/]+$", 1)
    files = _list_files(spark, f"{path}/{DELIVERY_FOLDER_GLOB}")
    return _to_landing_schema(
        files, F.to_timestamp_ntz(folder_name, F.lit(DELIVERY_TIME_FORMAT))
    )


def has_deliveries(spark: SparkSession, path: str) -> bool:
    """Whether a landing folder has any delivery folder yet, without which it cannot be read."""
    return any(
        fnmatchcase(name, DELIVERY_FOLDER_GLOB) for name in Folder(spark, path).names()
    )


def read_drop_folder(
    spark: SparkSession, path: str, at: datetime | None = None
) -> DataFrame:
    """Files like `<path>/patients.csv` that their source rewrites in place.

    Each reading takes all the files, changed or not, as a new delivery made `at` some time, by
    default now in UTC. The high-water marks pick out what is new, and a bad file fails every load.
    """
    files = _list_files(spark, path)
    if files.select("uri").isEmpty():
        raise FileNotFoundError(f"{path} holds no file of any feed")
    return _to_landing_schema(files, timestamp_ntz_literal(at) if at else utc_now())


def _list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List all feed files, including those Spark skips as empty or rejects as too large."""
    raw_files = spark.read.load(
        pattern, "binaryFile", BINARY_FILE_SCHEMA, pathGlobFilter=FEED_FILE_GLOB
    )
    files = raw_files.select(
        "path",
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_size").alias("length"),
        F.unix_micros("modificationTime").alias("modified"),
        F.col("content").alias("body"),
    )
    max_bytes = int(spark.conf.get(MAX_BODY_SETTING))
    is_text = ~F.col("uri").endswith(BILLING.file_format)
    is_large = F.col("length") > F.when(
        is_text, min(max_bytes, MAX_TEXT_BODY_BYTES)
    ).otherwise(max_bytes)
    non_empty_count, large_count = files.agg(F.count("*"), F.count_if(is_large)).first()

    file_dfs = [files.filter(~is_large)]
    if large_count:
        large_files = files.filter(is_large).drop("body")
        file_dfs.append(large_files.withColumn(LARGE_FILE, F.struct("path", "uri")))
    if len(uris := raw_files.inputFiles()) > non_empty_count:
        file_dfs.append(_find_empty_files(uris, files))
    return union_all(file_dfs)


def _find_empty_files(uris: list[str], non_empty_files: DataFrame) -> DataFrame:
    """Return the files in `uris` that have no row in `non_empty_files`."""
    spark = non_empty_files.sparkSession
    schema = "path string, uri string, length bigint, body binary"
    all_files = literal_frame(
        spark, [(unquote(uri), uri, 0, b"") for uri in uris], schema
    )
    join_key = F.substring_index("path", "/", -2).alias("place")
    empty_files = (
        all_files.select("*", join_key)
        .join(non_empty_files.select(join_key), "place", "anti")
        .drop("place")
    )
    return literal_frame(spark, empty_files.collect(), schema)


def _to_landing_schema(files: DataFrame, delivered_at: Column) -> DataFrame:
    file_name = F.substring_index("path", "/", -1)
    return files.select(
        F.xxhash64(delivered_at, file_name, "length", "modified").alias("file_id"),
        F.regexp_extract("uri", f"/({'|'.join(FEEDS)})[^/]*$", 1).alias("feed"),
        file_name.alias("file_name"),
        delivered_at.alias("delivered_at"),
        *(column for column in ("body", LARGE_FILE) if column in files.columns),
    )
