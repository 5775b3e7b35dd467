"""Split large CSV and JSON files into chunks that the standard readers parse in parallel."""

from __future__ import annotations

import re
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.session import get_shuffle_partitions
from somnolake.sources import pieces
from somnolake.sources.landing import FILE_COLUMNS, LARGE_FILE

# Pickle by value so executors can split files without having this package installed.
cloudpickle.register_pickle_by_value(pieces)


def split_into_chunks(files: DataFrame, file_format: str) -> DataFrame:
    """Return one row per small file or large-file chunk, with `body` and `records_before`.

    Spark's text reader streams a large file in splits. Each chunk is a self-contained file of the
    same format, so the parsing rules for small files apply unchanged.
    """
    columns = [*FILE_COLUMNS, "body", "records_before"]
    unsplit_files = files.withColumn("records_before", F.lit(0))
    if LARGE_FILE not in files.columns:
        return unsplit_files.select(columns)
    large_files = files.filter(F.isnotnull(LARGE_FILE)).select(
        *FILE_COLUMNS, f"{LARGE_FILE}.*"
    )
    paths = [_escape_glob(path) for (path,) in large_files.select("path").collect()]
    if not paths:
        return unsplit_files.select(columns)

    spark = files.sparkSession
    fragments = spark.read.text(
        paths, lineSep=pieces.RECORD_DELIMITERS[file_format].decode()
    ).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("value").cast("binary").alias("fragment"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
    )
    chunks = (
        fragments.repartition("uri")
        .sortWithinPartitions("uri", "split", "position")
        .select("uri", "fragment")
        .mapInArrow(
            partial(pieces.file_pieces, file_format=file_format),
            pieces.FILE_CHUNK_SCHEMA,
        )
        .join(large_files, "uri")
        .repartition(get_shuffle_partitions(spark), "uri", "records_before")
    )
    return (
        unsplit_files.filter(F.isnull(LARGE_FILE))
        .select(columns)
        .unionByName(chunks.select(columns))
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
