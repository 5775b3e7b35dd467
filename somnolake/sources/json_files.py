"""Parse JSON files, each a single array of flat objects, into records with string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.feeds import Feed
from somnolake.sources.faults import (
    ERROR_STRUCT_TYPE,
    make_error,
    encoding_error,
    non_null_errors,
)
from somnolake.sources.landing import FILE_COLUMNS
from somnolake.sources.large_files import split_into_chunks

# `from_json` accepts a top-level object, nested values and trailing text, so the file structure
# is validated first. Possessive quantifiers keep matching linear in the file size.
WHITESPACE_PATTERN = r"[ \t\r\n]*+"
STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
MEMBER_PATTERN = rf"{STRING_PATTERN}{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}(?:{STRING_PATTERN}|{NUMBER_PATTERN}|true|false|null){WHITESPACE_PATTERN}"
OBJECT_PATTERN = rf"\{{{WHITESPACE_PATTERN}(?:{MEMBER_PATTERN}(?:,{WHITESPACE_PATTERN}{MEMBER_PATTERN})*+)?+\}}{WHITESPACE_PATTERN}"
FLAT_ARRAY_PATTERN = rf"\A{WHITESPACE_PATTERN}\[{WHITESPACE_PATTERN}(?:{OBJECT_PATTERN}(?:,{WHITESPACE_PATTERN}{OBJECT_PATTERN})*+)?+\]{WHITESPACE_PATTERN}\z"


def json_records(files: DataFrame, feed: Feed) -> DataFrame:
    """Return one row of string columns per object, or a placeholder row if a file has none.

    Missing keys become null, extra keys are ignored, and string values are left unchanged.
    """
    text = F.col("body").cast("string")
    file_errors = non_null_errors(
        encoding_error(F.is_valid_utf8(text)),
        F.when(
            ~F.col("is_array"),
            make_error("not_json", "not one JSON array of flat objects"),
        ),
    )
    string_schema = ", ".join(f"{name} string" for name in feed.columns)
    objects = F.from_json(F.make_valid_utf8(text), f"array<struct<{string_schema}>>")
    indexed_records = F.posexplode_outer(F.when(F.col("is_array"), objects)).alias(
        "index", "record"
    )
    return (
        split_into_chunks(files, "json")
        .withColumn("is_array", text.rlike(FLAT_ARRAY_PATTERN))
        .withColumn("file_faults", file_errors)
        .select(*FILE_COLUMNS, "records_before", "file_faults", indexed_records)
        .select(
            *FILE_COLUMNS,
            (F.col("records_before") + F.col("index") + 1).alias("record_number"),
            "file_faults",
            F.lit(None).cast(ERROR_STRUCT_TYPE).alias("shape_fault"),
            "record.*",
        )
    )
