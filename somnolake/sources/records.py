"""Parse delivered files into typed records, each with its validation error, if any."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.feeds import Feed, Field
from somnolake.sources.csv_files import csv_records
from somnolake.sources.faults import FIELD_COUNT, NO_HEADER, make_error, non_null_errors
from somnolake.sources.json_files import json_records
from somnolake.sources.landing import FILE_COLUMNS
from somnolake.sources.workbooks import workbook_records

READERS = {"csv": csv_records, "json": json_records, "xlsx": workbook_records}

# Accepted format for each type. A plain cast would accept "2024" as a date and "y" as true.
DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
TYPE_PATTERNS = {
    "date": DATE_PATTERN,
    "timestamp_ntz": rf"{DATE_PATTERN}([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?",
    "boolean": "(?i)true|false",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
}
# Optional suffixes stripped before casting: a timestamp's time zone and an integer's trailing ".0".
SUFFIX_PATTERNS = {
    "timestamp_ntz": rf"(?<!{DATE_PATTERN}){TIMEZONE_PATTERN}",
    "bigint": r"\.0+",
}


class ValidationRule(NamedTuple):
    """A constraint on one column of a raw table."""

    column: str
    name: str
    broken: Column
    message: str


def table_rules(feed: Feed) -> Iterator[ValidationRule]:
    """Yield the not-null and maximum-length rules for a feed's raw table."""
    for field in feed.fields:
        if field.required:
            yield ValidationRule(
                field.name, "required", F.isnull(field.name), f"{field.name} is missing"
            )
        if field.max_length is not None:
            message = f"{field.name} is longer than {field.max_length} characters"
            yield ValidationRule(
                field.name, "too_long", F.length(field.name) > field.max_length, message
            )


def read_records(landing: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's typed records with their file metadata, `record_number` and `problem`.

    Invalid input never raises: it sets `problem` to a message that contains no data values. A file
    without records still yields one row, with a null `record_number`, so that it can be audited.
    """
    value_errors = [F.when(rule.broken, rule.message) for rule in _value_rules(feed)]
    first_file_error = F.get("file_faults", 0)["problem"]
    error_message = F.coalesce(
        first_file_error,
        "shape_fault.problem",
        _prefix_record_number(F.coalesce(*value_errors)),
    )
    return (
        _parse_records(landing, feed)
        .withColumn("problem", error_message)
        .withColumns(
            {
                field.name: F.col(typed_col)
                for typed_col, field in _typed_fields(feed).items()
            }
        )
        .select(*FILE_COLUMNS, "record_number", "problem", *feed.columns)
    )


def list_validation_errors(landing: DataFrame, feed: Feed) -> DataFrame:
    """Return all errors in a feed's files with `record_number`, `column_name`, `rule` and `problem`.

    File-level errors have no record number. Values are validated only if they can be mapped to
    columns, so not without a header, in a record with the wrong field count or after a bad quote.
    """
    value_errors = non_null_errors(
        *(
            F.when(
                rule.broken,
                make_error(
                    rule.name, _prefix_record_number(F.lit(rule.message)), rule.column
                ),
            )
            for rule in _value_rules(feed)
        )
    )
    structural_errors = non_null_errors(F.col("shape_fault"))
    skip_record_checks = F.isnull("record_number") | F.array_contains(
        "file_faults.rule", NO_HEADER
    )
    record_errors = (
        F.when(skip_record_checks, F.array())
        .when(F.col("shape_fault.rule") == FIELD_COUNT, structural_errors)
        .otherwise(F.concat(structural_errors, value_errors))
    )
    errors_by_scope = F.array(
        F.struct(
            F.lit(None).alias("record_number"), F.col("file_faults").alias("faults")
        ),
        F.struct("record_number", record_errors.alias("faults")),
    )
    return (
        _parse_records(landing, feed)
        .select(*FILE_COLUMNS, F.inline(errors_by_scope))
        .select(*FILE_COLUMNS, "record_number", F.inline("faults"))
        .distinct()
    )


def _typed_fields(feed: Feed) -> dict[str, Field]:
    return {f"_{field.name}": field for field in feed.fields if field.type != "string"}


def _parse_records(landing: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's records as strings and add the `_typed_fields` columns (null if invalid)."""
    raw_records = READERS[feed.file_format](
        landing.filter(F.col("feed") == feed.name), feed
    )
    return raw_records.withColumns(
        {
            typed_col: _parse_field(field)
            for typed_col, field in _typed_fields(feed).items()
        }
    )


def _value_rules(feed: Feed) -> Iterator[ValidationRule]:
    yield from table_rules(feed)
    for typed_col, field in _typed_fields(feed).items():
        parse_failed = F.isnotnull(field.name) & F.isnull(typed_col)
        yield ValidationRule(
            field.name,
            "invalid",
            parse_failed,
            f"{field.name} is no valid {field.type}",
        )


def _prefix_record_number(message: Column) -> Column:
    return F.concat(
        F.lit("record "), F.col("record_number").cast("string"), F.lit(": "), message
    )


def _parse_field(field: Field) -> Column:
    pattern = (
        rf"\A({TYPE_PATTERNS[field.type]})(?:{SUFFIX_PATTERNS.get(field.type, '')})?\z"
    )
    return F.regexp_extract(field.name, pattern, 1).try_cast(field.type)
