"""Parse finance workbooks into records with string columns."""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.feeds import Feed, Field
from somnolake.session import get_shuffle_partitions
from somnolake.sources import xlsx
from somnolake.sources.faults import make_error, non_null_errors
from somnolake.sources.headers import map_cells_to_columns, parse_header
from somnolake.sources.landing import FILE_COLUMNS

BILLING_SHEET = "Billing"

# Excel serial dates count days from this epoch, up to the end of the year 9999.
SERIAL_EPOCH = "1899-12-30"
SERIAL_LIMIT = 2_958_465
SECONDS_PER_DAY = 86_400

# Pickle by value so executors can run the decoder without having this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def workbook_records(
    files: DataFrame, feed: Feed, sheet: str = BILLING_SHEET
) -> DataFrame:
    """Return the rows of `sheet` as string columns, or one empty row for a workbook with none.

    Decoding a workbook costs far more than shuffling it, so files are first repartitioned across
    all tasks.
    """
    file_schema = files.select(FILE_COLUMNS).schema.toDDL()
    chunks = (
        files.select(*FILE_COLUMNS, "body")
        .repartition(get_shuffle_partitions(files.sparkSession), "file_id")
        .mapInArrow(
            partial(xlsx.sheet_chunks, sheet=sheet),
            f"{file_schema}, {xlsx.CHUNK_SCHEMA}",
        )
    )
    extra_cell_message = F.format_string(
        "record %d: a value has no column name", "record_number"
    )
    extra_cell_error = F.when(
        F.array_size("cells") > F.col("width"),
        make_error("unnamed_value", extra_cell_message),
    )
    read_error = F.when(
        F.isnotnull("problem"), make_error("unreadable_workbook", F.col("problem"))
    )
    # A blank or unreadable sheet has no records, so it does not need a header.
    header = F.when(F.array_size("header") > 0, F.col("header")).otherwise(
        F.lit(feed.columns)
    )
    chunks_with_header = chunks.withColumns(
        {"header": header, "file_faults": non_null_errors(read_error)}
    )
    records = (
        parse_header(chunks_with_header, feed)
        .select("*", F.posexplode_outer("rows").alias("index", "cells"))
        .withColumn("record_number", F.col("rows_before") + F.col("index") + 1)
        .withColumn("shape_fault", extra_cell_error)
    )
    date_fields = [
        field for field in feed.fields if field.type in ("date", "timestamp_ntz")
    ]
    return map_cells_to_columns(records, feed).withColumns(
        {field.name: _serial_date_to_text(field) for field in date_fields}
    )


def _serial_date_to_text(field: Field) -> Column:
    """Format an Excel serial date to the nearest second, leaving other values unchanged."""
    days = F.col(field.name).try_cast("double")
    seconds = F.round(days * SECONDS_PER_DAY).cast("bigint")
    timestamp = F.timestamp_add(
        "SECOND", seconds, F.lit(SERIAL_EPOCH).cast("timestamp_ntz")
    )
    formatted = timestamp.cast(field.type).cast("string")
    return F.when(F.abs(days) <= SERIAL_LIMIT, formatted).otherwise(F.col(field.name))
