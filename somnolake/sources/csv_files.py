"""Parse CSV files into records with string columns.

Spark's CSV source maps columns by position, using the same order for all files, and cannot report
which files are malformed. Column order varies between files in these feeds, so each file is parsed
with built-in regex functions and mapped using its own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.feeds import Feed
from somnolake.sources.faults import (
    FIELD_COUNT,
    make_error,
    encoding_error,
    non_null_errors,
)
from somnolake.sources.headers import map_cells_to_columns, parse_header
from somnolake.sources.landing import FILE_COLUMNS
from somnolake.sources.large_files import split_into_chunks

# Possessive quantifiers keep matching linear and avoid stack overflows on large files.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+'
RECORD_PATTERN = rf"(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+"
# Skips a BOM and blank lines. On a malformed quote, the remaining input becomes one final line.
NEXT_RECORD_PATTERN = (
    rf"\G(?:\A\x{{FEFF}})?+[\r\n]*+(?!\z)({RECORD_PATTERN}(?=[\r\n]|\z)|[\s\S]++)"
)


def csv_records(files: DataFrame, feed: Feed) -> DataFrame:
    """Return one row of string columns per record, or a placeholder row if a file has none."""
    text = F.col("body").cast("string")
    lines = F.col("lines")
    lines_df = split_into_chunks(files, "csv").select(
        *FILE_COLUMNS,
        "records_before",
        F.is_valid_utf8(text).alias("is_text"),
        F.regexp_extract_all(text, F.lit(NEXT_RECORD_PATTERN)).alias("lines"),
    )
    has_unmatched_quote = ~F.try_element_at(lines, F.lit(-1)).rlike(
        rf"\A{RECORD_PATTERN}\z"
    )
    file_errors = non_null_errors(
        encoding_error(F.col("is_text")),
        F.when(
            has_unmatched_quote, make_error("unmatched_quote", "a quote is unmatched")
        ),
    )
    record_count = F.greatest(
        F.size(lines) - F.when(has_unmatched_quote, 2).otherwise(1), F.lit(0)
    )
    parsed_cols = {
        "header": _split_fields(F.get(lines, 0)),
        "lines": F.slice(lines, 2, record_count),
        "file_faults": file_errors,
    }
    records = (
        parse_header(lines_df.withColumns(parsed_cols), feed)
        .select("*", F.posexplode_outer(lines).alias("index", "line"))
        .withColumn("record_number", F.col("records_before") + F.col("index") + 1)
        .withColumn("cells", _split_fields(F.col("line")))
    )
    num_fields = F.array_size("cells")
    message = F.format_string(
        "record %d has %d fields, not %d", "record_number", num_fields, "width"
    )
    field_count_error = F.when(
        num_fields != F.col("width"), make_error(FIELD_COUNT, message)
    )
    return map_cells_to_columns(
        records.withColumn("shape_fault", field_count_error), feed
    )


def _split_fields(line: Column) -> Column:
    """Split a record into fields, with a fast path for the common case of no quotes."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({FIELD_PATTERN}),")
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
