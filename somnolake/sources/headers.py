"""Map CSV or worksheet columns to a feed's schema by case-insensitive name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.feeds import Feed
from somnolake.functions.text import lower_case
from somnolake.sources.faults import NO_HEADER, make_error
from somnolake.sources.landing import FILE_COLUMNS

# Strings treated as null in CSV files and workbooks.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")


def parse_header(files: DataFrame, feed: Feed) -> DataFrame:
    """Replace the `header` array with its `width` and the `positions` of the feed's columns.

    Appends errors to `file_faults` for a missing header or each unknown or duplicate column name.
    Errors include names only if at least one is recognized, as the line may otherwise be patient data.
    """
    names = F.col("header")
    expected_names = F.lit(feed.columns)
    duplicate_names = F.filter(
        names, lambda name, index: F.array_position(names, name) <= index
    )
    column_errors = F.concat(
        F.transform(
            F.array_except(names, expected_names),
            lambda name: make_error(
                "unknown_column", F.concat(F.lit("unknown column: "), name), name
            ),
        ),
        F.transform(
            F.array_distinct(duplicate_names),
            lambda name: make_error(
                "repeated_column", F.concat(name, F.lit(" is named twice")), name
            ),
        ),
    )
    header_errors = F.when(
        F.arrays_overlap(names, expected_names), column_errors
    ).otherwise(F.array(make_error(NO_HEADER, "there is no header")))
    parsed_cols = {
        "file_faults": F.concat("file_faults", header_errors),
        "positions": F.transform(
            expected_names, lambda name: F.array_position(names, name).cast("int") - 1
        ),
        "width": F.size(names),
    }
    normalized_df = files.withColumn("header", F.transform(names, lower_case))
    return normalized_df.withColumns(parsed_cols).drop("header")


def map_cells_to_columns(records: DataFrame, feed: Feed) -> DataFrame:
    """Map the `cells` array to the feed's columns as strings, converting `NULL_TOKENS` to null."""
    values = F.transform("cells", lambda cell: F.when(~cell.isin(*NULL_TOKENS), cell))
    return records.withColumn("cells", values).selectExpr(
        *FILE_COLUMNS,
        "record_number",
        "file_faults",
        "shape_fault",
        *(
            f"get(cells, positions[{index}]) AS {name}"
            for index, name in enumerate(feed.columns)
        ),
    )
