"""File- and record-level error structs for the readers. Messages never include data values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR_STRUCT_TYPE = "struct<column_name string, rule string, problem string>"
NO_HEADER = "no_header"
FIELD_COUNT = "field_count"


def make_error(
    rule: str, message: Column | str, column: Column | str | None = None
) -> Column:
    """Build an error struct: optional `column_name`, violated `rule` and `problem` message."""
    return F.struct(
        F.lit(column).cast("string").alias("column_name"),
        F.lit(rule).alias("rule"),
        F.lit(message).alias("problem"),
    )


def non_null_errors(*errors: Column) -> Column:
    """Return an array of the non-null errors."""
    return F.array_compact(F.array(*errors))


def encoding_error(is_valid_utf8: Column) -> Column:
    """Return an error struct if the file is not valid UTF-8, otherwise null."""
    return F.when(~is_valid_utf8, make_error("not_utf8", "not UTF-8 text"))
