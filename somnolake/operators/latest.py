"""Deduplicate to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.functions.measures import without_nan


def row_precedence(columns: Sequence[str], key: str, order_by: Sequence[str]) -> Column:
    """Build a struct that ranks the rows of a key by `order_by`, then by all other columns.

    Nulls rank lowest. Only identical rows tie, so the result never depends on input order.
    """
    tie_breakers = [
        column for column in columns if column != key and column not in order_by
    ]
    return F.struct(*order_by, *tie_breakers)


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the highest `row_precedence` per non-null key, with NaN set to null.

    Partial aggregation means each task shuffles only one row per key, however many it reads.
    """
    cleaned_doubles = {
        name: without_nan(name) for name, dtype in df.dtypes if dtype == "double"
    }
    return (
        df.filter(F.col(key).isNotNull())
        .withColumns(cleaned_doubles)
        .groupBy(key)
        .agg(F.max(row_precedence(df.columns, key, order_by)).alias("_winner"))
        .select(key, "_winner.*")
        .select(df.columns)
    )
