"""Single-pass profiling of raw feeds using fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.functions.measures import sum_or_zero, without_nan
from somnolake.functions.sketches import distinct_sketch

# Pre-merge sketches in this many groups so that no task receives one from every input partition.
MERGE_GROUPS = 256

# With 40/min_share counters, the frequent-items sketch's error is less than a tenth of `min_share`.
COUNTERS_PER_SHARE = 40


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, max string length and approximate distinct count.

    NaN counts as null.
    """
    values = {
        name: without_nan(name) if dtype == "double" else F.col(name)
        for name, dtype in df.dtypes
    }
    max_lengths = {
        name: F.max(F.length(name)) for name, dtype in df.dtypes if dtype == "string"
    }
    partial_aggs = [
        F.struct(
            F.count("*").alias("rows"),
            F.count_if(value.isNull()).alias("nulls"),
            max_lengths.get(name, F.lit(None).cast("int")).alias("longest"),
            distinct_sketch(value).alias("sketch"),
        ).alias(name)
        for name, value in values.items()
    ]
    final_aggs = [
        F.struct(
            F.lit(name).alias("column_name"),
            sum_or_zero(f"{name}.rows").alias("row_count"),
            sum_or_zero(f"{name}.nulls").alias("null_count"),
            F.max(f"{name}.longest").alias("max_length"),
            F.hll_sketch_estimate(F.hll_union_agg(f"{name}.sketch")).alias(
                "approx_distinct"
            ),
        )
        for name in values
    ]
    merged_df = (
        df.groupBy(_merge_group())
        .agg(*partial_aggs)
        .agg(F.array(final_aggs).alias("profiles"))
    )
    return merged_df.select(F.inline("profiles"))


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return string column values found in at least `min_share` of the rows, with estimated counts.

    There are no false negatives. Values somewhat below `min_share` may also be returned, but none
    below half of it.
    """
    num_counters = round(COUNTERS_PER_SHARE / min_share)
    top_k = round(2 / min_share)
    sketches = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", _merge_group())
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
    )
    top_values = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        sketches.select("column_name", "rows", top_values.alias("value", "approx_rows"))
        .filter(
            F.isnotnull("value")
            & (F.col("approx_rows") >= 0.75 * min_share * F.col("rows"))
        )
        .drop("rows")
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
