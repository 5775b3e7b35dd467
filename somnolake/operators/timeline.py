"""Exact, skew-tolerant ordered window functions per key.

Non-hot keys use a regular window. A hot key's rows are first split into consecutive ranges. The
window is evaluated on each range independently, then corrected with carry-over state from the
other ranges: the adjacent row, the last non-null value or the running count. That state is one
row per range, so it stays small regardless of data size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from somnolake.operators.frames import join_null_safe, union_all
from somnolake.operators.layout import range_partition_and_sort
from somnolake.operators.skew import SALT_COLUMN, HotKeys
from somnolake.storage.folders import scratch_folder

POSITION_COLUMN = "_position"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function, split into a per-range computation and a carry-over between ranges."""

    within_range: Callable[[WindowSpec], Column]
    range_summary: Column
    across_ranges: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def lead_struct(*columns: str) -> WindowMeasure:
    """Build a measure for a struct of the next row's columns; null for a key's last row."""
    value = F.struct(*columns)
    return WindowMeasure(
        within_range=F.lead(value).over,
        range_summary=F.min_by(value, POSITION_COLUMN),
        across_ranges=lambda first_row, window: F.lead(first_row).over(window),
    )


def lag_struct(*columns: str) -> WindowMeasure:
    """Build a measure for a struct of the previous row's columns; null for a key's first row."""
    value = F.struct(*columns)
    return WindowMeasure(
        within_range=F.lag(value).over,
        range_summary=F.max_by(value, POSITION_COLUMN),
        across_ranges=lambda last_row, window: F.lag(last_row).over(window),
    )


def last_non_null(value: Column) -> WindowMeasure:
    """Build a measure for the last non-null value up to and including the current row."""
    return WindowMeasure(
        within_range=lambda window: F.last(value, ignorenulls=True).over(
            _through_current_row(window)
        ),
        range_summary=F.max_by(
            value, F.when(value.isNotNull(), F.col(POSITION_COLUMN))
        ),
        across_ranges=lambda last, window: F.last(last, ignorenulls=True).over(
            _before_current_row(window)
        ),
    )


def row_number_in_key() -> WindowMeasure:
    """Build a measure for the one-based row number within each key."""
    return WindowMeasure(
        within_range=lambda window: F.row_number().over(window).cast("bigint"),
        range_summary=F.count("*"),
        across_ranges=lambda size, window: F.sum(size).over(
            _before_current_row(window)
        ),
        combine=lambda row_number, offset: row_number + F.coalesce(offset, F.lit(0)),
    )


def with_window_measures(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Add one column per measure, partitioned by `hot_keys.key` and ordered by `order_by`.

    Null keys form one group.
    """
    if not hot_keys:
        return _compute_within_ranges(
            df, Window.partitionBy(hot_keys.key).orderBy(*order_by), measures
        )

    # Range bounds are sampled, so materialize the result for both uses below to see the same ones.
    non_hot_df, hot_df = hot_keys.split(df)
    partitioned = scratch_folder(df.sparkSession).keep(
        range_partition_and_sort(
            hot_df, [hot_keys.key, *order_by], hot_keys.parts
        ).withColumns(
            {
                SALT_COLUMN: F.spark_partition_id(),
                POSITION_COLUMN: F.monotonically_increasing_id(),
            }
        )
    )
    range_key = [hot_keys.key, SALT_COLUMN]
    window = Window.partitionBy(range_key).orderBy(POSITION_COLUMN, *order_by)
    partial_results = _compute_within_ranges(
        union_all([non_hot_df.withColumn(SALT_COLUMN, F.lit(0)), partitioned]),
        window,
        measures,
    )

    carry_over = hot_keys.broadcast_if_listed(
        _hand_over(partitioned, hot_keys.key, measures)
    )
    corrected_columns = {
        name: measure.combine(F.col(name), F.col("_hand_over")[name])
        for name, measure in measures.items()
    }
    return (
        join_null_safe(partial_results, carry_over, range_key, "left")
        .withColumns(corrected_columns)
        .drop(SALT_COLUMN, POSITION_COLUMN, "_hand_over")
    )


def _compute_within_ranges(
    df: DataFrame, window: WindowSpec, measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    return df.withColumns(
        {name: measure.within_range(window) for name, measure in measures.items()}
    )


def _hand_over(
    partitioned: DataFrame, key: str, measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """Compute the carry-over state for each range of a hot key from the key's other ranges."""
    summaries = partitioned.groupBy(key, SALT_COLUMN).agg(
        *(measure.range_summary.alias(name) for name, measure in measures.items())
    )
    window = Window.partitionBy(key).orderBy(SALT_COLUMN)
    carry_over_columns = [
        measure.across_ranges(F.col(name), window).alias(name)
        for name, measure in measures.items()
    ]
    return summaries.select(
        key, SALT_COLUMN, F.struct(*carry_over_columns).alias("_hand_over")
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_time_col: str,
    event_time_col: str,
    *,
    into: str,
    forward: bool = False,
) -> DataFrame:
    """Add the struct column `into` with the key's latest event at or before each row's time.

    With `forward`, use the first event at or after that time. Ties resolve to the greatest event,
    comparing the remaining columns in order. Null keys and times never match. Both sides are
    unioned into one timeline, so no row is ever paired with multiple events.
    """
    payload_columns = [column for column in events.columns if column != key]
    merged = union_all(
        [
            df.withColumns({"_time": F.col(row_time_col), "_is_row": F.lit(True)}),
            events.filter(
                F.col(key).isNotNull() & F.col(event_time_col).isNotNull()
            ).select(
                key,
                F.col(event_time_col).alias("_time"),
                F.lit(False).alias("_is_row"),
                F.struct(*payload_columns).alias("_event"),
            ),
        ]
    )
    time_order = F.desc_nulls_first("_time") if forward else F.asc_nulls_first("_time")
    measures = {into: last_non_null(F.col("_event"))}
    order_by = [time_order, "_is_row", "_event"]
    matched = with_window_measures(
        merged, HotKeys.find(merged, key), order_by, measures
    )
    return matched.filter("_is_row").select(*df.columns, into)
