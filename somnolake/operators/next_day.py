"""Two equivalent ways to compute the date of the next row per key.

Rows are ordered by `day`, then by `tie_breakers`, with nulls last. Both functions add the column
`next_day`, which is null for a key's last row, and are optimized away if that column is unused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnolake.operators.skew import with_round_robin_salt
from somnolake.session import get_shuffle_partitions

MAX_BUCKETS_PER_DAY = 1024


def next_day_by_window(
    rows: DataFrame, key: str, day: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Add `next_day` for keys with few rows, in one shuffle that leaves them partitioned by key."""
    window = Window.partitionBy(key).orderBy(
        *map(F.asc_nulls_last, (day, *tie_breakers))
    )
    return rows.withColumn("next_day", F.lead(day).over(window))


def next_day_by_heats(
    rows: DataFrame, key: str, day: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Add `next_day` for hot keys, without shuffling all rows of a key to one task.

    Every row but the last of a day is followed by a row of the same day, so only that last row
    must be found. Each day's rows are salted into buckets, and the last row of each bucket enters
    a per-key window whose size is bounded by days times buckets. All other rows stay salted.
    """
    num_buckets = min(get_shuffle_partitions(rows.sparkSession), MAX_BUCKETS_PER_DAY)
    descending_order = map(F.desc_nulls_first, tie_breakers)
    bucket_window = Window.partitionBy("_heat", day, key).orderBy(*descending_order)

    is_last_in_bucket = F.col("_place") == 1
    ascending_order = map(F.asc_nulls_last, (day, *tie_breakers))
    key_window = Window.partitionBy(
        F.when(~is_last_in_bucket, F.col("_heat")), key
    ).orderBy(*ascending_order)
    return (
        with_round_robin_salt(rows, "_heat", num_buckets)
        .withColumn("_heat", F.xxhash64(day, "_heat"))
        .withColumn("_place", F.row_number().over(bucket_window))
        .withColumn(
            "next_day",
            F.when(is_last_in_bucket, F.lead(day).over(key_window)).otherwise(
                F.col(day)
            ),
        )
        .drop("_heat", "_place")
    )
