"""Range partitioning, and pushdown filters for data skipping."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from heapq import nlargest
from itertools import accumulate, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.functions.dates import month_start
from somnolake.storage.folders import scratch_folder

LONGEST_MONTH_DAYS = 31
MAX_EXCLUDED_GAPS = 16
MAX_PUSHDOWN_KEYS = 1000


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Sort by `order_by` into similarly sized partitions that overlap only at their boundaries.

    Ties are broken by input partition id, so even large numbers of identical rows are split.
    If `num_partitions` is omitted, adaptive query execution chooses it.
    """
    tagged = df.withColumn("_split", F.spark_partition_id())
    partition_args = [num_partitions] if num_partitions else []
    partitioned = tagged.repartitionByRange(*partition_args, *order_by, "_split")
    return partitioned.drop("_split").sortWithinPartitions(*order_by)


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row index ordered by `order_by`, without a single-partition shuffle.

    Each partition numbers its own rows. Only partition summaries are collected, to compute offsets.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    partitioned = scratch_folder(df.sparkSession).keep(
        range_partition_and_sort(df, order_by).withColumns(id_columns)
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = {
        partition: start - min_id
        for (partition, min_id, _), start in zip(partition_stats, starts, strict=False)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition, 0)}L"
        for partition in range(max(offsets, default=0) + 1)
    )
    return partitioned.withColumn(
        output_col, F.expr(f"{output_col} + array({offsets_sql})[_range]")
    ).drop("_range")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Return a superset of the rows whose string `column` is in `keys_df`, ahead of a join.

    A small key set becomes a pushdown filter, so the scan can skip row groups by their statistics
    or Bloom filters. Larger key sets are not pushed down, since they would skip little.
    """
    if dict(keys_df.dtypes)[column] != "string":
        return df
    values = [value for (value,) in keys_df.select(column).take(MAX_PUSHDOWN_KEYS + 1)]
    if len(values) > MAX_PUSHDOWN_KEYS:
        return df
    key_filter = F.col(column).isin(sorted(set(values) - {None}))
    return df.filter(key_filter | F.isnull(column) if None in values else key_filter)


def collect_distinct_months(df: DataFrame, date_col: str) -> list[int | None]:
    """Collect a date column's distinct month starts as epoch days, with None for null dates.

    The result size is bounded by the number of months, regardless of row count.
    """
    return [
        month
        for (month,) in df.select(F.unix_date(month_start(date_col)))
        .distinct()
        .collect()
    ]


def month_range_filter(
    date_col: str,
    months: Collection[int | None],
    days_before: int = 0,
    days_after: int = 0,
) -> Column:
    """Build a pushdown range filter covering at least these months, padded by the given days.

    Only the widest gaps are excluded, so scattered mistyped dates cannot bloat the predicate.
    """
    month_starts = sorted(month for month in months if month is not None)
    spans = [
        (month - days_before, month + LONGEST_MONTH_DAYS + days_after)
        for month in month_starts
    ]
    gaps = [(end, start) for (_, end), (start, _) in pairwise(spans) if end < start]
    excluded_gaps = nlargest(MAX_EXCLUDED_GAPS, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = (
        sorted([spans[0][0], *chain(*excluded_gaps), spans[-1][1]]) if spans else []
    )
    predicates = [
        f"{date_col} >= date_from_unix_date({start}) AND {date_col} < date_from_unix_date({end})"
        for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    ]
    return F.expr(
        " OR ".join([*predicates, f"{date_col} IS NULL" if None in months else "false"])
    )
