"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which excludes the common lookup against an aggregate, and it never splits a window. Those two
cases are handled here, in `next_day` and in `timeline`. Which keys count as hot affects only
performance, never results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from somnolake.operators.frames import join_null_safe
from somnolake.session import get_shuffle_partitions
from somnolake.storage.folders import scratch_folder

HOT_ROWS_SETTING = "spark.somnolake.hotKeyRows"
DEFAULT_HOT_ROWS = 20_000
SAMPLED_ROWS_PER_HOT_KEY = 50

# Up to this many hot keys are inlined in the plan for predicate pushdown. Larger sets are joined.
MAX_LISTED_KEYS = 1000

# Salts are hash-partitioned across tasks. Using several per task evens out collisions.
SALTS_PER_TASK = 4
SALT_COLUMN = "_part"
IS_HOT_COLUMN = "_hot"


def get_hot_key_threshold(spark: SparkSession, default: int = DEFAULT_HOT_ROWS) -> int:
    """Return the row count at which a key is considered hot in this session."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(default)))


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a key column, each salted into `parts` buckets.

    They are either listed in `values` or materialized as `table`, which has no size limit.
    """

    key: str
    values: tuple
    parts: int
    table: DataFrame | None = None

    @classmethod
    def find(
        cls, rows: DataFrame, key: str, threshold: int = DEFAULT_HOT_ROWS
    ) -> HotKeys:
        """Estimate which values, including null, are hot from a small sample of the key column.

        A key is hot if it has at least `threshold` rows, unless the session config overrides that.
        """
        spark = rows.sparkSession
        threshold = get_hot_key_threshold(spark, threshold)
        fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
        hot_keys_df = (
            rows.select(key)
            .sample(fraction=fraction, seed=0)
            .groupBy(key)
            .count()
            .filter(F.col("count") >= threshold * fraction)
            .select(key)
        )
        values = tuple(
            value for (value,) in hot_keys_df.orderBy(key).take(MAX_LISTED_KEYS + 1)
        )
        num_salts = SALTS_PER_TASK * get_shuffle_partitions(spark)
        inline_limit = (
            MAX_LISTED_KEYS
            if isinstance(hot_keys_df.schema[key].dataType, AtomicType)
            else 0
        )
        if len(values) > inline_limit:
            return cls(key, (), num_salts, scratch_folder(spark).keep(hot_keys_df))
        return cls(key, values, num_salts)

    def __bool__(self) -> bool:
        return bool(self.values) or self.table is not None

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add `IS_HOT_COLUMN`, a non-null flag for whether the row's key is hot."""
        if self.table is not None:
            flags = self.table.withColumn(IS_HOT_COLUMN, F.lit(True))
            return join_null_safe(rows, flags, [self.key], "left").fillna(
                {IS_HOT_COLUMN: False}
            )
        key = F.col(self.key)
        is_listed = key.isin([value for value in self.values if value is not None])
        is_hot = (
            key.isNull() | is_listed
            if None in self.values
            else key.isNotNull() & is_listed
        )
        return rows.withColumn(IS_HOT_COLUMN, is_hot)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those with non-hot keys and those with hot keys."""
        flagged = self.mark(rows)
        return flagged.filter(~F.col(IS_HOT_COLUMN)).drop(
            IS_HOT_COLUMN
        ), flagged.filter(IS_HOT_COLUMN).drop(IS_HOT_COLUMN)

    def broadcast_if_listed(self, df: DataFrame) -> DataFrame:
        """Broadcast a DataFrame with one row per hot key or salt, if `values` bounds its size."""
        return F.broadcast(df) if self.table is None else df

    def look_up(self, hot_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left-join rows that all have hot keys to a lookup table with one row per key."""
        if self.table is not None:
            return salted_join(hot_df, lookup_df, self)
        _, hot_lookup_df = self.split(lookup_df)
        return hot_df.join(self.broadcast_if_listed(hot_lookup_df), self.key, "left")

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign hot-key rows a salt from 1 to `parts`; all other rows get salt 0.

        The salt is derived from the row's values and input partition, so it is stable across task
        retries and still distributes identical rows from different partitions.
        """
        salt = (
            F.pmod(F.hash(*rows.columns, F.spark_partition_id()), F.lit(self.parts)) + 1
        )
        return (
            self.mark(rows)
            .withColumn(SALT_COLUMN, F.when(F.col(IS_HOT_COLUMN), salt).otherwise(0))
            .drop(IS_HOT_COLUMN)
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate a lookup table's hot-key rows once per salt."""
        salts = F.when(
            F.col(IS_HOT_COLUMN), F.sequence(F.lit(1), F.lit(self.parts))
        ).otherwise(F.lit([0]))
        return (
            self.mark(lookup_df)
            .withColumn(SALT_COLUMN, F.explode(salts))
            .drop(IS_HOT_COLUMN)
        )


def with_round_robin_salt(rows: DataFrame, salt_col: str, num_salts: int) -> DataFrame:
    """Add a column that assigns rows, even identical ones, to `num_salts` salts round-robin.

    Each partition is sorted first, so a retry assigns the same salts regardless of input order.
    """
    sorted_df = rows.sortWithinPartitions(F.xxhash64(*rows.columns), *rows.columns)
    return sorted_df.withColumn(salt_col, F.monotonically_increasing_id() % num_salts)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys, how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table with one row per key, salting hot keys across tasks."""
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would return the table's rows once per part")
    if not hot_keys:
        return rows.join(lookup_df, hot_keys.key, how)
    return (
        hot_keys.scatter(rows)
        .join(hot_keys.replicate(lookup_df), [hot_keys.key, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )
