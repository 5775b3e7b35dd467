"""Lookup joins that salt each frequent key in proportion to its row count.

This suits keys with a long tail of frequent values, such as lines, words or high-degree nodes,
where `skew.salted_join` would replicate many lookup rows to every task. Here a key is salted only
if it exceeds one salt bucket, a fraction of the average rows per task. The number of salted keys
and the replication of their lookup rows are thus bounded by the task count, not the table size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.operators.frames import join_null_safe, unused_column_name
from somnolake.operators.skew import (
    SALTS_PER_TASK,
    SAMPLED_ROWS_PER_HOT_KEY,
    get_hot_key_threshold,
)
from somnolake.session import get_shuffle_partitions


@dataclass(frozen=True)
class KeyDistribution:
    """The hashes of frequent keys, grouped by their salt count, which is a power of two."""

    hashes_by_parts: Mapping[int, Sequence[int]]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> KeyDistribution:
        """Estimate the key distribution from a small sample. It affects only performance."""
        threshold = get_hot_key_threshold(df.sparkSession)
        fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
        total_salts = SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        sample = df.select(F.xxhash64(*keys).alias("hash")).sample(
            fraction=fraction, seed=0
        )
        top_counts = dict(
            sample.rollup("hash").count().orderBy(F.desc("count")).take(total_salts)
        )
        rows_per_salt = max(threshold * fraction, top_counts.pop(None, 0) / total_salts)
        hashes_by_salt_count = defaultdict(list)
        for key_hash, count in sorted(top_counts.items()):
            if count > rows_per_salt:
                hashes_by_salt_count[
                    2 ** math.ceil(math.log2(count / rows_per_salt))
                ].append(key_hash)
        return cls(dict(hashes_by_salt_count))

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        apart_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join `df` to a lookup table with few rows per key, using null-safe equality.

        A row's salt is derived from its input partition and `apart_by` columns, so it is stable
        across task retries and reads no other columns. Equal keys must have equal hashes, so both
        sides need the same key types, and collated keys are not salted.
        """
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(
                f"a {how} join would return the table's rows once per part"
            )
        key_types, lookup_key_types = (
            side.select(*keys).schema.simpleString() for side in (df, lookup_df)
        )
        if key_types != lookup_key_types:
            raise TypeError(
                f"the keys are {key_types} in the rows, but {lookup_key_types} in the table"
            )
        if not self.hashes_by_parts or " collate " in key_types:
            return join_null_safe(df, lookup_df, keys, how)
        salt_col = unused_column_name(df, "_spread")
        num_salts = self._parts(keys)
        row_hash = F.hash(F.lit(0), *apart_by).cast("bigint") + F.spark_partition_id()
        salted = df.withColumn(salt_col, F.pmod(row_hash, num_salts).cast("int"))
        replicated = lookup_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return join_null_safe(salted, replicated, [*keys, salt_col], how).drop(salt_col)

    def _parts(self, keys: Sequence[str]) -> Column:
        """Return each key's salt count as an expression; a join would lose size estimates."""
        num_salts = F.lit(1)
        for count, hashes in sorted(self.hashes_by_parts.items()):
            num_salts = F.when(F.xxhash64(*keys).isin(list(hashes)), count).otherwise(
                num_salts
            )
        return num_salts


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Run `KeyDistribution.join` with the distribution of `df`, which costs an extra key scan."""
    return KeyDistribution.find(df, keys).join(df, lookup_df, keys, how, apart_by)
