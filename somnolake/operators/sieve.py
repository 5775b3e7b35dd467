"""Semi- and anti-joins against a key set that avoid shuffling non-matching rows.

A key set of any size is summarized in a bounded-size Bloom filter, which is broadcast. Only rows
that pass the filter are joined to the key set itself, so it affects performance, never results.
Spark's own runtime filters do not help here, since they are not applied to an anti-join's rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.storage.folders import Folder

# Filter size in 64-bit words. Beyond a few million keys, ever more false positives reach the join.
MAX_WORDS = 2**18
BITS_PER_KEY = 4


@dataclass(frozen=True)
class KeyBloomFilter:
    """The distinct, non-null values of a key column, and the 64-bit words of their Bloom filter."""

    key: str
    keys: DataFrame
    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: str, work_folder: Folder) -> KeyBloomFilter:
        """Build a Bloom filter from the keys in `rows`, materialized in `work_folder`."""
        keys = work_folder.keep(rows.select(key).dropna().distinct())
        words = keys.groupBy(_word(key).alias("_word")).agg(
            F.bit_or(_bits(key)).alias("_bits")
        )
        return cls(key, keys, work_folder.keep(words))

    def pick(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the key set."""
        candidates, _ = self._split(rows)
        return candidates.join(self.keys, self.key, "semi").select(rows.columns)

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the key set."""
        candidates, unmatched = self._split(rows)
        return unmatched.unionByName(candidates.join(self.keys, self.key, "anti"))

    def _split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches.

        Equal keys must have equal hashes, so the filter applies only if both are plain strings.
        """
        key_types = {
            dtype
            for side in (rows, self.keys)
            for _, dtype in side.select(self.key).dtypes
        }
        if key_types != {"string"}:
            return rows, rows.limit(0)
        words = F.broadcast(self.words)
        mask = _bits(self.key)
        might_contain = (F.col("_word") == _word(self.key)) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return rows.join(words, might_contain, "semi"), rows.join(
            words, might_contain, "anti"
        )


def _word(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(MAX_WORDS))


def _bits(key: str) -> Column:
    """Build a key's bitmask within its word. Each position comes from six bits of a second hash."""
    mask = F.lit(0).cast("bigint")
    for i in range(BITS_PER_KEY):
        position = F.shiftright(F.xxhash64(key), 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        )
    return mask
