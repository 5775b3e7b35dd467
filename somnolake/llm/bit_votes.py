"""Weighted SimHash (Charikar, "Similarity estimation techniques from rounding algorithms")."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.llm.texts import lowercase_words, shingle, word_ngrams

FINGERPRINT_BITS = 64


def compute_simhash(
    df: DataFrame,
    keys: Sequence[str],
    shingle_size: int,
    weight: Callable[[Column], Column],
) -> DataFrame:
    """Compute a SimHash `fingerprint` from the shingles of `text` for each value of `keys`.

    Each occurrence of a shingle adds `weight(shingle)` for the bits set in its XXH64 hash and
    subtracts it for the others. Ties resolve to 0, so a text without words has fingerprint 0.
    Weights are aggregated map-side, so only one row per text is shuffled. Duplicate rows add to
    the same sums, so each bit has its own 64-bit accumulator to prevent overflow.
    """
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")
    ngram = F.explode_outer(word_ngrams(F.col("_words"), shingle_size)).alias("_run")
    ngrams = df.select(*keys, lowercase_words("text").alias("_words")).select(
        *keys, ngram
    )
    term = shingle(F.col("_run"), shingle_size)
    weighted_hashes = ngrams.select(
        *keys,
        F.xxhash64(term).alias("_hash"),
        F.when(F.isnotnull("_run"), weight(term))
        .otherwise(0)
        .cast("bigint")
        .alias("_weight"),
    )
    bit_sums = weighted_hashes.groupBy(*keys).agg(
        F.sum("_weight").alias("_total"),
        *(
            F.expr(f"{_bit_weight_sum_sql(bit)} AS _ayes{bit}")
            for bit in range(FINGERPRINT_BITS)
        ),
    )
    fingerprint = F.expr(" | ".join(map(_majority_bit_sql, range(FINGERPRINT_BITS))))
    return bit_sums.select(*keys, fingerprint.alias("fingerprint"))


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def _bit_weight_sum_sql(bit: int) -> str:
    return f"sum((shiftright(_hash, {bit}) & 1) * _weight)"


def _majority_bit_sql(bit: int) -> str:
    return f"if(2 * _ayes{bit} > _total, shiftleft(1L, {bit}), 0L)"
