"""Weighted SimHash fingerprints of whole texts, and near-duplicate search over them.

Shingles are word bigrams. Each occurrence is weighted by its length, which down-weights the pairs
of short function words common to all texts in a language. The weights need no corpus statistics:
a fingerprint depends only on its text and can be compared across corpora.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.llm.bit_votes import FINGERPRINT_BITS, compute_simhash
from somnolake.llm.hamming import find_pairs_within_radius, distance
from somnolake.llm.steps import Materializer, materialize_result, written_steps
from somnolake.operators.spread import skew_aware_join

# Each hash table is keyed on two blocks: ten tables with 25-bit keys for a radius of 3.
KEY_BLOCKS = 2


def fingerprint_texts(
    df: DataFrame, keys: Sequence[str] = ("doc_id",), shingle_size: int = 2
) -> DataFrame:
    """Return the `keys` of each row and the 64-bit `fingerprint` of its `text`.

    Every shingle contributes regardless of text length, and tied bits resolve to 0. Identical
    texts therefore have identical fingerprints, and a null or wordless text has 0. Keys may be
    null. Rows with the same keys and text are deduplicated. Other columns are ignored; empty input
    gives empty output.
    """
    key_aliases = [f"key{index}" for index in range(len(keys))]
    texts = df.select(*keys, F.xxhash64("text"), "text").toDF(
        *key_aliases, "digest", "text"
    )
    fingerprints = compute_simhash(
        texts, [*key_aliases, "digest"], shingle_size, weight=F.octet_length
    )
    return fingerprints.drop("digest").toDF(*keys, "fingerprint")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def find_similar_fingerprints(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Return all pairs of distinct fingerprints `a` < `b` within `radius` bits, with `distance`."""
    with written_steps(fingerprints.sparkSession) as materialize:
        pairs = _find_fingerprint_pairs(
            _count_by_fingerprint(fingerprints, materialize), radius, materialize
        )
        return materialize_result(
            pairs.withColumns({side: F.col(side)["fingerprint"] for side in "ab"})
        )


def with_neighbour_counts(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Add `neighbours`, the count of other rows within `radius` bits (null for a null fingerprint).

    `fingerprints` is read three times. Rows sharing a fingerprint are aggregated rather than
    compared pairwise.
    """
    with written_steps(fingerprints.sparkSession) as materialize:
        fingerprint_counts = _count_by_fingerprint(fingerprints, materialize)
        symmetric_pairs = F.array(
            F.struct("a.fingerprint", "b.holders"),
            F.struct("b.fingerprint", "a.holders"),
        )
        neighbours = (
            _find_fingerprint_pairs(fingerprint_counts, radius, materialize)
            .select(F.inline(symmetric_pairs))
            .unionByName(fingerprint_counts)
        )
        neighbour_counts = neighbours.groupBy("fingerprint").agg(
            (F.sum("holders") - 1).alias("neighbours")
        )
        return skew_aware_join(
            fingerprints.drop("neighbours"),
            materialize_result(neighbour_counts),
            ["fingerprint"],
            "left",
        )


def _count_by_fingerprint(
    fingerprints: DataFrame, materialize: Materializer
) -> DataFrame:
    non_null = fingerprints.filter(F.isnotnull("fingerprint"))
    return materialize(
        non_null.groupBy("fingerprint").agg(F.count("*").alias("holders"))
    )


def _find_fingerprint_pairs(
    fingerprint_counts: DataFrame, radius: int, materialize: Materializer
) -> DataFrame:
    nodes = fingerprint_counts.withColumn("node", F.struct("fingerprint", "holders"))
    return find_pairs_within_radius(nodes, radius, radius + KEY_BLOCKS, materialize)
