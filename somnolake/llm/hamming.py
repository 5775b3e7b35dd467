"""Find all pairs of 64-bit fingerprints within a small Hamming distance, without a cross join.

If the bits are split into `num_blocks` blocks, two fingerprints within `radius` bits of each other
match on at least `num_blocks - radius` whole blocks. Each combination of that many blocks is the
key of one hash table, and only fingerprints in the same bucket are compared (Manku, Jain and
Das Sarma, "Detecting near-duplicates for web crawling", 2007).

Oversized buckets, caused by a very large corpus or many near-duplicates, are split recursively by
the same rule over the bits that still vary within the bucket. The search remains exact.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.llm.bit_votes import FINGERPRINT_BITS
from somnolake.llm.steps import Materializer
from somnolake.llm.texts import let
from somnolake.operators.frames import union_all
from somnolake.operators.spread import skew_aware_join

BUCKET_ROWS = 128


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def find_pairs_within_radius(
    nodes: DataFrame,
    radius: int,
    num_blocks: int,
    materialize: Materializer,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return each pair of nodes `a` and `b` within `radius` bits once, with its `distance`.

    `nodes` has one row per `fingerprint`, with an arbitrary `node` value identifying it, and is
    read twice. `bucket_rows` only affects performance.
    """
    if not 0 <= radius < num_blocks <= FINGERPRINT_BITS:
        raise ValueError(f"{num_blocks} blocks cannot serve a radius of {radius} bits")
    # A bucket of over 2**radius rows varies in more than `radius` bits, so every table splits it.
    is_oversized = F.col("size") > max(bucket_rows, 2**radius)
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))

    pending = nodes.select(
        "node",
        "fingerprint",
        F.lit(0).alias("bucket"),
        F.array().cast("array<bigint>").alias("passed_over"),
        _uniform_block_masks(num_blocks).alias("masks"),
    )
    candidates = []
    while not candidates or not pending.isEmpty():
        bucketed = pending.select(
            "node", "fingerprint", F.inline(_table_entries(radius, num_blocks))
        )
        buckets = materialize(
            bucketed.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_bits.alias("masks"))
            .filter("size > 1")
            .withColumn(
                "masks",
                F.when(is_oversized, _varying_block_masks(F.col("masks"), num_blocks)),
            )
        )
        members = materialize(
            skew_aware_join(bucketed, buckets, ["bucket"], apart_by=["fingerprint"])
        )
        candidates.append(members.filter(~is_oversized))
        pending = members.filter(is_oversized)
    return _compare_within_buckets(union_all(candidates), radius)


def _uniform_block_masks(num_blocks: int) -> Column:
    """Return bitmasks that assign all bits to `num_blocks` blocks round-robin."""
    masks = (
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    )
    return F.array(
        *(
            F.lit(mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)).cast(
                "bigint"
            )
            for mask in masks
        )
    )


def _varying_block_masks(varying_bits: Column, num_blocks: int) -> Column:
    """Return bitmasks that assign the set bits of `varying_bits` to `num_blocks` blocks round-robin."""

    def build_mask(bits: Column, block: int) -> Column:
        block_bits = F.filter(bits, lambda _, index: index % num_blocks == block)
        return F.aggregate(
            block_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc + bit
        )

    all_bits = F.expr(
        f"array({', '.join(f'shiftleft(1L, {bit})' for bit in range(FINGERPRINT_BITS))})"
    )
    set_bits = F.filter(all_bits, lambda bit: varying_bits.bitwiseAND(bit) != 0)
    return let(
        set_bits,
        lambda bits: F.array(*(build_mask(bits, block) for block in range(num_blocks))),
    )


def _table_entries(radius: int, num_blocks: int) -> Column:
    """Return a fingerprint's bucket in each table, with the masks of the blocks its key skips."""
    masks = [F.col("masks")[block] for block in range(num_blocks)]
    entries = []
    for table, key_blocks in enumerate(
        combinations(range(num_blocks), num_blocks - radius)
    ):
        key = (F.col("fingerprint").bitwiseAND(masks[block]) for block in key_blocks)
        skipped_masks = F.array(
            *(
                masks[block]
                for block in range(key_blocks[-1])
                if block not in key_blocks
            )
        )
        entries.append(
            F.struct(
                F.xxhash64("bucket", F.lit(table), *key).alias("bucket"),
                F.concat("passed_over", skipped_masks).alias("passed_over"),
            )
        )
    return F.array(*entries)


def _compare_within_buckets(members: DataFrame, radius: int) -> DataFrame:
    """Self-join on bucket to find the pairs within `radius` bits.

    A pair may collide in several tables; only the one keyed on its first matching blocks emits it.
    """
    left = F.col("one.fingerprint")
    right = F.col("other.fingerprint")
    differing_bits = left.bitwiseXOR(right)
    is_first_collision = F.forall(
        "one.passed_over", lambda mask: differing_bits.bitwiseAND(mask) != 0
    )
    return (
        members.alias("one")
        .join(members.alias("other"), "bucket")
        .filter((left < right) & (distance(left, right) <= radius) & is_first_collision)
        .select(
            F.col("one.node").alias("a"),
            F.col("other.node").alias("b"),
            distance(left, right).alias("distance"),
        )
    )
