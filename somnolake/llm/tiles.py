"""Partition the pairwise comparisons within arbitrarily large groups into bounded-size tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.llm.steps import Materializer
from somnolake.operators.spread import skew_aware_join


def in_tiles(
    members: DataFrame, tile_rows: int, materialize: Materializer
) -> DataFrame:
    """Return (`tile`, `is_left`, `id`) rows, placing each left-right pair of a bucket in one tile.

    `members` has columns `bucket`, `is_left` and `id`, and is scanned three times. Each side of a
    bucket is hashed into slices of up to roughly `tile_rows` ids, and a tile pairs a left slice
    with a right slice. Buckets with an empty side produce no tiles. Only ids are shuffled here;
    callers join their payload afterwards.
    """
    is_left = F.col("is_left")
    slice_counts = materialize(
        members.groupBy("bucket")
        .agg(
            F.ceil(F.count_if(is_left) / tile_rows).alias("left_slices"),
            F.ceil(F.count_if(~is_left) / tile_rows).alias("right_slices"),
        )
        .filter("left_slices > 0 AND right_slices > 0")
    )
    num_slices = F.when(is_left, F.col("left_slices")).otherwise(F.col("right_slices"))
    num_opposite_slices = F.when(is_left, F.col("right_slices")).otherwise(
        F.col("left_slices")
    )
    slice_id = F.pmod(F.xxhash64("id"), num_slices)
    opposite_slice_id = F.col("other")
    tile = F.when(is_left, F.xxhash64("bucket", slice_id, opposite_slice_id)).otherwise(
        F.xxhash64("bucket", opposite_slice_id, slice_id)
    )
    return (
        skew_aware_join(members, slice_counts, ["bucket"], apart_by=["id"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_opposite_slices - 1)))
        .select(tile.alias("tile"), "is_left", "id")
    )
