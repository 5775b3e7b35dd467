"""An exact edit-distance self-join that avoids all-pairs comparison within a block.

Each text is split into `max_edits + 1` segments. Any text within `max_edits` must contain one of
the segments unchanged at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", VLDB
2011), so texts are only compared within buckets keyed by segment. Two matching texts still match
once the shared segment is removed. An oversized bucket, such as for a common first name, is
therefore split recursively by the same rule until each text has few candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.operators.frames import union_all
from somnolake.storage.folders import Folder, scratch_folder

MAX_BUCKET_TEXTS = 200


def find_similar_text_pairs(
    df: DataFrame,
    blocking_key: str,
    text_col: str,
    max_edits: int,
    max_bucket_size: int = MAX_BUCKET_TEXTS,
    scratch: Folder | None = None,
) -> DataFrame:
    """Return all unique pairs of different texts in a block that are at most `max_edits` apart.

    The columns are the blocking key, `text_a`, `text_b` and `distance`. An edit inserts, deletes or
    replaces a code point. `max_bucket_size` only controls when a bucket is split; no pair is lost.
    The result reads intermediate data written to `scratch`, by default a new scratch folder.
    """
    scratch = scratch or scratch_folder(df.sparkSession)
    texts = df.select(blocking_key, F.col(text_col).alias("text")).dropna().distinct()

    def bucket_by_length(length_diff: Column) -> DataFrame:
        """Bucket texts by block and target length, `length_diff` code points below their own."""
        target_length = F.length("text") - F.col("surplus")
        initial = texts.select(
            "*", F.col("text").alias("rest"), length_diff.alias("surplus")
        )
        return initial.filter(target_length >= 0).withColumn(
            "bucket", F.xxhash64(blocking_key, target_length)
        )

    shorter = bucket_by_length(F.lit(0))
    longer = bucket_by_length(F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
    pairs = []
    while True:
        shorter = _bucket_by_segment(shorter, max_edits, shifted=False)
        longer = _bucket_by_segment(longer, max_edits, shifted=True)
        # Texts whose remainder is no longer than `max_edits` all match, so splitting cannot help.
        bucket_sizes = (
            shorter.filter(F.length("rest") > max_edits).groupBy("bucket").count()
        )
        oversized = scratch.keep(
            bucket_sizes.filter(F.col("count") > max_bucket_size).select("bucket")
        )
        within_limit = [
            side.join(oversized, "bucket", "anti") for side in (shorter, longer)
        ]
        pairs.append(_match_within_buckets(*within_limit, blocking_key, max_edits))
        if oversized.isEmpty():
            return union_all(pairs).distinct()
        shorter = scratch.keep(shorter.join(oversized, "bucket", "semi"))
        longer = scratch.keep(longer.join(oversized, "bucket", "semi").distinct())


def _bucket_by_segment(texts: DataFrame, max_edits: int, shifted: bool) -> DataFrame:
    """Emit one row per candidate segment, removing it from `rest` and hashing it into `bucket`.

    The longer text of a pair probes every shift that edits before or after the segment allow.
    """
    num_segments = max_edits + 1
    segment = F.col("segment")
    length_diff = F.col("surplus")
    remainder = F.col("rest")
    edits_after = max_edits - segment
    shifts = F.sequence(
        F.greatest(-segment, length_diff - edits_after),
        F.least(segment, length_diff + edits_after),
    )
    target_length = F.length(remainder) - length_diff
    start = F.floor(target_length * segment / num_segments).cast("int") + F.col("shift")
    end = F.floor(target_length * (segment + 1) / num_segments).cast("int") + F.col(
        "shift"
    )
    updated_columns = {
        "bucket": F.xxhash64(
            "bucket", segment, F.substr(remainder, start + 1, end - start)
        ),
        "rest": F.concat(F.left(remainder, start), F.substr(remainder, end + 1)),
    }
    return (
        texts.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn("shift", F.explode(shifts) if shifted else F.lit(0))
        .filter((start >= 0) & (end <= F.length(remainder)))
        .withColumns(updated_columns)
        .drop("segment", "shift")
    )


def _match_within_buckets(
    shorter: DataFrame, longer: DataFrame, blocking_key: str, max_edits: int
) -> DataFrame:
    left = shorter.select("bucket", blocking_key, F.col("text").alias("text_a"))
    right = longer.select("bucket", blocking_key, F.col("text").alias("text_b"))
    is_canonical_order = (F.length("text_a") < F.length("text_b")) | (
        F.col("text_a") < F.col("text_b")
    )
    distance = F.levenshtein("text_a", "text_b", max_edits)
    return (
        left.join(right, ["bucket", blocking_key])
        .filter(is_canonical_order & (distance >= 0))
        .select(blocking_key, "text_a", "text_b", distance.alias("distance"))
    )
