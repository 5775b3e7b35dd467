"""Sample sources to target weights using hash thresholds, without sorting the documents.

A source sampled at 2.4 times its size emits every document twice, plus a third copy of those whose
hash (`draw`) is below a threshold. A histogram of sizes by source and hash prefix locates the
bucket containing that threshold. Only that bucket is then subdivided, until it contains a single
document. A document's hash does not depend on the budget, so the mix for a smaller budget is
always a subset of the mix for a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnolake.llm.steps import Materializer, materialize_result, written_steps
from somnolake.llm.texts import word_count
from somnolake.operators.frames import join_null_safe, unused_column_name, union_all
from somnolake.operators.layout import with_row_index
from somnolake.operators.spread import skew_aware_join

DRAW_BITS = 60
BUCKET_BITS = 10
QUOTA_COLUMNS = ["source", "budget", "source_size", "target", "epochs"]


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample the rows of `docs` to match the source weights; see `plan_mix`.

    `docs` requires `doc_id`, `text` and `source`, all nullable. Documents are never truncated. Null
    or empty texts have size 0, and duplicate rows get the same number of copies. All columns pass
    through unchanged, regardless of their names. Empty input gives empty output.
    """
    row_column = unused_column_name(docs, "row")
    with written_steps(docs.sparkSession) as materialize:
        sized_docs = materialize(
            with_size_and_draw(docs, seed).select("source", "size", "draw")
        )
        plan = plan_mix(sized_docs, weights, [budget], max_epochs)
    wrapped = with_size_and_draw(docs.withColumn(row_column, F.struct("*")), seed)
    docs_with_copies = with_copy_counts(
        wrapped.select(row_column, "source", "draw"), plan
    )
    return docs_with_copies.select(
        F.inline(F.array_repeat(row_column, F.col("copies").cast("int")))
    )


def with_size_and_draw(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add `size`, the word count (0 for a null text), and `draw`, the seeded sampling hash.

    Rows with the same `doc_id` and `text` get the same hash, so they are kept or dropped together.
    """
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - DRAW_BITS
    )
    return docs.withColumns({"size": word_count("text"), "draw": sampling_hash})


def assign_cyclic_weights(df: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` to sources round-robin, in code point order with nulls last."""
    sources = with_row_index(
        df.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    weight = F.lit([float(value) for value in cycle])[F.col("number") % len(cycle)]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    sized_docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
) -> DataFrame:
    """Compute `source_size`, `target`, full `epochs` and hash `threshold` per source and budget.

    `sized_docs` has `source`, `size` and `draw`, and is read several times. `weights` has `source`
    and `weight`; null is a valid source, and sources without a positive weight contribute nothing.
    A budget is a fraction of the total corpus size, allocated to sources by weight. Each target is
    capped at `max_epochs` times the source's size, and the excess is redistributed to the others.
    A source misses its target by at most half of one document. Empty input gives an empty plan.
    """
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise ValueError("a mix needs budgets of at least 0 and at least one epoch")
    source_sizes = sized_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    weighted_sources = join_null_safe(source_sizes, source_weights, ["source"], "left")
    with written_steps(sized_docs.sparkSession) as materialize:
        sources = materialize(
            weighted_sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
        )
        quotas = union_all(
            _compute_quotas(sources, budget, max_epochs) for budget in set(budgets)
        )
        return materialize_result(
            _find_sampling_thresholds(sized_docs, quotas, materialize)
        )


def with_copy_counts(sized_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per document and planned budget, with the number of `copies` to emit.

    Spark broadcasts the plan if it has few sources. Otherwise, a skewed source is split across tasks.
    """
    copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("bigint")
    docs = sized_docs.drop(*(column for column in plan.columns if column != "source"))
    joined = skew_aware_join(docs, plan, ["source"], apart_by=["draw"])
    return joined.withColumn("copies", copies).drop("epochs", "threshold")


def _compute_quotas(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Compute each source's target, split into full epochs and a remainder of `missing` words."""
    words_per_weight = _solve_words_per_weight(sources, budget, max_epochs)
    size = F.col("source_size")
    target = F.least(
        F.col("weight") * words_per_weight, (size * max_epochs).cast("double")
    )
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    return sources.select(
        "source",
        F.lit(float(budget)).alias("budget"),
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        (F.round(target).cast("bigint") - epochs * size).alias("missing"),
    )


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_epochs: int
) -> float:
    """Solve for words per unit weight by water-filling, so uncapped sources absorb the excess."""
    max_words = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_words
        remaining_words = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        (next_estimate,) = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _find_sampling_thresholds(
    sized_docs: DataFrame, quotas: DataFrame, materialize: Materializer
) -> DataFrame:
    """Find the hash threshold at which the cumulative word count reaches each quota's remainder."""
    resolved = [
        quotas.filter("missing <= 0").withColumn("threshold", F.lit(0).cast("bigint"))
    ]
    pending = quotas.filter("missing > 0").withColumn("bucket", F.lit(0).cast("bigint"))
    for shift in reversed(range(0, DRAW_BITS, BUCKET_BITS)):
        boundary_buckets = materialize(
            _refine_boundary_buckets(sized_docs, pending, shift)
        )
        round_up = (2 * F.col("missing") >= F.col("words")).cast("bigint")
        threshold = F.shiftleft(F.col("bucket") + round_up, shift)
        resolved.append(
            boundary_buckets.filter("single").withColumn("threshold", threshold)
        )
        pending = boundary_buckets.filter("NOT single")
        if pending.isEmpty():
            break
    return union_all(df.select(*QUOTA_COLUMNS, "threshold") for df in resolved)


def _refine_boundary_buckets(
    sized_docs: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """Subdivide each quota's `bucket` and return the sub-bucket in which the quota is reached."""
    bucketed = sized_docs.filter("size > 0").select(
        "source",
        "size",
        "draw",
        F.shiftright("draw", shift + BUCKET_BITS).alias("bucket"),
    )
    histogram = (
        skew_aware_join(bucketed, pending, ["source", "bucket"], apart_by=["draw"])
        .groupBy(*QUOTA_COLUMNS, "missing", F.shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            (F.min("draw") == F.max("draw")).alias("single"),
        )
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    )
    remaining_words = F.col("missing") - cumulative_words + F.col("words")
    return histogram.withColumn("missing", remaining_words).filter(
        "missing BETWEEN 1 AND words"
    )
