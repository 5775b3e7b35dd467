"""Verify candidate paragraph pairs that share an LSH band using exact Jaccard similarity.

Each paragraph is first compared with its bucket's leader, the most central member, which resolves
large near-duplicate clusters in linear time. Unmatched paragraphs are then compared with the rest
of the bucket, in tiles that emit at most one link per paragraph.

A large bucket may have no central member, as with templated text. In oversized buckets, *equivalent*
paragraphs ("twins" in column names) are therefore collapsed into one representative. They have the
same shingle count and differ only in shingles that no other paragraph has, so they are equally
similar to every other paragraph. Every pair that shares a band is accounted for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnolake.llm.steps import Materializer
from somnolake.llm.texts import lowercase_words, let, shingle, word_ngrams
from somnolake.llm.tiles import in_tiles
from somnolake.llm.word_hashes import Words
from somnolake.operators.spread import skew_aware_join

TILE_ROWS = 256
SHINGLES_PER_BATCH = 8192


def link_similar_paragraphs(
    paragraphs: DataFrame,
    shingle_words: int,
    threshold: float,
    materialize: Materializer,
) -> DataFrame:
    """Return enough `a`-`b` node links to connect all similar paragraphs that share a band.

    `paragraphs` must be materialized and contain each paragraph's unique `id`, graph `node`,
    UTF-8 text (`quote`) and `bands`.
    """
    texts = paragraphs.select("id", "node", "quote")
    bucketed = paragraphs.select("id", F.explode("bands").alias("bucket"))
    bucket_sizes = (
        bucketed.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    # The original of a set of near duplicates falls in the largest bucket of every band.
    centrality = F.sum("size").over(Window.partitionBy("id"))
    members = materialize(
        _join_group_lookup(bucketed, materialize(bucket_sizes), "bucket").withColumn(
            "centrality", centrality
        )
    )

    is_oversized = F.col("size") > TILE_ROWS
    small_buckets = members.filter(~is_oversized)
    oversized_buckets = members.filter(is_oversized)
    if oversized_buckets.isEmpty():
        return _verify_candidate_links(
            small_buckets, texts, shingle_words, threshold, materialize
        )

    equivalents = materialize(
        _group_equivalent_paragraphs(
            texts.join(oversized_buckets, "id", "semi"), shingle_words, materialize
        )
    )
    representatives = (
        oversized_buckets.join(equivalents, "id")
        .groupBy("bucket", "size", F.col("proxy.id").alias("id"))
        .agg(F.max("centrality").alias("centrality"))
    )
    members = small_buckets.unionByName(materialize(representatives))
    links = materialize(
        _verify_candidate_links(members, texts, shingle_words, threshold, materialize)
    )
    return links.unionByName(
        _link_equivalent_paragraphs(equivalents, links, threshold, materialize)
    )


def _join_group_lookup(members: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join paragraphs to a per-group lookup table, handling skew from large groups."""
    return skew_aware_join(members, lookup, [key], apart_by=["id"])


def _verify_candidate_links(
    members: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    materialize: Materializer,
) -> DataFrame:
    leader = F.max(F.struct("centrality", "id"))["id"].alias("leader")
    leaders = materialize(members.groupBy("bucket").agg(leader))
    non_leaders = materialize(
        _join_group_lookup(members, leaders, "bucket")
        .filter("id <> leader")
        .drop("centrality")
    )

    shingle_arrays = F.array(
        _shingles("quote", shingle_words), _shingles("leader_quote", shingle_words)
    )
    leader_pairs = materialize(non_leaders.select("id", "leader").distinct())
    comparisons = materialize(
        _join_group_lookup(
            leader_pairs, texts.toDF("leader", "b", "leader_quote"), "leader"
        )
        .join(texts.toDF("id", "a", "quote"), "id")
        .select(
            "id",
            "leader",
            "a",
            "b",
            (let(shingle_arrays, _jaccard) >= threshold).alias("alike"),
        )
    )

    candidates = non_leaders.filter("size > 2").withColumn("is_left", F.lit(False))
    unmatched = candidates.join(
        comparisons.filter("NOT alike"), ["id", "leader"], "semi"
    )
    tile_input = materialize(
        unmatched.withColumn("is_left", F.lit(True)).unionByName(candidates)
    )
    tile_links = (
        in_tiles(tile_input, TILE_ROWS, materialize)
        .join(texts, "id")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _links_in_tile(tile, shingle_words, threshold),
            comparisons.select("a", "b").schema,
        )
    )
    return comparisons.filter("alike").select("a", "b").unionByName(tile_links)


def _group_equivalent_paragraphs(
    texts: DataFrame, shingle_words: int, materialize: Materializer
) -> DataFrame:
    """Return each `id` and `node` with its group's representative (`proxy`) and `twin_similarity`."""
    hashes = F.transform(_shingles("quote", shingle_words), lambda x: F.xxhash64(x))
    shingle_sets = materialize(
        texts.select("id", "node", F.array_distinct(hashes).alias("shingles"))
    )
    exclusive_shingles = (
        shingle_sets.select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("id").alias("id"))
        .filter("holders = 1")
        .groupBy("id")
        .agg(F.collect_list("shingle").alias("own"))
    )
    shared_shingles = F.array_except("shingles", F.coalesce("own", F.array()))
    num_shingles = F.array_size("shingles")
    num_shared = F.array_size(shared_shingles)
    signatures = materialize(
        shingle_sets.join(exclusive_shingles, "id", "left").select(
            "id",
            "node",
            F.xxhash64(num_shingles, F.sort_array(shared_shingles)).alias("kind"),
            (num_shared / (2 * num_shingles - num_shared)).alias("twin_similarity"),
        )
    )
    representatives = signatures.groupBy("kind").agg(
        F.min(F.struct("id", "node")).alias("proxy")
    )
    return _join_group_lookup(signatures, materialize(representatives), "kind")


def _link_equivalent_paragraphs(
    equivalents: DataFrame,
    links: DataFrame,
    threshold: float,
    materialize: Materializer,
) -> DataFrame:
    """Link paragraphs to their representative if it matches them or a third paragraph.

    The third must be included in the shingle counts, or it could match on shingles that were
    treated as exclusive to the representative.
    """
    for endpoint in ("a", "b"):
        links = links.join(
            equivalents.select(F.col("node").alias(endpoint)), endpoint, "semi"
        )
    linked_nodes = materialize(
        links.select(F.explode(F.array("a", "b")).alias("b")).distinct()
    )
    pairs = equivalents.selectExpr("node AS a", "proxy.node AS b", "twin_similarity")
    direct_links = pairs.filter(F.col("twin_similarity") >= threshold)
    transitive_links = skew_aware_join(
        pairs, linked_nodes, ["b"], "semi", apart_by=["a"]
    )
    return direct_links.unionByName(transitive_links).select("a", "b")


def _shingles(text_col: str, shingle_words: int) -> Column:
    words = lowercase_words(F.col(text_col).cast("string"))
    ngrams = let(words, lambda tokens: word_ngrams(tokens, shingle_words))
    return F.transform(ngrams, lambda ngram: shingle(ngram, shingle_words))


def _jaccard(both: Column) -> Column:
    intersection_size = F.array_size(F.array_intersect(both[0], both[1]))
    return intersection_size / F.array_size(F.array_union(both[0], both[1]))


def _links_in_tile(tile: pa.Table, shingle_words: int, threshold: float) -> pa.Table:
    """Link each non-root paragraph in the tile to the root of its connected component."""
    is_left = tile["is_left"].to_numpy()
    is_similar = (
        _jaccard_matrix(tile["quote"].to_pylist(), is_left, shingle_words) >= threshold
    )
    _, first_indices, inverse_indices = np.unique(
        tile["id"], return_index=True, return_inverse=True
    )
    roots = first_indices[inverse_indices]
    for row, match_mask in zip(np.flatnonzero(is_left), is_similar, strict=True):
        merge_mask = np.zeros(len(roots), bool)
        merge_mask[roots[~is_left][match_mask]] = True
        roots[merge_mask[roots]] = roots[row]
    non_roots = first_indices[roots[first_indices] != first_indices]
    return pa.table(
        {"a": tile["node"].take(non_roots), "b": tile["node"].take(roots[non_roots])}
    )


def _jaccard_matrix(
    texts: list[bytes], is_left: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Compute pairwise Jaccard similarity between the left and right paragraphs' shingle sets."""
    words = Words(texts)
    digests = words.windows(shingle_words)
    starts, _ = words.runs(digests, shingle_words)
    text_indices = words.text[starts]
    unique_digests, shingle_indices = np.unique(digests[starts], return_inverse=True)

    set_sizes = np.zeros(len(texts))
    intersection_sizes = np.zeros((is_left.sum(), (~is_left).sum()))
    for offset in range(0, len(unique_digests), SHINGLES_PER_BATCH):
        incidence = np.zeros(
            (len(texts), min(SHINGLES_PER_BATCH, len(unique_digests) - offset)),
            np.float32,
        )
        in_batch = (shingle_indices >= offset) & (
            shingle_indices < offset + SHINGLES_PER_BATCH
        )
        incidence[text_indices[in_batch], shingle_indices[in_batch] - offset] = 1
        set_sizes += incidence.sum(axis=1)
        intersection_sizes += incidence[is_left] @ incidence[~is_left].T
    return intersection_sizes / (
        set_sizes[is_left, None] + set_sizes[~is_left] - intersection_sizes
    )
