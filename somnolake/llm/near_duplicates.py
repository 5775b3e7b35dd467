"""Cluster near-duplicate documents by SimHash and keep one document per cluster.

Documents with the same fingerprint are first collapsed into one node, so many copies cost no more
than a single document. Fingerprints are then split into `max_distance + 1` blocks, joined on
blocks and verified (see `hamming`). A cluster is a connected component of the resulting edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnolake.llm.bit_votes import compute_simhash
from somnolake.llm.hamming import find_pairs_within_radius
from somnolake.llm.steps import Materializer, materialize_result, written_steps
from somnolake.llm.texts import document_key, doc_id_from_key
from somnolake.operators.components import connected_components
from somnolake.operators.spread import skew_aware_join


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id` (its cluster's minimum id).

    Every shingle contributes, regardless of text length, and tied bits are set to 0. Null texts and
    texts without words have fingerprint 0 and are clustered like any other. Rows with the same id
    and text are deduplicated. A document with a null id joins its cluster but does not supply the
    cluster id. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize_result(_fingerprint_documents(docs, shingle_words))
    with written_steps(docs.sparkSession) as materialize:
        representatives = materialize_result(
            _find_cluster_representatives(fingerprints, max_distance, materialize)
        )
    return skew_aware_join(
        fingerprints, representatives, ["fingerprint"], apart_by=["document"]
    ).select(
        doc_id_from_key("document").alias("doc_id"),
        "fingerprint",
        doc_id_from_key("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `cluster_by_simhash` cluster: the one with the smallest id.

    All columns are preserved. Ties on id are broken by row values, never by input order.
    """
    with written_steps(docs.sparkSession) as materialize:
        clusters = _find_cluster_representatives(
            _fingerprint_documents(docs, shingle_words), max_distance, materialize
        )
        representatives = materialize_result(
            clusters.filter("node = first").select("first.*")
        )

    # The window partitions by the join key, so these rows need no second shuffle for the join.
    keyed_rows = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy(representatives.columns).orderBy(tiebreaker)
    )
    deduplicated = (
        keyed_rows.select("document.*", "row")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return deduplicated.join(representatives, representatives.columns).select("row.*")


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    texts = docs.select(document_key().alias("document"), "text").select(
        "document.*", "text"
    )
    fingerprints = compute_simhash(
        texts, ["id", "digest"], shingle_words, weight=lambda _: F.lit(1)
    )
    return fingerprints.select(
        F.struct("id", "digest").alias("document"), "fingerprint"
    )


def _find_cluster_representatives(
    fingerprints: DataFrame, max_distance: int, materialize: Materializer
) -> DataFrame:
    """Return the minimum document key of each `fingerprint` (`node`) and its cluster (`first`)."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("node"))
    )
    edges = find_pairs_within_radius(nodes, max_distance, max_distance + 1, materialize)
    clustered = nodes.join(connected_components(edges, materialize), "node", "left")
    return clustered.select(
        "fingerprint", "node", F.coalesce("component", "node").alias("first")
    )
