"""Connected components by iterative graph contraction.

In each iteration, every node picks the lowest-hashing node among itself and its neighbours as its
leader, and edges are remapped to those leaders (Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020). Each iteration removes a roughly constant fraction of
the nodes regardless of topology, so a chain of n nodes needs about log n iterations, each smaller
than the last. The edges of high-degree nodes are salted across several tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.operators.spread import KeyDistribution, skew_aware_join
from somnolake.storage.folders import scratch_folder


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Label the nodes of undirected edges `a`-`b`, omitting nodes that only have self-loops.

    Returns `node`, `component` (the component's minimum node) and `size`. `checkpoint` writes the
    intermediate data that the result reads, by default to a new scratch folder.
    """
    checkpoint = checkpoint or scratch_folder(edges.sparkSession).keep
    edges = checkpoint(_normalize_edges(edges))
    iterations = []
    while not iterations or not edges.isEmpty():
        # Checkpoints truncate the lineage, and Spark can broadcast them once they are small.
        leaders = checkpoint(_elect_leaders(edges, seed=len(iterations)))
        distribution = KeyDistribution.find(
            edges.select(F.explode(F.array("a", "b")).alias("node")), ["node"]
        )
        iterations.append((leaders, distribution))
        edges = checkpoint(
            _normalize_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "a", leaders, distribution),
                    "b",
                    leaders,
                    distribution,
                )
            )
        )

    labels, _ = iterations.pop()
    for leaders, distribution in reversed(iterations):
        labels = _replace_with_leaders(leaders, "leader", labels, distribution)
    labels = checkpoint(labels)

    components = checkpoint(
        labels.groupBy("leader").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
    )
    return skew_aware_join(labels, components, ["leader"], apart_by=["node"]).drop(
        "leader"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's `leader`: the lowest-hashing node among itself and its neighbours."""
    candidates = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("leader"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*candidates).alias("bid"),
        )
        .groupBy("node")
        .agg(F.min("bid")["leader"].alias("leader"))
    )


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, distribution: KeyDistribution
) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    mapping = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_moved")
    )
    joined = distribution.join(df, mapping, [column], "left", apart_by=df.columns)
    return joined.withColumn(column, F.coalesce("_moved", column)).drop("_moved")
