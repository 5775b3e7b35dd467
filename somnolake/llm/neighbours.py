"""Nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is assigned to one bucket per hash table, and each query probes its most promising
buckets. The bucket count grows with the number of vectors, and oversized buckets are split into
tiles. All query-vector pairs in a tile are scored exactly. The required probe count depends on the
data, so it is tuned on a bounded sample of queries against their exact neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnolake.llm.cross_polytope import CrossPolytopeHash
from somnolake.llm.steps import Materializer, materialize_result, written_steps
from somnolake.llm.tiles import in_tiles

SCORES_SCHEMA = "query_id bigint, vec_id bigint, score double"
TILE_ROWS = 1024
MAX_PROBE_SCORES_PER_BATCH = 2**21


def find_approximate_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    target_recall: float = 0.96,
    tables: int = 12,
    bucket_rows: int = 512,
    tuning_queries: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id`, exact `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its
    own id, ties go to the smaller id, and a query with fewer than `k` results falls back to
    brute-force search. Rows are dropped if the id is null or the vector is null, zero or has
    non-finite values. Duplicate ids resolve to the greatest vector, and shorter vectors are
    zero-padded. The result is empty if either input is empty.

    Buckets hold about `bucket_rows` vectors or fewer. The probe count is tuned to reach
    `target_recall` on a sample of at most `tuning_queries` queries.
    """
    if min(k, tables, bucket_rows, tuning_queries) < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "counts must be at least 1, and the recall above 0 and at most 1"
        )
    with written_steps(vectors.sparkSession) as materialize:
        search = _NeighbourSearch(queries, vectors, k, materialize)
        target_bits = math.ceil(math.log2(max(1, search.size / bucket_rows)))
        bits = max(search.dimension.bit_length(), target_bits)
        hasher = CrossPolytopeHash(search.dimension, tables, bits, seed)
        probes = search.probes_needed(hasher, target_recall, tuning_queries)
        neighbours = materialize(search.by_hashing(hasher, probes))

        complete_query_ids = neighbours.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id")
        )
        incomplete_queries = materialize(
            search.queries.join(complete_query_ids, "id", "anti")
        )
        if not incomplete_queries.isEmpty():
            neighbours = _rank_top_k(
                neighbours.unionByName(search.exhaustively(incomplete_queries)).drop(
                    "rank"
                ),
                k,
            )
        return materialize_result(neighbours)


def find_exact_neighbours(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Like `find_approximate_neighbours`, but compare every query to every vector, tile by tile."""
    with written_steps(vectors.sparkSession) as materialize:
        search = _NeighbourSearch(queries, vectors, k, materialize)
        return materialize_result(search.exhaustively(search.queries))


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if `exact` is empty."""
    total = exact.count()
    return (
        exact.join(retrieved, ["query_id", "vec_id"], "semi").count() / total
        if total
        else 1.0
    )


class _NeighbourSearch:
    """Exact and LSH search over the valid queries and vectors, each stored as `id` and `vector`."""

    def __init__(
        self, queries: DataFrame, vectors: DataFrame, k: int, materialize: Materializer
    ):
        self.k = k
        self.keep = materialize
        self.queries = materialize(_prepare_vectors(queries))
        # Identical vectors tie, so only the k smallest ids other than the query's own can rank.
        duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
        candidates = (
            _prepare_vectors(vectors)
            .withColumn("turn", duplicate_rank)
            .filter(F.col("turn") <= k + 1)
        )
        self.vectors = materialize(candidates.drop("turn"))
        self.size, max_length = (
            _union_with_side_flag(self.queries, self.vectors)
            .agg(F.count_if(~F.col("is_left")), F.max(F.array_size("vector")))
            .first()
        )
        self.dimension = 1 << ((max_length or 1) - 1).bit_length()

    def exhaustively(self, queries: DataFrame) -> DataFrame:
        """Find the exact neighbours of the given queries by brute force."""
        members = _union_with_side_flag(queries, self.vectors).select(
            "is_left", "id", F.lit(0).alias("bucket")
        )
        return self._within_buckets(members, queries)

    def by_hashing(self, hasher: CrossPolytopeHash, probes: int) -> DataFrame:
        """Find the nearest vectors in the buckets that each query probes."""
        hashed = _union_with_side_flag(
            _assign_buckets(self.queries, hasher, probes),
            _assign_buckets(self.vectors, hasher, 1),
        )
        members = self.keep(hashed).withColumn("bucket", F.explode("bucket"))
        return self._within_buckets(members, self.queries)

    def probes_needed(
        self, hasher: CrossPolytopeHash, target: float, sample_size: int
    ) -> int:
        """Return the minimum probes per table needed to reach `target` recall on a query sample."""
        sample = self.keep(
            self.queries.orderBy(F.xxhash64("id"), "id").limit(sample_size)
        )
        pairs = (
            self.keep(self.exhaustively(sample))
            .join(sample.toDF("query_id", "query"), "query_id")
            .join(self.vectors.toDF("vec_id", "neighbour"), "vec_id")
            .toArrow()
        )
        if not pairs.num_rows:
            return 1
        _, first_indices, query_indices = np.unique(
            pairs["query_id"], return_index=True, return_inverse=True
        )
        queries = _to_padded_matrix(pairs["query"].take(first_indices), self.dimension)
        neighbour_buckets = hasher.buckets(
            _to_padded_matrix(pairs["neighbour"], self.dimension)
        )
        max_probes = 8
        while True:
            probed = np.concatenate(
                list(_iter_probe_buckets(queries, hasher, max_probes))
            )
            hits = [
                (probed[query_indices[i]] == buckets).any(axis=0)
                for i, buckets in enumerate(neighbour_buckets)
            ]
            recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
            if recalls[-1] >= target:
                return int(np.searchsorted(recalls, target)) + 1
            max_probes *= 4

    def _within_buckets(self, members: DataFrame, queries: DataFrame) -> DataFrame:
        k, dimension = self.k, self.dimension
        scored = (
            in_tiles(members, TILE_ROWS, self.keep)
            .join(_union_with_side_flag(queries, self.vectors), ["is_left", "id"])
            .groupBy("tile")
            .applyInArrow(
                lambda tile: _top_k_in_tile(tile, k, dimension), SCORES_SCHEMA
            )
        )
        return _rank_top_k(scored, k)


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    by_id = rows.filter(is_valid).groupBy(F.col("vec_id").cast("bigint").alias("id"))
    return by_id.agg(F.max("embedding").alias("vector"))


def _union_with_side_flag(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    left = queries.withColumn("is_left", F.lit(True))
    return left.unionByName(vectors.withColumn("is_left", F.lit(False)))


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    """Rank pairs and drop duplicates across hash tables. Each task emits only its top k ranks."""
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.dense_rank().over(score_window).alias("rank")
    return (
        scored.select("query_id", rank, "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _assign_buckets(
    rows: DataFrame, hasher: CrossPolytopeHash, probes: int
) -> DataFrame:
    """Return each `id` with an array of its buckets across all hash tables."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for probed in _iter_probe_buckets(
                _to_padded_matrix(batch["vector"], hasher.dimension), hasher, probes
            ):
                list_offsets = (
                    np.arange(len(probed) + 1, dtype=np.int32) * probed[0].size
                )
                buckets = pa.ListArray.from_arrays(list_offsets, probed.ravel())
                ids = batch["id"].slice(row_offset, len(probed))
                yield pa.record_batch({"id": ids, "bucket": buckets})
                row_offset += len(probed)

    return rows.mapInArrow(hash_batches, "id bigint, bucket array<bigint>")


def _iter_probe_buckets(
    vectors: np.ndarray, hasher: CrossPolytopeHash, probes: int
) -> Iterator[np.ndarray]:
    batch_size = max(1, MAX_PROBE_SCORES_PER_BATCH // (probes * 2 * hasher.dimension))
    for start in range(0, len(vectors), batch_size):
        yield hasher.buckets(vectors[start : start + batch_size], probes)


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Convert the vectors to a float64 matrix with one zero-padded row per vector."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(list_array), dimension))
    matrix[np.arange(dimension) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten()
    )
    return matrix


def _top_k_in_tile(tile: pa.Table, k: int, dimension: int) -> pa.Table:
    is_query = tile["is_left"].to_numpy()
    ids = tile["id"].to_numpy()
    matrix = _to_padded_matrix(tile["vector"], dimension)
    query_ids, vec_ids = ids[is_query], ids[~is_query]
    # Unlike matmul, einsum sums in a fixed order, so a pair gets the same score in every tile.
    scores = np.einsum("qd,vd->qv", matrix[is_query], matrix[~is_query])
    is_self_match = query_ids[:, None] == vec_ids
    scores[is_self_match] = -np.inf
    kth = max(0, len(vec_ids) - k)
    cutoff = np.partition(scores, kth, axis=1)[:, kth, None]
    rows, columns = np.nonzero((scores >= cutoff) & ~is_self_match)
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": vec_ids[columns],
            "score": scores[rows, columns],
        }
    )
