"""Tests for LSH nearest-neighbour search against brute-force scoring of all pairs."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from somnolake.llm import neighbours, queries
from somnolake.llm.cross_polytope import CrossPolytopeHash, rotate
from tests.llm.support import table

SCHEMA = "vec_id bigint, embedding array<double>"


def measure_recall(rows, vectors, query_ids, k):
    """Validate each query's ranks and scores, and return the mean recall@k."""
    results_by_query = defaultdict(list)
    for row in sorted(rows):
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12
        )
        assert row.rank == len(results_by_query[row.query_id]) + 1
        results_by_query[row.query_id].append((-row.score, row.vec_id))
    assert sorted(results_by_query) == list(query_ids)
    hits = 0
    for query_id, results in results_by_query.items():
        assert results == sorted(set(results)) and len(results) == k
        scores = np.round(vectors @ vectors[query_id], 12)
        scores[query_id] = -np.inf
        hits += len(
            set(np.argsort(-scores, kind="stable")[:k])
            & {vec_id for _, vec_id in results}
        )
    return hits / (k * len(results_by_query))


def test_rotation_preserves_inner_products_and_spreads_basis_vectors():
    rotated = rotate(np.eye(64), np.random.default_rng(0))
    assert rotated @ rotated.T == pytest.approx(np.eye(64))
    assert np.abs(rotated).max() < 0.6


def test_multiprobe_starts_at_home_bucket_and_can_reach_all_buckets():
    vectors = np.random.default_rng(0).normal(size=(20, 8))
    hasher = CrossPolytopeHash(dimension=8, tables=2, bits=6)
    probed_buckets = hasher.buckets(vectors, probes=1000)
    assert (probed_buckets[:, :, :1] == hasher.buckets(vectors * 1e-200)).all()
    assert (np.sort(probed_buckets.reshape(20, -1)) == np.arange(128)).all()


def test_recall_on_sample_embeddings(spark, sample_dir):
    embedding_rows = (
        queries.read_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    )
    vectors = np.array([row.embedding for row in embedding_rows])
    rows = queries.embedding_neighbours(spark, sample_dir).collect()
    assert measure_recall(rows, vectors, range(0, len(vectors), 20), 20) >= 0.9


def test_recall_with_varying_norms_small_buckets_and_many_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 100)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(2000, 12)) * rng.uniform(0.2, 3, size=(2000, 1))
    vectors[::3] = vectors[0]
    vectors[1::7] = vectors[1] + rng.normal(size=vectors[1::7].shape) / 100
    vectors_df = table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 10 = 0")

    approximate_df = neighbours.find_approximate_neighbours(
        queries_df, vectors_df, 5, tables=4, bucket_rows=16, tuning_queries=80
    )
    exact_df = neighbours.find_exact_neighbours(queries_df, vectors_df, 5)
    recall = measure_recall(approximate_df.collect(), vectors, range(0, 2000, 10), 5)
    assert measure_recall(exact_df.collect(), vectors, range(0, 2000, 10), 5) == 1
    assert 0.9 <= recall == neighbours.compute_recall(approximate_df, exact_df)


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (3, [2.0]),
        (2, [2.0, 5.0, 1.0]),
        (3, [2.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)]
    vectors_df = table(spark, rows, SCHEMA)
    result_df = neighbours.find_approximate_neighbours(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"), vectors_df, 20
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_empty_input(spark):
    empty_df = table(spark, [], SCHEMA)
    assert neighbours.find_approximate_neighbours(empty_df, empty_df, 3).isEmpty()
