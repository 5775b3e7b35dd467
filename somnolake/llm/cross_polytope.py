"""Cross-polytope hashing (Andoni et al., "Practical and optimal LSH for angular distance", 2015).

A unit vector is pseudo-rotated by three passes of random sign flips and a fast Hadamard transform,
then hashed to the nearest signed axis. A table's bucket ID concatenates several such hashes, the
last over fewer axes. Multi-probe queries also check the buckets of the next-nearest axes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROTATION_PASSES = 3


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with `tables` hash tables of 2 ** `bits` buckets each; `dimension` must be a power of two."""

    dimension: int
    tables: int
    bits: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the top `probes` bucket IDs per vector and table, best first.

        Bucket IDs are unique across tables.
        """
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(
            np.float32
        )
        return np.stack(
            [self._probe(unit_vectors, table, probes) for table in range(self.tables)],
            1,
        )

    def _probe(self, unit_vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Return a table's top buckets, scored by summing the vector's coordinates on their axes."""
        rng = np.random.default_rng([self.seed, table])
        scores = np.zeros((len(unit_vectors), 1), np.float32)
        bucket_ids = np.full((len(unit_vectors), 1), table, np.int64)
        bits_per_hash = self.dimension.bit_length()
        for remaining_bits in range(self.bits, 0, -bits_per_hash):
            num_vertices = 2 ** min(remaining_bits, bits_per_hash)
            projections = rotate(unit_vectors, rng)[:, : num_vertices // 2]
            candidate_scores = (
                scores[:, :, None] + np.hstack([projections, -projections])[:, None, :]
            )
            candidate_scores = candidate_scores.reshape(len(unit_vectors), -1)
            top_indices = _top_k_indices(candidate_scores, probes)
            scores = np.take_along_axis(candidate_scores, top_indices, axis=1)
            bucket_ids = np.take_along_axis(
                bucket_ids, top_indices // num_vertices, axis=1
            )
            bucket_ids = bucket_ids * num_vertices + top_indices % num_vertices
        return bucket_ids


def rotate(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply the same pseudo-random rotation to every row, in O(d log d) per row."""
    num_vectors, dimension = vectors.shape
    columns = np.array(vectors.T, order="C")
    for _ in range(ROTATION_PASSES):
        columns *= (rng.choice([-1, 1], (dimension, 1)) / dimension**0.5).astype(
            columns.dtype
        )
        for level in range(dimension.bit_length() - 1):
            halves = columns.reshape(-1, 2, num_vectors << level)
            difference = halves[:, 0] - halves[:, 1]
            halves[:, 0] += halves[:, 1]
            halves[:, 1] = difference
    return columns.T


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return scores.argmax(axis=1)[:, None]
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]
