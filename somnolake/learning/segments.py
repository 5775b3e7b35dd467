"""Cluster sleep studies into four segments with k-means over all three scores.

Centroids are initialized from the four severity bands and no iteration increases the cost, so the
result is deterministic and never worse than the bands. MLlib's k-means does not accept initial
centroids, hence the custom loop: each iteration is one aggregation over the distinct score triples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from somnolake.functions.clinical import (
    SCORE_COLUMNS,
    is_completed,
    is_plausible,
    severity_category,
)
from somnolake.storage.folders import shared_folder

NUM_SEGMENTS = 4

# Stop iterating once at most this fraction of the studies would be reassigned.
CONVERGENCE_THRESHOLD = 0.01

Centroid = Sequence[float]


def segment_studies(studies: DataFrame) -> DataFrame:
    """Assign completed staged studies with plausible scores to segments 1-4, by ascending mean AHI."""
    valid_studies = studies.filter(
        is_completed() & is_plausible(*SCORE_COLUMNS)
    ).select("study_id", *SCORE_COLUMNS)
    with shared_folder(studies.sparkSession).work_folder() as work_folder:
        points = work_folder.keep(
            valid_studies.groupBy(*SCORE_COLUMNS).agg(F.count("*").alias("studies"))
        )
        segment = _fit_kmeans(points)
    return valid_studies.withColumn("segment", segment)


def _fit_kmeans(points: DataFrame) -> Column:
    """Run k-means and return an expression that maps each point to its segment."""
    bands = _compute_cluster_stats(points, severity_category(F.col("ahi_score")))
    if not bands:
        return F.lit(None).cast("int")
    scales = _inverse_variances(points, bands)
    total_studies = sum(band.studies for band in bands)

    def assign_clusters(clusters: list[Row]) -> Column:
        return _nearest_centroid(
            _reseed_empty_clusters(
                [cluster.centre for cluster in clusters], points, scales
            ),
            scales,
        )

    assignment = assign_clusters(bands)
    clusters = _compute_cluster_stats(points, assignment)
    while True:
        next_assignment = assign_clusters(clusters)
        next_clusters = _compute_cluster_stats(points, next_assignment, assignment)
        num_reassigned = sum(cluster.newcomers for cluster in next_clusters)
        if num_reassigned <= CONVERGENCE_THRESHOLD * total_studies and len(
            next_clusters
        ) <= len(clusters):
            break
        assignment, clusters = next_assignment, next_clusters

    segment_by_label = [0] * NUM_SEGMENTS
    for segment, cluster in enumerate(
        sorted(clusters, key=lambda cluster: cluster.centre), start=1
    ):
        segment_by_label[cluster.label] = segment
    return F.get(F.lit(segment_by_label), assignment)


def _compute_cluster_stats(
    points: DataFrame, label: Column, previous_label: Column | None = None
) -> list[Row]:
    """Return each cluster's size, centroid and number of studies reassigned to it."""
    study_count = F.col("studies")
    is_reassigned = (
        F.lit(False) if previous_label is None else F.col("label") != previous_label
    )
    means = [
        F.sum(F.col(score) * study_count) / F.sum(study_count)
        for score in SCORE_COLUMNS
    ]
    clusters = (
        points.withColumn("label", label)
        .groupBy("label")
        .agg(
            F.sum(study_count).alias("studies"),
            F.array(means).alias("centre"),
            F.sum(F.when(is_reassigned, study_count).otherwise(0)).alias("newcomers"),
        )
    )
    return clusters.orderBy("label").take(NUM_SEGMENTS)


def _inverse_variances(points: DataFrame, clusters: list[Row]) -> list[float]:
    """Return each score's inverse variance, or 0 for a constant score so that it is ignored."""
    total_studies = sum(cluster.studies for cluster in clusters)
    scales = []
    for index, score in enumerate(SCORE_COLUMNS):
        mean = (
            sum(cluster.centre[index] * cluster.studies for cluster in clusters)
            / total_studies
        )
        variance = F.sum((F.col(score) - mean) ** 2 * F.col("studies")) / total_studies
        scales.append(
            F.when(F.min(score) < F.max(score), F.try_divide(F.lit(1), variance))
        )
    return [scale or 0.0 for scale in points.agg(*scales).first()]


def _reseed_empty_clusters(
    centroids: list[Centroid], points: DataFrame, scales: list[float]
) -> list[Centroid]:
    """Reseed empty clusters with the points farthest from any centroid, while such points remain."""
    while len(centroids) < NUM_SEGMENTS:
        min_distance = F.array_min(_centroid_distances(centroids, scales))
        farthest = (
            points.filter(min_distance > 1e-18)
            .orderBy(min_distance.desc(), *SCORE_COLUMNS)
            .select(*SCORE_COLUMNS)
            .first()
        )
        if farthest is None:
            break
        centroids = [*centroids, farthest]
    return centroids


def _nearest_centroid(centroids: list[Centroid], scales: list[float]) -> Column:
    distances = _centroid_distances(centroids, scales)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _centroid_distances(centroids: list[Centroid], scales: list[float]) -> Column:
    """Return an array of a point's squared, standardized distances to the centroids."""

    def distance_sql(centroid: Centroid) -> str:
        terms = zip(SCORE_COLUMNS, centroid, scales, strict=True)
        return " + ".join(
            f"pow({score} - {coord!r}D, 2) * {scale!r}D"
            for score, coord, scale in terms
        )

    return F.expr(f"array({', '.join(map(distance_sql, centroids))})")
