"""K-means clustering of daily load shapes.

Spark ML's k-means uses a single initialization that depends on partitioning, can leave clusters empty, and fails when
there are fewer distinct points than clusters. This module uses k-means|| initialization (Bahmani et al., 2012) with
hash-based sampling, so it depends only on the data, then refines the centroids with Lloyd iterations over all meters.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.exact import deterministic_mean
from meterworks.models.profiles import distance, compute_load_shapes
from meterworks.schemas import METER_ID
from meterworks.session import checkpointed

DRAWS_PER_PASS = 16

_CLUSTERED = f"{METER_ID} BIGINT, cluster_no INT, cluster_size BIGINT, distance DOUBLE"
_DRAWING_PASSES = 4
_TRIES = 12
_MAX_PASSES = 100
# Convergence tolerance: stop when at most this fraction of the meters would be reassigned to another cluster.
_STRAY_SHARE = 0.01


def _sample_candidate_centroids(
    shapes: DataFrame, n_samples: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample distinct shapes as candidate centroids, and return them with the number of meters nearest to each.

    Each pass samples from all shapes, weighted by squared distance to the nearest existing candidate, so a rare shape
    far from the others is almost certain to be selected.
    """
    shape_counts = checkpointed(shapes.groupBy("shape").count())
    candidates = []
    for iteration in range(_DRAWING_PASSES):
        min_distance = (
            F.array_min(_centroid_distances(np.array(candidates)))
            if candidates
            else F.lit(1.0)
        )
        uniform_hash = (
            F.pmod(F.xxhash64("shape", F.lit(seed), F.lit(iteration)), 2**52) + 1
        ) / 2**52
        priorities = shape_counts.select(
            "shape",
            (F.col("count") * F.pow(min_distance, 2) / uniform_hash).alias("priority"),
        )
        sampled = (
            priorities.orderBy(F.desc("priority"), "shape").limit(n_samples).collect()
        )
        candidates += [row["shape"] for row in sampled if row["priority"] > 0]
    sizes = (
        _assign_clusters(shape_counts, np.array(candidates))
        .groupBy("cluster_no")
        .sum("count")
        .collect()
    )
    return np.array(candidates), np.array([size for _, size in sorted(sizes)])


def _starting_centres(
    candidates: np.ndarray, weights: np.ndarray, n_clusters: int, seed: int
) -> np.ndarray:
    """Run k-means++ several times on the weighted candidates and return the centroids with the lowest inertia."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return ((candidates[:, None, :] - np.array(centroids)) ** 2).sum(axis=2)

    def run_kmeans() -> list[np.ndarray]:
        centroids = []
        while len(centroids) < n_clusters:
            sampling_weights = (
                weights * squared_distances(centroids).min(axis=1)
                if centroids
                else weights
            )
            centroids.append(
                rng.choice(candidates, p=sampling_weights / sampling_weights.sum())
            )
        for _ in range(15):
            nearest = squared_distances(centroids).argmin(axis=1)
            for n in set(nearest):
                centroids[n] = np.average(
                    candidates[nearest == n], axis=0, weights=weights[nearest == n]
                )
        return centroids

    return np.array(
        min(
            (run_kmeans() for _ in range(_TRIES)),
            key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
        )
    )


def _centroid_distances(centroids: np.ndarray) -> Column:
    """Return an array column of the distances from ``shape`` to each centroid."""
    centroid_array = F.from_json(
        F.lit(json.dumps(centroids.tolist())), "ARRAY<ARRAY<DOUBLE>>"
    )
    return F.transform(centroid_array, lambda centroid: distance("shape", centroid))


def _nearest_centroid(distances_col: str) -> Column:
    return (F.array_position(distances_col, F.array_min(distances_col)) - 1).cast("int")


def _assign_clusters(shapes: DataFrame, centroids: np.ndarray) -> DataFrame:
    return shapes.withColumn("to_centres", _centroid_distances(centroids)).withColumn(
        "cluster_no", _nearest_centroid("to_centres")
    )


def _means(assignments: DataFrame) -> tuple[np.ndarray, list[int]]:
    """Return the mean shape and size of each non-empty cluster. Exact sums make the results bitwise reproducible."""
    values = assignments.select(
        "cluster_no", F.posexplode("shape").alias("hour", "value")
    )
    hourly_stats = values.groupBy("cluster_no", "hour").agg(
        deterministic_mean("value").alias("mean"), F.count("*").alias("size")
    )
    pivoted = (
        hourly_stats.toArrow().to_pandas().pivot(index="cluster_no", columns="hour")
    )
    return pivoted["mean"].to_numpy(), pivoted["size"][0].tolist()


def cluster_load_shapes(
    readings: DataFrame, n_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Assign each meter's load shape to one of ``n_clusters`` clusters, numbered from 0.

    There are fewer clusters only if there are fewer distinct shapes. ``distance`` is measured to the cluster centroid.
    """
    # Round so that meters differing only in scale have identical shapes.
    shapes = checkpointed(
        compute_load_shapes(readings).withColumn(
            "shape", F.transform("shape", lambda x: F.round(x, 9))
        )
    )
    candidates, weights = _sample_candidate_centroids(
        shapes, max(DRAWS_PER_PASS, n_clusters), seed
    )
    if not len(candidates):
        return readings.sparkSession.createDataFrame([], _CLUSTERED)
    n_clusters = min(n_clusters, len(candidates))
    centroids = _starting_centres(candidates, weights, n_clusters, seed)
    for _ in range(_MAX_PASSES):
        assignments = _assign_clusters(shapes, centroids)
        centroids, sizes = _means(assignments)
        assignments = assignments.withColumn("to_means", _centroid_distances(centroids))
        if len(sizes) < n_clusters:
            farthest = assignments.orderBy(
                F.array_min("to_means").desc(), "shape"
            ).first()
            centroids = np.vstack([centroids, farthest["shape"]])
        elif assignments.where(
            _nearest_centroid("to_means") != F.col("cluster_no")
        ).count() <= _STRAY_SHARE * sum(sizes):
            size = F.get(F.lit(sizes), "cluster_no").cast("long")
            centroid_distance = F.get("to_means", "cluster_no")
            return assignments.select(
                METER_ID,
                "cluster_no",
                size.alias("cluster_size"),
                centroid_distance.alias("distance"),
            )
    raise RuntimeError(f"The clusters did not settle in {_MAX_PASSES} passes")
