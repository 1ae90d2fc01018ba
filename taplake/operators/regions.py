"""Cluster listings into compact geographic regions with spherical k-means.

Centroids are first fitted to a coarse grid whose size is independent of the data, then refined with
Lloyd's algorithm over all points. Coordinates are summed as integers, so the result is deterministic
regardless of partitioning.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    desc,
    floor,
    lit,
)

from taplake.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    MICROMETRES_PER_METRE,
    to_cartesian,
)
from taplake.runtime import materialize

NUM_REGIONS = 20

# Convergence threshold: stop when updating all centroids would reduce the cost by less than this fraction.
TOLERANCE = 0.005

_RADIUS = float(EARTH_RADIUS_M * MICROMETRES_PER_METRE)
_GRID_STEPS = 48
_GRID_ITERATIONS = 200


def _project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    return vectors * (_RADIUS / np.linalg.norm(vectors, axis=-1, keepdims=True))


def _axis_sums() -> list[Column]:
    return [F.sum(col(axis).cast("decimal(28,0)")).alias(axis) for axis in AXES]


def _to_vectors(rows: list) -> np.ndarray:
    return np.array([[float(row[axis]) for axis in AXES] for row in rows]).reshape(
        -1, len(AXES)
    )


def _summarize_grid(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean position and point count of each non-empty cell in a fixed grid over the bounding box."""
    bounds = points.agg(
        *[agg_fn(axis) for axis in AXES for agg_fn in (F.min, F.max)]
    ).first()
    if bounds[0] is None:
        return _to_vectors([]), np.zeros(0)
    mins, maxs = bounds[0::2], bounds[1::2]
    cell_size = max(high - low for low, high in zip(mins, maxs)) // _GRID_STEPS + 1
    cell_keys = [
        floor((col(axis) - low) / cell_size).alias(f"cell_{axis}")
        for axis, low in zip(AXES, mins)
    ]
    cells = sorted(
        points.groupBy(*cell_keys)
        .agg(count("*").alias("weight"), *_axis_sums())
        .collect()
    )
    return _project_to_sphere(_to_vectors(cells)), np.array(
        [row["weight"] for row in cells], dtype=float
    )


def _fit_to_summary(
    positions: np.ndarray, weights: np.ndarray, num_regions: int
) -> np.ndarray:
    """Fit centroids to the grid summary using weighted k-means++ initialization and Lloyd's algorithm."""
    if len(positions) <= num_regions:
        return positions
    rng = np.random.default_rng(0)
    seed_indices = []
    sq_distances = np.full(len(positions), (2 * _RADIUS) ** 2)
    for _ in range(num_regions):
        sampling_weights = weights * sq_distances
        seed_indices.append(
            rng.choice(len(positions), p=sampling_weights / sampling_weights.sum())
        )
        sq_distances = np.minimum(
            sq_distances, ((positions - positions[seed_indices[-1]]) ** 2).sum(axis=1)
        )
    centroids, labels = positions[seed_indices], None
    for _ in range(_GRID_ITERATIONS):
        previous_labels = labels
        labels = ((positions[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, positions * weights[:, None])
        centroids = _update_centroids(centroids, sums)
    return centroids


def _update_centroids(centroids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Move each centroid to its cluster's spherical mean, leaving it in place if the vectors sum to zero."""
    return _project_to_sphere(
        np.where(sums.any(axis=1, keepdims=True), sums, centroids)
    )


def _assign_regions(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the `region_id` of the nearest centroid, and the squared distance to it as `cost`."""
    offsets = [
        [col(axis) - float(coord) for axis, coord in zip(AXES, centroid)]
        for centroid in centroids
    ]
    costs = array(
        *[sum(offset * offset for offset in axis_offsets) for axis_offsets in offsets]
    )
    return (
        points.withColumn("costs", costs)
        .withColumn("cost", array_min("costs"))
        .withColumn("region_id", (array_position("costs", col("cost")) - 1).cast("int"))
        .drop("costs")
    )


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, num_regions: int
) -> np.ndarray:
    """Run Lloyd's algorithm, reseeding missing or empty clusters at the points farthest from their centroids."""
    while True:
        assigned = _assign_regions(points, centroids)
        clusters = sorted(
            assigned.groupBy("region_id")
            .agg(F.sum("cost").alias("cost"), *_axis_sums())
            .collect()
        )
        centroids = centroids[[row["region_id"] for row in clusters]]
        sums = _to_vectors(clusters)
        updated = _update_centroids(centroids, sums)

        # Given the coordinate precision, a point within two micrometres of its centroid coincides with it.
        farthest = (
            assigned.filter(col("cost") > 4)
            .select("cost", *AXES)
            .distinct()
            .orderBy(desc("cost"), *AXES)
        )
        new_seeds = (
            farthest.take(num_regions - len(clusters))
            if len(clusters) < num_regions
            else []
        )
        gains = (
            np.linalg.norm(sums, axis=1)
            / _RADIUS
            * ((updated - centroids) ** 2).sum(axis=1)
        )
        converged = (
            gains.sum() <= TOLERANCE * sum(row["cost"] for row in clusters)
            or np.abs(updated - centroids).max() < 1
        )
        if converged and not new_seeds:
            return centroids
        centroids = np.concatenate(
            [updated, _project_to_sphere(_to_vectors(new_seeds))]
        )


def market_regions(listings: DataFrame, num_regions: int = NUM_REGIONS) -> DataFrame:
    """Assign each geocoded listing to the nearest of `num_regions` centroids, capped by the distinct point count."""
    points = materialize(
        listings.withColumns(to_cartesian()).select("id_brewery", *AXES)
    )
    positions, weights = _summarize_grid(points)
    if len(positions):
        centroids = _refine_centroids(
            points, _fit_to_summary(positions, weights, num_regions), num_regions
        )
    else:
        centroids = np.array([[_RADIUS, 0, 0]])
    x, y, z = centroids.T
    latitudes = np.degrees(np.arctan2(z, np.hypot(x, y)))
    longitudes = np.degrees(np.arctan2(y, x))
    return _assign_regions(points, centroids).select(
        "id_brewery",
        "region_id",
        lit(latitudes.tolist())[col("region_id")].alias("center_latitude"),
        lit(longitudes.tolist())[col("region_id")].alias("center_longitude"),
    )
