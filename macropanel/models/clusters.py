"""K-means clustering of economies.

A single k-means run often ends in a poor local optimum, and restarts over all points are costly.
Spark therefore first aggregates the points into the occupied cells of a coarse grid, whose count
does not scale with the data. Multiple restarts on that summary select the initial centres, which
Lloyd's algorithm then refines over all points, using one aggregation per iteration.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.numbers import ZERO_TOLERANCE, literal_array
from macropanel.models.profiles import AXES, Profiles

_CELLS_PER_DEVIATION = 3
_RESTARTS = 20
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class _ClusterAssignment:
    """The clusters for `centres`, and the number of points reassigned from the previous centres."""

    centres: np.ndarray
    means: np.ndarray
    first_codes: list[str]
    moved: int


def cluster_economies(
    profiles: Profiles,
    clusters: int = 5,
    unsettled_share: float = 0.005,
    seed: int = 0,
    max_iterations: int = _MAX_ITERATIONS,
) -> DataFrame:
    """Return each country's `cluster` and its `distance` from the cluster mean.

    Clusters are numbered by their lowest country code. The algorithm converges once at most
    `unsettled_share` of the countries are closer to another cluster's mean, and raises RuntimeError
    if that takes more than `max_iterations`. Fewer clusters than requested are returned only if
    there are too few distinct profiles.
    """
    points = profiles.points
    if not profiles.countries:
        placeholder_cols = {"cluster": F.lit(0), "distance": F.lit(0.0)}
        return points.select("country_code").withColumns(placeholder_cols)
    centres = _initialize_centres(points, clusters, np.random.default_rng(seed))
    assignment = _assign_clusters(points, centres, centres, clusters)
    for _ in range(max_iterations):
        next_assignment = _assign_clusters(
            points, assignment.means, assignment.centres, clusters
        )
        if next_assignment.moved <= unsettled_share * profiles.countries:
            break
        assignment = next_assignment
    else:
        raise RuntimeError(f"k-means has not settled after {max_iterations} iterations")

    cluster_ids = literal_array(
        map(sorted(assignment.first_codes).index, assignment.first_codes), "int"
    )
    centre_index = F.col("own")
    return points.withColumn(
        "own", _find_nearest_centre(assignment.centres)["index"]
    ).select(
        "country_code",
        F.get(cluster_ids, centre_index).alias("cluster"),
        F.sqrt(_squared_distance(assignment.means, centre_index)).alias("distance"),
    )


def _assign_clusters(
    points: DataFrame, centres: np.ndarray, previous_centres: np.ndarray, clusters: int
) -> _ClusterAssignment:
    """Assign points to their nearest centre, seeding missing clusters from the farthest point."""
    while True:
        summary = (
            points.withColumn("nearest", _find_nearest_centre(centres))
            .groupBy(F.col("nearest.index").alias("centre"))
            .agg(
                F.array(*map(F.avg, AXES)).alias("mean"),
                F.min("country_code").alias("first_code"),
                F.count_if(
                    F.col("nearest.index")
                    != _find_nearest_centre(previous_centres)["index"]
                ).alias("moved"),
                F.max(F.struct("nearest.squared", *AXES)).alias("farthest"),
            )
        )
        cluster_stats = sorted(summary.collect())
        centres = centres[[row.centre for row in cluster_stats]]
        max_squared_distance, *farthest_point = max(
            row.farthest for row in cluster_stats
        )
        if len(cluster_stats) == clusters or max_squared_distance <= ZERO_TOLERANCE**2:
            means = np.array([row.mean for row in cluster_stats])
            first_codes = [row.first_code for row in cluster_stats]
            return _ClusterAssignment(
                centres, means, first_codes, sum(row.moved for row in cluster_stats)
            )
        centres = np.vstack([centres, farthest_point])


def _find_nearest_centre(centres: np.ndarray) -> Column:
    """Return a struct of the nearest centre's `squared` distance and `index`."""
    candidates = F.transform(
        literal_array(range(len(centres)), "int"),
        lambda index: F.struct(
            _squared_distance(centres, index).alias("squared"), index.alias("index")
        ),
    )
    return F.array_min(candidates)


def _squared_distance(centres: np.ndarray, index: Column) -> Column:
    diffs = [
        F.col(a) - F.get(literal_array(c), index)
        for a, c in zip(AXES, centres.T, strict=True)
    ]
    return reduce(add, (diff * diff for diff in diffs))


def _initialize_centres(
    points: DataFrame, clusters: int, rng: np.random.Generator
) -> np.ndarray:
    # Cells widen away from the origin, so even extreme outliers add only a few cells.
    cell = F.array(*[F.floor(F.asinh(axis) * _CELLS_PER_DEVIATION) for axis in AXES])
    cells = sorted(points.groupBy(cell).agg(F.count("*"), *map(F.avg, AXES)).collect())
    summary = np.array([row[1:] for row in cells]).round(12)
    weights = summary[:, 0]
    cell_means = summary[:, 1:]
    trials = [
        _weighted_k_means(cell_means, weights, clusters, rng) for _ in range(_RESTARTS)
    ]
    return min(trials, key=lambda trial: round(trial[0], 6))[1]


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm from one k-means++ initialization and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = np.empty((0, len(AXES))), weights
    while len(centres) < clusters and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        labels = squared_distances(centres).argmin(axis=1)
        member_weights = weights * (labels == np.unique(labels)[:, None])
        previous_centres, centres = (
            centres,
            member_weights @ points / member_weights.sum(axis=1, keepdims=True),
        )
        if np.array_equal(previous_centres, centres):
            break
    return float(weights @ squared_distances(centres).min(axis=1)), centres
