"""Cluster subjects by immune profile with k-means.

A single k-means run can converge to a poor local optimum, so several initializations are refined
together in the same passes over the data. They are chosen by k-means|| (Bahmani et al.,
"Scalable K-Means++", 2012), which scans every profile and so cannot miss a distant cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cytotally.errors import NotConverged
from cytotally.functions.sql import aggregate, extend, literal, quoted
from cytotally.models.features import as_matrix, sum_over_batches
from cytotally.schema import POPULATIONS
from cytotally.sources.scratch import checkpoint

_CANDIDATES_PER_DRAW = 200
_N_INITIAL_STARTS = 48
_N_RETAINED_STARTS = 6

# A run has converged once at most this fraction of the subjects would be reassigned.
_CONVERGENCE_TOLERANCE = 0.005


def cluster_immune_profiles(
    profiles: DataFrame,
    n_clusters: int = 4,
    seed: int = 0,
    populations: Sequence[str] = POPULATIONS,
    max_passes: int = 300,
) -> DataFrame:
    """Add each subject's ``cluster_no`` and its ``distance`` to the cluster centroid.

    Clusters are numbered by descending size. There are fewer than ``n_clusters`` only if there are
    fewer distinct profiles. Raises ``NotConverged`` if the assignments do not converge within
    ``max_passes``.
    """
    profiles = checkpoint(profiles)
    feature_cols = [quoted(name) for name in populations]
    points = profiles.select(*feature_cols)
    initial_centroids = _initialize_centroids(profiles, feature_cols, n_clusters, seed)
    if not len(initial_centroids):
        return extend(profiles, cluster_no="bigint(NULL)", distance="double(NULL)")

    def squared_distance(centroid: Sequence[float]) -> str:
        pairs = zip(feature_cols, map(literal, centroid), strict=True)
        return " + ".join(
            f"pow({column} - {coordinate}, 2)" for column, coordinate in pairs
        )

    centroids = _refine_centroids(points, initial_centroids, max_passes)
    distances = f"array({', '.join(map(squared_distance, centroids))})"
    assigned = extend(
        profiles, cluster=f"array_position({distances}, array_min({distances}))"
    )
    clusters = aggregate(
        assigned,
        ["cluster"],
        size="count(*)",
        lowest="min(subject)",
        mean=f"array({', '.join(f'avg({column})' for column in feature_cols)})",
    ).collect()
    clusters.sort(key=lambda cluster: (-cluster.size, cluster.lowest))
    label_cases = " ".join(
        f"WHEN {row.cluster} THEN {no}L" for no, row in enumerate(clusters, start=1)
    )
    distance_cases = " ".join(
        f"WHEN {row.cluster} THEN {squared_distance(row.mean)}" for row in clusters
    )
    return extend(
        assigned,
        cluster_no=f"CASE cluster {label_cases} END",
        distance=f"sqrt(CASE cluster {distance_cases} END)",
    ).drop("cluster")


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )


def _sample_candidates(points: DataFrame, candidates: np.ndarray) -> np.ndarray:
    """Extend ``candidates`` with a sample weighted by squared distance to the nearest candidate.

    The last column of ``points`` is an exponential variate, which is divided by that weight to give
    a sort key. The smallest keys are selected, first within each batch and then across batches.
    """

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in map(as_matrix, batches):
            weights = np.ones(len(matrix))
            if len(candidates):
                weights = _squared_distances(matrix[:, :-1], candidates).min(axis=1)
            matrix, keys = (
                matrix[weights > 0, :-1],
                matrix[weights > 0, -1] / weights[weights > 0],
            )
            indices = np.argsort(keys)[:_CANDIDATES_PER_DRAW]
            selected = pa.array(matrix[indices].tolist(), pa.list_(pa.float64()))
            yield pa.record_batch({"wait": keys[indices], "point": selected})

    sampled = points.mapInArrow(
        sample_batches, "wait double, point array<double>"
    ).orderBy("wait")
    selected = [row.point for row in sampled.take(_CANDIDATES_PER_DRAW)]
    return np.unique(np.vstack([candidates, *selected]), axis=0)


def _initialize_centroids(
    profiles: DataFrame, feature_cols: Sequence[str], n_clusters: int, seed: int
) -> np.ndarray:
    """Return the centroids of the lowest-cost k-means++ runs on sampled candidates.

    Each candidate is weighted by the number of profiles nearest to it.
    """
    candidates = np.empty((0, len(feature_cols)))
    for draw in range(n_clusters + 1):
        uniform = f"(shiftrightunsigned(xxhash64({seed}L, {draw}, subject), 12) + 0.5D) / {2**52}"
        candidates = _sample_candidates(
            profiles.selectExpr(*feature_cols, f"-ln({uniform}) AS wait"), candidates
        )
    if not len(candidates):
        return candidates

    def count_nearest(batch: pa.RecordBatch) -> np.ndarray:
        nearest = _squared_distances(as_matrix(batch), candidates).argmin(axis=1)
        return np.bincount(nearest, minlength=len(candidates))

    weights = sum_over_batches(
        profiles.select(*feature_cols), count_nearest, (len(candidates),)
    )
    rng = np.random.default_rng(seed)
    k = min(n_clusters, len(candidates))
    runs = dict(
        _run_local_kmeans(candidates, weights, k, rng) for _ in range(_N_INITIAL_STARTS)
    )
    return np.array([runs[cost] for cost in sorted(runs)[:_N_RETAINED_STARTS]])


def _run_local_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once and return its cost and centroids.

    Stops early if the next iteration would leave a cluster empty.
    """
    centroids = np.empty((0, points.shape[1]))
    sampling_weights = weights
    while len(centroids) < k:
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(points, centroids).min(axis=1)
    distances = _squared_distances(points, centroids)
    while True:
        membership = np.eye(k)[distances.argmin(axis=1)].T * weights
        means = membership @ points / membership.sum(axis=1, keepdims=True)
        new_distances = _squared_distances(points, means)
        cost = weights @ distances.min(axis=1)
        new_cost = weights @ new_distances.min(axis=1)
        if new_cost >= cost or len(np.unique(new_distances.argmin(axis=1))) < k:
            return cost, centroids
        centroids, distances = means, new_distances


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, max_passes: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all initializations at once until the lowest-cost one converges."""
    previous = None
    for _ in range(max_passes):
        sums = _run_lloyd_iteration(
            points, centroids, centroids if previous is None else previous
        )
        totals = sums[..., :-3]
        sizes = sums[..., -3]
        costs = sums[..., -2]
        reassigned = sums[..., -1]
        has_empty_cluster = (sizes == 0).any(axis=1)
        best = np.lexsort([costs.sum(axis=1), has_empty_cluster])[0]
        if (
            previous is not None
            and reassigned[best].sum() <= _CONVERGENCE_TOLERANCE * sizes[best].sum()
        ):
            return previous[best]
        means = totals / np.maximum(sizes, 1)[..., None]
        previous = centroids
        centroids = np.where(sizes[..., None] > 0, means, centroids)
    raise NotConverged(f"The clusters did not settle in {max_passes} passes.")


def _run_lloyd_iteration(
    points: DataFrame, centroids: np.ndarray, previous: np.ndarray
) -> np.ndarray:
    """Return the coordinate sums, size, cost and reassignment count per run and cluster."""
    n_starts, k, n_features = centroids.shape

    def compute_cluster_stats(batch: pa.RecordBatch) -> np.ndarray:
        matrix, sums = as_matrix(batch), []
        for new_centroids, old_centroids in zip(centroids, previous, strict=True):
            distances = _squared_distances(matrix, new_centroids)
            nearest = distances.argmin(axis=1)
            reassigned = nearest != _squared_distances(matrix, old_centroids).argmin(
                axis=1
            )
            stats = np.column_stack(
                [matrix, np.ones(len(matrix)), distances.min(axis=1), reassigned]
            )
            sums.append(np.eye(k)[nearest].T @ stats)
        return np.array(sums)

    return sum_over_batches(
        points, compute_cluster_stats, (n_starts, k, n_features + 3)
    )
