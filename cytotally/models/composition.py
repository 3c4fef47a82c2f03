"""Compositional analysis in log-ratio space: principal components and Mahalanobis scores."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from cytotally.functions.sql import aggregate, extend, literal, quoted
from cytotally.models.features import weighted_sum
from cytotally.operators.skew import join_aggregate
from cytotally.schema import POPULATIONS
from cytotally.sources.scratch import checkpoint

# The 0.999 quantile of the chi-square distribution with four degrees of freedom.
OUTLIER_THRESHOLD = 18.4668

# A variance of log counts below this is floating-point noise.
_VARIANCE_TOLERANCE = 1e-24

# A coordinate is collinear with the others if at most this fraction of its variance is unexplained.
_SINGULARITY_TOLERANCE = 1e-11


def _log_count(population: str) -> str:
    return f"ln({quoted(population)} + 0.5D)"


def principal_components(
    complete_samples: DataFrame,
    n_components: int = 2,
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Project each sample's centred log-ratios onto the leading principal components.

    Each component is oriented so that its largest-magnitude loading is positive. Returns no rows if
    the data has no variance.
    """
    n_dims = len(populations)
    mean_log_count = f"({' + '.join(map(_log_count, populations))}) / {n_dims}"
    log_ratios = (
        f"{_log_count(name)} - {mean_log_count} AS x{i}"
        for i, name in enumerate(populations)
    )
    points = checkpoint(
        complete_samples.selectExpr("sample", "sample_type", *log_ratios)
    )
    pairs = combinations_with_replacement(range(n_dims), 2)
    means, covariances = aggregate(
        points,
        [],
        means=f"array({', '.join(f'avg(x{i})' for i in range(n_dims))})",
        covariances=f"array({', '.join(f'coalesce(covar_pop(x{i}, x{j}), 0)' for i, j in pairs)})",
    ).first()

    covariance = np.zeros((n_dims, n_dims))
    covariance[np.triu_indices(n_dims)] = covariances
    variances, components = np.linalg.eigh(covariance, UPLO="U")
    total_variance = max(np.trace(covariance), _VARIANCE_TOLERANCE)
    centred = [f"x{i} - {literal(mean)}" for i, mean in enumerate(means)]
    scores, explained = [], []
    for k in range(1, n_components + 1):
        loadings = components[:, -k]
        scores.append(
            f"{weighted_sum(loadings * np.sign(max(loadings, key=abs)), centred)} AS pc{k}"
        )
        explained.append(
            f"{literal(max(variances[-k], 0) / total_variance)} AS explained_{k}"
        )
    valid_points = points.where(literal(bool(total_variance > _VARIANCE_TOLERANCE)))
    return valid_points.selectExpr("sample", "sample_type", *scores, *explained)


def mahalanobis_scores(
    complete_samples: DataFrame,
    group_col: str = "sample_type",
    min_samples: int = 20,
    threshold: float = OUTLIER_THRESHOLD,
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Compute each sample's squared Mahalanobis distance from its group's mean.

    Distances use log-ratios to the last population. The score is null in a group that is too small
    or whose covariance is singular. Covariances are factorized in column expressions, so this
    scales to any number of groups.
    """
    *numerators, reference = populations
    dims = range(len(numerators))
    log_ratios = (
        f"{_log_count(numerators[i])} - {_log_count(reference)} AS x{i}" for i in dims
    )
    points = checkpoint(complete_samples.selectExpr("sample", group_col, *log_ratios))
    pairs = combinations_with_replacement(dims, 2)
    group_stats = aggregate(
        points,
        [group_col],
        usable=f"count(*) >= {min_samples}",
        **{f"mean{i}": f"avg(x{i})" for i in dims},
        **{
            f"floor{i}": f"{_VARIANCE_TOLERANCE} + {_SINGULARITY_TOLERANCE} * covar_samp(x{i}, x{i})"
            for i in dims
        },
        **{f"c{i}_{j}": f"covar_samp(x{i}, x{j})" for i, j in pairs},
    )
    # Gaussian elimination: each step removes one dimension from the covariances of the later ones.
    for k in dims:
        group_stats = extend(
            group_stats,
            usable=f"usable AND c{k}_{k} > floor{k}",
            **{
                f"c{i}_{j}": f"c{i}_{j} - try_divide(c{k}_{i} * c{k}_{j}, c{k}_{k})"
                for i, j in combinations_with_replacement(dims[k + 1 :], 2)
            },
        )
    scored = join_aggregate(
        points, group_stats.where("usable"), [group_col], spread_by="sample", how="left"
    )
    for i in dims:
        projections = "".join(f" - c{k}_{i} / c{k}_{k} * x{k}" for k in range(i))
        scored = extend(scored, **{f"x{i}": f"x{i} - mean{i}{projections}"})
    score = " + ".join(f"x{i} * x{i} / c{i}_{i}" for i in dims)
    return extend(scored, score=score).selectExpr(
        "sample",
        group_col,
        "score",
        f"coalesce(score > {literal(threshold)}, false) AS unusual",
    )
