"""Minimum covariance determinant (MCD) estimates for any number of groups, in pure Spark SQL.

The estimate is the mean and covariance of the fixed-size subset of a group's points with the lowest
covariance determinant. It is approximated by concentration steps (Rousseeuw and Van Driessen, "A
Fast Algorithm for the Minimum Covariance Determinant Estimator", 1999): select the points nearest
to the current estimate, then refit on them.

Every covariance is regularized by adding the identity matrix, so that a near-constant coordinate
does not make it singular. Scale the points so that a difference of 1 is negligible.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame

from cytotally.functions.sql import (
    aggregate,
    extend,
    extend_with_barrier,
    literal,
    is_in,
    over,
    running_window,
)
from cytotally.operators.ordering import top_n_per_key
from cytotally.operators.skew import skew_aware_join
from cytotally.sources.scratch import as_table

# A fit has converged when a step lowers its log-determinant by less than this.
_TOLERANCE = 0.005

# Points are ranked in distance bins (rings), with this many per unit of ln(1 + squared distance).
_RINGS = 128

_FIT_KEYS = ["scope", "start"]


def fit_robust_covariance(points: DataFrame, size: int, support: float) -> DataFrame:
    """Return the robust ``centre`` and ``covariance`` of each ``scope``, along with ``n_points``.

    ``points`` has the columns ``scope``, ``point_id`` and ``x``, an array of ``size`` coordinates,
    coarsely quantized to bound the distinct values counted for the medians. Each scope is fitted
    from two initial estimates, its empirical covariance and a spherical one around its median, and
    the fit with the lower determinant is kept. Each step scans all points of the unconverged fits
    and shuffles only sums. Termination is guaranteed because no determinant is below 1.
    """
    active_fits = _initial_estimates(points, size)
    converged = []
    while not converged or not active_fits.isEmpty():
        updated = as_table(_concentration_step(points, active_fits, size, support))
        converged.append(updated.where("settled"))
        active_fits = updated.where("NOT settled")
    best = top_n_per_key(
        reduce(DataFrame.unionByName, converged), ["scope"], "log_det, start"
    )
    corrected = f"transform(covariance, value -> value * {literal(_consistency_factor(size, support))})"
    return as_table(
        best.selectExpr("scope", "n_points", "centre", f"{corrected} AS covariance")
    )


def shrink_estimates(
    estimates: DataFrame,
    parents: DataFrame,
    size: int,
    prior_strength: float,
    free_dims: Sequence[int] = (),
) -> DataFrame:
    """Shrink each estimate towards that of its ``parent`` scope, more strongly for small samples.

    The two centres have equal weight at ``prior_strength`` points, and their weight ratio scales
    with the square of the point count. A scope's covariance gets only the cube of its centre's
    weight, because very small samples are not trimmed and an outlier would mask itself by inflating
    the variance.

    A scope may truly differ from its parent in ``free_dims``, so uncertainty about which centre is
    correct inflates the covariance in those dimensions, as in a mixture distribution.
    """
    priors = parents.selectExpr(
        "scope AS parent", "centre AS prior_centre", "covariance AS prior"
    )
    with_priors = extend(
        skew_aware_join(estimates, priors, ["parent"], spread_by="scope"),
        trust=f"1 / (1 + pow({literal(prior_strength)} / n_points, 2))",
        gap=f"transform(centre, (own, i) -> if({is_in('i', free_dims)}, own - prior_centre[i], 0))",
    )
    mixture_term = f"trust * (1 - trust) * gap[int(at div {size})] * gap[at % {size}]"
    return with_priors.selectExpr(
        "scope",
        "zip_with(centre, prior_centre, (own, other) -> other + trust * (own - other)) AS centre",
        f"""transform(covariance,
            (own, at) -> prior[at] + pow(trust, 3) * (own - prior[at]) + {mixture_term}) AS covariance""",
    )


def squared_mahalanobis(size: int) -> str:
    """Return SQL for the squared Mahalanobis distance of ``x`` from ``centre`` under ``precision``."""
    return " + ".join(
        f"{1 if i == j else 2} * precision[{i * size + j}]"
        f" * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(size), 2)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile: the squared distance covering this fraction of normal data."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    powers = (dof / 2 + k for k in range(int(value) + 100))
    return sum(
        math.exp(a * math.log(value / 2) - value / 2 - math.lgamma(a + 1))
        for a in powers
    )


def _consistency_factor(size: int, support: float) -> float:
    """Return the factor that corrects the downward bias of a trimmed covariance on normal data."""
    return support / _chi_square_cdf(chi_square_quantile(support, size), size + 2)


def _moment_aggregates(size: int) -> dict[str, str]:
    pairs = combinations_with_replacement(range(size), 2)
    return (
        {"n": "count(*)"}
        | {f"sum_{i}": f"sum(x[{i}])" for i in range(size)}
        | {f"sum_{i}_{j}": f"sum(x[{i}] * x[{j}])" for i, j in pairs}
    )


def _with_covariance(sums: DataFrame, size: int) -> DataFrame:
    centre = ", ".join(f"sum_{i} / n" for i in range(size))
    covariance = ", ".join(
        f"sum_{min(i, j)}_{max(i, j)} / n - sum_{i} * sum_{j} / n / n"
        for i, j in product(range(size), repeat=2)
    )
    estimates = extend(
        sums, centre=f"array({centre})", covariance=f"array({covariance})"
    )
    return estimates.drop(*_moment_aggregates(size))


def with_precision(estimates: DataFrame, size: int) -> DataFrame:
    """Add the inverse (``precision``) and ``log_det`` of ``covariance + I``, using Gauss-Jordan."""
    row = f"int(at div {size})"
    column = f"at % {size}"
    pivot = f"m.cells[k * {size + 1}]"
    pivot_col_entry = f"m.cells[{row} * {size} + k]"
    pivot_row_entry = f"m.cells[k * {size} + {column}]"
    inverse = f"""aggregate(
        sequence(0, {size - 1}),
        named_struct(
            'cells', transform(covariance, (value, at) -> value + int({row} = {column})),
            'log_det', 0d),
        (m, k) -> named_struct(
            'cells', transform(m.cells, (value, at) -> CASE
                WHEN {row} = k THEN if({column} = k, 1, value) / {pivot}
                WHEN {column} = k THEN -value / {pivot}
                ELSE value - {pivot_col_entry} * {pivot_row_entry} / {pivot} END),
            'log_det', m.log_det + ln({pivot})))"""
    inverted = extend_with_barrier(estimates, inverse=inverse)
    return extend(inverted, precision="inverse.cells", log_det="inverse.log_det").drop(
        "inverse"
    )


def _initial_estimates(points: DataFrame, size: int) -> DataFrame:
    medians = ", ".join(f"median(x[{i}])" for i in range(size))
    sums = aggregate(
        points, ["scope"], middle=f"array({medians})", **_moment_aggregates(size)
    )
    empirical = _with_covariance(sums, size)
    initial_fits = extend(
        extend(empirical, start="explode(array('mean', 'median'))"),
        centre="if(start = 'mean', centre, middle)",
        covariance=f"if(start = 'mean', covariance, array_repeat(0d, {size**2}))",
    )
    return as_table(
        extend(with_precision(initial_fits, size), log_det=literal(math.inf))
    )


def _concentration_step(
    points: DataFrame, fits: DataFrame, size: int, support: float
) -> DataFrame:
    """Run one C-step. Points in the distance bin at the cutoff all get the same fractional weight."""
    current_fits = fits.selectExpr(
        *_FIT_KEYS, "centre", "precision", "log_det AS before"
    )
    binned = extend(
        skew_aware_join(points, current_fits, ["scope"], spread_by="point_id"),
        ring=f"int({_RINGS} * log1p({squared_mahalanobis(size)}))",
    )
    bin_sums = aggregate(
        binned, [*_FIT_KEYS, "before", "ring"], **_moment_aggregates(size)
    )
    n_support = f"ceil({literal(support)} * sum(n) {over(_FIT_KEYS)})"
    n_closer = f"(sum(n) {running_window(_FIT_KEYS, 'ring')} - n)"
    weighted = extend(
        bin_sums, weight=f"greatest(0, least(1, ({n_support} - {n_closer}) / n))"
    )
    moments = {name: f"sum(weight * {name})" for name in _moment_aggregates(size)}
    sums = aggregate(weighted, [*_FIT_KEYS, "before"], n_points="sum(n)", **moments)
    updated = with_precision(_with_covariance(sums, size), size)
    return extend(updated, settled=f"before - log_det < {_TOLERANCE}").drop("before")
