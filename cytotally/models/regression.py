"""Linear models of a population's percentage that account for repeated measures per subject."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cytotally.functions.numbers import PPM_PER_PERCENT
from cytotally.functions.sql import aggregate, array_literal, extend, literal, is_in
from cytotally.operators.comparison import population_rows
from cytotally.schema import POPULATIONS, TIME
from cytotally.sources.scratch import checkpoint
from cytotally.sources.tables import small_table

# Each term is a subject-level covariate multiplied by a power of the sample's time.
_TERMS = {
    "intercept": ("1", 0),
    "responder": ("responder", 0),
    "age": ("age", 0),
    "male": ("male", 0),
    "time": ("1", 1),
    "responder_time": ("responder", 1),
}
_PAIRS = list(combinations_with_replacement(range(len(_TERMS)), 2))

_EFFECT_SCHEMA = (
    "population string, term string, coefficient double, std_error double, "
    "n_samples bigint, n_subjects bigint"
)
_MIXED_SCHEMA = (
    "population string, n_subjects bigint, n_samples bigint, intercept double, effect double, "
    "effect_se double, subject_variance double, residual_variance double"
)


class _Fit(NamedTuple):
    coefficients: np.ndarray
    inverse: np.ndarray
    n_samples: int
    n_subjects: int


def adjusted_effects(frequencies: DataFrame) -> DataFrame:
    """Fit an OLS regression of percentage on response, age, sex and time for each population.

    Standard errors are cluster-robust by subject. Samples are first aggregated to five sums per
    subject. The normal equations have integer entries and are solved exactly, so linearly
    dependent terms are always detected; such a population produces no rows.
    """
    observations = frequencies.where("ppm IS NOT NULL").selectExpr(
        "population",
        "subject",
        "int(response = 'yes') AS responder",
        "age",
        "int(sex = 'M') AS male",
        f"cast({TIME} AS decimal(19, 0)) AS time",
        "ppm",
    )
    subject_stats = checkpoint(
        aggregate(
            observations,
            ["population", "subject", "responder", "age", "male"],
            time_0="cast(count(*) AS decimal(19, 0))",
            time_1="sum(time)",
            time_2="sum(time * time)",
            share_0="cast(sum(ppm) AS decimal(19, 0))",
            share_1="sum(time * ppm)",
        ).drop("subject")
    )
    fits = _least_squares(subject_stats)
    variances = _clustered_variances(subject_stats, fits) if fits else {}
    rows = []
    for name, fit in fits.items():
        estimates = (
            np.column_stack([fit.coefficients, np.sqrt(variances[name])])
            / PPM_PER_PERCENT
        )
        for term, estimate in zip(_TERMS, estimates, strict=True):
            rows.append((name, term, *estimate, fit.n_samples, fit.n_subjects))
    return small_table(frequencies.sparkSession, rows, _EFFECT_SCHEMA)


def _least_squares(subject_stats: DataFrame) -> dict[str, _Fit]:
    terms = list(_TERMS.values())
    xtx_exprs = (
        f"sum(time_{terms[i][1] + terms[j][1]} * {terms[i][0]} * {terms[j][0]})"
        for i, j in _PAIRS
    )
    xty_exprs = (f"sum(share_{power} * {covariate})" for covariate, power in terms)
    normal_equations = aggregate(
        subject_stats,
        ["population"],
        products=f"array({', '.join(xtx_exprs)})",
        targets=f"array({', '.join(xty_exprs)})",
        n_samples="bigint(sum(time_0))",
        n_subjects="count(*)",
    )
    fits = {}
    for row in normal_equations.collect():
        gram = np.empty((len(terms), len(terms)), dtype=object)
        for (i, j), product in zip(_PAIRS, row.products, strict=True):
            gram[i, j] = gram[j, i] = Fraction(product)
        inverse = _exact_inverse(gram)
        if inverse is not None:
            solution = inverse @ [Fraction(target) for target in row.targets]
            fits[row.population] = _Fit(
                solution.astype(float),
                inverse.astype(float),
                row.n_samples,
                row.n_subjects,
            )
    return fits


def _exact_inverse(gram: np.ndarray) -> np.ndarray | None:
    """Invert a Gram matrix of fractions by Gauss-Jordan elimination, or return None if singular."""
    size = len(gram)
    augmented = np.hstack([gram, np.eye(size, dtype=int).astype(object)])
    for pivot in range(size):
        if augmented[pivot, pivot] == 0:
            return None
        pivot_row = augmented[pivot] / augmented[pivot, pivot]
        augmented -= np.outer(augmented[:, pivot], pivot_row)
        augmented[pivot] = pivot_row
    return augmented[:, size:]


def _clustered_variances(
    subject_stats: DataFrame, fits: dict[str, _Fit]
) -> dict[str, list[float]]:
    """Compute cluster-robust variances (summed squared subject influences) per population and term."""
    terms = list(_TERMS.values())

    def build_population_lookup(get_values: Callable[[_Fit], np.ndarray]) -> str:
        cases = (
            f"WHEN {literal(name)} THEN {array_literal(get_values(fit))}"
            for name, fit in fits.items()
        )
        return f"CASE population {' '.join(cases)} END"

    def build_residual_expr(power: int) -> str:
        fitted_terms = (
            f"coefficients[{i}] * {covariate} * double(time_{term_power + power})"
            for i, (covariate, term_power) in enumerate(terms)
        )
        return f"double(share_{power}) - ({' + '.join(fitted_terms)})"

    def build_influence_expr(term_index: int) -> str:
        return " + ".join(
            f"inverse[{term_index * len(terms) + i}] * {covariate} * residual_{power}"
            for i, (covariate, power) in enumerate(terms)
        )

    with_fits = extend(
        subject_stats,
        coefficients=build_population_lookup(lambda fit: fit.coefficients),
        inverse=build_population_lookup(lambda fit: fit.inverse.ravel()),
    )
    residuals = extend(
        with_fits, residual_0=build_residual_expr(0), residual_1=build_residual_expr(1)
    )
    variance_sql = ", ".join(
        f"sum(pow({build_influence_expr(i)}, 2))" for i in range(len(terms))
    )
    return dict(
        aggregate(
            residuals, ["population"], variances=f"array({variance_sql})"
        ).collect()
    )


def random_intercept_effects(
    frequencies: DataFrame, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Estimate the responder effect by maximum likelihood, with a random intercept per subject.

    The likelihood depends only on the subjects' moments grouped by arm and sample count. N samples
    allow fewer than sqrt(2 N) distinct counts, so each fit reads a small table.
    Estimates are null if an arm is empty or there is no within-subject variance.
    """
    subject_stats = aggregate(
        frequencies.where(f"ppm IS NOT NULL AND {is_in('population', populations)}"),
        ["population", "response", "subject"],
        size="count(*)",
        mean="avg(ppm)",
        within="var_pop(ppm) * count(*)",
    )
    classes = aggregate(
        subject_stats,
        ["population", "response", "size"],
        n="count(*)",
        mean="avg(mean)",
        between="var_pop(mean) * count(*)",
        within="sum(within)",
    )
    all_populations = population_rows(frequencies.sparkSession, populations)
    classes = classes.unionByName(all_populations, allowMissingColumns=True)
    return classes.groupBy("population").applyInPandas(
        _fit_random_intercept, _MIXED_SCHEMA
    )


def _fit_random_intercept(key: tuple, classes: pd.DataFrame) -> pd.DataFrame:
    classes = classes.dropna().sort_values(["response", "size"])
    size, n, mean, ss_between = (
        classes[["size", "n", "mean", "between"]].to_numpy(float).T
    )
    arm = (classes["response"] == "yes").to_numpy(int)
    ss_within = classes["within"].sum()
    n_samples = n @ size
    row_prefix = [*key, int(n.sum()), int(n_samples)]
    if len(set(arm)) < 2 or ss_within == 0:
        return pd.DataFrame([row_prefix + [np.nan] * 5])

    def fit_at_ratio(ratio: float) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the arm means, arm weights and residual variance for a given variance ratio."""
        weight = size / (1 + size * ratio)
        arm_weights = np.bincount(arm, weight * n)
        arm_means = np.bincount(arm, weight * n * mean) / arm_weights
        ss_residual = ss_within + weight @ (
            ss_between + n * (mean - arm_means[arm]) ** 2
        )
        return arm_means, arm_weights, ss_residual / n_samples

    def compute_deviance(ratio: float) -> float:
        return np.log(fit_at_ratio(ratio)[2]) + n @ np.log1p(size * ratio) / n_samples

    # The profiled deviance can have several local minima, so use a coarse-to-fine grid search.
    grid = np.concatenate([[0], np.logspace(-12, 24, 361)])
    for _ in range(8):
        best = int(np.argmin([compute_deviance(ratio) for ratio in grid]))
        ratio = grid[best]
        grid = np.linspace(
            grid[max(best - 1, 0)], grid[min(best + 1, len(grid) - 1)], 21
        )

    arm_means, arm_weights, variance = fit_at_ratio(ratio)
    intercept, responder_mean = arm_means / PPM_PER_PERCENT
    variance /= PPM_PER_PERCENT**2
    effect = responder_mean - intercept
    std_error = np.sqrt(variance * (1 / arm_weights).sum())
    return pd.DataFrame(
        [[*row_prefix, intercept, effect, std_error, ratio * variance, variance]]
    )
