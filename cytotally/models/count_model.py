"""Differential abundance from raw counts, with a negative binomial mixed model.

For each population, a sample's count has the mean

    total_count * exp(intercept + responder + time + responder_time + project + subject)

and the variance ``mean + dispersion * mean ** 2``, where project and subject are normally
distributed random effects. The model is fitted by penalized quasi-likelihood (Breslow and Clayton,
1993). Each pass evaluates every sample at its own time and aggregates by subject; eliminates the
subject effects and aggregates by project; then eliminates the project effects and aggregates by
population. Only the population aggregates are collected to the driver. The random effects stay in
DataFrames and are updated for the latest step during the next pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row

from cytotally.errors import NotConverged
from cytotally.functions.distributions import normal_two_sided
from cytotally.functions.sql import aggregate, array_literal, extend, position_in
from cytotally.operators.skew import skew_aware_join
from cytotally.schema import POPULATIONS, TIME
from cytotally.sources.scratch import as_table
from cytotally.sources.tables import small_table

# Maps each fixed effect to the exponents of the responder indicator and time in its covariate.
TERMS = {
    "intercept": (0, 0),
    "responder": (1, 0),
    "time": (0, 1),
    "responder_time": (1, 1),
}

_MIN_VARIANCE = 1e-10

# A fit has converged when every parameter changes by less than this fraction of its standard error.
_CONVERGENCE_TOLERANCE = 0.05

_PROJECT_KEYS = ["population_no", "project_id"]
_SUBJECT_KEYS = [*_PROJECT_KEYS, "subject", "responder"]
_TERM_INDICES = range(len(TERMS))

# Each subject's contribution to the score (for_*) and information (about_*) of the subject variance
# and the dispersion; their dependence on the project effect (on_*); and the squared standardized
# distance of the subject effect from its optimum (unrest).
_SUBJECT_SUMS = {
    "for_subjects": "pow(pull_0 - own_step * weight_0, 2) - kept * weight_0",
    "for_dispersion": (
        "pull_squares - 2 * own_step * pull_weights - weight_0"
        " + (own_step * own_step + leeway) * weight_squares"
    ),
    "about_subjects": "pow(kept * weight_0, 2)",
    "about_both": "kept * kept * weight_squares",
    "about_dispersion": (
        "weight_squares - 2 * leeway * weight_cubes + pow(leeway * weight_squares, 2)"
    ),
    "on_for_subjects": "kept * weight_0 * (pull_0 - own_step * weight_0)",
    "on_for_dispersion": "kept * (pull_weights - own_step * weight_squares)",
    "on_about_subjects": "pow(kept * weight_0, 3)",
    "on_about_both": "pow(kept, 3) * weight_0 * weight_squares",
    "on_about_dispersion": "kept * kept * (weight_cubes - leeway * pow(weight_squares, 2))",
    "unrest": "own_step * own_step / leeway",
}

_SCHEMA = (
    "population string, term string, log_ratio double, std_error double, subject_variance double, "
    "dispersion double, project_variance double, n_samples bigint, n_subjects bigint, "
    "n_projects bigint, converged boolean"
)


@dataclass
class _Fit:
    """Current parameter estimates for one population, with time centred on its rounded mean."""

    sizes: Row
    coefficients: np.ndarray
    step: np.ndarray = field(default_factory=lambda: np.zeros(len(TERMS)))
    covariance: np.ndarray | None = None
    # Subject variance, dispersion and project variance; ``moves`` holds the last update to each.
    variances: np.ndarray = field(default_factory=lambda: np.full(3, 0.05))
    moves: np.ndarray = field(default_factory=lambda: np.zeros(3))
    converged: bool = False


def differential_abundance(
    view: DataFrame, populations: Sequence[str] = POPULATIONS, max_passes: int = 100
) -> DataFrame:
    """Estimate the ``log_ratio``, ``ratio`` and Wald p-value for each population and term.

    ``responder`` compares the arms at time 0 and ``responder_time`` their trends per unit of time.
    Estimates are null for a term that is collinear with earlier ones. Populations with no cells are
    omitted. Raises ``NotConverged`` unless every population converges within ``max_passes``.
    """
    samples = as_table(
        extend(
            view.where("total_count > 0 AND response IS NOT NULL"),
            population_no=f"int({position_in('population', populations)}) - 1",
            responder="int(response = 'yes')",
        )
        .where("population_no >= 0")
        .selectExpr(
            *_SUBJECT_KEYS,
            f"{TIME} AS time",
            "double(count)",
            "double(total_count) AS total",
        )
    )
    time_centre, time_span = samples.selectExpr(
        "rint(avg(time))", "double(max(time)) - min(time)"
    ).first()
    samples = extend(samples, time=f"time - {time_centre or 0}D")
    subjects, projects, fits = _initialize_fits(samples)
    for _ in range(max_passes):
        active_fits = {
            population_no: fit
            for population_no, fit in fits.items()
            if not fit.converged
        }
        if not active_fits:
            break
        subjects = as_table(
            _aggregate_subjects(samples, subjects, projects, active_fits)
        )
        projects = as_table(_aggregate_projects(subjects, active_fits))
        for sums in _aggregate_populations(projects).collect():
            _update_fit(active_fits[sums.population_no], sums, time_span)
    if not all(fit.converged for fit in fits.values()):
        raise NotConverged(f"The count model did not converge in {max_passes} passes.")

    rows = []
    for population_no, fit in sorted(fits.items()):
        to_time_zero = np.eye(len(TERMS)) - time_centre * np.eye(len(TERMS), k=2)
        log_ratios = to_time_zero @ fit.coefficients
        std_errors = np.sqrt(np.diag(to_time_zero @ fit.covariance @ to_time_zero.T))
        sizes = fit.sizes.n_samples, fit.sizes.n_subjects, fit.sizes.n_projects
        for i, term in enumerate(TERMS):
            is_estimable = fit.covariance[i, i] > 0
            estimate = (log_ratios[i], std_errors[i]) if is_estimable else (None, None)
            rows.append(
                (
                    populations[population_no],
                    term,
                    *estimate,
                    *fit.variances,
                    *sizes,
                    True,
                )
            )
    estimates = small_table(view.sparkSession, rows, _SCHEMA)
    return estimates.selectExpr(
        *estimates.columns[:4],
        "exp(log_ratio) AS ratio",
        f"{normal_two_sided('try_divide(log_ratio, std_error)')} AS p_value",
        *estimates.columns[4:],
    )


def _initialize_fits(
    samples: DataFrame,
) -> tuple[DataFrame, DataFrame, dict[int, _Fit]]:
    """Initialize each subject's ``level`` to its pooled log share and project effects to zero."""
    subjects = aggregate(
        samples,
        _SUBJECT_KEYS,
        n_samples="count(*)",
        has_cells="sum(count) > 0",
        level="ln((sum(count) + 0.5) / (sum(total) + 1))",
        **dict.fromkeys(["own_step", "leeway", "weight_0", "weight_1"], "0D"),
    )
    subjects = as_table(subjects)
    zero_cols = ["project_term", "project_pull", "project_leeway"]
    zero_cols += [f"information_0_{term}" for term in _TERM_INDICES]
    projects = as_table(
        extend(
            subjects.select(*_PROJECT_KEYS).distinct(), **dict.fromkeys(zero_cols, "0D")
        )
    )
    sizes = aggregate(
        subjects,
        ["population_no"],
        n_samples="sum(n_samples)",
        n_subjects="count(*)",
        n_projects="count(DISTINCT project_id)",
        level="round(avg(level), 3)",
        has_cells="any(has_cells)",
    ).where("has_cells")
    fits = {
        row.population_no: _Fit(row, np.array([row.level, 0, 0, 0]))
        for row in sizes.collect()
    }
    return subjects, projects, fits


def _parameter_exprs(fits: dict[int, _Fit], attribute: str) -> list[str]:
    """Build a SQL lookup by ``population_no`` for each element of the vector ``attribute``."""
    lookup = np.zeros(
        (max(fits) + 1, len(getattr(next(iter(fits.values())), attribute)))
    )
    lookup[list(fits)] = [getattr(fit, attribute) for fit in fits.values()]
    return [f"{array_literal(column)}[population_no]" for column in lookup.T]


def _aggregate_subjects(
    samples: DataFrame, subjects: DataFrame, projects: DataFrame, fits: dict[int, _Fit]
) -> DataFrame:
    """Update the random effects for the last step, reweight the samples and aggregate by subject.

    A subject's ``level`` is its fitted log share at centred time 0, including fixed effects.
    """
    step = _parameter_exprs(fits, "step")
    coefficient = _parameter_exprs(fits, "coefficients")
    subject_variance, dispersion, _ = _parameter_exprs(fits, "variances")
    score_adjustment = " + ".join(
        f"information_0_{term} * {step[term]}" for term in _TERM_INDICES
    )
    project_steps = projects.where(
        f"array_contains({array_literal(fits)}, population_no)"
    ).selectExpr(
        *_PROJECT_KEYS,
        "project_term",
        f"project_leeway * (project_pull - ({score_adjustment})) AS project_step",
    )
    subject_state = subjects.select(
        *_SUBJECT_KEYS, "level", "own_step", "leeway", "weight_0", "weight_1"
    )
    joined = skew_aware_join(
        samples, subject_state, _SUBJECT_KEYS, spread_by="time, count, total"
    )
    joined = skew_aware_join(
        joined, project_steps, _PROJECT_KEYS, "subject, time, count", keys_from=samples
    )
    intercept_step = f"({step[0]} + responder * {step[1]} + project_step)"
    slope_step = f"({step[2]} + responder * {step[3]})"
    level_step = f"own_step + {intercept_step} - leeway * (weight_0 * {intercept_step} + weight_1 * {slope_step})"
    updated = extend(
        joined,
        level=f"level + greatest(-1, least(1, {level_step}))",
        project_term="project_term + project_step",
    )
    log_share = f"level + time * ({coefficient[2]} + responder * {coefficient[3]})"
    weighted = extend(
        extend(updated, mean=f"total * exp(greatest(-40, least(40, {log_share})))"),
        weight=f"mean / (1 + {dispersion} * mean)",
        pull=f"(count - mean) / (1 + {dispersion} * mean)",
    )
    sums = aggregate(
        weighted,
        [*_SUBJECT_KEYS, "level", "project_term"],
        **{
            f"weight_{power}": f"sum(weight * pow(time, {power}))" for power in range(3)
        },
        **{f"pull_{power}": f"sum(pull * pow(time, {power}))" for power in range(2)},
        weight_squares="sum(weight * weight)",
        weight_cubes="sum(weight * weight * weight)",
        pull_squares="sum(pull * pull)",
        pull_weights="sum(pull * weight)",
    )
    subject_effect = (
        f"(level - {coefficient[0]} - responder * {coefficient[1]} - project_term)"
    )
    return extend(
        extend(sums, leeway=f"1 / (weight_0 + 1 / {subject_variance})"),
        kept=f"leeway / {subject_variance}",
        own_step=f"leeway * (pull_0 - {subject_effect} / {subject_variance})",
    )


def _aggregate_projects(subjects: DataFrame, fits: dict[int, _Fit]) -> DataFrame:
    """Sum the fixed-effect information and score by project, eliminating the subject effects."""
    exprs = dict(_SUBJECT_SUMS)
    for i, (arm, power) in enumerate(TERMS.values()):
        exprs[f"score_{i}"] = (
            f"pow(responder, {arm}) * (pull_{power} - own_step * weight_{power})"
        )
        for j, (other_arm, other_power) in list(enumerate(TERMS.values()))[i:]:
            adjusted_weight = (
                "weight_2 - leeway * pow(weight_1, 2)"
                if power
                else f"kept * weight_{other_power}"
            )
            exprs[f"information_{i}_{j}"] = (
                f"pow(responder, {arm + other_arm}) * ({adjusted_weight})"
            )
    aggregations = {name: f"sum({expr})" for name, expr in exprs.items()}
    project_variance = _parameter_exprs(fits, "variances")[2]
    # Within a project, the project effect has the same covariate as the intercept.
    return extend(
        aggregate(subjects, [*_PROJECT_KEYS, "project_term"], **aggregations),
        project_leeway=f"1 / (information_0_0 + 1 / {project_variance})",
        project_kept=f"1 / (information_0_0 * {project_variance} + 1)",
        project_pull=f"score_0 - project_term / {project_variance}",
    )


def _aggregate_populations(projects: DataFrame) -> DataFrame:
    """Sum the information and score by population, eliminating the project effects.

    ``products`` holds the cross-products needed to update the project variance.
    """
    cross_info = [f"information_0_{term}" for term in _TERM_INDICES]
    factors = ["(score_0 + information_0_0 * project_term)", *cross_info]
    step = "project_leeway * project_pull"
    loadings = {"subjects": "about_subjects", "dispersion": "about_both"}
    loading_products = {
        name: f"pow({loading}, 2)" for name, loading in loadings.items()
    }
    loading_products["both"] = " * ".join(loadings.values())
    variance_info = {
        name: f"about_{name} + project_leeway * (project_leeway * {expr} - 2 * on_about_{name})"
        for name, expr in loading_products.items()
    }
    project_variance_info = [
        f"pow(project_kept, 2) * {loading}"
        for loading in (*loadings.values(), "pow(information_0_0, 2)")
    ]
    arrays = {
        "variance_score": [
            f"for_{name} - 2 * {step} * on_for_{name} + (pow({step}, 2) + project_leeway) * {loading}"
            for name, loading in loadings.items()
        ],
        "variance_information": [
            *(
                variance_info["subjects"],
                variance_info["both"],
                project_variance_info[0],
            ),
            *(
                variance_info["both"],
                variance_info["dispersion"],
                project_variance_info[1],
            ),
            *project_variance_info,
        ],
        "score": [
            f"score_{i} - project_leeway * {cross_info[i]} * project_pull"
            for i in _TERM_INDICES
        ],
        "information": [
            f"information_{i}_{j} - project_leeway * {cross_info[i]} * {cross_info[j]}"
            for i, j in map(sorted, product(_TERM_INDICES, repeat=2))
        ],
        "products": [
            f"pow(project_kept, 2) * {a} * {b}"
            for a, b in map(sorted, product(factors, repeat=2))
        ],
    }
    return aggregate(
        projects,
        ["population_no"],
        unrest="sum(unrest)",
        **{
            name: f"array({', '.join(f'sum({x})' for x in xs)})"
            for name, xs in arrays.items()
        },
    )


def _newton_step(
    information: np.ndarray, score: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Newton step and the covariance of the parameters.

    Both are zero for a parameter that is a linear combination of earlier ones.
    """
    scale = np.sqrt(np.maximum(np.diag(information), np.finfo(float).tiny))
    correlation = information / scale / scale[:, None]
    estimable: list[int] = []
    for i in range(len(information)):
        candidate = [*estimable, i]
        if np.linalg.eigvalsh(correlation[np.ix_(candidate, candidate)])[0] > 1e-9:
            estimable = candidate
    covariance = np.zeros_like(information)
    covariance[np.ix_(estimable, estimable)] = np.linalg.inv(
        information[np.ix_(estimable, estimable)]
    )
    return covariance @ score, covariance


def _update_fit(fit: _Fit, sums: Row, time_span: float) -> None:
    """Apply a Fisher scoring step to the fixed effects and variances, and check convergence."""
    n_terms = len(TERMS)
    step, fit.covariance = _newton_step(
        np.reshape(sums.information, (n_terms, n_terms)), sums.score
    )
    fit.step = step / max(1, np.abs(step[2:]).max() * time_span / 4)
    fit.coefficients += fit.step

    products = np.reshape(sums.products, (n_terms + 1, n_terms + 1))
    residual = np.r_[1, -step]
    trace_term = sums.information[0] - np.sum(products[1:, 1:] * fit.covariance)
    score = np.append(sums.variance_score, residual @ products @ residual - trace_term)
    information = np.reshape(sums.variance_information, (len(score), len(score)))
    variance_step = _bounded_step(fit.variances, information, score)
    standardized_steps = [
        *np.abs(step[step != 0]) / np.sqrt(np.diag(fit.covariance)[step != 0]),
        *np.abs(variance_step) * np.sqrt(np.abs(np.diag(information)) / 2),
        np.sqrt(sums.unrest / fit.sizes.n_subjects),
    ]
    fit.converged = bool(np.max(standardized_steps) < _CONVERGENCE_TOLERANCE)
    # A step that undoes more than half of the previous one indicates an overshoot, so halve it.
    fit.moves = np.where(
        -2 * variance_step * fit.moves > fit.moves**2, variance_step / 2, variance_step
    )
    fit.variances += fit.moves


def _bounded_step(
    variances: np.ndarray, information: np.ndarray, score: np.ndarray
) -> np.ndarray:
    """Compute the scoring step by coordinate descent, changing no variance more than tenfold."""
    min_step = np.maximum(variances / 10, _MIN_VARIANCE) - variances
    max_step = 9 * variances
    step = np.zeros(len(variances))
    for i in np.tile(np.flatnonzero(np.diag(information) > 0), 200):
        delta = (score[i] - information[i] @ step) / information[i, i]
        step[i] = min(max(step[i] + delta, min_step[i]), max_step[i])
    return step
