"""Sensitivity of the responder comparison to dropout, using multiple imputation.

A subject's shares at a visit are modelled as its arm's mean trajectory plus a subject random effect
plus noise. The last two are normally distributed, and visits are assumed missing at random. For
each imputation, the model is fitted by EM to a Bayesian bootstrap of the subjects with a known
response, using sufficient statistics grouped by number of attended visits. Spark tasks then impute
every missing response and visit, the rank test is repeated, and Rubin's rules pool the results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cytotally.errors import NotConverged
from cytotally.functions.distributions import normal_two_sided
from cytotally.functions.numbers import PPM_PER_PERCENT, ppm_to_percent
from cytotally.functions.sql import aggregate, array_literal, extend, literal, quoted
from cytotally.models.features import sum_over_batches
from cytotally.operators.comparison import ALPHA, population_rows
from cytotally.operators.frequencies import as_shares
from cytotally.operators.rank_tests import (
    arm_histogram,
    mann_whitney,
    with_empty_groups,
)
from cytotally.operators.visits import assign_visits, missed_visits
from cytotally.schema import POPULATIONS, TIME
from cytotally.session import shuffle_partitions
from cytotally.sources.scratch import checkpoint

# The imputation number reserved for the observed data.
_OBSERVED = 0

# Each fit is regularized by a diagonal covariance prior with the weight of this many subjects, and
# by a small smoothing penalty on adjacent knots, which determines those where an arm has no data.
_PRIOR_SUBJECTS = 1.0
_SMOOTHING = 1e-4


class _Model(NamedTuple):
    """A fitted imputation model.

    In the basis ``axes``, the noise has variance 1 and the subject effect has variance ``lasting``.
    """

    response_rate: float
    axes: np.ndarray
    lasting: np.ndarray
    courses: np.ndarray


class _SubjectBatch:
    """A batch of subjects as NumPy arrays.

    ``owner`` (the subject index), knot ``weights`` and ``shares`` have one row per attended visit.
    """

    def __init__(self, batch: pa.RecordBatch, knots: Sequence[int]):
        self.keys = batch["key"].to_numpy()
        self.responder = batch["responder"].to_numpy(zero_copy_only=False)
        self.owner = batch["attended"].value_parent_indices().to_numpy()
        times, shares = batch["attended"].flatten().flatten()
        self.weights = _knot_weights(times, knots)
        # Drop the last share, since the others determine it.
        self.shares = shares.flatten().to_numpy().reshape(len(times), -1)[:, :-1]
        self.n_attended = np.bincount(self.owner)[:, None]
        self.n_missed = batch["missed"].value_lengths().to_numpy()[:, None]
        self.mean_weights = self._totals(self.owner, self.weights) / self.n_attended
        self.mean_shares = self._totals(self.owner, self.shares) / self.n_attended
        self.missed_weights = self._totals(
            batch["missed"].value_parent_indices().to_numpy(),
            _knot_weights(batch["missed"].flatten(), knots),
        )

    def _totals(self, subject_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        totals = np.zeros((len(self.keys), values.shape[1]))
        np.add.at(totals, subject_indices, values)
        return totals


def _knot_weights(times: pa.Array, knots: Sequence[int]) -> np.ndarray:
    return np.column_stack(
        [np.interp(times, knots, unit) for unit in np.eye(len(knots))]
    )


def compare_with_imputation(
    complete_samples: DataFrame,
    schedules: DataFrame,
    n_imputations: int = 20,
    alpha: float = ALPHA,
    seed: int = 0,
    populations: Sequence[str] = POPULATIONS,
    max_steps: int = 20_000,
) -> DataFrame:
    """Compare the arms' mean shares over all planned visits, with and without imputation.

    Each sample is assigned to the visit in its project's schedule whose window contains it. Samples
    outside every window are counted in ``n_samples_unused``, and a subject is included if it has at
    least one assigned sample. ``superiority`` is the probability that a responder's mean exceeds a
    non-responder's. ``missing_information`` is the fraction of the pooled variance due to missing
    data, and ``conclusion_changed`` indicates whether imputation moves the p-value across
    ``alpha``. Raises ``NotConverged`` if a fit needs more than ``max_steps``.
    """
    columns = [
        "sample",
        "subject",
        "project_id",
        "response",
        TIME,
        *map(quoted, populations),
    ]
    shares = as_shares(complete_samples, populations).select(columns)
    samples = checkpoint(assign_visits(shares, schedules))
    assigned = samples.where("planned_time IS NOT NULL")
    subjects = checkpoint(_visits_by_subject(samples, seed, populations))
    summary = aggregate(
        subjects,
        [],
        n_subjects="count(*)",
        n_unassessed="count_if(responder IS NULL)",
        n_missed_visits="coalesce(sum(size(missed)), 0)",
        n_samples_used="coalesce(sum(n_samples), 0)",
        n_samples_unused=f"{samples.count()} - coalesce(sum(n_samples), 0)",
        most_visits="max(size(attended))",
        both_arms="min(responder) < max(responder)",
    ).first()
    # Each arm's trajectory is piecewise linear, with a knot at every planned time that has data.
    knots = sorted(
        visit.planned_time
        for visit in assigned.select("planned_time").distinct().collect()
    )

    models = []
    if summary.both_arms:
        replicates = _bootstrap_sums(
            subjects, knots, len(populations), summary.most_visits, n_imputations
        )
        models = [
            _expectation_maximization(sums, len(knots), max_steps)
            for sums in replicates
        ]
    # Each subject expands to about a hundred rows, so size partitions by output rather than input.
    spark = complete_samples.sparkSession
    n_partitions = min(summary.n_subjects // 1_000 + 1, shuffle_partitions(spark))
    repartitioned = subjects.repartition(n_partitions, "key")
    imputed = extend(
        _impute_subjects(repartitioned, models, knots),
        population=f"{array_literal(populations)}[place]",
    )
    groups = extend(population_rows(spark, populations), imputation=f"{_OBSERVED}L")
    histogram = arm_histogram(
        imputed, groups.columns, "responder", labels=(True, False)
    )
    tests = mann_whitney(with_empty_groups(histogram, groups), groups.columns)
    pooled = _pool_imputations(tests, n_imputations)
    threshold = literal(alpha)
    return pooled.selectExpr(
        "population",
        *(
            f"{summary[name]}L AS {name}"
            for name in summary.asDict()
            if name.startswith("n_")
        ),
        f"{len(models)}L AS n_imputations",
        *pooled.columns[1:],
        f"(observed_p_value < {threshold}) != (pooled_p_value < {threshold}) AS conclusion_changed",
    )


def _visits_by_subject(
    samples: DataFrame, seed: int, populations: Sequence[str]
) -> DataFrame:
    """Return each subject's mean shares per ``attended`` visit and its ``missed`` visit times."""
    shares = ", ".join(ppm_to_percent(f"avg({quoted(name)})") for name in populations)
    visits = aggregate(
        samples.where("planned_time IS NOT NULL"),
        ["subject", "response", "planned_time"],
        n_samples="count(*)",
        shares=f"array({shares})",
    )
    attended = aggregate(
        visits,
        ["subject", "response"],
        n_samples="sum(n_samples)",
        attended="sort_array(collect_list(struct(planned_time, shares)))",
    )
    missed = aggregate(
        missed_visits(samples, "subject"),
        ["subject"],
        missed="collect_list(planned_time)",
    )
    return attended.join(missed, "subject", "left").selectExpr(
        f"xxhash64({seed}L, subject) AS key",
        "double(response = 'yes') AS responder",
        "n_samples",
        "attended",
        "coalesce(sort_array(missed), array()) AS missed",
    )


def _pool_imputations(tests: DataFrame, n_imputations: int) -> DataFrame:
    """Pool superiority across imputations by Rubin's rules, alongside the observed result."""
    superiority = "try_divide(u_statistic, n_pairs)"
    imputed_filter = f"FILTER (WHERE imputation != {_OBSERVED})"
    observed_filter = f"FILTER (WHERE imputation = {_OBSERVED})"
    between_var = (
        f"{literal(1 + 1 / n_imputations)} * var_samp({superiority}) {imputed_filter}"
    )
    total_var = f"({between_var} + avg(try_divide(u_variance, n_pairs * n_pairs)) {imputed_filter})"
    pooled = aggregate(
        tests,
        ["population"],
        observed_superiority=f"max({superiority}) {observed_filter}",
        observed_p_value=f"max(p_value) {observed_filter}",
        pooled_superiority=f"avg({superiority}) {imputed_filter}",
        pooled_std_error=f"sqrt({total_var})",
        missing_information=f"try_divide({between_var}, {total_var})",
    )
    # Wallace's (1959) normal approximation to a t statistic with Rubin's degrees of freedom.
    dof = f"({n_imputations - 1} / greatest(pow(missing_information, 2), 1e-12))"
    t_squared = "pow(try_divide(pooled_superiority - 0.5D, pooled_std_error), 2)"
    z = f"(8 * {dof} + 1) / (8 * {dof} + 3) * sqrt({dof} * log1p({t_squared} / {dof}))"
    return extend(extend(pooled, z=z), pooled_p_value=normal_two_sided("z")).drop("z")


def _uniforms(keys: np.ndarray, stream: int, n_draws: int) -> np.ndarray:
    """Generate ``n_draws`` uniform values per key with SplitMix64, independent of partitioning."""
    counters = np.arange(n_draws, dtype=np.uint64) + np.uint64(stream << 32)
    state = keys.view(np.uint64)[:, None] + counters * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (((state ^ (state >> np.uint64(31))) >> np.uint64(12)) + 0.5) / 2.0**52


def _bootstrap_sums(
    subjects: DataFrame,
    knots: Sequence[int],
    n_shares: int,
    max_visits: int,
    n_imputations: int,
) -> np.ndarray:
    """Compute bootstrap-weighted cross-products of (per-arm knot weights, shares) per imputation.

    Entry 0 holds the cross-products of the visits centred on their subject's mean. Entry ``n``
    holds those of the subject means, for subjects that attended ``n`` visits.
    """
    n_cols = 2 * len(knots) + n_shares - 1
    shape = (n_imputations, max_visits + 1, n_cols, n_cols)

    def compute_cross_products(batch: pa.RecordBatch) -> np.ndarray:
        data = _SubjectBatch(batch, knots)

        def build_rows(
            arm: np.ndarray, weights: np.ndarray, shares: np.ndarray
        ) -> np.ndarray:
            return np.hstack(
                [weights * (1 - arm[:, None]), weights * arm[:, None], shares]
            )

        means = build_rows(data.responder, data.mean_weights, data.mean_shares)
        centred = (
            build_rows(data.responder[data.owner], data.weights, data.shares)
            - means[data.owner]
        )
        rows = np.vstack([centred, means])
        entries = np.r_[np.zeros_like(data.owner), data.n_attended[:, 0]]
        draws = -np.log(_uniforms(data.keys, _OBSERVED, n_imputations))
        draws, sums = np.vstack([draws[data.owner], draws]), np.zeros(shape)
        for entry in np.unique(entries):
            selected = rows[entries == entry]
            sums[:, entry] = [
                (selected.T * draw) @ selected for draw in draws[entries == entry].T
            ]
        return sums

    return sum_over_batches(
        subjects.where("responder IS NOT NULL"), compute_cross_products, shape
    )


def _expectation_maximization(sums: np.ndarray, n_knots: int, max_steps: int) -> _Model:
    """Alternate least squares for the trajectories with an EM step for the two covariances."""
    n_coefs = 2 * n_knots
    visits = np.arange(len(sums))[:, None]
    # Knot weights sum to 1, so their cross-products sum to the subjects' total bootstrap weight.
    n_subjects = sums[:, :n_coefs, :n_coefs].sum(axis=(1, 2)) * (visits[:, 0] > 0)
    n_visits = n_subjects @ visits[:, 0]
    moments = np.tensordot(np.maximum(visits[:, 0], 1), sums, 1) / n_visits
    variances = (
        np.diag(moments)[n_coefs:] - moments[:n_coefs, n_coefs:].sum(axis=0) ** 2
    )
    prior = np.diag(np.maximum(variances, 1e-6) / 2)
    differences = np.kron(np.eye(2), np.diff(np.eye(n_knots), axis=0))

    noise_cov = subject_cov = prior
    for _ in range(max_steps):
        whitening = np.linalg.inv(np.linalg.cholesky(noise_cov)).T
        subject_var, rotation = np.linalg.eigh(whitening.T @ subject_cov @ whitening)
        axes = whitening @ rotation
        shrinkage = 1 / (1 + visits * subject_var)
        products = np.tensordot(
            (np.maximum(visits, 1) * shrinkage).T, sums[:, :n_coefs], 1
        )
        gram = products[..., :n_coefs] + _SMOOTHING * differences.T @ differences
        trajectories = np.linalg.solve(
            gram, products[..., n_coefs:] @ axes.T[..., None]
        )[..., 0].T

        residual = np.vstack([-trajectories, axes])
        scatter = residual.T @ sums @ residual
        posterior_var = n_subjects[:, None] * subject_var * shrinkage
        subject_scatter = np.einsum(
            "ni,nij,nj->ij", 1 - shrinkage, scatter, 1 - shrinkage
        ) + np.diag(posterior_var.sum(axis=0))
        noise_scatter = np.einsum(
            "ni,nij,nj->ij", np.maximum(visits, 1) * shrinkage, scatter, shrinkage
        )
        noise_scatter += np.diag((visits * posterior_var).sum(axis=0))
        inverse_axes, previous_covs = np.linalg.inv(axes), np.stack(
            [subject_cov, noise_cov]
        )
        subject_cov, noise_cov = (
            (inverse_axes.T @ total @ inverse_axes + _PRIOR_SUBJECTS * prior)
            / (n + _PRIOR_SUBJECTS)
            for total, n in (
                (subject_scatter, n_subjects.sum()),
                (noise_scatter, n_visits),
            )
        )
        if np.abs(previous_covs - [subject_cov, noise_cov]).max() < 1e-5 * prior.max():
            response_rate = (
                sums[1:, n_knots:n_coefs, n_knots:n_coefs].sum() / n_subjects.sum()
            )
            return _Model(
                response_rate, axes, subject_var, trajectories.reshape(2, n_knots, -1)
            )
    raise NotConverged(f"An imputation model did not converge in {max_steps} steps.")


def _draw_imputation(
    model: _Model, subjects: _SubjectBatch, imputation: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return responses and mean shares over all planned visits, imputing any missing values."""
    n_attended = subjects.n_attended
    n_missed = subjects.n_missed
    uniforms = _uniforms(subjects.keys, imputation, 1 + 2 * len(model.lasting))
    shrinkage = 1 / (1 + n_attended * model.lasting)
    residuals = subjects.shares @ model.axes - subjects.weights @ model.courses
    mean_residuals = (
        subjects.mean_shares @ model.axes - subjects.mean_weights @ model.courses
    )
    deviance = np.array(
        [np.bincount(subjects.owner, (r**2).sum(axis=1)) for r in residuals]
    )
    deviance -= (n_attended * (1 - shrinkage) * mean_residuals**2).sum(axis=2)
    log_odds = (
        np.log(model.response_rate / (1 - model.response_rate))
        + (deviance[0] - deviance[1]) / 2
    )
    sampled_arm = uniforms[:, 0] < np.exp(-np.logaddexp(0, -log_odds))
    arm = np.where(
        np.isnan(subjects.responder), sampled_arm, subjects.responder
    ).astype(int)

    expected = (
        subjects.missed_weights @ model.courses
        + n_missed * (1 - shrinkage) * mean_residuals
    )
    radius, angle = np.split(uniforms[:, 1:], 2, axis=1)
    normal = np.sqrt(-2 * np.log(radius)) * np.cos(2 * np.pi * angle)
    std_dev = np.sqrt(n_missed + n_missed**2 * model.lasting * shrinkage)
    imputed_sum = (
        expected[arm, np.arange(len(arm))] + std_dev * normal
    ) @ np.linalg.inv(model.axes)
    return arm, (n_attended * subjects.mean_shares + imputed_sum) / (
        n_attended + n_missed
    )


def _impute_subjects(
    subjects: DataFrame, models: list[_Model], knots: Sequence[int]
) -> DataFrame:
    """Return each subject's response and mean shares, as observed and for every imputation."""

    def build_batch(
        imputation: int, responder: np.ndarray, shares: np.ndarray
    ) -> pa.RecordBatch:
        means = np.column_stack([shares, 100 - shares.sum(axis=1)])
        return pa.record_batch(
            {
                "imputation": np.full(means.size, imputation),
                "responder": np.repeat(responder == 1, means.shape[1]),
                "place": np.tile(np.arange(means.shape[1], dtype=np.int32), len(means)),
                "ppm": np.rint(np.clip(means, 0, 100).ravel() * PPM_PER_PERCENT).astype(
                    np.int64
                ),
            }
        )

    def impute_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data in (_SubjectBatch(batch, knots) for batch in batches):
            has_response = ~np.isnan(data.responder)
            yield build_batch(
                _OBSERVED, data.responder[has_response], data.mean_shares[has_response]
            )
            for imputation, model in enumerate(models, start=1):
                yield build_batch(
                    imputation, *_draw_imputation(model, data, imputation)
                )

    return subjects.mapInArrow(
        impute_partition, "imputation bigint, responder boolean, place int, ppm bigint"
    )
