"""Bootstrap intervals and permutation tests over subjects.

Subjects are hashed into buckets, and one task computes a bucket's partial sums for all replicates.
Each replicate's draws are randomly allocated by recursively bisecting the buckets, using seeds
shared by all tasks. The replicates are therefore exact resamples of the whole stratum, rows are not
duplicated per replicate, and task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cytotally.functions.numbers import PPM_PER_PERCENT
from cytotally.functions.sql import aggregate, extend, quoted
from cytotally.schema import POPULATIONS, RESPONSES
from cytotally.session import shuffle_partitions
from cytotally.sources.scratch import checkpoint
from cytotally.sources.tables import small_table

_SUBJECTS_PER_BUCKET = 2_048


def bootstrap_difference(
    frequencies: DataFrame,
    n_replicates: int = 1_000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Estimate the responder minus non-responder mean, with a bootstrap percentile interval.

    Each arm's mean is the mean of its subject means, and whole subjects are resampled within each
    arm. Populations without values in both arms are omitted.
    """
    keys = ["population", "response"]
    observations = frequencies.where("ppm IS NOT NULL AND response IS NOT NULL")
    subject_means = aggregate(observations, [*keys, "subject"], value="avg(ppm)")
    subjects = checkpoint(
        extend(subject_means, stratum="response || ':' || population")
    )
    arm_stats = aggregate(
        subjects, ["stratum", *keys], n="count(*)", mean=_deterministic_mean("value")
    )
    arms = {(arm.population, arm.response): arm for arm in arm_stats.collect()}
    n_draws = {arm.stratum: arm.n for arm in arms.values()}
    sums = replicate_sums(
        subjects, ["value"], n_draws, n_replicates, replace=True, seed=seed
    )

    tail = (1 - confidence) / 2
    rows = []
    for population in sorted({population for population, _ in arms}):
        yes_arm, no_arm = (arms.get((population, response)) for response in RESPONSES)
        if yes_arm and no_arm:
            differences = (
                sums[yes_arm.stratum] / yes_arm.n - sums[no_arm.stratum] / no_arm.n
            )
            estimates = np.array(
                [
                    yes_arm.mean - no_arm.mean,
                    *np.quantile(differences, [tail, 1 - tail]),
                ]
            )
            rows.append((population, yes_arm.n, no_arm.n, *estimates / PPM_PER_PERCENT))
    return small_table(
        frequencies.sparkSession,
        rows,
        "population string, n_responders bigint, n_non_responders bigint, "
        "difference double, ci_low double, ci_high double",
    )


def permutation_test(
    profiles: DataFrame,
    n_replicates: int = 2_000,
    seed: int = 0,
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Test the standardized difference in arm means by permuting response labels across subjects.

    All populations share the same permutations, and ``p_adjusted`` uses the maximum statistic
    across populations (Westfall-Young). The result is empty if either arm is empty.
    """
    subjects = checkpoint(
        extend(profiles.where("response IS NOT NULL"), stratum="'all'")
    )

    def map_populations(build_expr: Callable[[str], str]) -> str:
        return f"array({', '.join(build_expr(quoted(name)) for name in populations)})"

    n, n_yes, *moments = aggregate(
        subjects,
        [],
        n="count(*)",
        n_yes="count_if(response = 'yes')",
        means=map_populations(_deterministic_mean),
        yes_means=map_populations(
            lambda x: _deterministic_mean(f"if(response = 'yes', {x}, NULL)")
        ),
        precisions=map_populations(
            lambda x: f"if(min({x}) < max({x}), try_divide(1, stddev({x})), 0)"
        ),
    ).first()

    rows = []
    if 0 < n_yes < n:
        means, yes_means, inverse_stddevs = np.array(moments)
        sums = replicate_sums(
            subjects, populations, {"all": n_yes}, n_replicates, False, seed
        )
        scale = inverse_stddevs * n / (n - n_yes)
        observed = np.abs(yes_means - means) * scale
        permuted = np.abs(sums["all"] / n_yes - means) * scale

        def compute_p_values(statistics: np.ndarray) -> np.ndarray:
            # The tolerance counts ties with the observed statistic despite floating-point error.
            return (1 + (statistics >= observed - 1e-10 * scale).sum(axis=0)) / (
                1 + n_replicates
            )

        p_adjusted = compute_p_values(permuted.max(axis=1, keepdims=True))
        for name, *results in zip(
            populations, observed, compute_p_values(permuted), p_adjusted, strict=True
        ):
            rows.append((name, n_yes, n - n_yes, *results))
    return small_table(
        profiles.sparkSession,
        rows,
        "population string, n_responders bigint, n_non_responders bigint, "
        "statistic double, p_value double, p_adjusted double",
    )


def _deterministic_sum(value: str) -> str:
    """Build a SQL sum that uses decimal arithmetic so the result is independent of row order."""
    return f"double(sum(cast({value} AS decimal(38, 16))))"


def _deterministic_mean(value: str) -> str:
    return f"try_divide({_deterministic_sum(value)}, count({value}))"


def replicate_sums(
    subjects: DataFrame,
    value_cols: Sequence[str],
    n_draws: Mapping[str, int],
    n_replicates: int,
    replace: bool,
    seed: int,
    bucket_size: int = _SUBJECTS_PER_BUCKET,
) -> dict[str, np.ndarray]:
    """Sum ``value_cols`` over ``n_draws`` random subjects for each ``stratum`` and replicate.

    Return one array of shape (replicates, columns) per stratum. For very large inputs, the bucket
    count and bucket size both grow as the square root of the row count.
    """
    strata, n_rows = sorted(n_draws), subjects.count()
    n_buckets = (
        min(n_rows // (bucket_size * max(len(strata), 1)), math.isqrt(n_rows)) + 1
    )
    keys = ["stratum", "bucket"]
    bucketed = extend(subjects, bucket=f"pmod(xxhash64(subject), {n_buckets})")
    bucket_sizes = np.zeros((len(strata), n_buckets), dtype=np.int64)
    for stratum, bucket, size in aggregate(bucketed, keys, n="count(*)").collect():
        bucket_sizes[strata.index(stratum), bucket] = size

    def resample_bucket(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        stratum, bucket = key
        stratum_id = strata.index(stratum)
        total_draws = np.full(n_replicates, n_draws[stratum])
        bucket_draws = _allocate_draws(
            bucket_sizes[stratum_id],
            int(bucket),
            total_draws,
            replace,
            [seed, stratum_id],
        )
        matrix = group.sort_values("subject")[list(value_cols)].to_numpy(float)
        rng = np.random.default_rng([seed, stratum_id, bucket, bucket + 1])
        resamples = (
            rng.choice(len(matrix), size, replace, shuffle=False)
            for size in bucket_draws
        )
        sums = np.ravel(
            [
                np.bincount(indexes, minlength=len(matrix)) @ matrix
                for indexes in resamples
            ]
        )
        return pd.DataFrame(
            {"place": stratum_id * len(sums) + np.arange(len(sums)), "total": sums}
        )

    # Set the partition count explicitly: this stage is far more CPU-heavy than its size suggests.
    n_partitions = min(
        n_rows // bucket_size + 1, shuffle_partitions(subjects.sparkSession)
    )
    buckets = bucketed.repartition(n_partitions, *keys).groupBy(*keys)
    partial_sums = buckets.applyInPandas(resample_bucket, "place bigint, total double")
    totals = (
        aggregate(partial_sums, ["place"], total=_deterministic_sum("total"))
        .toArrow()
        .sort_by("place")
    )
    shape = (len(strata), n_replicates, len(value_cols))
    return dict(zip(strata, totals["total"].to_numpy().reshape(shape), strict=True))


def hypergeometric(
    rng: np.random.Generator, n_marked: int, n_items: int, n_draws: np.ndarray
) -> np.ndarray:
    """Sample the number of marked items drawn without replacement, for each entry of ``n_draws``.

    The method is exact at any size. Each round Bernoulli-samples about as many items as are still
    needed. If too many are selected, sampling continues within the selection. Otherwise they are
    all accepted and sampling continues among the remaining items.
    """
    pool = np.outer([n_marked, n_items - n_marked], np.ones_like(n_draws))
    successes = np.zeros_like(n_draws)
    while n_draws.any():
        selected = rng.binomial(pool, n_draws / np.maximum(pool.sum(axis=0), 1))
        accepted = selected.sum(axis=0) <= n_draws
        successes = successes + accepted * selected[0]
        n_draws = n_draws - accepted * selected.sum(axis=0)
        pool = np.where(accepted, pool - selected, selected)
    return successes


def _allocate_draws(
    bucket_sizes: np.ndarray,
    bucket: int,
    n_draws: np.ndarray,
    replace: bool,
    seed: list[int],
) -> np.ndarray:
    """Return the number of draws allocated to ``bucket`` in each replicate."""
    start, end = 0, len(bucket_sizes)
    while end - start > 1:
        middle = (start + end) // 2
        lower_size = bucket_sizes[start:middle].sum()
        total_size = bucket_sizes[start:end].sum()
        rng = np.random.default_rng([*seed, start, end])
        if replace:
            lower_draws = rng.binomial(n_draws, lower_size / total_size)
        else:
            lower_draws = hypergeometric(rng, lower_size, total_size, n_draws)
        if bucket < middle:
            end, n_draws = middle, lower_draws
        else:
            start, n_draws = middle, n_draws - lower_draws
    return n_draws
