"""Tests for rank tests, box plots and effect sizes, using cases that can be verified by hand."""

import math

import numpy as np
import pytest

from cytotally import POPULATIONS
from cytotally.operators.effects import hodges_lehmann, screen_superiority
from cytotally.operators.rank_tests import arm_histogram, mann_whitney
from cytotally.sources.tables import small_table
from tests.support import collect_sorted_rows


def make_analysis_view(spark, arms):
    """Build an analysis view from each population's responder and non-responder ppm values."""
    rows = [
        (population, response, f"{response}{i}", None if ppm is None else int(ppm))
        for population, pair in arms.items()
        for response, ppm_values in zip(("yes", "no"), pair)
        for i, ppm in enumerate(ppm_values)
    ]
    return small_table(
        spark, rows, "population string, response string, sample string, ppm bigint"
    )


def run_rank_tests(spark, arms):
    results_df = mann_whitney(
        arm_histogram(make_analysis_view(spark, arms), ["population"]), ["population"]
    )
    return {row.population: row for row in results_df.collect()}


def make_random_arms(n_groups, spread):
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 30, (n_groups, 2))
    return {
        f"g{i}": [rng.integers(0, spread, n) for n in pair]
        for i, pair in enumerate(sizes)
    }


def compute_u_statistic(xs, ys):
    return (np.sign(np.subtract.outer(xs, ys)) + 1).sum() / 2


def test_method_and_p_value_depend_on_sample_sizes_and_ties(spark):
    cases = [
        ([25], [10], 1, "exact", 1.0),
        (range(1, 4), range(4, 7), 0, "exact", 0.1),
        ([1, 2], range(3, 13), 0, "exact", 0.0303030303),
        (range(1, 9), range(9, 18), 0, "exact", 0.0000822707),
        (range(1, 10), range(10, 19), 0, "normal", 0.0004122948),
        ([1, 2, 2], [2, 3, 4], 1, "normal", 0.1641597285),
        ([20], [20], 0.5, "all_tied", 1.0),
        ([1, 2], [], None, "none", None),
        ([1, None], [2, 3], None, "none", None),
    ]
    results = run_rank_tests(spark, {str(i): case[:2] for i, case in enumerate(cases)})
    for i, (_, _, u, method, p) in enumerate(cases):
        result = results[str(i)]
        assert (result.u_statistic, result.method) == (u, method)
        assert result.p_value == pytest.approx(p, abs=1e-10)


@pytest.mark.parametrize("spread", [6, 1_000_000])
def test_u_statistic_matches_pair_count_and_p_value_is_symmetric(spark, spread):
    arms = make_random_arms(25, spread)
    results = run_rank_tests(
        spark, arms | {f"-{name}": pair[::-1] for name, pair in arms.items()}
    )
    for name, (xs, ys) in arms.items():
        original = results[name]
        swapped = results[f"-{name}"]
        assert original.u_statistic == compute_u_statistic(xs, ys)
        assert original.u_statistic + swapped.u_statistic == len(xs) * len(ys)
        assert original.p_value == swapped.p_value


def test_billions_of_tied_rows_do_not_overflow(spark):
    n = 5 * 10**10
    schema = "population string, ppm bigint, responders bigint, non_responders bigint"
    histogram_df = small_table(
        spark, [("x", 1, n, n + 10**5), ("x", 2, n + 10**5, n)], schema
    )
    z = 10**5 / math.sqrt(n)
    p = mann_whitney(histogram_df, ["population"]).first().p_value
    assert p == pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-4)


def test_hodges_lehmann_matches_brute_force_estimate(spark):
    arms = make_random_arms(6, 1_000_001) | {
        "tied": make_random_arms(1, 4)["g0"],
        "tiny": ([10**6], [0, 1]),
    }
    analysis_df = make_analysis_view(spark, arms | {"lonely": ([5, None], [])})
    estimates_df = hodges_lehmann(analysis_df, [*arms, "lonely", "absent"])
    shifts = {row.population: row[1:] for row in estimates_df.collect()}
    assert shifts["lonely"] == (1, 0, None, None, None)
    assert shifts["absent"] == (0, 0, None, None, None)
    for name, (xs, ys) in arms.items():
        n1, n2 = len(xs), len(ys)
        differences = np.sort(np.subtract.outer(xs, ys), axis=None) / 10_000
        k = math.floor(n1 * n2 / 2 - 1.96 * math.sqrt(n1 * n2 * (n1 + n2 + 1) / 12))
        ci_bounds = (differences[k - 1], differences[-k]) if k >= 1 else (None, None)
        assert shifts[name] == pytest.approx(
            (n1, n2, np.median(differences), *ci_bounds)
        )


def test_screened_superiority_is_within_tolerance_even_in_single_bin(spark):
    arms = make_random_arms(20, 20_000) | {"one_bin": ([7, 8, 9], [1, 2, None])}
    analysis_df = make_analysis_view(spark, arms | {POPULATIONS[0]: ([1], [])})
    estimates = dict(
        collect_sorted_rows(
            screen_superiority(analysis_df, ["population"]), "population", "superiority"
        )
    )
    assert estimates.keys() == arms.keys()
    assert estimates.pop("one_bin") == 1
    for name, estimate in estimates.items():
        xs, ys = arms[name]
        assert estimate == pytest.approx(
            compute_u_statistic(xs, ys) / len(xs) / len(ys), abs=0.01
        )
