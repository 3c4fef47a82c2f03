"""Test the models against in-memory reference computations on a small study."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from cytotally import POPULATIONS, NotConverged
from cytotally.models.clustering import cluster_immune_profiles
from cytotally.models.count_model import differential_abundance
from cytotally.models.imputation import compare_with_imputation
from cytotally.models.neighbours import nearest_samples
from cytotally.models.resampling import hypergeometric, permutation_test, replicate_sums
from cytotally.operators.cohorts import BASELINE
from cytotally.operators.frequencies import analysis_samples
from cytotally.plans import modelling
from cytotally.schema import TIME
from cytotally.sources.store import open_study
from tests.builders import make_arrow_table, make_trial_tables, write_tables
from tests.support import (
    pivot_complete_samples,
    run_reference_query,
    collect_sorted_rows,
)

PANEL = list(POPULATIONS)


@pytest.fixture(scope="module")
def view(trial_dir):
    return run_reference_query("analysis_view", trial_dir)


@pytest.fixture(scope="module")
def assessed(trial_dir):
    return run_reference_query("assessed_view", trial_dir).dropna(subset="percentage")


@pytest.fixture(scope="module")
def baseline(trial_dir):
    return pivot_complete_samples(
        run_reference_query("trial_view", trial_dir).query(f"{TIME} == 0")
    )


def aggregate_by_subject(samples):
    agg_funcs = dict.fromkeys(PANEL, "mean") | dict.fromkeys(
        ["age", "sex", "response"], "first"
    )
    subjects = samples.groupby("subject").agg(agg_funcs)
    return subjects.assign(male=(subjects["sex"] == "M") * 1.0)


def fit_ridge_logistic(training, features, penalty):
    """Fit a ridge logistic regression and return its coefficients and a prediction function."""

    def build_design_matrix(subjects):
        scaled = (subjects[features] - training[features].mean()) / training[
            features
        ].std()
        return np.column_stack([np.ones(len(subjects)), scaled])

    x = build_design_matrix(training)
    y = (training["response"] == "yes").to_numpy()
    ridge, beta = np.diag([0] + [penalty] * len(features)), np.zeros(len(features) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + ridge, x.T @ (p - y) + ridge @ beta
        )
    return beta, lambda subjects: 1 / (
        1 + np.exp(-build_design_matrix(subjects) @ beta)
    )


def compute_auc(scores, is_positive):
    return np.greater.outer(
        scores[is_positive].values, scores[~is_positive].values
    ).mean()


def test_adjusted_effects_match_sandwich_estimator(spark, trial_dir, assessed):
    fitted = modelling.adjusted_response_effect(spark, trial_dir).toPandas()
    for population, rows in assessed.groupby("population"):
        responder = rows["response"] == "yes"
        time = rows[TIME]
        terms = [
            time * 0 + 1,
            responder,
            rows["age"],
            rows["sex"] == "M",
            time,
            responder * time,
        ]
        x = np.column_stack(terms).astype(float)
        y = rows["percentage"].to_numpy()
        bread = np.linalg.inv(x.T @ x)
        beta = bread @ x.T @ y
        scores = (
            pd.DataFrame(x * (y - x @ beta)[:, None])
            .groupby(rows["subject"].values)
            .sum()
        )
        std_errors = np.sqrt(np.diag(bread @ scores.values.T @ scores.values @ bread))
        actual = fitted[fitted["population"] == population]
        assert_allclose(
            actual[["coefficient", "std_error"]],
            np.column_stack([beta, std_errors]),
            1e-8,
        )
        assert set(zip(actual["n_samples"], actual["n_subjects"])) == {
            (len(rows), len(scores))
        }


def test_random_intercept_fit_matches_expectation_maximization(
    spark, trial_dir, assessed
):
    fitted = (
        modelling.mixed_model_response(spark, trial_dir)
        .toPandas()
        .set_index("population")
    )
    for population, rows in assessed.groupby("population"):
        x = np.column_stack([np.ones(len(rows)), rows["response"] == "yes"])
        y = rows["percentage"].to_numpy()
        subject_idx = pd.factorize(rows["subject"])[0]
        sizes = np.bincount(subject_idx)
        beta = np.array([y.mean(), 0])
        between_var = 1.0
        within_var = 1.0
        for _ in range(1500):
            posterior_var = 1 / (sizes / within_var + 1 / between_var)
            intercepts = (
                posterior_var * np.bincount(subject_idx, y - x @ beta) / within_var
            )
            beta = np.linalg.solve(x.T @ x, x.T @ (y - intercepts[subject_idx]))
            between_var = np.mean(intercepts**2 + posterior_var)
            within_var = np.mean(
                (y - x @ beta - intercepts[subject_idx]) ** 2
                + posterior_var[subject_idx]
            )
        information = x.T / (within_var + sizes[subject_idx] * between_var) @ x
        std_error = np.linalg.inv(information)[1, 1] ** 0.5
        expected = [len(sizes), len(y), *beta, std_error, between_var, within_var]
        assert_allclose(fitted.loc[population], expected, atol=1e-4)


def test_logistic_coefficients_match_ridge_solution(spark, trial_dir, baseline):
    subjects = aggregate_by_subject(baseline).dropna()
    features = [*PANEL[:-1], "age", "male"]
    fitted = modelling.response_logistic_model(spark, trial_dir).toPandas()
    assert list(fitted["term"]) == ["intercept", *features]
    assert set(fitted["n_subjects"]) == {len(subjects)}
    assert_allclose(
        fitted["coefficient"], fit_ridge_logistic(subjects, features, 1)[0], atol=1e-5
    )


def test_predictions_are_out_of_fold_and_accurate(spark, trial_dir, baseline):
    subjects = aggregate_by_subject(baseline)
    predicted = (
        modelling.response_prediction(spark, trial_dir).toPandas().set_index("subject")
    )
    predicted = predicted.sort_index()
    labelled = subjects.dropna()
    folds = np.arange(len(labelled)) % 5 + 1
    assert list(predicted.index) == list(subjects.index)
    assert list(predicted["fold"].dropna()) == list(folds)
    for fold, rows in predicted.groupby(predicted["fold"].fillna(0)):
        _, predict = fit_ridge_logistic(
            labelled[folds != fold], [*PANEL, "age", "male"], 10
        )
        assert_allclose(
            rows["probability"], predict(subjects.loc[rows.index]), atol=1e-5
        )

    is_responder = labelled["response"] == "yes"
    best_feature_auc = (
        max(abs(compute_auc(labelled[name], is_responder) - 0.5) for name in PANEL)
        + 0.5
    )
    held_out_auc = compute_auc(
        predicted.loc[labelled.index, "probability"], is_responder
    )
    assert held_out_auc > best_feature_auc - 0.05 > 0.6


def test_principal_components_match_svd(spark, trial_dir, view):
    log_counts = np.log(pivot_complete_samples(view, "count")[PANEL] + 0.5)
    log_ratios = log_counts.sub(log_counts.mean(axis=1), axis=0)
    centred = (log_ratios - log_ratios.mean()).to_numpy()
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    actual = (
        modelling.composition_components(spark, trial_dir)
        .toPandas()
        .sort_values("sample")
    )
    for i, axis in enumerate(axes[:2]):
        scores = centred @ axis * np.sign(axis[np.abs(axis).argmax()])
        assert_allclose(actual[f"pc{i + 1}"], scores, atol=1e-9)
        assert_allclose(
            actual[f"explained_{i + 1}"],
            singular_values[i] ** 2 / sum(singular_values**2),
        )


def test_outlier_scores_match_squared_mahalanobis_distances(spark, trial_dir, view):
    actual = modelling.unusual_samples(spark, trial_dir).toPandas().set_index("sample")
    samples = pivot_complete_samples(view, "count")
    assert len(actual) == len(samples) and actual["score"].isna().any()
    for _, rows in samples.groupby("sample_type"):
        log_ratios = np.log((rows[PANEL[:-1]] + 0.5).div(rows[PANEL[-1]] + 0.5, axis=0))
        centred = (log_ratios - log_ratios.mean()).to_numpy()
        scores = (centred @ np.linalg.inv(log_ratios.cov()) * centred).sum(axis=1)
        scores = scores if len(rows) >= 20 else scores * np.nan
        assert_allclose(actual.loc[rows.index, "score"], scores, 1e-9)
        assert list(actual.loc[rows.index, "unusual"]) == list(scores > 18.4668)


def test_clustering_converges_to_near_optimal_cost(spark, trial_dir, view):
    samples = pivot_complete_samples(
        view.query(f"sample_type == 'PBMC' and {TIME} == 0")
    )
    points = aggregate_by_subject(samples)[PANEL].to_numpy()
    actual = (
        modelling.immunotype_clusters(spark, trial_dir)
        .toPandas()
        .sort_values("subject")
    )

    def compute_centroid_distances(labels):
        centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    labels = actual["cluster_no"].to_numpy() - 1
    distances = compute_centroid_distances(labels)
    assert list(np.bincount(labels)) == sorted(
        np.bincount(labels, minlength=4), reverse=True
    )
    assert_allclose(
        actual["distance"], distances[np.arange(len(points)), labels], atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99

    rng, costs = np.random.default_rng(0), []
    for _ in range(15):
        labels = rng.integers(4, size=len(points))
        for _ in range(30):
            labels = compute_centroid_distances(labels).argmin(axis=1)
        costs.append((compute_centroid_distances(labels).min(axis=1) ** 2).sum())
    assert (actual["distance"] ** 2).sum() <= 1.02 * min(costs)


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    profiles = pd.DataFrame(
        [[20.0] * 5] * 2 + [[60.0, 10, 10, 10, 10]] * 2, columns=PANEL
    )
    clustered = cluster_immune_profiles(
        spark.createDataFrame(profiles.assign(subject=list("bcad")))
    )
    assert collect_sorted_rows(clustered, "subject", "cluster_no", "distance") == [
        ("a", 1, 0.0),
        ("b", 2, 0.0),
        ("c", 2, 0.0),
        ("d", 1, 0.0),
    ]


def test_small_outlier_group_forms_separate_cluster(spark):
    rng = np.random.default_rng(3)
    points = (
        20
        + np.eye(5)[rng.integers(3, size=100_000)]
        + rng.normal(0, 0.05, (100_000, 5))
    )
    points[:3] = [96, 1, 1, 1, 1]
    profiles_pdf = pd.DataFrame(points, columns=PANEL).reset_index(names="subject")
    profiles_df = spark.createDataFrame(profiles_pdf)
    smallest_cluster = cluster_immune_profiles(profiles_df).where("cluster_no = 4")
    assert collect_sorted_rows(smallest_cluster, "subject") == [(0,), (1,), (2,)]
    with pytest.raises(NotConverged):
        cluster_immune_profiles(
            profiles_df.where("subject < 10"), n_clusters=1, max_passes=1
        )


def test_nearest_neighbours_match_brute_force_search(spark, trial_dir, baseline):
    points = (baseline[PANEL] * 10_000).round().to_numpy()
    ids, subjects, responses = baseline.reset_index()[
        ["sample", "subject", "response"]
    ].values.T
    expected = []
    for sample, subject, point in zip(ids, subjects, points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1)) / 10_000
        candidates = sorted(
            (distances[i], ids[i], i) for i in np.flatnonzero(subjects != subject)
        )
        for rank, (distance, neighbour, i) in enumerate(candidates[:5], start=1):
            expected.append((sample, rank, neighbour, distance, responses[i]))
    assert (
        collect_sorted_rows(modelling.similar_baseline_samples(spark, trial_dir))
        == expected
    )

    complete = analysis_samples(open_study(spark, trial_dir), BASELINE).complete()
    assert (
        collect_sorted_rows(nearest_samples(complete, cell_size=150, task_size=120))
        == expected
    )


def test_project_effects_match_median_polish(spark, trial_dir, view, tmp_path):
    rows = view.dropna(subset="percentage")

    def run_median_polish(n_iterations):
        fit = rows.assign(residual=rows["percentage"], effect=0.0)
        for _ in range(n_iterations):
            strata = fit.groupby(["population", "condition", "sample_type"])
            fit["residual"] -= strata["residual"].transform("median")
            shift = fit.groupby(["population", "project"])["residual"].transform(
                "median"
            )
            fit = fit.assign(
                residual=fit["residual"] - shift, effect=fit["effect"] + shift
            )
        projects = fit.assign(residual=fit["residual"].abs()).groupby(
            ["project", "population"]
        )
        return fit, projects.agg(
            {"sample": "size", "effect": "max", "residual": "median"}
        )

    polished, expected = run_median_polish(5)
    actual = collect_sorted_rows(
        modelling.project_batch_effects(spark, trial_dir, str(tmp_path))
    )
    assert [row[:2] for row in actual] == list(expected.index)
    assert_allclose([row[2:] for row in actual], expected, atol=1e-9)

    written = pd.read_parquet(tmp_path / "corrected_frequencies.parquet")
    assert len(written) == len(view)
    joined = polished.merge(written[["sample", "population", "corrected"]])
    assert_allclose(
        joined["corrected"], joined["percentage"] - joined["effect"], atol=1e-9
    )


def test_bootstrap_interval_is_close_to_normal_approximation(
    spark, trial_dir, assessed
):
    means = assessed.groupby(["population", "response", "subject"])["percentage"].mean()
    actual = modelling.bootstrap_arm_difference(spark, trial_dir).collect()
    assert len(actual) == len(PANEL)
    for row in actual:
        yes = means[row.population, "yes"]
        no = means[row.population, "no"]
        std_error = np.sqrt(yes.var() / len(yes) + no.var() / len(no))
        assert row[1:4] == pytest.approx((len(yes), len(no), yes.mean() - no.mean()))
        expected_ci = (
            row.difference - 1.96 * std_error,
            row.difference + 1.96 * std_error,
        )
        assert (row.ci_low, row.ci_high) == pytest.approx(
            expected_ci, abs=0.4 * std_error
        )


@pytest.mark.parametrize("replace", [True, False])
def test_bucketed_resampling_has_expected_moments_and_is_deterministic(spark, replace):
    subjects = spark.range(200).selectExpr(
        "string(id) AS subject", "'all' AS stratum", "1D AS one", "double(id) AS value"
    )

    def resample(df):
        return replicate_sums(df, ["one", "value"], {"all": 120}, 3000, replace, 0, 16)[
            "all"
        ]

    sums = resample(subjects)
    assert set(sums[:, 0]) == {120}
    variance = 120 * np.var(np.arange(200)) * (1 if replace else 80 / 199)
    assert sums[:, 1].mean() == pytest.approx(120 * 99.5, abs=0.1 * variance**0.5)
    assert sums[:, 1].var() == pytest.approx(variance, rel=0.1)
    assert np.array_equal(resample(subjects.repartition(3)), sums)


def test_hypergeometric_matches_distribution_for_small_and_large_populations():
    rng = np.random.default_rng(0)
    frequencies = np.bincount(hypergeometric(rng, 3, 7, np.full(200_000, 4))) / 200_000
    assert_allclose(frequencies, np.array([1, 12, 18, 4]) / 35, atol=0.004)
    large_draws = hypergeometric(rng, 4 * 10**11, 10**12, np.full(20_000, 5 * 10**11))
    assert large_draws.mean() == pytest.approx(2e11, abs=6000)
    assert large_draws.var() == pytest.approx(5e11 * 0.4 * 0.6 * 0.5, rel=0.04)
    assert hypergeometric(rng, 2, 5, np.array([0, 5])).tolist() == [0, 2]


def test_permutation_p_values_are_close_to_full_enumeration(spark):
    values = np.random.default_rng(4).normal(20, 3, (10, 5)).round(1)
    values[:4, 0] += 5
    values[:, 3], values[:, 4] = [1, 1, 1, 0, 1, 0, 0, 0, 0, 0], 7.1
    profiles = pd.DataFrame(values, columns=PANEL)
    profiles = profiles.assign(
        subject=list("abcdefghij"), response=["yes"] * 4 + ["no"] * 6
    )
    std_devs = np.append(values[:, :4].std(axis=0, ddof=1), np.inf)
    null_stats = np.array(
        [
            abs(values[list(arm)].mean(axis=0) - np.delete(values, arm, 0).mean(axis=0))
            / std_devs
            for arm in combinations(range(10), 4)
        ]
    ).round(9)
    actual = permutation_test(spark.createDataFrame(profiles)).toPandas()
    assert_allclose(actual["statistic"], null_stats[0], atol=1e-8)
    assert_allclose(
        actual["p_value"], (null_stats >= null_stats[0]).mean(axis=0), atol=0.04
    )
    max_stats = null_stats.max(axis=1, keepdims=True)
    assert_allclose(
        actual["p_adjusted"], (max_stats >= null_stats[0]).mean(axis=0), atol=0.04
    )


def test_subject_level_analyses_detect_simulated_effect(spark, trial_dir):
    def get_cd4_rows(query):
        return query(spark, trial_dir).where("population = 'cd4_t_cell'")

    assert get_cd4_rows(modelling.permutation_test_subjects).first().p_adjusted < 0.001
    effect = (
        get_cd4_rows(modelling.count_mixed_model).where("term = 'responder'").first()
    )
    assert effect.converged and effect.p_value < 0.001 and 1.1 < effect.ratio < 1.25
    imputed = get_cd4_rows(modelling.impute_missed_visits).first()
    assert imputed.pooled_p_value < 0.001 and not imputed.conclusion_changed


def test_count_model_recovers_simulation_parameters(spark):
    rng = np.random.default_rng(2)
    subject = np.concatenate([np.repeat(np.arange(3000), 3), np.zeros(2000, int)])
    project, responder = subject % 151, subject % 2
    time = rng.choice([0, 7, 14, 28], len(subject))
    total = rng.integers(0, 20_000, len(subject))
    true_beta = np.array([-2, 0.2, 0.004, -0.01])
    log_share = true_beta @ [np.ones(len(subject)), responder, time, responder * time]
    log_share += rng.normal(0, 0.15, 151)[project] + rng.normal(0, 0.25, 3000)[subject]
    count = rng.poisson(
        total * np.exp(log_share) * rng.gamma(1 / 0.03, 0.03, len(subject))
    )
    samples = pd.DataFrame(
        {"subject": subject, "project_id": project, TIME: time}
    ).assign(
        population="b_cell",
        response=np.where(responder, "yes", "no"),
        count=count,
        total_count=total,
    )
    single_arm = samples[responder == 1].assign(population="nk_cell")
    zero_counts = samples.assign(population="monocyte", count=0)

    fits = differential_abundance(
        spark.createDataFrame(pd.concat([samples, single_arm, zero_counts]))
    )
    fits = dict(list(fits.toPandas().groupby("population")))
    assert fits.keys() == {"b_cell", "nk_cell"}
    assert list(fits["nk_cell"]["log_ratio"].isna()) == [False, True, False, True]
    fit = fits["b_cell"]
    assert fit["converged"].all()
    assert (abs(fit["log_ratio"] - true_beta) < 3 * fit["std_error"]).all()
    assert_allclose(
        fit[["dispersion", "subject_variance"]].iloc[0], [0.03, 0.25**2], rtol=0.1
    )
    assert fit["project_variance"].iloc[0] == pytest.approx(0.15**2, rel=0.3)


def test_count_model_handles_time_offsets_and_many_projects(spark):
    rng = np.random.default_rng(5)
    subject = np.repeat(np.arange(21_000), 3)
    time = rng.choice([0, 7, 14, 28], 63_000)
    log_share = -2 + 0.01 * time + rng.normal(0, 0.2, 21_000)[subject]
    samples = pd.DataFrame(
        {"subject": subject, "project_id": subject % 20_500, TIME: time}
    ).assign(
        population="b_cell",
        response=np.where(subject % 2, "yes", "no"),
        count=rng.poisson(5000 * np.exp(log_share) * rng.gamma(50, 0.02, 63_000)),
        total_count=5000,
    )
    views = map(
        spark.createDataFrame, [samples, samples.assign(**{TIME: time + 10_000})]
    )
    fits = [differential_abundance(view).toPandas() for view in views]
    slopes = [fit.loc[2:, ["log_ratio", "std_error"]] for fit in fits]
    assert_allclose(*slopes, rtol=1e-6)
    assert_allclose(slopes[0]["log_ratio"], [0.01, 0], atol=5e-4)
    assert tuple(fits[1].loc[0, ["n_samples", "n_projects"]]) == (63_000, 20_500)
    with pytest.raises(NotConverged):
        differential_abundance(spark.createDataFrame(samples[:300]), max_passes=1)


def make_visits(spark, rows, planned_times):
    """Build samples from (subject, response, time, *counts) and a schedule of +/-3 day windows."""
    samples = pd.DataFrame(rows, columns=["subject", "response", TIME, *PANEL])
    schedule = [(1, time, time - 3, time + 3) for time in planned_times]
    return (
        spark.createDataFrame(samples.assign(project_id=1).reset_index(names="sample")),
        spark.createDataFrame(make_arrow_table("visit_schedules", schedule)),
    )


def test_imputation_corrects_dropout_bias(spark):
    """B cells rise identically in both arms, but non-responders tend to drop out early."""
    rng = np.random.default_rng(6)
    rows = []
    times = (0, 7, 14, 28)
    for pair in range(300):
        trajectory = 2000 + rng.normal(0, 200, 5) + rng.normal(0, 80, (len(times), 5))
        trajectory[:, 0] += 30 * np.array(times)
        for response in ("yes", "no"):
            n_visits = len(times) if response == "yes" or pair % 3 == 0 else 1
            label = None if pair % 20 == 0 else response
            for time, counts in zip(times[:n_visits], trajectory.astype(int)):
                rows.append((f"{response}{pair}", label, time, *counts))
    samples, schedule = make_visits(spark, rows, times)

    actual = (
        compare_with_imputation(samples, schedule)
        .where("population = 'b_cell'")
        .first()
    )
    assert (actual.n_subjects, actual.n_unassessed, actual.n_missed_visits) == (
        600,
        30,
        600,
    )
    assert actual.observed_superiority > 0.7 and actual.conclusion_changed
    assert actual.pooled_superiority == pytest.approx(0.5, abs=0.02)
    assert 0 < actual.missing_information < 0.5
    repartitioned_result = compare_with_imputation(samples.repartition(3), schedule)
    assert repartitioned_result.where("population = 'b_cell'").first() == pytest.approx(
        actual
    )


def test_imputation_recovers_trajectory_over_long_schedule(spark):
    """B cells rise identically in both arms after visit 8, when most of one arm has dropped out."""
    rng = np.random.default_rng(7)
    rows = []
    times = tuple(range(0, 336, 28))
    for pair in range(150):
        trajectory = 2000 + rng.normal(0, 200, 5) + rng.normal(0, 80, (len(times), 5))
        trajectory[8:, 0] += 800 * np.arange(1, 5)
        for response in ("yes", "no"):
            n_visits = len(times) if response == "yes" or pair % 3 == 0 else 8
            for time, counts in zip(times[:n_visits], trajectory.astype(int)):
                rows.append((f"{response}{pair}", response, time, *counts))
    samples, schedule = make_visits(spark, rows, times)
    actual = (
        compare_with_imputation(samples, schedule)
        .where("population = 'b_cell'")
        .first()
    )
    assert actual.observed_superiority > 0.7
    assert actual.pooled_superiority == pytest.approx(0.5, abs=0.02)


def test_imputation_uses_late_visits_and_samples_within_visit_windows(spark):
    """Each responder exceeds the non-responder only because of its day-8 or day-56 sample."""
    b_cells = [
        ("a", "yes", 0, 10),
        ("a", "yes", 8, 90),
        ("b", "yes", 0, 10),
        ("b", "yes", 56, 80),
    ]
    b_cells += [("c", "no", 0, 20), ("c", "no", 30, 999), ("d", "no", 99, 999)]
    samples, schedule = make_visits(
        spark, [(*row, 50, 50, 50, 50) for row in b_cells], (0, 7, 56)
    )
    actual = (
        compare_with_imputation(samples, schedule)
        .where("population = 'b_cell'")
        .first()
    )
    assert (actual.n_subjects, actual.n_missed_visits, actual.observed_superiority) == (
        3,
        4,
        1,
    )
    assert (actual.n_samples_used, actual.n_samples_unused) == (5, 2)
    with pytest.raises(NotConverged):
        compare_with_imputation(samples, schedule, max_steps=1)


def test_models_return_empty_or_null_results_for_constant_data(spark, tmp_path):
    tables = make_trial_tables(n_subjects=3)
    tables["subjects"] = [(f"u{i}", 1, "melanoma", 50, "M", "yes") for i in range(3)]
    tables["cell_counts"] = [
        (row[0], row[1], 7) for row in tables["cell_counts"] if row[2]
    ]
    data_dir = write_tables(tmp_path, tables)
    for query in (
        modelling.adjusted_response_effect,
        modelling.bootstrap_arm_difference,
        modelling.composition_components,
        modelling.permutation_test_subjects,
        modelling.response_logistic_model,
    ):
        assert query(spark, data_dir).isEmpty()
    for query, estimate_col in (
        (modelling.impute_missed_visits, "pooled_p_value"),
        (modelling.mixed_model_response, "effect"),
        (modelling.response_prediction, "probability"),
        (modelling.unusual_samples, "score"),
    ):
        assert set(collect_sorted_rows(query(spark, data_dir), estimate_col)) == {
            (None,)
        }
