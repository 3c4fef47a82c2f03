"""Significance tests and effect sizes for differences in cell frequency between groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytotally.functions.numbers import round_half_even
from cytotally.functions.sql import extend
from cytotally.operators import boxes, comparison, effects, rank_tests
from cytotally.operators.cohorts import ASSESSED, ASSESSED_BASELINE, Cohort
from cytotally.operators.frequencies import (
    analysis_samples,
    analysis_view,
    subject_means,
)
from cytotally.operators.longitudinal import paired_changes
from cytotally.operators.summaries import ARM
from cytotally.plans.cohorts import saved_cohort_samples
from cytotally.schema import POPULATIONS, TIME
from cytotally.sources.store import open_study
from cytotally.sources.tables import read_table

_REPORTED_P = f"{round_half_even('p_value', 4)} AS p_value"


def compare_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the primary analysis: a rank test of responders vs. non-responders per population."""
    view = analysis_view(open_study(spark, data_dir), ASSESSED, POPULATIONS)
    return comparison.rank_by_p_value(comparison.compare_responders(view))


def significant_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the populations in which responders differ significantly, most significant first."""
    return comparison.significant_populations(compare_responders(spark, data_dir))


def compare_responders_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the responder comparison on per-subject means to avoid pseudoreplication."""
    samples = analysis_samples(open_study(spark, data_dir), ASSESSED)
    return comparison.compare_responders(subject_means(samples, ["response"]))


def compare_responders_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the responder comparison within each saved cohort in a single pass over the study."""
    view = saved_cohort_samples(spark, data_dir).frequencies(POPULATIONS)
    cohort_names = read_table(spark, data_dir, "cohort_specs").select("cohort_name")
    groups = comparison.each_population(cohort_names)
    return comparison.compare_arms(
        rank_tests.arm_histogram(view, groups.columns), groups
    )


def approx_rank_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast approximation of the responder effect size in each saved cohort."""
    view = saved_cohort_samples(spark, data_dir).frequencies()
    return effects.screen_superiority(view, ["cohort_name", "population"])


def mann_whitney_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney U test per project, choosing the method by sample size and ties."""
    group_cols = ["project", "population"]
    view = analysis_view(open_study(spark, data_dir), ASSESSED)
    return rank_tests.mann_whitney(
        rank_tests.arm_histogram(view, group_cols), group_cols
    ).selectExpr(
        *group_cols,
        "n_responders",
        "n_non_responders",
        "u_statistic",
        "method",
        _REPORTED_P,
    )


def stratified_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rank test stratified by project to control for between-project differences."""
    view = analysis_view(open_study(spark, data_dir), ASSESSED, POPULATIONS)
    return comparison.compare_within(view, "project").selectExpr(
        "population", "n_strata AS n_projects", "n_samples", "z", _REPORTED_P
    )


def strata_screen_fdr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rank test per condition, treatment, sample type and time point, with q-values."""
    view = analysis_view(open_study(spark, data_dir))
    return comparison.screen_strata(
        view, ["condition", "treatment", "sample_type", TIME]
    )


def paired_change_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a signed-rank test on change from baseline per population, arm and time point."""
    group_cols = ["population", "response", TIME]
    changes = paired_changes(analysis_samples(open_study(spark, data_dir), ASSESSED))
    return rank_tests.signed_rank(changes, group_cols).selectExpr(
        *group_cols, "n_pairs", "n_nonzero", "median_change", "w_plus", _REPORTED_P
    )


def compare_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare post-baseline PBMC percentages across treatments with a Kruskal-Wallis test."""
    group_cols = ["condition", "population"]
    view = analysis_view(open_study(spark, data_dir), Cohort(sample_type="PBMC"))
    return rank_tests.kruskal_wallis(
        view.where(f"{TIME} > 0"), group_cols, "treatment"
    ).selectExpr(
        *group_cols, "n_arms AS n_treatments", "n_samples", "h_statistic", _REPORTED_P
    )


def responder_shift_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Hodges-Lehmann shift for responders in percentage points, with a 95% CI."""
    return effects.hodges_lehmann(analysis_view(open_study(spark, data_dir), ASSESSED))


def response_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and score each population's best baseline percentage cutoff for predicting response."""
    return effects.best_cutoffs(
        analysis_view(open_study(spark, data_dir), ASSESSED_BASELINE)
    )


def population_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between populations within each arm."""
    return effects.correlations(
        analysis_samples(open_study(spark, data_dir), ASSESSED).complete()
    )


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles and whiskers for the responder box plot."""
    return boxes.responder_boxes(
        analysis_view(open_study(spark, data_dir), ASSESSED, POPULATIONS)
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier samples for the responder box plot."""
    return boxes.box_outliers(
        analysis_view(open_study(spark, data_dir), ASSESSED, POPULATIONS)
    )


def approx_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for every arm in the study, for exploratory box plots."""
    samples = analysis_samples(open_study(spark, data_dir))
    with_arm = samples.transform(lambda df: extend(df, arm=ARM))
    return boxes.approximate_boxes(
        with_arm, ["condition", "treatment", "sample_type", "arm"]
    )


def frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 100-bin histogram of percentages per population and arm."""
    return boxes.percent_bins(analysis_view(open_study(spark, data_dir), ASSESSED))


def healthy_reference_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient frequencies outside the central 95% reference range of healthy subjects."""
    return boxes.outside_normal_range(analysis_samples(open_study(spark, data_dir)))
