"""Statistical models of the responder effect and overall cell composition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytotally.models import (
    batch_effects,
    composition,
    logistic,
    regression,
    resampling,
)
from cytotally.models.clustering import cluster_immune_profiles
from cytotally.models.count_model import differential_abundance
from cytotally.models.features import subject_profiles
from cytotally.models.imputation import compare_with_imputation
from cytotally.models.neighbours import nearest_samples
from cytotally.operators.cohorts import ASSESSED, BASELINE, ALL_SAMPLES, TRIAL, Cohort
from cytotally.operators.frequencies import analysis_samples, analysis_view
from cytotally.sources.scratch import as_table, new_folder
from cytotally.sources.store import open_study
from cytotally.sources.tables import read_table, table_path


def _complete_samples(spark: SparkSession, data_dir: str, cohort: Cohort) -> DataFrame:
    return analysis_samples(open_study(spark, data_dir), cohort).complete()


def adjusted_response_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the responder effect per population, adjusted for age, sex and time."""
    return regression.adjusted_effects(
        analysis_view(open_study(spark, data_dir), ASSESSED)
    )


def mixed_model_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the responder effect per population with a random intercept for each subject."""
    return regression.random_intercept_effects(
        analysis_view(open_study(spark, data_dir), ASSESSED)
    )


def count_mixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate responder and time effects on raw counts, giving low-count samples less weight."""
    return differential_abundance(analysis_view(open_study(spark, data_dir), ASSESSED))


def bootstrap_arm_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the difference in mean percentage between arms with a subject-level bootstrap CI."""
    return resampling.bootstrap_difference(
        analysis_view(open_study(spark, data_dir), ASSESSED)
    )


def permutation_test_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a permutation test of the responder difference, adjusted for testing five populations."""
    profiles = subject_profiles(_complete_samples(spark, data_dir, ASSESSED))
    return resampling.permutation_test(profiles)


def impute_missed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the comparison's sensitivity to imputing missed visits and unknown responses."""
    schedules = read_table(spark, data_dir, "visit_schedules")
    return compare_with_imputation(_complete_samples(spark, data_dir, TRIAL), schedules)


def response_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of response on baseline percentages, age and sex."""
    profiles = subject_profiles(_complete_samples(spark, data_dir, BASELINE))
    return logistic.response_coefficients(profiles)


def response_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each baseline subject's response probability, cross-validated where labelled."""
    return logistic.predict_response(
        subject_profiles(_complete_samples(spark, data_dir, BASELINE))
    )


def similar_baseline_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each baseline sample's five nearest neighbours from other subjects, with responses."""
    return nearest_samples(_complete_samples(spark, data_dir, BASELINE))


def immunotype_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all subjects into four immunotypes by their PBMC composition at time 0."""
    cohort = Cohort(sample_type="PBMC", time_from_treatment_start=0)
    clustered = cluster_immune_profiles(
        subject_profiles(_complete_samples(spark, data_dir, cohort))
    )
    return clustered.select(
        "subject", "n_samples", "response", "cluster_no", "distance"
    )


def composition_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each sample onto two principal components for a study-wide scatter plot."""
    return composition.principal_components(
        _complete_samples(spark, data_dir, ALL_SAMPLES)
    )


def unusual_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's Mahalanobis outlier score relative to its sample type."""
    return composition.mahalanobis_scores(
        _complete_samples(spark, data_dir, ALL_SAMPLES)
    )


def project_batch_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return batch effects per project and population, and write the corrected frequencies."""
    view = analysis_view(open_study(spark, data_dir))
    effects = as_table(batch_effects.estimate_project_effects(view))
    path = table_path(output or new_folder(spark, "corrected"), "corrected_frequencies")
    batch_effects.corrected_frequencies(view, effects).write.parquet(
        path, mode="overwrite"
    )
    return effects
