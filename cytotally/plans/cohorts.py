"""Queries for cohort membership, cohort sizes and longitudinal summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytotally.operators import longitudinal, summaries
from cytotally.operators.cohorts import (
    ASSESSED,
    ASSESSED_BASELINE,
    BASELINE,
    MALE_RESPONDERS,
    TRIAL,
    match_saved_cohorts,
)
from cytotally.operators.frequencies import (
    VIEW_COLUMNS,
    SampleCounts,
    analysis_samples,
    analysis_view,
)
from cytotally.operators.skew import skew_aware_join
from cytotally.operators.visits import visit_log
from cytotally.schema import TIME
from cytotally.sources.csv_files import write_csv
from cytotally.sources.scratch import new_folder
from cytotally.sources.store import open_study
from cytotally.sources.tables import read_table


def saved_cohort_samples(spark: SparkSession, data_dir: str) -> SampleCounts:
    """Return one row per sample and matching saved cohort."""
    samples = analysis_samples(open_study(spark, data_dir))
    return samples.transform(
        match_saved_cohorts, read_table(spark, data_dir, "cohort_specs")
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each study table."""
    return summaries.row_counts(open_study(spark, data_dir).tables())


def response_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequencies used in the responder comparison, across all time points."""
    return analysis_view(open_study(spark, data_dir), ASSESSED).select(*VIEW_COLUMNS)


def baseline_cohort(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the trial's samples at time 0 as CSV, including those with an unknown response."""
    samples = analysis_samples(open_study(spark, data_dir), BASELINE).rows
    roster = samples.select(*summaries.ROSTER_COLUMNS).orderBy("sample")
    return write_csv(roster, output or new_folder(spark, "report"), "baseline_cohort")


def baseline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count baseline samples by project, and baseline subjects by response and by sex."""
    return summaries.cohort_summary(
        analysis_samples(open_study(spark, data_dir), BASELINE).rows
    )


def baseline_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize baseline subjects' sex and age by response to check balance between arms."""
    return summaries.characteristics(
        analysis_samples(open_study(spark, data_dir), BASELINE).rows
    )


def cohort_mean_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean B-cell count of male melanoma responders at time 0, across sample types."""
    view = analysis_view(open_study(spark, data_dir), MALE_RESPONDERS, ["b_cell"])
    return summaries.mean_count(view)


def cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the samples in each saved cohort."""
    members = saved_cohort_samples(spark, data_dir).rows
    return members.select("cohort_name", "sample", "subject", "project", "response")


def cohort_population_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean count and mean percentage per saved cohort and population."""
    cohort_names = read_table(spark, data_dir, "cohort_specs").select("cohort_name")
    return summaries.group_means(saved_cohort_samples(spark, data_dir), cohort_names)


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attrition at each filter step from all samples to the assessed baseline cohort."""
    filters = ASSESSED_BASELINE.criteria()
    steps = {
        name: filters[name]
        for name in ("condition", "treatment", "sample_type", "response")
    }
    return summaries.attrition(
        open_study(spark, data_dir), steps | {"baseline": filters[TIME]}
    )


def study_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the study by project, condition and treatment, with subtotals."""
    return summaries.inventory(analysis_samples(open_study(spark, data_dir)))


def response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subject response rates by condition and treatment, with 95% confidence intervals."""
    study = open_study(spark, data_dir)
    return summaries.response_rates(study.samples, study.subjects)


def visit_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baseline subjects retained in the trial at each later time point."""
    return longitudinal.retention(
        analysis_samples(open_study(spark, data_dir), TRIAL).rows
    )


def assign_visit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's planned visit and deviation from schedule, plus all missed visits."""
    study = open_study(spark, data_dir)
    enrolments = study.subjects.select("subject_id", "project_id")
    samples = skew_aware_join(
        study.samples, enrolments, ["subject_id"], spread_by="sample_id"
    )
    visits = visit_log(
        samples.withColumnsRenamed({"subject_id": "subject", "sample_id": "sample"}),
        read_table(spark, data_dir, "visit_schedules"),
    )
    return visits.withColumnsRenamed({"subject": "subject_id", "sample": "sample_id"})


def treatment_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's continuous periods on one treatment, to identify treatment switches."""
    return longitudinal.treatment_episodes(open_study(spark, data_dir).samples)


def time_course_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each population's percentage over time for responders and non-responders."""
    return longitudinal.time_course(
        analysis_view(open_study(spark, data_dir), ASSESSED)
    )


def change_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each follow-up frequency's difference and fold change from the subject's baseline."""
    return longitudinal.change_from_baseline(
        analysis_samples(open_study(spark, data_dir))
    )
