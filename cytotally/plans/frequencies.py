"""Cell frequency queries, including those used by the report and dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytotally.jobs.report import Report, write_report
from cytotally.operators import frequencies, picks
from cytotally.operators.normalize import loadable_rows
from cytotally.sources.csv_files import write_csv
from cytotally.sources.scratch import new_folder
from cytotally.sources.store import open_study
from cytotally.sources.tables import read_table


def sample_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's total cell count, the denominator of its percentages."""
    return frequencies.sample_totals(open_study(spark, data_dir).cell_counts)


def relative_frequencies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each population's percentage of its sample as CSV, by sample and population name."""
    frequency_df = frequencies.sample_counts(
        open_study(spark, data_dir)
    ).frequency_table()
    return write_csv(
        frequency_df, output or new_folder(spark, "report"), "relative_frequencies"
    )


def frequencies_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis view: frequencies joined with sample and subject attributes."""
    return frequencies.analysis_view(open_study(spark, data_dir)).select(
        *frequencies.VIEW_COLUMNS
    )


def frequencies_from_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis view directly from the loadable uploaded rows, without storing a study."""
    loadable_df = loadable_rows(read_table(spark, data_dir, "sheet_rows"))
    return frequencies.wide_frequencies(loadable_df).select(*frequencies.VIEW_COLUMNS)


def lymphocyte_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's CD4/CD8 ratio and each subset's percentage of total lymphocytes."""
    samples = frequencies.sample_counts(open_study(spark, data_dir))
    ratios = {"cd4_cd8_ratio": ("cd4_t_cell", "cd8_t_cell")}
    return frequencies.subpanel_shares(samples, frequencies.LYMPHOCYTES, ratios)


def distinct_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for the dashboard's sample filter."""
    return picks.sample_options(frequencies.sample_counts(open_study(spark, data_dir)))


def filter_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequencies for each explicit sample selection."""
    selections = read_table(spark, data_dir, "sample_picks")
    selected_df = picks.frequencies_by_pick(open_study(spark, data_dir), selections)
    return selected_df.select("pick_id", *frequencies.FREQUENCY_COLUMNS)


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sample selection's coverage of the frequency table, with a caption."""
    samples = frequencies.sample_counts(open_study(spark, data_dir))
    return picks.pick_overview(samples, read_table(spark, data_dir, "sample_picks"))


def dashboard_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study's key metrics and significance message, formatted for display."""
    return Report(open_study(spark, data_dir)).headlines()


def study_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report's four CSV tables and summarize the run."""
    return write_report(spark, data_dir, output or new_folder(spark, "report"))
