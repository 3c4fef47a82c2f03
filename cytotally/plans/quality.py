"""Data quality checks for uploaded sheets and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytotally.operators import audits, validation
from cytotally.operators.changes import with_appended_keys
from cytotally.operators.frequencies import check_closure, sample_counts
from cytotally.operators.linkage import group_linked_subjects
from cytotally.operators.longitudinal import control_chart
from cytotally.operators.normalize import first_valid_rows
from cytotally.operators.summaries import distinct_ids_by_month
from cytotally.sources.csv_text import check_headers
from cytotally.sources.store import open_study
from cytotally.sources.tables import read_table


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's missing required columns and number of extra columns."""
    return check_headers(read_table(spark, data_dir, "sheet_files"))


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload against the loader's rules, with the first failing rule and field."""
    return validation.judge_uploads(read_table(spark, data_dir, "sheet_rows"))


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid field in the uploaded rows so that a site can fix them all at once."""
    sheet = read_table(spark, data_dir, "sheet_rows")
    return validation.row_violations(sheet, keys=["row_id", "upload_id"])


def check_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values in cohort filter columns, where a typo silently excludes samples."""
    return audits.value_domains(read_table(spark, data_dir, "sheet_rows"))


def check_duplicate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples uploaded more than once and count their distinct versions."""
    return audits.duplicate_samples(read_table(spark, data_dir, "sheet_rows"))


def check_subject_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subject attributes with conflicting values across all uploads."""
    return audits.subject_conflicts(read_table(spark, data_dir, "sheet_rows"))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unique key violations that appending the valid uploaded rows would cause."""
    valid_df = validation.valid_rows(read_table(spark, data_dir, "sheet_rows"))
    return audits.key_violations(
        with_appended_keys(open_study(spark, data_dir), valid_df)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored foreign keys with no matching row in the parent table."""
    return audits.orphans(open_study(spark, data_dir))


def check_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, negative values and invalid codes per stored column."""
    return audits.column_violations(open_study(spark, data_dir))


def percentage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each sample has every population and that its percentages sum to 100."""
    return check_closure(sample_counts(open_study(spark, data_dir)))


def mixed_up_subject_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subjects linked by shared sample IDs. Each group is one labelling error to resolve."""
    return group_linked_subjects(read_table(spark, data_dir, "sheet_rows"))


def control_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a control chart from healthy donor uploads to detect assay drift."""
    valid_df = first_valid_rows(read_table(spark, data_dir, "sheet_rows"))
    return control_chart(valid_df.where("condition = 'healthy'"))


def approx_distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct uploaded subject and sample counts, by project and month and in total."""
    return distinct_ids_by_month(read_table(spark, data_dir, "sheet_rows"))
