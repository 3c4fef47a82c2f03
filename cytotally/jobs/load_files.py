"""Bulk-load CSV files as separate datasets, accepting or rejecting each file in full.

All files are processed by the same few Spark jobs. Their datasets share five tables keyed by
``file_id``, which avoids writing five small files per input.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cytotally.functions.fields import parse_integer
from cytotally.functions.sql import (
    aggregate,
    array_literal,
    extend,
    literal,
    is_in,
    over,
    quoted,
)
from cytotally.jobs.audit import NEVER_EMPTIED, Limits, audit_load
from cytotally.operators.normalize import (
    counts_table,
    declared_panel,
    samples_table,
    subject_records,
    subjects_table,
)
from cytotally.operators.skew import skew_aware_join
from cytotally.operators.validation import CODES, MESSAGES, judge_uploads, typed_rows
from cytotally.schema import POPULATIONS, Study, sheet_fields
from cytotally.sources.csv_files import FAULT_MESSAGES, write_csv
from cytotally.sources.csv_records import CsvFiles
from cytotally.sources.scratch import as_table, checkpoint
from cytotally.sources.store import StudyStore
from cytotally.sources.uploads import Uploads

_SCOPE = ("file_id",)

_FILE_MESSAGES = {
    "not_found": "The file was not found.",
    "missing_columns": "The file lacks required columns.",
}

# Load report metrics for each output table.
_TABLE_METRICS = {
    "projects": {"n_projects": "count(*)"},
    "subjects": {
        "n_subjects": "count(*)",
        "n_responders": "count_if(response = 'yes')",
    },
    "samples": {"n_samples": "count(*)"},
    "cell_populations": {"n_populations": "count(*)"},
    "cell_counts": {"n_counts": "count(*)", "total_cells": "sum(count)"},
}
_REPORT_METRICS = (
    "n_projects",
    "n_subjects",
    "n_samples",
    "n_populations",
    "n_counts",
    "n_responders",
    "total_cells",
)


def load_files(
    files_df: DataFrame,
    root: str,
    populations: Sequence[str] = POPULATIONS,
    limits: Limits = NEVER_EMPTIED,
) -> DataFrame:
    """Store every valid file under ``root``, replacing any previous load.

    ``files_df`` has a ``file_id`` and a text ``content`` column. Returns each file's ``status``
    (``loaded`` or the rejection reason) and the row counts written to each table.
    Raises ``LoadRefused`` if the load would empty the store or shrink it beyond ``limits``.
    """
    uploads = Uploads.from_texts(files_df, sheet_fields(populations))
    return _store_accepted(
        uploads, validate_files(uploads, populations), root, populations, limits
    )


def load_folder(
    spark: SparkSession,
    path: str,
    root: str,
    populations: Sequence[str] = POPULATIONS,
    limits: Limits = NEVER_EMPTIED,
    fallback_encoding: str | None = None,
) -> DataFrame:
    """Load CSV files of any size from ``path``, with the same semantics as ``load_files``.

    The result is also written to ``load_report`` under ``root``. The ``refused_files`` report is
    written there first, so it is available even if the entire load is rejected.
    """
    files = CsvFiles(spark, path, fallback_encoding)
    uploads = Uploads.from_files(files, sheet_fields(populations))
    validation_df = validate_files(uploads, populations)
    write_rejected_files(uploads, validation_df, root, populations)
    report_df = _store_accepted(uploads, validation_df, root, populations, limits)
    report_with_names_df = validation_df.select("file_id", "file_name").join(
        report_df, "file_id"
    )
    return write_csv(report_with_names_df.orderBy("file_name"), root, "load_report")


def validate_files(
    uploads: Uploads, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Return each file's ``status`` (``loaded`` or the first failed rule) and ``failed_field``."""
    rule_results_df = judge_uploads(uploads.records, _SCOPE, populations)
    return as_table(
        uploads.files.join(rule_results_df, "file_id", "left").selectExpr(
            "file_id",
            "file_name",
            "absent",
            "n_rows",
            "coalesce(problem, failed_rule, 'loaded') AS status",
            "if(problem IS NULL, failed_field, NULL) AS failed_field",
        )
    )


def write_rejected_files(
    uploads: Uploads,
    validation_df: DataFrame,
    output_dir: str,
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Overwrite the ``refused_files`` report with the errors each site needs to fix.

    ``named_values`` lists the missing columns, all distinct codes in a column with ``bad_codes``,
    or the first non-numeric value in a numeric column. Lists are never truncated.
    """
    rejected_df = validation_df.where("status != 'loaded'")
    value_errors_df = rejected_df.where("status IN ('bad_code', 'not_number')")
    field_cases = " ".join(
        f"WHEN {literal(name)} THEN {quoted(name)}" for name in (*CODES, *populations)
    )
    field_values_df = extend(
        skew_aware_join(
            uploads.records,
            value_errors_df.select("file_id", "failed_field"),
            _SCOPE,
            "row_id",
        ),
        value=f"CASE failed_field {field_cases} END",
        is_code=is_in("failed_field", CODES),
    ).where(f"value IS NOT NULL AND (is_code OR {parse_integer('value')} IS NULL)")
    value_summary_df = aggregate(
        field_values_df,
        _SCOPE,
        codes="sort_array(collect_set(if(is_code, value, NULL)))",
        first_text="min_by(value, row_id)",
    )
    allowed_cases = " ".join(
        f"WHEN '{field}' THEN {array_literal(codes)}" for field, codes in CODES.items()
    )
    message_templates = (MESSAGES | FAULT_MESSAGES | _FILE_MESSAGES).items()
    error_details_df = extend(
        rejected_df.join(value_summary_df, "file_id", "left"),
        allowed=f"CASE failed_field {allowed_cases} ELSE array() END",
        named="""CASE status WHEN 'missing_columns' THEN absent WHEN 'bad_code' THEN codes
            WHEN 'not_number' THEN array(first_text) END""",
        wording=f"map({', '.join(literal(text) for pair in message_templates for text in pair)})[status]",
    )
    message_expr = """replace(replace(wording, '{field}', coalesce(failed_field, '')),
        '{codes}', array_join(allowed, ' or '))"""
    label_expr = "if(status = 'missing_columns', 'Absent: ', 'Found: ')"
    report_df = error_details_df.selectExpr(
        "file_id",
        "file_name",
        "status AS failed_rule",
        "failed_field",
        "array_join(named, ',') AS named_values",
        "if(status = 'bad_code', array_join(array_except(codes, allowed), ','), NULL) AS bad_codes",
        f"""concat_ws(' ', {message_expr}, {label_expr} || '"' || array_join(named, '", "') || '".')
            AS message""",
    )
    return write_csv(
        report_df.orderBy("file_name", "file_id"), output_dir, "refused_files"
    )


def _store_accepted(
    uploads: Uploads,
    validation_df: DataFrame,
    root: str,
    populations: Sequence[str],
    limits: Limits,
) -> DataFrame:
    accepted_df = validation_df.where("status = 'loaded'")
    accepted_ids_df = accepted_df.select("file_id")
    records_df = skew_aware_join(
        uploads.records, accepted_ids_df, _SCOPE, spread_by="row_id", how="left_semi"
    )
    studies = _build_studies_by_file(
        typed_rows(records_df, populations), accepted_ids_df, populations
    )
    # A sample can appear in any number of files, so its id is not a suitable bucketing key.
    store = StudyStore(
        validation_df.sparkSession, root, scope="file_id bigint", buckets=0
    )
    draft = store.draft()
    draft.write(studies.tables())
    n_input_rows = aggregate(accepted_df, [], n="coalesce(sum(n_rows), 0)").first().n
    audit_load(draft, n_input_rows, limits, len(populations))
    return _build_load_report(
        validation_df.select("file_id", "status"), draft.publish()
    )


def _build_studies_by_file(
    records_df: DataFrame, accepted_ids_df: DataFrame, populations: Sequence[str]
) -> Study:
    subjects_df = checkpoint(subject_records(records_df, _SCOPE))
    projects_df = (
        subjects_df.select("file_id", "project")
        .distinct()
        .selectExpr(
            "file_id",
            f"bigint(row_number() {over(_SCOPE, 'project')}) AS project_id",
            "project AS project_name",
        )
    )
    panels_df = accepted_ids_df.selectExpr(
        "file_id", f"posexplode({array_literal(populations)}) AS (place, name)"
    )
    return Study(
        projects=projects_df,
        subjects=subjects_table(subjects_df, projects_df, _SCOPE),
        samples=samples_table(records_df, _SCOPE),
        cell_populations=panels_df.selectExpr(
            "file_id", "place + 1L AS population_id", "name AS population_name"
        ),
        cell_counts=counts_table(records_df, declared_panel(populations), _SCOPE),
    )


def _build_load_report(status_df: DataFrame, study: Study) -> DataFrame:
    metric_dfs = (
        aggregate(df, _SCOPE, **_TABLE_METRICS[name])
        for name, df in study.tables().items()
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        metric_dfs,
        status_df,
    )
    agg_exprs = {name: f"coalesce(max({name}), 0)" for name in _REPORT_METRICS}
    return aggregate(combined_df, _SCOPE, status="max(status)", **agg_exprs)
