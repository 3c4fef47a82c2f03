"""Normalize the wide sheet into the five study tables, and denormalize them again.

Where a function takes ``scope_cols``, those columns identify separate datasets that are normalized
in the same pass, and they come first in each resulting table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cytotally.functions.sql import (
    aggregate,
    extend,
    column_list,
    literal,
    quoted,
    stack,
    varies,
)
from cytotally.operators.frequencies import samples_with_metadata, sample_totals
from cytotally.operators.narrowing import sparse_left_join
from cytotally.operators.ordering import top_n_per_key, mark_first, with_row_number
from cytotally.operators.skew import (
    join_aggregate,
    skew_aware_join,
    materialize_if_large,
    estimate_partition_count,
    aggregate_partitioned,
)
from cytotally.operators.validation import (
    restore_raw_text,
    typed_rows_with_raw_text,
    valid_rows,
)
from cytotally.schema import (
    POPULATIONS,
    SAMPLE_FIELDS,
    STUDY_SCHEMAS,
    SUBJECT_FIELDS,
    Study,
    sheet_fields,
)
from cytotally.sources.scratch import as_table, checkpoint
from cytotally.sources.tables import small_table


def first_valid_rows(
    sheet: DataFrame, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Deduplicate the sheet to the first valid row per sample, with typed columns."""
    selected = sheet.selectExpr("row_id", *map(quoted, sheet_fields(populations)))
    return top_n_per_key(valid_rows(selected, populations), ["sample"], "row_id")


def subject_records(rows: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Build one record per subject from its first typed row, even if that row has no response."""
    records = aggregate(
        rows,
        [*scope_cols, "subject"],
        first=f"min_by(struct({column_list(SUBJECT_FIELDS)}), row_id)",
        first_row_id="min(row_id)",
        n_rows="count(*)",
    )
    return records.select("*", "first.*").drop("first")


def assign_project_ids(rows: DataFrame, offset: int = 0) -> DataFrame:
    """Assign sequential ids to the distinct projects in name order, starting after ``offset``."""
    names = rows.selectExpr("project AS project_name").distinct()
    numbered = with_row_number(names, ["project_name"], "project_id", offset)
    return numbered.select("project_id", "project_name")


def with_project_ids(
    subjects: DataFrame, projects: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``project_id`` to subject records by joining on the project name."""
    ids = projects.withColumnRenamed("project_name", "project")
    return join_aggregate(subjects, ids, [*scope_cols, "project"], spread_by="subject")


def subjects_table(
    subjects: DataFrame, projects: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert subject records to the ``subjects`` table schema."""
    return with_project_ids(subjects, projects, scope_cols).selectExpr(
        *scope_cols,
        "subject AS subject_id",
        "project_id",
        "condition",
        "age",
        "sex",
        "response",
    )


def samples_table(rows: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Convert typed rows to the ``samples`` table schema."""
    return rows.selectExpr(
        *scope_cols, "sample AS sample_id", "subject AS subject_id", *SAMPLE_FIELDS
    )


def declared_panel(populations: Sequence[str] = POPULATIONS) -> dict[str, int]:
    """Assign population ids for a new study in declared order, starting at 1."""
    return {
        name: population_id for population_id, name in enumerate(populations, start=1)
    }


def populations_table(spark: SparkSession, panel: Mapping[str, int]) -> DataFrame:
    """Build the ``cell_populations`` table from a panel."""
    rows = [(population_id, name) for name, population_id in panel.items()]
    return small_table(spark, rows, STUDY_SCHEMAS["cell_populations"])


def long_counts(
    rows: DataFrame, panel: Mapping[str, int], scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each typed row by ``panel`` population, with its id and name. Zeros are kept."""
    counts = {
        name: (literal(population_id), quoted(name))
        for name, population_id in panel.items()
    }
    if not counts:
        # A stack cannot be empty, so use a placeholder to give the empty result its schema.
        rows = rows.where("false")
        counts = {"": ("0L", "0L")}
    stack_expr = stack(counts, "population_name", "population_id", "count")
    long_df = rows.selectExpr(*scope_cols, "sample AS sample_id", stack_expr)
    return long_df.select(
        *scope_cols, "sample_id", "population_id", "population_name", "count"
    )


def counts_table(
    rows: DataFrame, panel: Mapping[str, int], scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert typed rows to the ``cell_counts`` table schema."""
    return long_counts(rows, panel, scope_cols).drop("population_name")


def to_study(
    rows: DataFrame, subjects: DataFrame, populations: Sequence[str] = POPULATIONS
) -> Study:
    """Build the five study tables from typed ``rows``, one per sample, and subject records."""
    return Study(
        **subject_tables(checkpoint(subjects)), **sample_tables(rows, populations)
    )


def subject_tables(subjects: DataFrame) -> dict[str, DataFrame]:
    """Build the ``projects`` and ``subjects`` tables from subject records."""
    projects = assign_project_ids(subjects)
    return {"projects": projects, "subjects": subjects_table(subjects, projects)}


def sample_tables(rows: DataFrame, populations: Sequence[str]) -> dict[str, DataFrame]:
    """Build the three tables that come from typed rows and do not depend on project ids."""
    panel = declared_panel(populations)
    return {
        "samples": samples_table(rows),
        "cell_populations": populations_table(rows.sparkSession, panel),
        "cell_counts": counts_table(rows, panel),
    }


def loadable_rows(
    sheet: DataFrame, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Return the typed loadable rows, each with the response from its subject's first such row.

    A row is loadable if it is the first valid row for its sample and its subject's deduplicated
    rows have no conflicting attributes.
    """
    deduped = checkpoint(first_valid_rows(sheet, populations))
    # Most subjects have identical attributes in every row and need no lookup.
    inconsistent = _validate_subjects(deduped, sheet).where("n_variants > 1")
    inconsistent = as_table(
        inconsistent.selectExpr("subject", "contradicts", "response AS first_said")
    )
    flagged = skew_aware_join(
        deduped, inconsistent, ["subject"], spread_by="sample", how="left"
    )
    reconciled = extend(
        flagged, response="if(contradicts IS NULL, response, first_said)"
    )
    return reconciled.where("contradicts IS NOT TRUE").drop("contradicts", "first_said")


@dataclass(frozen=True)
class ScreeningResult:
    """A sheet's loadable ``rows``, the records of their ``subjects``, and the ``quarantine``.

    The quarantine holds all other rows, unchanged, with a ``reason``: invalid, duplicate or
    conflict.
    """

    rows: DataFrame
    subjects: DataFrame
    quarantine: DataFrame


def screen_sheet(
    sheet: DataFrame, populations: Sequence[str] = POPULATIONS, n_buckets: int = 0
) -> ScreeningResult:
    """Split a sheet into loadable and quarantined rows, parsing and shuffling them only once.

    ``row_id`` must be unique. If ``n_buckets`` is set, each partition of the loadable rows holds
    one bucket's samples, and a checkpoint preserves that partitioning.
    """
    typed = typed_rows_with_raw_text(sheet, populations)
    valid_first = "struct(NOT is_valid_row, row_id)"
    marked = checkpoint(mark_first(typed, ["sample"], valid_first, sheet, n_buckets))
    deduped = marked.where("is_valid_row AND is_first").drop("is_valid_row")
    subjects = as_table(_validate_subjects(deduped, sheet, n_buckets))
    conflicting_subjects = materialize_if_large(
        subjects.where("contradicts").selectExpr("subject", "true AS is_torn")
    )
    flagged = sparse_left_join(
        deduped, conflicting_subjects, "subject", "sample", n_buckets
    )
    rows = flagged.where("is_torn IS NULL").drop("is_torn")
    conflicts = flagged.where("is_torn")
    rejected_by_reason = {
        "if(is_valid_row, 'duplicate', 'invalid')": marked.where(
            "NOT (is_valid_row AND is_first)"
        ),
        "'conflict'": conflicts,
    }
    columns = [quoted(name) for name in sheet.drop("reason").columns]
    parts = [
        restore_raw_text(df).selectExpr(*columns, f"{reason} reason")
        for reason, df in rejected_by_reason.items()
    ]
    return ScreeningResult(
        rows, subjects.where("NOT contradicts"), reduce(DataFrame.union, parts)
    )


def _validate_subjects(
    rows: DataFrame, sheet: DataFrame, n_parts: int = 0
) -> DataFrame:
    """Flag subject conflicts in ``n_parts`` partitions, by default estimated from ``sheet``."""
    return aggregate_partitioned(
        rows,
        ["subject"],
        _flag_subject_conflicts,
        sheet,
        n_parts or estimate_partition_count(sheet),
    )


def _flag_subject_conflicts(rows: DataFrame) -> DataFrame:
    """Return each subject's first-row attributes, with ``contradicts`` set if its rows conflict."""
    variants = aggregate(rows, ["subject", *SUBJECT_FIELDS], row_id="min(row_id)")
    return aggregate(
        variants,
        ["subject"],
        n_variants="count(*)",
        contradicts=f"{varies('project', 'condition', 'age', 'sex')} OR {varies('response')}",
        first=f"min_by(struct({column_list(SUBJECT_FIELDS)}), row_id)",
    ).select("subject", "n_variants", "contradicts", "first.*")


def sample_overview(study: Study, *extra_tables: DataFrame) -> DataFrame:
    """Return every stored sample with its subject, project and count totals, null where missing.

    Any ``extra_tables`` are joined on ``sample_id``, and their columns come directly after it.
    """
    tables = (sample_totals(study.cell_counts), *extra_tables)
    extras = [table.withColumnRenamed("sample_id", "sample") for table in tables]
    return samples_with_metadata(study, how="left", extras=extras).selectExpr(
        "sample AS sample_id",
        *(
            quoted(name)
            for table in extra_tables
            for name in table.drop("sample_id").columns
        ),
        "subject AS subject_id",
        "project_id",
        "project AS project_name",
        "condition",
        "age",
        "sex",
        "response",
        *SAMPLE_FIELDS,
        "n_counts",
        "total_count",
    )
