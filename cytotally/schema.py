"""The data model: the wide sheet that sites upload and the five tables it is normalized into."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Cell populations counted in a sheet. Their order determines both numbering and report order.
POPULATIONS = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

# Allowed codes. Responders come first wherever the two arms are listed.
SEXES = ("M", "F")
RESPONSES = ("yes", "no")

TIME = "time_from_treatment_start"

# Metadata columns that precede the count columns, in sheet order.
LABEL_FIELDS = (
    "project",
    "subject",
    "condition",
    "age",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
    TIME,
)
SUBJECT_FIELDS = ("project", "condition", "age", "sex", "response")
SAMPLE_FIELDS = ("treatment", "sample_type", TIME)


def sheet_fields(populations: Sequence[str] = POPULATIONS) -> tuple[str, ...]:
    """Return all required sheet columns."""
    return (*LABEL_FIELDS, *populations)


def numeric_fields(populations: Sequence[str] = POPULATIONS) -> tuple[str, ...]:
    """Return the sheet columns that are stored as integers."""
    return ("age", TIME, *populations)


def typed_schema(fields: Sequence[str]) -> str:
    """Return the DDL schema of the given sheet columns after casting."""
    numeric = numeric_fields()
    return ", ".join(
        f"{field} {'bigint' if field in numeric else 'string'}" for field in fields
    )


STUDY_SCHEMAS = {
    "projects": "project_id bigint, project_name string",
    "subjects": (
        "subject_id string, project_id bigint, condition string, age bigint, sex string, "
        "response string"
    ),
    "samples": (
        f"sample_id string, subject_id string, treatment string, sample_type string, {TIME} bigint"
    ),
    "cell_populations": "population_id bigint, population_name string",
    "cell_counts": "sample_id string, population_id bigint, count bigint",
}

INPUT_SCHEMAS = {
    "sheet_rows": (
        "row_id bigint, upload_id bigint, exported_at timestamp, received_at timestamp, "
        + ", ".join(f"{field} string" for field in sheet_fields())
    ),
    "sheet_files": "file_id bigint, file_name string, received_at timestamp, content string",
    "sample_picks": "pick_id bigint, sample_ids array<string>",
    "cohort_specs": (
        "cohort_name string, project_names array<string>, conditions array<string>, "
        "sexes array<string>, responses array<string>, treatments array<string>, "
        "sample_types array<string>, times array<bigint>"
    ),
    "visit_schedules": (
        "project_id bigint, planned_time bigint, earliest_time bigint, latest_time bigint"
    ),
}


@dataclass(frozen=True)
class Study:
    """A normalized study: project -> subject -> sample -> count <- population."""

    projects: DataFrame
    subjects: DataFrame
    samples: DataFrame
    cell_populations: DataFrame
    cell_counts: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the five tables keyed by name, parent tables first."""
        return {name: getattr(self, name) for name in STUDY_SCHEMAS}

    def create_views(self, prefix: str = "") -> None:
        """Register the tables as temporary views for ad hoc ``spark.sql`` queries."""
        for name, table in self.tables().items():
            table.createOrReplaceTempView(prefix + name)
