"""Tests for the loader's validation rules, one violation at a time."""

import pytest

from cytotally import SheetError
from cytotally.operators import audits
from cytotally.operators.validation import (
    judge_uploads,
    require_valid_upload,
    row_violations,
)
from cytotally.schema import TIME
from cytotally.sources.store import open_study
from tests.builders import make_sheet_df, sheet_row, write_tables
from tests.support import collect_sorted_rows

# Each case is (overrides for the second of two valid rows, first violated rule, offending field).
VALIDATION_CASES = [
    ({}, None, None),
    ({"b_cell": "12.7", TIME: "-7", "age": "-0.5", "response": "NA"}, None, None),
    ({"subject": "subject1", "age": "50.0", "treatment": "other"}, None, None),
    ({"subject": "subject1", "age": None, "sex": "", "condition": None}, None, None),
    ({"sample": "N/A", "subject": None}, "missing_key", "sample"),
    ({"subject": None, "sample": "s1"}, "missing_key", "subject"),
    ({"sample": "s1", "sex": "m"}, "duplicate_sample", "sample"),
    ({"sex": "m", "response": "maybe"}, "bad_code", "sex"),
    ({"response": "maybe", "b_cell": "abc"}, "bad_code", "response"),
    ({"nk_cell": "abc", "monocyte": None}, "not_number", "nk_cell"),
    ({"cd8_t_cell": None, "cd4_t_cell": "abc"}, "missing_count", "cd8_t_cell"),
    ({"b_cell": "-5"}, "negative_count", "b_cell"),
    ({"b_cell": "-0.5", "cd8_t_cell": "abc"}, "negative_count", "b_cell"),
    ({"subject": "subject1", "age": "50.5", "sex": "F"}, "subject_conflict", "age"),
    (
        {"subject": "subject1", "response": "no", "treatment": None},
        "subject_conflict",
        "response",
    ),
    ({"subject": "subject1", "project": None}, "constraint", None),
    ({"age": "-1"}, "constraint", None),
    ({"sex": None}, "constraint", None),
    ({TIME: "baseline"}, "constraint", None),
]


def test_each_upload_reports_first_violated_rule(spark):
    rows = []
    for upload_id, (overrides, _, _) in enumerate(VALIDATION_CASES):
        rows += [
            sheet_row(1, upload_id=upload_id),
            sheet_row(2, upload_id=upload_id, **overrides),
        ]
    assert collect_sorted_rows(judge_uploads(make_sheet_df(spark, rows))) == [
        (upload_id, 2, rule is None, rule, field)
        for upload_id, (_, rule, field) in enumerate(VALIDATION_CASES)
    ]


def test_invalid_upload_raises_value_error_with_rule_and_field(spark):
    with pytest.raises(ValueError, match="b_cell holds a negative count") as exc_info:
        require_valid_upload(make_sheet_df(spark, [sheet_row(1, b_cell="-5")]))
    assert (exc_info.value.rule, exc_info.value.field) == ("negative_count", "b_cell")


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(SheetError, match=r"\['age', 'monocyte'\]"):
        require_valid_upload(
            make_sheet_df(spark, [sheet_row(1)]).drop("monocyte", "age")
        )


def test_all_row_violations_are_listed_with_raw_values(spark):
    invalid_row = sheet_row(
        2, project="NA", sex="m", age="-1", b_cell="-0.5", nk_cell="?", sample=None
    )
    assert collect_sorted_rows(
        row_violations(make_sheet_df(spark, [sheet_row(1, response=None), invalid_row]))
    ) == [
        (2, "age", "negative", "-1"),
        (2, "b_cell", "negative", "-0.5"),
        (2, "nk_cell", "not_number", "?"),
        (2, "project", "missing", "NA"),
        (2, "sample", "missing", None),
        (2, "sex", "bad_code", "m"),
    ]


def test_audits_detect_column_uniqueness_and_foreign_key_violations(spark, tmp_path):
    tables = {
        "projects": [(1, "p1"), (2, "p1")],
        "subjects": [
            ("u1", 1, None, -1, "m", None),
            ("u2", 9, "melanoma", 0, "F", "maybe"),
        ],
        "samples": [("s1", "u1", "none", "WB", -7)],
        "cell_populations": [(1, "b_cell")],
        "cell_counts": [("s1", 1, -1), ("s1", 1, 0), ("s1", 1, 0), ("s2", 1, 0)],
    }
    study = open_study(spark, write_tables(tmp_path, tables))
    assert collect_sorted_rows(
        audits.column_violations(study).where("NOT passed").drop("passed")
    ) == [
        ("cell_counts.count", 4, 0, 1),
        ("subjects.age", 2, 0, 1),
        ("subjects.condition", 2, 1, 0),
        ("subjects.response", 2, 0, 1),
        ("subjects.sex", 2, 0, 1),
    ]
    assert collect_sorted_rows(
        audits.key_violations(study).where("NOT passed").drop("passed")
    ) == [
        ("cell_counts.sample_id+population_id", 4, 1, 2),
        ("projects.project_name", 2, 1, 1),
    ]
    assert collect_sorted_rows(audits.orphans(study)) == [
        ("cell_counts.sample_id", "s2", 1),
        ("subjects.project_id", "9", 1),
    ]
