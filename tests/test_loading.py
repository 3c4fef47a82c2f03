"""Test the data visible to readers after store loads and maintenance, including failures."""

from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from cytotally.jobs.load_files import load_files
from cytotally.jobs.project_folders import ProjectCounts
from cytotally.jobs.repair import repair
from cytotally.operators import audits
from cytotally.operators.frequencies import SampleCounts, analysis_view
from cytotally.sources.store import StudyStore, open_study
from cytotally.sources.tables import read_table, small_table
from tests.builders import PROJECTS, make_count_fields, to_csv_text, sheet_row
from tests.support import collect_sorted_rows

TWO_SAMPLES = [
    sheet_row(1, project="p2", b_cell="12.7"),
    sheet_row(
        2,
        project="p10",
        age="60",
        sex="F",
        response="no",
        **make_count_fields(20, 20, 20, 20, 0)
    ),
]


@pytest.fixture
def store(spark, tmp_path):
    return StudyStore(spark, str(tmp_path / "store"))


def collect_study_tables(study):
    return {name: collect_sorted_rows(table) for name, table in study.tables().items()}


def test_repair_quarantines_orphans_and_is_idempotent(spark, awkward_dir, store):
    repair(open_study(spark, awkward_dir), store)
    assert ("only_unlisted", 99, 5, "no_sample") in collect_sorted_rows(
        store.quarantine(), "sample_id", "population_id", "count", "reason"
    )
    assert audits.orphans(store.read()).isEmpty()
    assert set(collect_sorted_rows(repair(store.read(), store), "outcome")) == {
        ("kept",)
    }


def test_files_are_stored_separately_and_rejected_files_write_no_rows(spark, tmp_path):
    csv_texts = [
        to_csv_text(TWO_SAMPLES),
        to_csv_text(TWO_SAMPLES * 2),
        to_csv_text(TWO_SAMPLES[:1]),
    ]
    files_df = small_table(
        spark, enumerate(csv_texts), "file_id bigint, content string"
    )
    assert collect_sorted_rows(
        load_files(files_df, str(tmp_path)), "file_id", "status", "n_counts"
    ) == [
        (0, "loaded", 10),
        (1, "duplicate_sample", 0),
        (2, "loaded", 5),
    ]
    stored = collect_study_tables(
        StudyStore(spark, str(tmp_path), scope="file_id bigint").read()
    )
    assert stored["projects"] == [(0, 1, "p10"), (0, 2, "p2"), (2, 1, "p2")]
    assert all({row[0] for row in rows} == {0, 2} for rows in stored.values())


def test_project_refresh_does_not_rewrite_other_partitions(spark, tmp_path):
    def make_counts(projects, count):
        rows = [(name, "s", count) for name in projects]
        wide_df = small_table(
            spark, rows, "project string, sample string, b_cell bigint"
        )
        return SampleCounts.from_wide(wide_df, ["b_cell"])

    names = [*PROJECTS, "", "long " * 100]
    table = ProjectCounts(spark, str(tmp_path))
    table.replace_projects(make_counts(names, 1))
    original_files = set(tmp_path.rglob("part-*"))
    assert len({file.parent.name.lower() for file in original_files}) == len(names)

    report = table.refresh(make_counts(["p2", "new"], 5))
    expected = dict.fromkeys(names, ("kept", 1)) | {
        "p2": ("replaced", 5),
        "new": ("added", 5),
    }
    assert {
        row.project: (row.action, row.total_cells) for row in report.collect()
    } == expected
    assert len(original_files - set(tmp_path.rglob("part-*"))) == 1
