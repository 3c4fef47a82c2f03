"""Test report output and custom cohorts."""

from pathlib import Path

import pandas as pd
import pytest

from cytotally import Cohort
from cytotally.operators.frequencies import analysis_samples
from cytotally.schema import TIME
from cytotally.sources.store import open_study
from tests.support import run_reference_query, collect_sorted_rows

# Sort columns for each report table.
SORT_KEYS = {
    "relative_frequencies": ["sample", "population"],
    "compare_responders": ["sort_position"],
    "box_summary": ["sort_position"],
    "baseline_cohort": ["sample"],
}


@pytest.mark.parametrize(
    ("cohort", "condition"),
    [
        (Cohort(sample=[]), "sample == sample"),
        (Cohort(sample=["s7", "s200", "unknown"]), "sample in ['s7', 's200']"),
        (
            Cohort(project=["P2", "007"], sex="F"),
            "project in ['P2', '007'] and sex == 'F'",
        ),
        (
            Cohort(response=["no", None], **{TIME: 0}),
            f"response == 'no' and {TIME} == 0",
        ),
    ],
)
def test_cohort_selects_exactly_the_matching_samples(
    spark, trial_dir, cohort, condition
):
    expected = run_reference_query("analysis_view", trial_dir).query(condition)[
        "sample"
    ]
    selected_df = analysis_samples(open_study(spark, trial_dir), cohort).rows
    assert collect_sorted_rows(selected_df, "sample") == sorted(zip(expected.unique()))
