"""Test that sketches and random samples stay within their stated error bounds."""

import math

import pandas as pd
import pytest

from cytotally.operators.sampling import sample_subjects
from cytotally.plans.comparisons import approx_box_summary, approx_rank_effect
from cytotally.plans.quality import approx_distinct_subjects
from tests.support import run_reference_query, collect_sorted_rows


def test_approx_quartiles_are_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    group_keys = ["condition", "treatment", "sample_type", "response", "population"]
    view = run_reference_query("analysis_view", data_dir).dropna(subset="percentage")
    groups = dict(
        list(view.fillna({"response": "unknown"}).groupby(group_keys)["percentage"])
    )
    summaries = approx_box_summary(spark, data_dir).collect()
    assert len(summaries) == len(groups)
    for summary in summaries:
        values = groups[summary[:5]]
        assert (summary.n, summary.min_percentage, summary.max_percentage) == tuple(
            values.agg(["size", "min", "max"])
        )
        for quantile, estimate in (
            (0.25, summary.q1),
            (0.5, summary.median),
            (0.75, summary.q3),
        ):
            assert (values < estimate).sum() <= (quantile + 0.005) * summary.n + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * summary.n - 1


def test_approx_rank_effect_matches_exact_probability_of_superiority(
    spark, awkward_dir
):
    view = run_reference_query("saved_cohort_view", awkward_dir).dropna(
        subset=["percentage", "response"]
    )
    expected = {}
    for key, group in view.groupby(["cohort_name", "population"]):
        ranks = group["percentage"].rank()[group["response"] == "yes"]
        n1, n2 = len(ranks), len(group) - len(ranks)
        if n1 and n2:
            expected[key] = pytest.approx(
                (n1, n2, (ranks.mean() - (n1 + 1) / 2) / n2), abs=0.01
            )
    estimates = approx_rank_effect(spark, awkward_dir).collect()
    assert {row[:2]: row[2:] for row in estimates} == expected


def test_distinct_ids_are_counted_once_per_grouping_set(spark, awkward_dir):
    rows = run_reference_query("sheet_text", awkward_dir).dropna(
        subset=["project", "subject", "sample"]
    )
    rows["month"] = [
        timestamp.date().replace(day=1) for timestamp in rows["received_at"]
    ]
    grouping_sets = [rows, rows.assign(project="")]
    grouping_sets += [df.assign(month="") for df in grouping_sets]
    groups = dict(
        list(pd.concat(grouping_sets).groupby(["project", "month"], sort=False))
    )
    estimates = approx_distinct_subjects(spark, awkward_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row.project or "", row.month_start or ""]
        assert row.n_rows == len(group)
        assert row.approx_subjects == pytest.approx(
            group["subject"].nunique(), rel=0.05, abs=2
        )
        assert row.approx_samples == pytest.approx(
            group["sample"].nunique(), rel=0.05, abs=2
        )


def test_sampling_is_uniform_and_independent_of_row_order(spark, as_if_large):
    ids_df = spark.range(30_001)
    subjects_df = ids_df.selectExpr(
        "string(id) AS subject_id", "string(NULL) AS response"
    )
    sampled = collect_sorted_rows(
        sample_subjects(subjects_df, ["response"]), "subject_id"
    )
    assert len(sampled) == 3_001
    assert sum(int(id_) for (id_,) in sampled) / len(sampled) == pytest.approx(
        15_000, abs=600
    )
    assert (
        collect_sorted_rows(
            sample_subjects(subjects_df.repartition(3), ["response"]), "subject_id"
        )
        == sampled
    )
