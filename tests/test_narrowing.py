"""Test that counts for unselected samples are filtered at the scan, for any cohort size."""

from dataclasses import replace

import pytest

from cytotally.operators import narrowing
from cytotally.operators.cohorts import BASELINE, Cohort
from cytotally.operators.frequencies import analysis_view
from cytotally.operators.narrowing import BLOOM_SETTING, BloomFilter, prefilter_by_keys
from cytotally.operators.picks import frequencies_for_samples, frequencies_by_pick
from cytotally.plans.frequencies import filter_samples
from cytotally.sources.store import StudyStore, open_study
from cytotally.sources.tables import small_table
from tests.support import iter_plan_nodes, collect_sorted_rows, settings


@pytest.fixture
def no_literals(monkeypatch):
    monkeypatch.setattr(narrowing, "_MOST_LITERALS", 0)


def get_pre_aggregation_plan(df):
    plan = df._jdf.queryExecution().optimizedPlan()
    aggregates = (
        node.toString()
        for node in iter_plan_nodes(plan)
        if node.nodeName() == "Aggregate"
    )
    (counts_agg,) = (text for text in aggregates if "population_id" in text)
    return counts_agg


@pytest.mark.parametrize(
    ("n_bytes", "most_passing"), [(1 << 20, 0.02), (10_000, 0.2), (100, 1)]
)
def test_prefilter_keeps_all_matches_and_bounds_false_positives(
    spark, as_if_large, n_bytes, most_passing
):
    df = spark.range(200_000).selectExpr("id", "nullif('s' || id, 's1') AS key")
    with settings(spark, {BLOOM_SETTING: str(n_bytes)}):
        filtered_df = prefilter_by_keys(df, df.where("id % 10 = 0 OR id = 1"), "key")
    n_matches, n_false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert n_matches == 20_000 and 0 < n_false_positives <= most_passing * 180_000


def test_bloom_filter_size_is_bounded_regardless_of_key_count(spark):
    assert BloomFilter.of(spark.range(100_000), "id", n_blocks=50).blocks.count() == 50


def test_large_cohort_prefilters_counts_before_shuffle(
    spark, trial_dir, request, no_literals
):
    study = open_study(spark, trial_dir)
    expected = collect_sorted_rows(analysis_view(study, BASELINE))
    request.getfixturevalue("as_if_large")
    # Use an undersized Bloom filter to produce many false positives.
    with settings(spark, {BLOOM_SETTING: "256"}):
        view = analysis_view(study, BASELINE)
    assert "Join LeftSemi" in get_pre_aggregation_plan(
        view
    ) and "bloom" in get_pre_aggregation_plan(view)
    assert collect_sorted_rows(view) == expected


def collect_with_scan_count(df):
    """Collect `df` and return its row count and the number of cell count rows read from Parquet."""
    rows = df.collect()
    plan = df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    scans = (
        node
        for node in iter_plan_nodes(plan)
        if node.nodeName().startswith("Scan parquet")
    )
    (counts_scan,) = (node for node in scans if "population_id" in node.toString())
    return len(rows), counts_scan.metrics().apply("numOutputRows").value()


def test_small_sample_selection_reads_few_parquet_pages(spark, trial_dir, tmp_path):
    counts_df = spark.range(1_000_000).selectExpr(
        "'s' || id % 200000 AS sample_id",
        "1 + id div 200000 AS population_id",
        "id AS count",
    )
    large_study = replace(open_study(spark, trial_dir), cell_counts=counts_df)
    study = StudyStore(spark, str(tmp_path), buckets=2).replace(large_study)
    picks_df = small_table(
        spark, [(1, ["s7", None])], "pick_id bigint, sample_ids array<string>"
    )
    for result_df in (
        frequencies_for_samples(study, ["s7"]),
        frequencies_by_pick(study, picks_df),
        analysis_view(study, Cohort(sample="s7")),
    ):
        n_rows, n_scanned = collect_with_scan_count(result_df)
        assert n_rows == 5 and n_scanned <= 50_000
