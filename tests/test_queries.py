"""Test that query results match their reference SQL definitions, where available."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from cytotally.operators.cohorts import BASELINE, ALL_SAMPLES
from cytotally.operators.frequencies import analysis_samples
from cytotally.plans.catalog import all_queries
from cytotally.plans.definitions import definition
from cytotally.sources.store import open_study
from tests.support import assert_same_rows, iter_plan_nodes, run_duckdb_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (resources.files("cytotally.plans") / f"sql/{name}.sql").is_file()
]

# Together, these queries cover every strategy for handling hot keys.
SKEW_SENSITIVE = [
    "assign_visit_windows",
    "box_outliers",
    "change_from_baseline",
    "check_duplicate_samples",
    "cohort_attrition",
    "cohort_members",
    "control_drift",
    "dashboard_overview",
    "distinct_samples",
    "frequencies_from_sheet",
    "strata_screen_fdr",
    "treatment_episodes",
]

MAIN_RESULTS = [
    "compare_responders",
    "frequencies_with_metadata",
    "mann_whitney_by_project",
    "study_report",
    "validate_uploads",
]


def assert_matches_definition(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert_same_rows(result_df.toArrow(), run_duckdb_sql(definition(name), data_dir))


@pytest.fixture(scope="module")
def awkward_outcomes(request, spark, awkward_dir):
    """Run the selected comparisons concurrently, since small queries leave most cores idle."""
    selected = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(assert_matches_definition, spark, name, awkward_dir)
            for name in (test.callspec.params["name"] for test in selected)
        }


def test_cohort_predicates_are_pushed_down_to_scans(spark, data_root, capsys):
    QUERIES["compare_responders"](spark, f"{data_root}/sf0.001").explain("formatted")
    lines = capsys.readouterr().out.splitlines()
    pushed_filters = " ".join(
        line for line in lines if line.startswith("PushedFilters")
    )
    for predicate in (
        "(condition,melanoma)",
        "(treatment,miraclib)",
        "(sample_type,PBMC)",
    ):
        assert predicate in pushed_filters
    assert not any("age:" in line for line in lines if line.startswith("ReadSchema"))
    assert not any("Python" in line for line in lines)


def test_counts_are_filtered_by_cohort_before_aggregation(spark, trial_dir):
    samples_df = analysis_samples(open_study(spark, trial_dir), BASELINE).rows
    plan = samples_df._jdf.queryExecution().optimizedPlan()
    (counts_agg,) = (
        node for node in iter_plan_nodes(plan) if node.nodeName() == "Aggregate"
    )
    assert (
        "Join LeftSemi" in counts_agg.toString() and "melanoma" in counts_agg.toString()
    )


@pytest.mark.parametrize("cohort", [ALL_SAMPLES, BASELINE])
def test_counts_are_shuffled_only_by_sample(spark, trial_dir, as_if_large, cohort):
    samples_df = analysis_samples(open_study(spark, trial_dir), cohort).rows
    plan = samples_df._jdf.queryExecution().executedPlan().initialPlan()
    shuffles = [node for node in iter_plan_nodes(plan) if node.nodeName() == "Exchange"]
    (counts_shuffle,) = (
        node for node in shuffles if "population_id" in node.toString()
    )
    assert (
        counts_shuffle.outputPartitioning()
        .toString()
        .startswith("hashpartitioning(sample#")
    )
