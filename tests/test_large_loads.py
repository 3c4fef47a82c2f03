"""Large loads keep their tasks small and move each row as seldom as they can."""

import pyarrow.parquet as pq
import pytest
from cytotally.operators.audits import duplicate_samples
from cytotally.operators.narrowing import BLOOM_SETTING, sparse_left_join
from cytotally.operators.normalize import (
    loadable_rows,
    sample_overview,
    screen_sheet,
    to_study,
)
from cytotally.operators.skew import aggregate_partitioned
from cytotally.sources.buckets import Buckets
from cytotally.sources.lines import read_lines
from cytotally.sources.scratch import as_table
from cytotally.sources.store import StudyStore
from tests.builders import make_sheet_df, sheet_row
from tests.support import iter_plan_nodes, collect_sorted_rows, settings


@pytest.fixture
def store(spark, tmp_path):
    return StudyStore(spark, str(tmp_path / "store"))


@pytest.fixture
def task_sizes(monkeypatch):
    """How many rows each task gave to the verdicts on subjects, or to a lookup's tables."""
    sizes = []

    def recorded(frame):
        table = as_table(frame)
        sizes.extend(pq.read_metadata(file).num_rows for file in table.inputFiles())
        return table

    for module in ("normalize", "narrowing"):
        monkeypatch.setattr(f"cytotally.operators.{module}.as_table", recorded)
    return sizes


def get_max_shuffle_rows(frame):
    """The rows of the largest shuffle in the plan of a frame that has been collected."""
    nodes = iter_plan_nodes(frame._jdf.queryExecution().executedPlan().executedPlan())
    shuffles = [node.metrics() for node in nodes if node.nodeName() == "Exchange"]
    return max(
        (own.apply("shuffleRecordsWritten").value() for own in shuffles), default=0
    )


def test_buckets_multiply_instead_of_growing_with_the_study(store):
    sizes = [0, 60_000, 1_000_000, 30_000_000, 180_000_000]
    assert [store.draft(n_samples).n_buckets for n_samples in sizes] == [
        1,
        3,
        4,
        120,
        720,
    ]


def test_a_draft_of_unknown_size_is_not_written_by_one_task(store):
    assert store.draft().n_buckets == 4


def test_rows_of_unrepeated_samples_are_not_shuffled(spark, as_if_large):
    sheet = make_sheet_df(
        spark, [sheet_row(n, sample=f"s{n % 20_000}") for n in range(21_100)]
    )
    found = duplicate_samples(sheet)
    assert collect_sorted_rows(found) == sorted(
        (f"s{n}", 2, 1, 2, 2, n, n + 20_000) for n in range(1_100)
    )
    assert get_max_shuffle_rows(found) < sheet.count() / 2


@pytest.mark.parametrize("bloom_bytes", ["32", "512", "65536"])
def test_a_lookup_is_exact_however_full_its_filter(spark, as_if_large, bloom_bytes):
    rows = spark.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 7)) AS key"
    )
    table = spark.range(0, 9_000, 7).selectExpr("id AS key", "-id AS value")
    with settings(spark, {BLOOM_SETTING: bloom_bytes}):
        found = sparse_left_join(rows, table, "key", "id")
    assert collect_sorted_rows(found) == collect_sorted_rows(
        rows.join(table, "key", "left")
    )


def test_rows_of_consistent_subjects_stay_in_their_buckets(spark, as_if_large):
    torn = [sheet_row(-1 - n, subject=f"subject{n}", age="51") for n in range(1_100)]
    screening = screen_sheet(
        make_sheet_df(spark, [*map(sheet_row, range(5_000)), *torn]), n_buckets=3
    )
    assert sorted(row.row_id for row in screening.rows.collect()) == list(
        range(1_100, 5_000)
    )
    assert get_max_shuffle_rows(screening.rows) < 400
    set_aside = collect_sorted_rows(screening.quarantine, "row_id", "reason")
    assert set_aside == [(n, "conflict") for n in range(-1_100, 1_100)]


def make_skewed_sheet(spark):
    """1,600 subjects with a row each, and two donors with 200, one of whom changes age."""
    steady = [sheet_row(n, subject="steady") for n in range(1_600, 1_800)]
    torn = [
        sheet_row(n, subject="torn", age=str(n // 1_999)) for n in range(1_800, 2_000)
    ]
    return make_sheet_df(spark, [*map(sheet_row, range(1_600)), *steady, *torn])


def test_loadable_rows_are_judged_in_as_many_tasks_as_they_need(
    spark, as_if_large, task_sizes, monkeypatch
):
    monkeypatch.setattr("cytotally.operators.skew._ROWS_PER_PART", 200, raising=False)
    early = [sheet_row(n, response=None) for n in range(1_000)]
    assessed = [
        sheet_row(1_000 + n, subject=f"subject{n}", response="no") for n in range(1_000)
    ]
    loadable = loadable_rows(make_sheet_df(spark, [*early, *assessed]))
    assert collect_sorted_rows(loadable, "row_id", "response") == [
        (n, None) for n in range(2_000)
    ]
    assert max(task_sizes) <= 150


@pytest.mark.parametrize("n_hot", [0, 1_000])
def test_a_lookup_joins_in_as_many_tasks_as_it_has_parts(
    spark, as_if_large, task_sizes, n_hot
):
    rows = spark.range(20_000, numPartitions=40).selectExpr(
        "id", f"greatest(id, {n_hot}) AS key"
    )
    table = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    found = sparse_left_join(rows, table, "key", "id", n_parts=40)
    assert collect_sorted_rows(found) == collect_sorted_rows(
        rows.join(table, "key", "left")
    )
    assert max(task_sizes) < 700


def test_a_frequent_key_is_combined_before_it_is_shuffled(spark, as_if_large):
    rows = spark.range(4_000, numPartitions=2).selectExpr(
        "nullif(greatest(id, 199), 199) AS key"
    )
    sizes = aggregate_partitioned(
        rows, ["key"], lambda own: own.groupBy("key").count(), rows, 40
    )
    assert collect_sorted_rows(sizes) == [
        (None, 200),
        *((key, 1) for key in range(200, 4_000)),
    ]
    assert get_max_shuffle_rows(sizes) == 3_800


def test_a_screened_study_is_stored_without_another_shuffle(spark, store, monkeypatch):
    screening = screen_sheet(
        make_sheet_df(spark, [sheet_row(n) for n in range(40)]), n_buckets=3
    )
    monkeypatch.delattr(Buckets, "deal")
    stored = store.replace(to_study(screening.rows, screening.subjects), dealt_to=3)
    assert len(stored.cell_counts.inputFiles()) == 3
    assert (
        collect_sorted_rows(sample_overview(stored), "n_counts", "total_count")
        == [(5, 50)] * 40
    )


def test_frequent_and_missing_sample_ids_are_screened_like_any_other(
    spark, as_if_large
):
    unnamed = [sheet_row(n, sample=None, age="old") for n in range(60)]
    resent = [
        sheet_row(n, sample="a", age="-1" if n < 70 else "07") for n in range(60, 120)
    ]
    screening = screen_sheet(make_sheet_df(spark, [*unnamed, *resent]), n_buckets=3)
    assert collect_sorted_rows(screening.rows, "row_id", "age") == [(70, 7)]
    assert collect_sorted_rows(screening.quarantine, "row_id", "age", "reason") == [
        *((n, "old", "invalid") for n in range(60)),
        *((n, "-1", "invalid") for n in range(60, 70)),
        *((n, "07", "duplicate") for n in range(71, 120)),
    ]


def test_the_copy_of_a_sheets_lines_is_tightly_compressed(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("a,b\n1,2\n")
    (copy,) = read_lines(spark, str(tmp_path)).rows.inputFiles()
    assert pq.read_metadata(copy).row_group(0).column(0).compression == "ZSTD"
