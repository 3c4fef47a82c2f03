"""Code paths for large or skewed data return the same rows as the standard code paths."""

import random
from itertools import groupby
from types import SimpleNamespace

import pytest

from cytotally.operators.linkage import connected_components
from cytotally.operators.ordering import (
    top_n_per_key,
    label_runs,
    with_row_number,
    with_trailing_aggregates,
)
from cytotally.operators.skew import hot_key_predicate, skew_aware_join
from cytotally.sources.scratch import shared_folder
from cytotally.sources.tables import small_table
from tests.support import collect_sorted_rows, settings


@pytest.fixture
def skewed(spark):
    return spark.range(600).selectExpr("id", "if(id % 3 > 0, 0, nullif(id, 3)) AS key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(0, 600, 2).selectExpr("id AS key", "-id AS value")
    salted_df = skew_aware_join(skewed, lookup_df, ["key"], spread_by="id", how=how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_hot_key_requires_high_absolute_and_relative_row_count(spark):
    def find_hot_keys(key_expr):
        df = spark.range(3_000_000).selectExpr(f"{key_expr} AS key")
        return collect_sorted_rows(
            df.where(hot_key_predicate(df, ["key"]) or "false").distinct()
        )

    assert find_hot_keys("if(id % 3 = 0, -1, id)") == [(-1,)]
    assert find_hot_keys("id % 100") == []


def test_hot_key_is_distributed_across_partitions(spark, skewed, as_if_large):
    joined_df = skew_aware_join(
        skewed, spark.range(600).toDF("key"), ["key"], spread_by="id"
    )
    partition_ids = [
        partition_id
        for key, partition_id in joined_df.selectExpr(
            "key", "spark_partition_id()"
        ).collect()
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < 400


def test_top_n_per_key_applies_partial_limit_before_shuffle(skewed, capsys):
    top_n_per_key(skewed, ["key"], "id").explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[-1]


def test_row_numbers_are_contiguous_across_partitions(spark, as_if_large):
    ids = [f"x{i}" for i in range(200)] + ["X", "é", "\U0001f9ea", "～", ""]
    numbered_df = with_row_number(
        small_table(spark, zip(ids), "id string"), ["id"], "no", after=10
    )
    assert collect_sorted_rows(numbered_df, "no", "id") == list(
        enumerate(sorted(ids), start=11)
    )


def test_runs_continue_across_hot_key_partitions(spark, as_if_large):
    rng = random.Random(0)
    series = {
        "steady": ["a"] * 150,
        "restless": [rng.choice(["a", "b", None]) for _ in range(150)],
        "long_middle": ["a"] + [None] * 120 + ["a"],
        "cold": ["a", "a", "b"],
    }
    rows, expected = [], []
    for key, values in series.items():
        rows += [(key, position, value) for position, value in enumerate(values)]
        run_numbers = [
            run_no
            for run_no, (_, run) in enumerate(groupby(values), start=1)
            for _ in run
        ]
        positions = [None, *range(len(values)), None]
        expected += [
            (key, i, run_no, positions[i], positions[i + 2])
            for i, run_no in enumerate(run_numbers)
        ]
    df = small_table(spark, rows, "key string, turn bigint, value string")
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        labelled_df = label_runs(df, ["key"], ["turn"], ["value"])
        actual = collect_sorted_rows(
            labelled_df, "key", "turn", "run_no", "previous.turn", "next.turn"
        )
    assert actual == sorted(expected)


@pytest.mark.parametrize("length", [3, 20])
def test_trailing_windows_span_multiple_partitions(spark, as_if_large, length):
    rows = [
        (key, position)
        for key, size in (("hot", 100), ("cold", 22))
        for position in range(size)
    ]
    df = small_table(spark, rows, "key string, turn bigint")
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        actual = collect_sorted_rows(
            with_trailing_aggregates(
                df, ["key"], ["turn"], length, {"total": "sum(turn)"}
            )
        )
    assert actual == sorted(
        (key, position, sum(range(position - length, position)))
        for key, position in rows
        if position >= length
    )


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(500, leaf) for leaf in range(100, 200)] * 2
    components_df = connected_components(
        small_table(spark, edges, "high bigint, low bigint")
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([*range(100, 200), 500], 100)
    assert collect_sorted_rows(components_df, "node", "root") == sorted(
        expected.items()
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
