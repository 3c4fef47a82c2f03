"""Test shard balance, rebalancing and slot assignment in the weighted hash tree."""

import json
import math
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from cytotally.llm.sharding import (
    Shard,
    assign_shards,
    build_balanced_tree,
    locate,
    with_extra_shard,
    write_shards,
)
from tests.llm.corpora import documents, uses_python_worker
from tests.support import collect_sorted_rows, settings

TREE = build_balanced_tree(regions=2, racks=3, shards=4)


def collect_placements(spark, tree):
    placements_df = locate(spark.range(60_000).toDF("doc_id"), tree, "place")
    return (
        placements_df.select("doc_id", "place.*")
        .toArrow()
        .to_pandas()
        .set_index("doc_id")
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        replace(shard, weight=shard.number % 3 if shard.number > 3 else 0)
        for shard in TREE
    ]
    placements = collect_placements(spark, tree[1::2] + tree[::2])
    shares = placements["shard"].value_counts(normalize=True)
    total_weight = sum(shard.weight for shard in tree)
    for shard in tree:
        assert shares.get(shard.number, 0) == pytest.approx(
            shard.weight / total_weight, rel=0.08
        )
    assert set(placements.itertuples(index=False)) <= {
        (s.region, s.rack, s.number) for s in tree
    }


def place_document_reference(tree, doc_id):
    def compute_rendezvous_score(path, weight):
        digest = 42
        for value in (
            bytes(8),
            json.dumps(path).encode(),
            doc_id.to_bytes(8, "little"),
        ):
            digest = xxh64_intdigest(value, digest)
        return -math.log(((digest >> 12) + 0.5) / 2**52) / weight

    selected_path = ()
    for depth in (1, 2, 3):
        child_weights = Counter()
        for shard in tree:
            if (path := (shard.region, shard.rack, shard.number))[
                : depth - 1
            ] == selected_path:
                child_weights[path[:depth]] += shard.weight
        selected_path, _ = min(
            child_weights.items(), key=lambda child: compute_rendezvous_score(*child)
        )
    return selected_path


def test_placements_match_reference_tree_traversal(spark):
    tree = [replace(shard, weight=1 + shard.number % 5) for shard in TREE]
    actual = (
        collect_placements(spark, tree).sort_index()[:2_000].itertuples(index=False)
    )
    assert list(actual) == [
        place_document_reference(tree, doc_id) for doc_id in range(2_000)
    ]


def test_document_epochs_are_shuffled_within_one_shard(spark):
    docs = documents(spark, [(n, f"text {n}") for n in range(1_000)] * 2)
    actual = collect_sorted_rows(
        assign_shards(docs, build_balanced_tree(1, 2, 2)), "shard", "slot", "doc_id"
    )
    assert len({(shard, doc_id) for shard, _, doc_id in actual}) == 1_000
    # A random order yields about one adjacent duplicate pair in each of the four shards.
    assert sum(previous[2] == current[2] for previous, current in pairwise(actual)) < 12


def test_adding_shard_moves_documents_only_to_new_shard(spark):
    tree = TREE
    before = collect_placements(spark, TREE)["shard"]
    for shard_id in (24, 25):
        tree = with_extra_shard(tree)
        after = collect_placements(spark, tree)["shard"]
        assert set(after[after != before]) == {shard_id}
        assert (after == shard_id).mean() == pytest.approx(1 / (shard_id + 1), rel=0.08)
        before = after


def test_increasing_shard_weight_moves_documents_only_to_ancestor_subtrees(spark):
    before = collect_placements(spark, TREE)
    after = collect_placements(spark, [replace(TREE[0], weight=3), *TREE[1:]])
    unchanged = before == after
    assert set(after[~unchanged["region"]]["region"]) == {"region-0"}
    assert set(after[unchanged["region"] & ~unchanged["rack"]]["shard"]) == {0, 1, 2, 3}
    assert set(
        after[unchanged["region"] & unchanged["rack"] & ~unchanged["shard"]]["shard"]
    ) == {0}


def test_slots_are_contiguous_and_independent_of_partitioning(spark, tmp_path):
    rows = [(n, f"text {n}") for n in range(400)]
    docs = documents(
        spark, [*rows, rows[0], (0, "other"), (None, None), (None, "x" * 10**6)]
    )
    docs = docs.selectExpr("*", "'stale' AS shard", "map(1, 2) AS `odd name`")
    tree = build_balanced_tree(1, 2, 2)
    assigned_df = assign_shards(docs, tree)
    assert not uses_python_worker(assigned_df)
    actual = collect_sorted_rows(
        assigned_df, "shard", "slot", "doc_id", "n_chars", "place"
    )
    assert len(actual) == 404 and {row[-1] for row in actual} == {"extra"}
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        reassigned_df = assign_shards(docs.repartition(3), tree)
        assert (
            collect_sorted_rows(
                reassigned_df, "shard", "slot", "doc_id", "n_chars", "place"
            )
            == actual
        )

    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard in range(4):
        parts = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        slots = [
            slot for part in parts for slot in pq.read_table(part)["slot"].to_pylist()
        ]
        assert slots == list(range(sum(row[0] == shard for row in actual)))


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "a", "a", 0)], [Shard(0, "a", "a", -1)], TREE * 2]
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), tree)
