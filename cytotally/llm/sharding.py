"""Assign documents to shards by weighted rendezvous hashing over a region/rack/shard tree.

At each level, every child gets an exponentially distributed score from a hash of its name and the
document id. The score is divided by the child's weight and the lowest is selected, so selection
probability is proportional to weight and each score is independent of the siblings. When a weight
changes, documents therefore move only into or out of the subtrees that contain it (Weil et al.,
"CRUSH", 2006). Placement runs entirely in Spark SQL.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from cytotally.functions.sql import extend, extend_with_barrier, literal, over, quoted
from cytotally.llm.corpus import with_offset

_LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. A rack's or region's weight is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_balanced_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """Build equal-weight shards numbered from 0, with ``racks`` per region, ``shards`` per rack."""
    positions = enumerate(product(range(regions), range(racks), range(shards)))
    return [
        Shard(n, f"region-{region}", f"rack-{rack}")
        for n, (region, rack, _) in positions
    ]


def with_extra_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Add a shard in a new region, so documents only move to the new shard.

    Adding it to an existing rack would also move documents to other shards in that region.
    """
    number = max(shard.number for shard in tree) + 1
    return [*tree, Shard(number, f"extension-{number}", "rack-0", weight)]


def locate(
    df: DataFrame, tree: Sequence[Shard], output_col: str, seed: int = 0
) -> DataFrame:
    """Add a struct column with each ``doc_id``'s region, rack and shard, without a shuffle."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("Shard numbers must be distinct.")
    if not all(0 <= shard.weight < math.inf for shard in tree) or not any(
        s.weight for s in tree
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )
    paths = [(shard.region, shard.rack, shard.number) for shard in tree]
    hash_expr = f"xxhash64({seed}L, child.name, bigint(doc_id))"
    uniform = f"(shiftrightunsigned({hash_expr}, 12) + 0.5D) / {2**52}"
    levels = _json_literal(
        _children_by_level(paths, [shard.weight for shard in tree]),
        "array<array<array<struct<node: int, name: string, weight: double>>>>",
    )
    leaf_index = f"""aggregate({levels}, 0, (parent, level) -> array_min(transform(level[parent],
        child -> struct(-ln({uniform}) / child.weight AS wait, child.node AS node))).node)"""
    locations = _json_literal(
        [dict(zip(_LEVELS, path, strict=True)) for path in paths],
        "array<struct<region: string, rack: string, shard: int>>",
    )
    return extend_with_barrier(
        df.drop(output_col), **{output_col: f"{locations}[{leaf_index}]"}
    )


def _json_literal(value: list, schema: str) -> str:
    return f"from_json({literal(json.dumps(value))}, '{schema}')"


def _children_by_level(paths: Sequence[tuple], weights: Sequence[float]) -> list:
    """Return the nonzero-weight children by level and parent, in order of first appearance."""
    levels = []
    for depth in range(1, len(_LEVELS) + 1):
        totals, children = Counter(), defaultdict(list)
        for path, weight in zip(paths, weights, strict=True):
            totals[path[:depth]] += weight
        for node, (path, weight) in enumerate(totals.items()):
            children[path[:-1]].append(
                {"node": node, "name": json.dumps(path), "weight": weight}
            )
        levels.append(
            [[c for c in siblings if c["weight"]] for siblings in children.values()]
        )
    return levels


def assign_shards(docs: DataFrame, tree: Sequence[Shard], seed: int = 0) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot`` columns, replacing any that already exist.

    The shard depends only on ``doc_id``, the tree and the seed, so rows with equal or null ids are
    co-located. Slots number a shard's rows consecutively from 0 in a deterministic pseudorandom
    order. Rows that share an id, including exact duplicates such as a document repeated across
    epochs, get independent sort keys and are adjacent only by chance.
    """
    payload = docs.drop(*_LEVELS, "slot")
    hashable_cols = ", ".join(
        quoted(name) for name, dtype in payload.dtypes if "map<" not in dtype
    )
    rows = payload.selectExpr(
        "doc_id", f"xxhash64({hashable_cols}) AS content", "struct(*) AS row"
    )
    numbered = extend(rows, occurrence=f"row_number() {over(['content'], 'doc_id')}")
    with_sort_key = extend(
        numbered, shuffled=f"xxhash64({seed}L, 'slot', content, occurrence)"
    )
    assigned = extend(locate(with_sort_key, tree, "place", seed), shard="place.shard")
    with_slots = with_offset(
        assigned, "shard", ["shuffled", "content", "occurrence"], "1", "slot"
    )
    return with_slots.select("row.*", "place.*", "slot")


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with a range of slots per file."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
