"""Exact nearest-neighbour search over other subjects' immune profiles, without a cross join.

A small random subsample partitions profile space into cells and gives each query sample an upper
bound on the distance to its k-th neighbour. Each query is then replicated only to the cells within
that radius, each cell's candidates are searched in a separate task, and the top results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytotally.functions.numbers import ppm_to_percent
from cytotally.functions.sql import aggregate, extend, over, quoted
from cytotally.models.kd_tree import INFINITE_DISTANCE, KdTree, NearestPoints
from cytotally.operators.frequencies import as_shares
from cytotally.operators.ordering import top_n_per_key
from cytotally.schema import POPULATIONS
from cytotally.sources.scratch import checkpoint

_SAMPLED_POINTS_PER_CELL = 128

# Caps the broadcast subsample at 25 MB.
_MAX_CELLS = 4_096

# Lower and upper bounds on the default number of queries, or candidates, at which a cell is split.
_TASK_SIZES = (50_000, 2_000_000)

_NEIGHBOURS_SCHEMA = (
    "sample string, neighbour string, neighbour_response string, squared bigint"
)


def nearest_samples(
    complete_samples: DataFrame,
    k: int = 5,
    cell_size: int = 2_048,
    task_size: int | None = None,
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Find each sample's ``k`` nearest samples of other subjects, by distance between percentages.

    Ties are broken by lowest id. ``cell_size`` is the target number of samples per cell. A cell
    with more than ``task_size`` candidates or queries is split across several tasks.
    """
    axes = [f"x{i}" for i in range(len(populations))]
    point_cols = [*axes, "subject_code"]
    samples = checkpoint(
        as_shares(complete_samples, populations).selectExpr(
            "sample",
            "response",
            *(
                f"{quoted(name)} AS {axis}"
                for name, axis in zip(populations, axes, strict=True)
            ),
            "xxhash64(subject) AS subject_code",
        )
    )
    # Prune identical profiles: k per subject and 2 * k in total retain any query's k lowest ids.
    candidates = checkpoint(
        top_n_per_key(
            top_n_per_key(samples, point_cols, "sample", k), axes, "sample", 2 * k
        )
    )
    tagged = extend(samples, seeks="true").union(extend(candidates, seeks="false"))
    n_candidates = candidates.count()
    n_cells = min(n_candidates // cell_size + 1, _MAX_CELLS)
    subsample = _sample_points(
        candidates, point_cols, n_cells * _SAMPLED_POINTS_PER_CELL, n_candidates
    )
    assigned = checkpoint(_assign_to_cells(tagged, subsample, point_cols, k))

    task_size = task_size or int(np.clip(8 * n_candidates // n_cells, *_TASK_SIZES))
    groups = _split_large_cells(assigned, task_size).groupBy(
        "cell", "seeker_part", "resident_part"
    )
    neighbours = groups.applyInPandas(
        lambda group: _find_neighbours(group, point_cols, k), _NEIGHBOURS_SCHEMA
    )
    ranked = extend(
        neighbours, turn=f"row_number() {over(['sample'], 'squared, neighbour')}"
    )
    return ranked.where(f"turn <= {k}").selectExpr(
        "sample",
        "bigint(turn) AS neighbour_no",
        "neighbour",
        f"{ppm_to_percent('sqrt(squared)')} AS distance",
        "neighbour_response",
    )


def _sample_points(
    candidates: DataFrame, point_cols: Sequence[str], size: int, n_candidates: int
) -> np.ndarray:
    """Sample about ``size`` points, never more. The selection affects only performance."""
    subsample = (
        candidates.select(*point_cols)
        .sample(size / max(n_candidates, size), seed=0)
        .limit(size)
    )
    return np.column_stack(
        [column.to_numpy() for column in subsample.toArrow().columns]
    )


def _assign_to_cells(
    tagged: DataFrame, subsample: np.ndarray, point_cols: list[str], k: int
) -> DataFrame:
    """Assign each candidate to its cell, and each query to every cell within its search radius.

    The ``seeks`` column flags query rows, and ``reach`` holds their squared search radius.
    """
    subsample_bc = tagged.sparkSession.sparkContext.broadcast(subsample)

    def assign_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = KdTree(subsample_bc.value, _SAMPLED_POINTS_PER_CELL)
        index = NearestPoints(subsample_bc.value)
        for batch in batches:
            candidates = batch[~batch["seeks"]]
            queries = batch[batch["seeks"]]
            points = queries[point_cols].to_numpy()
            sq_radii = index.search(points, k, np.full(len(points), INFINITE_DISTANCE))[
                0
            ].max(axis=1)
            for rows, assignments in (
                (
                    candidates.assign(reach=0),
                    tree.locate(candidates[point_cols].to_numpy()),
                ),
                (queries.assign(reach=sq_radii), tree.reach(points, sq_radii)),
            ):
                by_cell = {cell: indexes for cell, indexes, *_ in assignments}
                if by_cell:
                    cell_ids = np.repeat(
                        list(by_cell), list(map(len, by_cell.values()))
                    )
                    yield rows.iloc[np.concatenate(list(by_cell.values()))].assign(
                        cell=cell_ids
                    )

    return tagged.mapInPandas(
        assign_batches, extend(tagged, reach="0L", cell="0L").schema
    )


def _split_large_cells(assigned: DataFrame, task_size: int) -> DataFrame:
    """Salt oversized cells so that each query-candidate pair in a cell is in exactly one group."""
    salt_counts = aggregate(
        assigned,
        ["cell"],
        seeker_parts=f"count_if(seeks) div {task_size} + 1",
        resident_parts=f"count_if(NOT seeks) div {task_size} + 1",
    )

    def build_salt_expr(should_hash: str, n: str) -> str:
        return f"explode(if({should_hash}, array(pmod(hash(sample), {n})), sequence(0, {n} - 1)))"

    # Safe to broadcast: the subsample is bounded, and so is the number of cells it defines.
    with_salt_counts = assigned.join(F.broadcast(salt_counts), "cell")
    return extend(
        extend(with_salt_counts, seeker_part=build_salt_expr("seeks", "seeker_parts")),
        resident_part=build_salt_expr("NOT seeks", "resident_parts"),
    )


def _find_neighbours(
    group: pd.DataFrame, point_cols: list[str], k: int
) -> pd.DataFrame:
    """Find up to ``k`` nearest candidates for each query within one group."""
    queries = group[group["seeks"]]
    candidates = group[~group["seeks"]].sort_values("sample")
    index = NearestPoints(candidates[point_cols].to_numpy())
    sq_dists, neighbours = index.search(
        queries[point_cols].to_numpy(), k, queries["reach"].to_numpy()
    )
    is_match = sq_dists != INFINITE_DISTANCE
    return pd.DataFrame(
        {
            "sample": queries["sample"].to_numpy()[is_match.nonzero()[0]],
            "neighbour": candidates["sample"].to_numpy()[neighbours[is_match]],
            "neighbour_response": candidates["response"].to_numpy()[
                neighbours[is_match]
            ],
            "squared": sq_dists[is_match],
        }
    )
