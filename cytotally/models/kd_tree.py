"""A k-d tree over sample profiles, used to partition the neighbour search across and within tasks.

A point is a row of integers: its coordinates followed by its subject code.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_SUBJECT_AXIS = -1
_POINTS_PER_LEAF = 128
_QUERY_BATCH_SIZE = 100_000

# Sentinel squared distance for a missing neighbour.
INFINITE_DISTANCE = np.iinfo(np.int64).max


class _Split(NamedTuple):
    """Internal node: points above ``value`` on ``axis``, or of subject ``value``, go to ``upper``."""

    axis: int
    value: int
    lower: _Split | int
    upper: _Split | int


def _is_in_upper_child(axis_values: np.ndarray, axis: int, value: int) -> np.ndarray:
    return axis_values == value if axis == _SUBJECT_AXIS else axis_values > value


class KdTree:
    """Partitions the whole space into numbered cells, each holding a small subset of the points.

    A subject with the majority of a node's points is split into its own cells. Queries only match
    other subjects, so this avoids comparing that subject's samples with each other.
    """

    def __init__(self, points: np.ndarray, cell_size: int):
        self._n_cells = 0
        self._root = self._grow(points, cell_size, mixed=True)

    def _grow(self, points: np.ndarray, cell_size: int, mixed: bool) -> _Split | int:
        if (
            len(points) <= cell_size
            or (points[:, :_SUBJECT_AXIS] == points[0, :_SUBJECT_AXIS]).all()
        ):
            self._n_cells += 1
            return self._n_cells
        subjects, counts = np.unique(points[:, _SUBJECT_AXIS], return_counts=True)
        if mixed and 2 * counts.max() > len(points):
            axis = _SUBJECT_AXIS
            value = subjects[counts.argmax()]
        else:
            axis = int(points[:, :_SUBJECT_AXIS].std(axis=0).argmax())
            value = min(int(np.median(points[:, axis])), points[:, axis].max() - 1)
        is_upper = _is_in_upper_child(points[:, axis], axis, value)
        lower = self._grow(points[~is_upper], cell_size, mixed)
        upper = self._grow(points[is_upper], cell_size, mixed and axis != _SUBJECT_AXIS)
        return _Split(axis, int(value), lower, upper)

    def locate(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty cell's id and the indexes of the points it contains."""
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, indexes = stack.pop()
            if not len(indexes):
                continue
            if isinstance(node, int):
                yield node, indexes
            else:
                is_upper = _is_in_upper_child(
                    points[indexes, node.axis], node.axis, node.value
                )
                stack += [
                    (node.lower, indexes[~is_upper]),
                    (node.upper, indexes[is_upper]),
                ]

    def reach(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each cell's id and the indexes of the points that may have a neighbour in it.

        A neighbour is a point of another subject within the search radius. ``sq_radii`` holds the
        squared radii, which the caller may reduce in place during iteration. The third value
        yielded is a mask of the points that lie outside the cell.
        """
        stack = [
            (
                self._root,
                np.arange(len(points)),
                np.zeros_like(points[:, :_SUBJECT_AXIS]),
            )
        ]
        while stack:
            node, indexes, axis_dists = stack.pop()
            in_range = (
                np.einsum("ij,ij->i", axis_dists, axis_dists) <= sq_radii[indexes]
            )
            indexes = indexes[in_range]
            axis_dists = axis_dists[in_range]
            if not len(indexes):
                continue
            if isinstance(node, int):
                yield node, indexes, axis_dists.any(axis=1)
            elif node.axis == _SUBJECT_AXIS:
                is_other = points[indexes, _SUBJECT_AXIS] != node.value
                stack += [
                    (node.lower, indexes, axis_dists),
                    (node.upper, indexes[is_other], axis_dists[is_other]),
                ]
            else:
                offsets = points[indexes, node.axis] - node.value
                for child, split_dists in (
                    (node.lower, offsets),
                    (node.upper, 1 - offsets),
                ):
                    child_dists = axis_dists.copy()
                    child_dists[:, node.axis] = np.maximum(
                        axis_dists[:, node.axis], split_dists
                    )
                    stack.append((child, indexes, child_dists))


class NearestPoints:
    """Exact nearest-neighbour search among up to four million points held in memory."""

    def __init__(self, points: np.ndarray):
        self._points = points
        self._tree = KdTree(points, _POINTS_PER_LEAF)
        self._leaves = dict(self._tree.locate(points))

    def search(
        self, queries: np.ndarray, k: int, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return squared distances and indexes of each query's ``k`` nearest points of other subjects.

        Ties are broken by lowest index. If fewer than ``k`` points lie within a query's search
        radius, the remaining distances are ``INFINITE_DISTANCE``.
        """
        if len(queries) > _QUERY_BATCH_SIZE:
            halves = zip(
                np.array_split(queries, 2), np.array_split(sq_radii, 2), strict=True
            )
            sq_dists, neighbours = zip(
                *(self.search(half, k, bounds) for half, bounds in halves), strict=True
            )
            return np.vstack(sq_dists), np.vstack(neighbours)

        # Pack each candidate's (squared distance, index) into a single integer sort key.
        base = max(len(self._points), 1)
        top_k = np.full((len(queries), k), INFINITE_DISTANCE)
        sq_bounds = sq_radii.copy()

        def search_leaf(leaf: int, indexes: np.ndarray) -> None:
            if leaf not in self._leaves:
                return
            candidate_indexes = self._leaves[leaf]
            batch = queries[indexes]
            candidates = self._points[candidate_indexes]
            a = batch[:, :_SUBJECT_AXIS].astype(float)
            b = candidates[:, :_SUBJECT_AXIS].astype(float)
            sq_dists = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
            sort_keys = sq_dists.astype(np.int64) * base + candidate_indexes
            sort_keys[batch[:, _SUBJECT_AXIS, None] == candidates[:, _SUBJECT_AXIS]] = (
                INFINITE_DISTANCE
            )
            top_k[indexes] = np.partition(
                np.hstack([top_k[indexes], sort_keys]), k - 1
            )[:, :k]
            sq_bounds[indexes] = np.minimum(
                sq_bounds[indexes], top_k[indexes, k - 1] // base
            )

        for leaf, indexes, _ in self._tree.reach(queries, np.zeros_like(sq_radii)):
            search_leaf(leaf, indexes)
        for leaf, indexes, is_outside in self._tree.reach(queries, sq_bounds):
            search_leaf(leaf, indexes[is_outside])
        sq_dists, neighbours = np.divmod(top_k, base)
        sq_dists[(top_k == INFINITE_DISTANCE) | (sq_dists > sq_radii[:, None])] = (
            INFINITE_DISTANCE
        )
        return sq_dists, neighbours
