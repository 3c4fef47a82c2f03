"""Link 64-bit fingerprints by Hamming distance, using a hierarchical index in Gray code order.

Neighbours in Gray order share most of their leading bits. Each index node covers a contiguous range
of that order and stores the bits common to all its fingerprints as a ``mask`` and a ``pattern``.
Bits where both masks are set and the patterns differ give a lower bound on the distance between two
nodes. Masks only grow with depth, so the bound never decreases, and a node pair that exceeds the
threshold is pruned along with its subtrees (Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

Upper nodes constrain only leading bits, and would prune little if all differences could fall there.
However, any close pair has at most half of its differing bits in one of the two 32-bit halves. The
index is therefore built twice, once with the halves ``swapped``, and allows only half the distance
in the leading half. The number of comparisons per block is then logarithmic in the index size.

Levels above the blocks are DataFrames, traversed with joins. Levels within a pair of blocks are
arrays, traversed by a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cytotally.functions.sql import aggregate, extend
from cytotally.operators.ordering import with_row_number
from cytotally.sources.scratch import as_table

BLOCK_SIZE = 32_768

_FAN_OUT = 8
_PAIR_BATCH_SIZE = 65_536

_BLOCKS_SCHEMA = (
    "swapped boolean, first_rank long, mask long, pattern long, codes binary"
)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (``high``, ``low``) connecting all fingerprints within ``max_distance`` bits.

    ``fingerprints`` has one row per distinct ``fingerprint``. Each task reduces its matching pairs
    to star graphs with the same connected components, so a dense cluster does not emit every pair.
    """
    if not 0 <= max_distance < 64 or block_size < 1:
        raise ValueError(
            "The distance must be from 0 to 63, and a block must hold something."
        )
    blocks = _build_sorted_blocks(fingerprints, block_size)
    pairs = _find_candidate_block_pairs(blocks.drop("codes"), max_distance)
    for side in "ab":
        codes = blocks.selectExpr(
            "swapped", f"first_rank AS {side}", f"codes AS codes_{side}"
        )
        pairs = pairs.join(codes.hint("merge"), ["swapped", side])

    def link_block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for swapped, *block_pair in zip(*batch.columns, strict=True):
                codes_a, codes_b = (
                    np.frombuffer(codes.as_py(), np.uint64) for codes in block_pair
                )
                edges = _link_blocks(codes_a, codes_b, max_distance)
                edges = (edges << 32 | edges >> 32 if swapped.as_py() else edges).view(
                    np.int64
                )
                yield pa.record_batch(
                    {"high": edges.max(axis=0), "low": edges.min(axis=0)}
                )

    return pairs.select("swapped", "codes_a", "codes_b").mapInArrow(
        link_block_pairs, "high long, low long"
    )


def _build_sorted_blocks(fingerprints: DataFrame, block_size: int) -> DataFrame:
    """Sort the original and half-swapped fingerprints by Gray rank and split them into blocks."""
    swapped_expr = "shiftleft(fingerprint, 32) | shiftrightunsigned(fingerprint, 32)"
    ranked = fingerprints.selectExpr(
        f"stack(2, false, fingerprint, true, {swapped_expr}) AS (swapped, code)"
    ).selectExpr("*", "code AS rank")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = extend(ranked, rank=f"rank ^ shiftrightunsigned(rank, {shift})")
    ordered = ranked.repartitionByRange("swapped", "rank").sortWithinPartitions(
        "swapped", "rank"
    )

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((3, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [np.asarray(column) for column in batch.columns]]
            )
            while buffer.shape[1] > block_size:
                block, buffer = _take_block(buffer, block_size)
                yield block
        while buffer.size:
            block, buffer = _take_block(buffer, block_size)
            yield block

    return as_table(ordered.mapInArrow(split_into_blocks, _BLOCKS_SCHEMA))


def _take_block(
    buffer: np.ndarray, block_size: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the next block and the remaining buffer.

    A full block ends where the most significant bit changes, which gives it the longest mask.
    """
    swapped, codes, ranks = buffer[:, : block_size + 1]
    codes = codes[swapped == swapped[0]]
    if len(codes) > block_size:
        codes = codes[: np.argmax((codes[1:] ^ codes[:-1]).view(np.uint64)) + 1]
    block = {
        "swapped": [bool(swapped[0])],
        "first_rank": ranks[:1],
        "mask": [~np.bitwise_or.reduce(codes ^ codes[0])],
        "pattern": [np.bitwise_and.reduce(codes)],
        "codes": [codes.tobytes()],
    }
    return pa.record_batch(block), buffer[:, len(codes) :]


def _find_candidate_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return the block pairs that may contain matches, identified by their first ranks ``a <= b``."""
    numbered = with_row_number(blocks, ["swapped", "first_rank"], "block_no", after=-1)
    levels = [extend(numbered, node="first_rank", parent=f"block_no div {_FAN_OUT}")]
    n_blocks = numbered.count()
    while _FAN_OUT ** len(levels) < n_blocks:
        nodes = aggregate(
            extend(levels[-1], node="parent"),
            ["swapped", "node"],
            mask="bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern))",
            pattern="bit_and(pattern)",
        )
        levels.append(extend(nodes, parent=f"node div {_FAN_OUT}"))

    pairs = levels[-1].selectExpr("swapped", "parent AS a", "parent AS b").distinct()
    diff_bits = "(pattern_a ^ pattern_b) & mask_a & mask_b"
    for level in reversed(levels):
        for side in "ab":
            children = level.selectExpr(
                "swapped",
                f"parent AS {side}",
                *(f"{name} AS {name}_{side}" for name in ("node", "mask", "pattern")),
            )
            pairs = pairs.join(children, ["swapped", side])
        pairs = pairs.where(
            f"node_a <= node_b AND bit_count({diff_bits}) <= {max_distance}"
            f" AND bit_count(shiftrightunsigned({diff_bits}, 32)) <= {max_distance // 2}"
        ).selectExpr("swapped", "node_a AS a", "node_b AS b")
    return pairs


def _build_tree_levels(
    codes: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the masks and patterns at each level of a binary tree over ``codes``, leaves first."""
    levels, and_bits, or_bits = [], codes, codes
    for _ in range(height + 1):
        levels.append((~(and_bits ^ or_bits), and_bits))
        pair_starts = np.arange(0, len(and_bits), 2)
        and_bits = np.bitwise_and.reduceat(and_bits, pair_starts)
        or_bits = np.bitwise_or.reduceat(or_bits, pair_starts)
    return levels


def find_close_pairs(
    codes_a: np.ndarray, codes_b: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse two blocks' trees together and yield the indexes of close code pairs in batches."""
    height = (max(len(codes_a), len(codes_b)) - 1).bit_length()
    levels_a = _build_tree_levels(codes_a, height)
    levels_b = _build_tree_levels(codes_b, height)
    same_block = codes_a[0] == codes_b[0]
    stack = [(height, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, a, b = stack.pop()
        (mask_a, pattern_a), (mask_b, pattern_b) = levels_a[level], levels_b[level]
        is_valid = (a < len(mask_a)) & (b < len(mask_b)) & ((a <= b) | ~same_block)
        a, b = a[is_valid], b[is_valid]
        diff_bits = (pattern_a[a] ^ pattern_b[b]) & mask_a[a] & mask_b[b]
        is_close = np.bitwise_count(diff_bits) <= max_distance
        is_close &= np.bitwise_count(diff_bits >> 32) <= max_distance // 2
        a, b = a[is_close], b[is_close]
        if level == 0:
            yield a, b
            continue
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            batch_slice = slice(start, start + _PAIR_BATCH_SIZE)
            stack.append((level - 1, a[batch_slice], b[batch_slice]))


def _link_blocks(
    codes_a: np.ndarray, codes_b: np.ndarray, max_distance: int
) -> np.ndarray:
    """Cluster close codes with union-find; return a 2 x N array of non-root codes and their roots."""
    codes = codes_a if codes_a[0] == codes_b[0] else np.concatenate([codes_a, codes_b])
    roots = np.arange(len(codes))
    for a, b in find_close_pairs(codes_a, codes_b, max_distance):
        b = b + len(codes) - len(codes_b)
        while (unmerged := roots[a] != roots[b]).any():
            a, b = roots[a[unmerged]], roots[b[unmerged]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    is_non_root = roots != np.arange(len(codes))
    return np.stack([codes[is_non_root], codes[roots[is_non_root]]])
