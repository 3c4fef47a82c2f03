"""Order-dependent operations that avoid sorting a whole table or a hot group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytotally.functions.sql import (
    aggregate,
    array_literal,
    extend,
    column_list,
    over,
    running_window,
)
from cytotally.operators.skew import salt_bucket_count, hot_key_predicate
from cytotally.sources.scratch import checkpoint

_UNSPLIT_BLOCK = -1


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int = 1
) -> DataFrame:
    """Return the top ``n`` rows per key by ``order_by``, a SQL ordering such as ``"row_id DESC"``.

    Spark also applies the limit before the shuffle, so at most ``n`` rows per key are shuffled from
    each input partition, however frequent the key is.
    """
    ranked = extend(df, turn=f"row_number() {over(keys, order_by)}")
    return ranked.where(f"turn <= {n}").drop("turn")


def first_per_key_partitioned(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    keys_from: DataFrame,
    n_parts: int,
) -> DataFrame:
    """Keep the first row per key, with one shuffle into ``n_parts`` partitions by ``keys``.

    Hot keys are detected in ``keys_from`` and deduplicated beforehand.
    """
    if is_hot := hot_key_predicate(keys_from, keys):
        df = df.where(f"NOT {is_hot}").union(
            top_n_per_key(df.where(is_hot), keys, order_by)
        )
    return top_n_per_key(df.repartition(n_parts, *keys), keys, order_by)


def mark_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    keys_from: DataFrame,
    n_parts: int = 0,
) -> DataFrame:
    """Add ``is_first``: whether a row has its key's lowest ``order_by``, which must be unique.

    Rows are shuffled once, into ``n_parts`` partitions if given. Hot-key rows skip the shuffle and
    are compared with their key's minimum instead. Up to 1,000 hot keys are detected in
    ``keys_from``. If a null key is hot, its ``is_first`` is null.
    """
    is_hot = hot_key_predicate(keys_from, keys)
    non_hot_df = df if is_hot is None else df.where(f"NOT {is_hot}")
    partitioned = non_hot_df.repartition(n_parts, *keys) if n_parts else non_hot_df
    ranked = extend(partitioned, is_first=f"row_number() {over(keys, order_by)} = 1")
    if is_hot is None:
        return ranked
    hot_df = df.where(is_hot)
    min_per_key = F.broadcast(aggregate(hot_df, keys, lowest=f"min({order_by})"))
    flagged = extend(
        hot_df.join(min_per_key, list(keys), "left"), is_first=f"{order_by} = lowest"
    )
    return ranked.unionByName(flagged.drop("lowest"))


def sort_into_blocks(
    df: DataFrame, order_by: Sequence[str], n_blocks: int | None = None
) -> DataFrame:
    """Sort rows into similarly sized ranges, adding a ``block`` id and a ``place`` within it.

    Range boundaries are resampled each time the plan runs, so the result is checkpointed to give
    every consumer the same blocks.
    """
    partitioned = df.repartitionByRange(*([n_blocks] if n_blocks else []), *order_by)
    partitioned = partitioned.sortWithinPartitions(*order_by)
    position = "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) + 1"
    return checkpoint(extend(partitioned, block="spark_partition_id()", place=position))


def block_offsets(blocks: DataFrame) -> list[int]:
    """Return the starting row offset of each block, followed by the total row count."""
    sizes = dict(aggregate(blocks, ["block"], n="count(*)").collect())
    block_ids = range(max(sizes, default=0) + 1)
    return list(accumulate((sizes.get(block, 0) for block in block_ids), initial=0))


def with_row_number(
    df: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Add consecutive global row numbers, sorted by ``order_by`` and starting at ``after + 1``."""
    blocks = sort_into_blocks(df, order_by)
    position = f"{after} + {array_literal(block_offsets(blocks))}[block] + place"
    return extend(blocks, **{name: position}).drop("block", "place")


def split_hot_groups(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``block`` id that splits hot groups into contiguous ranges and leaves others intact."""
    unsplit = extend(df, block=str(_UNSPLIT_BLOCK))
    is_hot = hot_key_predicate(df, groups)
    if is_hot is None:
        return unsplit
    n_blocks = salt_bucket_count(df.sparkSession)
    hot_blocks = sort_into_blocks(
        df.where(is_hot), [*groups, *order_by], n_blocks
    ).drop("place")
    return unsplit.where(f"NOT {is_hot}").unionByName(hot_blocks)


def label_runs(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``run_no``, numbering each group's runs of consecutive equal ``value_cols`` from 1.

    ``order_by`` must be unique within a group. Adjacent rows in the group are also added as
    ``previous`` and ``next``, structs of the non-grouping columns. Hot groups are processed in
    blocks, and runs are merged across block boundaries using one summary row per block.
    """
    row_struct = (
        f"struct({column_list(name for name in df.columns if name not in groups)})"
    )
    block_keys = [*groups, "block"]
    block_window = over(block_keys, column_list(order_by))

    def is_run_start(left: str, right: str) -> str:
        all_equal = " AND ".join(
            f"{left}.{name} <=> {right}.{name}" for name in value_cols
        )
        return f"({left} IS NULL OR NOT ({all_equal}))"

    with_neighbours = extend(
        extend(split_hot_groups(df, groups, order_by), this=row_struct),
        previous=f"lag(this) {block_window}",
        next=f"lead(this) {block_window}",
    )
    summaries = aggregate(
        with_neighbours.where(f"block != {_UNSPLIT_BLOCK}"),
        block_keys,
        head="any_value(if(previous IS NULL, this, NULL), true)",
        tail="any_value(if(next IS NULL, this, NULL), true)",
        inner_starts=f"count_if(previous IS NOT NULL AND {is_run_start('previous', 'this')})",
    )
    group_window = over(groups, "block")
    summaries = extend(
        summaries,
        before=f"lag(tail) {group_window}",
        after=f"lead(head) {group_window}",
    )
    summaries = extend(
        summaries, starts=f"inner_starts + int({is_run_start('before', 'head')})"
    )
    boundaries = summaries.selectExpr(
        *block_keys,
        "before",
        "after",
        f"sum(starts) {running_window(groups, 'block')} - starts AS earlier",
    )
    # Small enough to broadcast: one row per range partition, plus at most one per hot key.
    merged = extend(
        with_neighbours.join(F.broadcast(boundaries), block_keys, "left"),
        previous="coalesce(previous, before)",
        next="coalesce(next, after)",
    )
    cumulative_starts = f"count_if({is_run_start('previous', 'this')}) {running_window(block_keys, column_list(order_by))}"
    labelled = extend(merged, run_no=f"coalesce(earlier, 0) + {cumulative_starts}")
    return labelled.select(*df.columns, "run_no", "previous", "next")


def with_trailing_aggregates(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[str],
    window_size: int,
    agg_exprs: Mapping[str, str],
) -> DataFrame:
    """Add rolling aggregates over the preceding ``window_size`` rows of each group.

    Rows without a full window are dropped. Hot groups are processed in blocks. Rows near the start
    of a block depend on the previous block, so a second pass over only the boundary rows handles
    them.
    """
    block_keys = [*groups, "block"]

    def apply_window(input_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        window = over(
            partition_by,
            column_list(order_by),
            f"ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING",
        )
        window_exprs = {name: f"{expr} {window}" for name, expr in agg_exprs.items()}
        row_number = f"row_number() {over(partition_by, column_list(order_by))}"
        return extend(input_df, seen=row_number, **window_exprs).where(
            f"seen > {window_size}"
        )

    blocks = split_hot_groups(df, groups, order_by)
    boundary_rows = extend(
        blocks.where(f"block != {_UNSPLIT_BLOCK}"),
        place=f"row_number() {over(block_keys, column_list(order_by))}",
        places=f"count(*) {over(block_keys)}",
    ).where(f"place <= {window_size} OR place > places - {window_size}")
    columns = [*df.columns, *agg_exprs]
    interior_rows = apply_window(blocks, block_keys).select(*columns)
    return interior_rows.unionByName(
        apply_window(boundary_rows, groups)
        .where(f"place <= {window_size}")
        .select(*columns)
    )
