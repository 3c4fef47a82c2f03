"""Skew-aware joins and aggregations for data where one key holds a large share of the rows.

Hot keys occur in real studies: a control donor is measured alongside every patient, and one project
or sample type can dominate the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytotally.functions.sql import extend, column_list, is_in
from cytotally.session import shuffle_partitions
from cytotally.sources.scratch import as_table

# Maximum size in bytes of a broadcast table. Defaults to Spark's auto-broadcast threshold, but tiny
# lookup tables, such as projects, are broadcast even when that threshold is disabled.
BROADCAST_SETTING = "spark.cytotally.broadcastBytes"
_TINY_BYTES = 16 * 1024

# A key is hot if it has at least this many rows and would fill a quarter of a shuffle partition.
HOT_ROWS_SETTING = "spark.cytotally.hotKeyRows"
_DEFAULT_HOT_ROWS = 10_000

# Any key outside the 1,000 most frequent holds less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 200

_ROWS_PER_PART = 250_000


def estimate_partition_count(df: DataFrame) -> int:
    """Return the number of partitions ``df`` needs to stay within the target rows per partition."""
    return math.ceil(df.count() / _ROWS_PER_PART)


def hot_key_predicate(
    df: DataFrame, keys: Sequence[str], n_parts: int = 0
) -> str | None:
    """Return a SQL predicate matching rows with hot ``keys``, or None if there are none.

    Frequencies are estimated from a sample. They only affect partitioning, never results.
    The threshold is based on the larger of ``n_parts`` and the session's shuffle partition count.
    """
    min_hot_rows = int(
        df.sparkSession.conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_hot_rows)
    key_hash = f"xxhash64({column_list(keys)})"
    sampled = df.selectExpr(f"{key_hash} AS key").sample(fraction, seed=0)
    # The first row of the rollup is the grand total.
    key_counts = (
        sampled.rollup("key").count().orderBy(F.desc("count")).take(1 + _MAX_HOT_KEYS)
    )
    if not key_counts:
        return None
    rows_per_bucket = key_counts[0]["count"] / salt_bucket_count(
        df.sparkSession, n_parts
    )
    threshold = max(min_hot_rows * fraction, rows_per_bucket)
    hot_hashes = [
        key for key, count in key_counts if key is not None and count >= threshold
    ]
    return is_in(key_hash, hot_hashes) if hot_hashes else None


def salt_bucket_count(spark: SparkSession, n_parts: int = 0) -> int:
    """Return the number of salt buckets: several per task, so that hashing balances the load."""
    return 4 * max(shuffle_partitions(spark), n_parts)


def aggregate_partitioned(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    keys_from: DataFrame,
    n_parts: int,
) -> DataFrame:
    """Apply the per-key aggregation ``agg_fn`` using at least ``n_parts`` partitions.

    Spark only does map-side partial aggregation when the shuffle uses the session's partition
    count. Hot keys, detected in ``keys_from``, therefore use the default shuffle, and only the
    remaining keys are repartitioned.
    """
    if n_parts <= shuffle_partitions(df.sparkSession):
        return agg_fn(df)
    is_hot = hot_key_predicate(keys_from, keys, n_parts)
    non_hot_df = df if is_hot is None else df.where(f"NOT {is_hot}")
    aggregated = agg_fn(non_hot_df.repartition(n_parts, *keys))
    return (
        aggregated
        if is_hot is None
        else aggregated.unionByName(agg_fn(df.where(is_hot)))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the broadcast limit."""
    spark = df.sparkSession
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    limit = int(spark.conf.get(BROADCAST_SETTING, str(max(threshold, _TINY_BYTES))))
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= limit


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
    n_parts: int = 0,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise hot-key rows are salted by the
    ``spread_by`` column, and only those keys' lookup rows are replicated across the salt buckets.
    Pass ``keys_from`` to detect hot keys in a DataFrame that is cheaper to scan than ``df``.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A shuffle join uses at least
    ``n_parts`` partitions.
    """

    def join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
        if n_parts > shuffle_partitions(df.sparkSession):
            left, right = (
                side.repartition(n_parts, *join_keys) for side in (left, right)
            )
        return left.join(right, join_keys, how)

    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    is_hot = hot_key_predicate(df if keys_from is None else keys_from, on, n_parts)
    if is_hot is None:
        return join(df, lookup_df, list(on))
    n_salts = salt_bucket_count(df.sparkSession, n_parts)
    salted = extend(df, salt=f"if({is_hot}, pmod(hash({spread_by}), {n_salts}), 0)")
    replicated = extend(
        lookup_df, salt=f"explode(sequence(0, if({is_hot}, {n_salts - 1}, 0)))"
    )
    return join(salted, replicated, [*on, "salt"]).drop("salt")


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless the planner's upper bound on its size already fits a broadcast."""
    return df if fits_broadcast(df) else as_table(df)


def join_aggregate(
    df: DataFrame,
    agg_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run ``skew_aware_join`` against an aggregate, materializing it first if it may be large.

    The planner can only bound an aggregate's size by the size of its input.
    """
    return skew_aware_join(df, materialize_if_large(agg_df), on, spread_by, how)


def prefilter_for_join(
    lookup_df: DataFrame, df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large lookup table to the join keys in ``df`` with a broadcast semi join.

    The table is still scanned, but the subsequent join shuffles little of it. It is returned
    unfiltered if the keys of ``df`` are too large to broadcast.
    """
    keys = df.select(*on)
    return (
        lookup_df.join(F.broadcast(keys), list(on), "left_semi")
        if fits_broadcast(keys)
        else lookup_df
    )
