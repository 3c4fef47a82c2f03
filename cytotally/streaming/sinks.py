"""Parquet sinks with exactly-once micro-batch writes.

Each batch is written to a new folder and becomes visible through an empty commit marker. Spark may
replay the last batch after a failure: partially written folders are ignored, and committed batches
are not written again.

Compaction is tiered: every 16th batch merges the previous 15, every 256th the previous 255, and so
on. Both the rewrites per row and the folders opened per read are therefore logarithmic in the
number of batches.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cytotally.functions.sql import aggregate, extend, column_list, over, quoted
from cytotally.operators.ordering import top_n_per_key
from cytotally.session import shuffle_partitions
from cytotally.sources import filesystem
from cytotally.sources.tables import small_table

_MARKER_PATTERN = re.compile(r"([0-9]+)-from-([0-9]+)-[0-9a-f]+")

# Commit markers are grouped into folders (pages) of this many batches to keep listings small.
_MARKERS_PER_PAGE = 1_000

_MERGED_ROWS_PER_TASK = 250_000


class _Batch(NamedTuple):
    """A committed folder holding the live rows of batches ``first_id`` through ``batch_id``."""

    batch_id: int
    first_id: int
    folder: str


class BatchTable:
    """A table at ``path`` that each batch appends to or overwrites."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, compact_every: int = 16
    ):
        if compact_every < 2:
            raise ValueError("Compaction needs at least two batches.")
        self.spark = spark
        self.path = path
        self.columns = StructType.fromDDL(schema).names
        self.compact_every = compact_every
        self._schema = f"{schema}, batch string"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, compacting earlier batches into it when compaction is due."""
        span = 1
        while batch_id and batch_id % (span * self.compact_every) == 0:
            span *= self.compact_every
        tagged_df, to_compact = self._stamped(df, batch_id), []
        if span > 1:
            min_id = batch_id - span + 1 if batch_id > span else 0
            to_compact = [
                batch
                for batch in self._live_batches(batch_id)
                if batch.batch_id >= min_id
            ]
            tagged_df = self._compacted(tagged_df.union(self._scan(to_compact)))
        self._commit(
            tagged_df,
            batch_id,
            min([batch_id, *(batch.first_id for batch in to_compact)]),
        )

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df`` as of ``batch_id``."""
        self._commit(self._stamped(df, batch_id), batch_id, first_id=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one ``before`` a batch, as needed to replay it."""
        return self._compacted(self._scan(self._live_batches(before))).drop("batch")

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(
            batch.batch_id == batch_id
            for batch in self._batches(_get_page_name(batch_id))
        )

    def _compacted(self, tagged_df: DataFrame) -> DataFrame:
        return tagged_df

    def _scan(self, batches: Sequence[_Batch]) -> DataFrame:
        if not batches:
            return small_table(self.spark, [], self._schema)
        return self.spark.read.schema(self._schema).parquet(
            *(batch.folder for batch in batches)
        )

    def _batches(self, page: str) -> Iterator[_Batch]:
        names = filesystem.list_names(self.spark, f"{self.path}/committed/{page}")
        for match in filter(None, map(_MARKER_PATTERN.fullmatch, reversed(names))):
            yield _Batch(int(match[1]), int(match[2]), f"{self.path}/{match[0]}")

    def _live_batches(self, before: int | None) -> list[_Batch]:
        """List batches newest first, skipping those compacted or overwritten by a later batch."""
        live = []
        for page in reversed(
            filesystem.list_names(self.spark, f"{self.path}/committed")
        ):
            if before is None or int(page) < before:
                for batch in self._batches(page):
                    if before is None or batch.batch_id < before:
                        live.append(batch)
                        before = batch.first_id
        return live

    def _commit(self, tagged_df: DataFrame, batch_id: int, first_id: int) -> None:
        if self.has_batch(batch_id):
            # A stateful query commits its state only when its output is consumed.
            tagged_df.write.format("noop").mode("append").save()
            return
        name = f"{batch_id:012d}-from-{first_id}-{uuid.uuid4().hex}"
        tagged_df.write.parquet(f"{self.path}/{name}")
        filesystem.create_marker(
            self.spark, f"{self.path}/committed/{_get_page_name(batch_id)}/{name}"
        )

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        # Use a string ID: codegen inlines numeric literals, which would force a recompile per batch.
        return df.selectExpr(*map(quoted, self.columns), f"'{batch_id:012d}' AS batch")


def _get_page_name(batch_id: int) -> str:
    return f"{batch_id - batch_id % _MARKERS_PER_PAGE:012d}"


class UpsertTable(BatchTable):
    """A merge-on-read table with one row per key, updated by upserts.

    Each batch writes only its own rows. Reads and compaction keep the latest row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        super().__init__(spark, path, schema, compact_every)
        self.keys = list(keys)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must contain at most one row per key."""
        self.append(df, batch_id)

    def _compacted(self, tagged_df: DataFrame) -> DataFrame:
        return top_n_per_key(tagged_df, self.keys, "batch DESC")


class LatestVersionTable(UpsertTable):
    """A table that keeps the row with the highest ``row_id`` per key, regardless of batch order.

    ``n_versions`` counts all rows received for the key. Each batch stores a partial count that is
    summed on read and during compaction, so writes need no lookups.
    """

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which may contain duplicate keys."""
        value_cols = [
            name for name in self.columns if name not in (*self.keys, "n_versions")
        ]
        latest = aggregate(
            df,
            self.keys,
            n_versions="count(*)",
            row=f"max_by(struct({column_list(value_cols)}), row_id)",
        )
        self.append(latest.select("*", "row.*"), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        tagged_df = self._scan(self._live_batches(before))
        n_tasks = max(
            shuffle_partitions(self.spark), tagged_df.count() // _MERGED_ROWS_PER_TASK
        )
        return self._compacted(tagged_df.repartition(n_tasks, *self.keys)).drop("batch")

    def _compacted(self, tagged_df: DataFrame) -> DataFrame:
        # Each key has at most one row per folder, so window partitions stay small.
        order = "row_id DESC"
        full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        ranked = extend(
            tagged_df,
            turn=f"row_number() {over(self.keys, order)}",
            n_versions=f"sum(n_versions) {over(self.keys, order, full_frame)}",
        )
        return ranked.where("turn = 1").drop("turn")
