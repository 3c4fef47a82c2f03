"""Streaming jobs that maintain daily intake, enrolment and responder comparison summaries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cytotally.functions.fields import utc_date
from cytotally.functions.sql import aggregate, extend, column_list, stack
from cytotally.operators.cohorts import ASSESSED, BASELINE, Cohort, any_of
from cytotally.operators.comparison import compare_arms, population_rows
from cytotally.operators.frequencies import as_shares, total_of
from cytotally.operators.skew import skew_aware_join
from cytotally.operators.summaries import enrolment_counts
from cytotally.operators.validation import typed_rows, valid_rows
from cytotally.schema import POPULATIONS, typed_schema
from cytotally.session import shuffle_partitions
from cytotally.sources import filesystem
from cytotally.sources.scratch import as_table, checkpoint
from cytotally.streaming.job import ARRIVAL, StreamJob
from cytotally.streaming.sinks import BatchTable, UpsertTable

_CHANGE_COLUMNS = pd.Index(["old", "new"])
_VERSIONS_SCHEMA = pa.schema(
    {"sample": pa.string(), "row_id": pa.int64(), "version": pa.string()}
)


class DailyIntakeMonitor(StreamJob):
    """Count total, invalid and late sheet rows per project and export date.

    A row is late if received more than a day after export. It still counts towards its export date.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = UpsertTable(
            spark,
            f"{folder}/days",
            "export_day date, project string, n_rows bigint, n_invalid bigint, n_late bigint, "
            "total_cells bigint",
            ["export_day", "project"],
        )

    def result(self) -> DataFrame:
        return self.days.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        daily_counts = aggregate(
            extend(
                typed_rows(stream),
                export_day=utc_date("coalesce(exported_at, received_at)"),
            ),
            self.days.keys,
            n_rows="count(*)",
            n_invalid="count_if(NOT valid)",
            n_late="count_if(unix_micros(received_at) - unix_micros(exported_at) > 24 * 3600e6)",
            total_cells=f"sum(if(valid, {total_of()}, 0))",
        )
        return daily_counts.writeStream.outputMode("update").foreachBatch(
            self.days.upsert
        )


class EnrolmentMonitor(StreamJob):
    """Maintain a cohort's sample counts by project and subject counts by response and sex.

    Each batch increments the counts with its samples and any subjects not yet in the state store.
    The cohort's subjects are joined to their projects once per start, then partitioned by subject
    and cached, so only the rows of the incoming batch are shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subjects: DataFrame,
        projects: DataFrame,
        cohort: Cohort = BASELINE,
    ):
        super().__init__(spark, folder)
        self.cohort = cohort
        cohort_projects = cohort.preselect(
            projects.withColumnRenamed("project_name", "project")
        )
        eligible = skew_aware_join(
            cohort.preselect(subjects), cohort_projects, ["project_id"], "subject_id"
        )
        self.subjects = (
            as_table(eligible.select("subject_id", "project", "sex", "response"))
            .repartition(shuffle_partitions(spark), "subject_id")
            .sortWithinPartitions("subject_id")
        )
        self.counts = BatchTable(
            spark, f"{folder}/counts", "section string, label string, n bigint"
        )

    def result(self) -> DataFrame:
        return self.counts.read()

    def catch_up(self, stream: DataFrame) -> None:
        try:
            super().catch_up(stream)
        finally:
            self.subjects.unpersist()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        self.subjects.persist().count()
        samples = self.cohort.preselect(stream.withColumnRenamed("sample_id", "sample"))
        subjects = aggregate(
            extend(samples, arrival=ARRIVAL),
            ["subject_id"],
            is_new="min(arrival) = max(arrival)",
        )
        increments = samples.selectExpr(
            "subject_id", "1L AS n_samples", "0L AS n_subjects"
        ).union(subjects.where("is_new").selectExpr("subject_id", "0L", "1L"))
        return increments.writeStream.outputMode("update").foreachBatch(
            self._take_batch
        )

    def _take_batch(self, increments: DataFrame, batch_id: int) -> None:
        sum_exprs = {name: f"sum({name})" for name in ("n_samples", "n_subjects")}
        # Spark commits state only if the batch is fully consumed, which a join does not guarantee.
        per_subject = checkpoint(aggregate(increments, ["subject_id"], **sum_exprs))
        batch_counts = enrolment_counts(per_subject.join(self.subjects, "subject_id"))
        counts = self.counts.read(before=batch_id).unionByName(batch_counts)
        self.counts.replace(
            aggregate(counts, ["section", "label"], n="sum(n)"), batch_id
        )


class ResponderComparisonMonitor(StreamJob):
    """Update the responder comparison incrementally as sheet rows add or correct samples.

    The statistical test needs only a bounded-size histogram of shares per arm. Each batch adds its
    new versions to the histogram and retracts the versions they supersede. The state store holds
    the latest version per sample ID, so earlier batches are never reread. Samples are partially
    deduplicated before the shuffle.

    Each state key in a batch costs one Python call, which suits low-volume streams. For large
    batches, set ``n_shards`` to hash samples into shards of about a thousand samples each. The
    shard count is fixed when the job first starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cohort: Cohort = ASSESSED,
        n_shards: int = 0,
    ):
        super().__init__(spark, folder)
        self.cohort = cohort
        self.n_shards = n_shards
        self.histogram = BatchTable(
            spark,
            f"{folder}/histogram",
            "population string, ppm bigint, responders bigint, non_responders bigint",
        )
        self.comparison = BatchTable(
            spark,
            f"{folder}/comparison",
            "population string, n_responders bigint, n_non_responders bigint, "
            "median_responder double, median_non_responder double, p_value double, "
            "significant boolean",
        )

    def result(self) -> DataFrame:
        return self.comparison.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        shares_json = f"to_json(struct(response AS arm, {column_list(POPULATIONS)}))"
        version_expr = f"if({any_of(self.cohort)}, {shares_json}, '{{}}') AS version"
        incoming = as_shares(valid_rows(stream)).selectExpr(
            "sample", "row_id", version_expr
        )
        deduplicated = incoming.mapInArrow(_get_latest_versions, incoming.schema)
        if n_shards := self._first_n_shards():
            grouped = extend(
                deduplicated, shard=f"pmod(xxhash64(sample), {n_shards})"
            ).groupBy("shard")
            update_state = _update_shard_state
            state_schema = "versions binary"
        else:
            grouped = deduplicated.groupBy("sample")
            update_state = _update_sample_state
            state_schema = "row_id bigint, version string"
        json_changes = grouped.applyInPandasWithState(
            update_state,
            outputStructType="old string, new string",
            stateStructType=state_schema,
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        schema = f"arm string, {typed_schema(POPULATIONS)}"
        changes = extend(
            json_changes,
            **{name: f"from_json({name}, '{schema}')" for name in _CHANGE_COLUMNS},
        )
        return changes.writeStream.outputMode("update").foreachBatch(self._publish)

    def _first_n_shards(self) -> int:
        """Return the job's original shard count, saving it on the first start.

        Changing the count would look up a sample's previous version in the wrong shard.
        """
        path = f"{self.folder}/n_shards"
        if not any(
            filesystem.exists(self.spark, job_path)
            for job_path in (path, f"{self.folder}/progress")
        ):
            filesystem.write_text(self.spark, path, str(self.n_shards))
        try:
            return int(filesystem.read_text(self.spark, path))
        except FileNotFoundError:
            return 0

    def _publish(self, changes: DataFrame, batch_id: int) -> None:
        versions = changes.selectExpr("stack(2, 1L, new, -1L, old) AS (step, version)")
        deltas = versions.where("version.arm IS NOT NULL").selectExpr(
            stack(
                {name: f"version.{name}" for name in POPULATIONS}, "population", "ppm"
            ),
            "if(version.arm = 'yes', step, 0) AS responders",
            "if(version.arm = 'no', step, 0) AS non_responders",
        )
        histogram = aggregate(
            self.histogram.read(before=batch_id).unionByName(deltas),
            ["population", "ppm"],
            responders="sum(responders)",
            non_responders="sum(non_responders)",
        )
        self.histogram.replace(
            histogram.where("responders + non_responders > 0"), batch_id
        )
        comparison = compare_arms(self.histogram.read(), population_rows(self.spark))
        self.comparison.replace(comparison, batch_id)


def _get_latest_versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, keeping the row with the highest ``row_id`` per sample."""
    for batch in batches:
        max_ids = (
            pa.table(batch)
            .group_by("sample")
            .aggregate([("row_id", "max")])["row_id_max"]
        )
        yield batch.filter(pc.is_in(batch["row_id"], max_ids))


def _update_sample_state(
    sample: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store a sample's version with the highest ``row_id`` and emit (old, new) on update."""
    latest = max(
        max(zip(pdf["row_id"], pdf["version"], strict=True)) for pdf in batches
    )
    stored_row_id, old_version = state.get if state.exists else (None, None)
    if stored_row_id is None or stored_row_id < latest[0]:
        state.update(latest)
        yield pd.DataFrame(
            np.array([[old_version, latest[1]]], object), columns=_CHANGE_COLUMNS
        )


def _update_shard_state(
    shard: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a shard's samples like ``_update_sample_state``, storing state as one Arrow batch."""
    stored = (
        [pa.ipc.read_record_batch(pa.py_buffer(state.get[0]), _VERSIONS_SCHEMA)]
        if state.exists
        else []
    )
    incoming = [
        pa.record_batch(
            [pdf[name].to_numpy() for name in _VERSIONS_SCHEMA.names],
            schema=_VERSIONS_SCHEMA,
        )
        for pdf in batches
    ]
    rows = pa.concat_batches(stored + incoming)
    n_stored = sum(map(len, stored))
    # Dictionary codes follow first appearance, so a stored sample's code is also its row index.
    sample_codes = rows["sample"].dictionary_encode().indices.to_numpy()
    order = np.lexsort((~rows["row_id"].to_numpy(), sample_codes))
    latest_indices = order[np.diff(sample_codes[order], prepend=-1) > 0]
    if len(changed_codes := np.flatnonzero(latest_indices >= n_stored)):
        state.update((rows.take(latest_indices).serialize().to_pybytes(),))
        versions = rows["version"].to_numpy(zero_copy_only=False)
        old = np.where(changed_codes < n_stored, versions[changed_codes], "{}")
        new = versions[latest_indices[changed_codes]]
        yield pd.DataFrame(
            np.column_stack([old, new])[old != new], columns=_CHANGE_COLUMNS
        )
