"""Streaming jobs that ingest rows into sample, count and frequency tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cytotally.functions.fields import null_if_missing
from cytotally.functions.sql import aggregate, extend, literal, is_in
from cytotally.operators.changes import shared_panel
from cytotally.operators.frequencies import wide_frequencies
from cytotally.operators.narrowing import sparse_left_join
from cytotally.operators.normalize import counts_table, declared_panel
from cytotally.operators.validation import (
    restore_raw_text,
    typed_rows_with_raw_text,
    valid_rows,
)
from cytotally.schema import (
    INPUT_SCHEMAS,
    LABEL_FIELDS,
    POPULATIONS,
    STUDY_SCHEMAS,
    sheet_fields,
    typed_schema,
)
from cytotally.session import run_concurrently
from cytotally.sources.scratch import as_table, checkpoint
from cytotally.streaming.job import ARRIVAL, StreamJob
from cytotally.streaming.sinks import BatchTable, LatestVersionTable


class SheetIngest(StreamJob):
    """Accept each sample's first valid sheet row and quarantine all other rows with a reason.

    Rows are ordered by batch, then by ``row_id``. Sample IDs are tracked in the state store, so the
    cost of a batch does not depend on the number of earlier batches. The stateful aggregation
    identifies duplicated samples, and only their rows are shuffled with all columns.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        sample_schema = f"row_id bigint, {typed_schema(LABEL_FIELDS)}"
        quarantine_schema = f"{INPUT_SCHEMAS['sheet_rows']}, reason string"
        self.samples = BatchTable(spark, f"{folder}/samples", sample_schema)
        self.counts = BatchTable(
            spark, f"{folder}/cell_counts", STUDY_SCHEMAS["cell_counts"]
        )
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", quarantine_schema)

    def result(self) -> DataFrame:
        """Return each row's ``destination`` and, for accepted rows, the total stored cell count."""
        counts = self.counts.read().withColumnRenamed("sample_id", "sample")
        totals = aggregate(counts, ["sample"], total_count="sum(count)")
        accepted = extend(
            self.samples.read().join(totals, "sample"), destination="'accepted'"
        )
        quarantined = self.quarantine.read().selectExpr(
            "row_id", null_if_missing("sample"), "reason", "NULL"
        )
        return accepted.select("row_id", "sample", "destination", "total_count").union(
            quarantined
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        sample_stats = aggregate(
            extend(valid_rows(stream), arrival=ARRIVAL),
            ["sample"],
            n_valid="count(*)",
            first_row_id="if(min(arrival) = max(arrival), min(row_id), NULL)",
        )
        duplicates = sample_stats.where("n_valid > 1")
        combined = typed_rows_with_raw_text(stream).unionByName(
            duplicates, allowMissingColumns=True
        )
        return combined.writeStream.outputMode("update").foreachBatch(self._take_batch)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch and write it to the sample, count and quarantine tables.

        ``batch_df`` contains the sheet rows plus one summary row per duplicated sample. A summary
        row has a ``first_row_id`` only if the sample's first valid row is in this batch.
        """
        checkpointed = checkpoint(batch_df)
        dedup_cols = ("n_valid", "first_row_id")
        duplicates = as_table(
            checkpointed.where("n_valid IS NOT NULL").select("sample", *dedup_cols)
        )
        sheet = checkpointed.drop(*dedup_cols)
        valid = sparse_left_join(
            sheet.where("is_valid_row"), duplicates, "sample", spread_by="row_id"
        )
        is_first = "(n_valid IS NULL OR coalesce(row_id = first_row_id, false))"
        accepted = valid.where(is_first)
        duplicate_rows = valid.where(f"NOT {is_first}")
        rejected = restore_raw_text(
            sheet.where("NOT is_valid_row").unionByName(
                duplicate_rows.drop(*dedup_cols)
            )
        )
        outputs = {
            self.samples: accepted,
            self.counts: counts_table(accepted, declared_panel()),
            self.quarantine: extend(
                rejected, reason="if(is_valid_row, 'duplicate', 'invalid')"
            ),
        }
        writes = [partial(table.append, df, batch_id) for table, df in outputs.items()]
        run_concurrently(sheet.sparkSession, writes)


class LatestSamples(StreamJob):
    """Keep each sample's valid row with the highest ``row_id``, regardless of arrival order."""

    _FIELDS = tuple(field for field in sheet_fields() if field != "sample")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"sample string, row_id bigint, n_versions bigint, {typed_schema(self._FIELDS)}"
        self.samples = LatestVersionTable(
            spark, f"{folder}/samples", schema, ["sample"]
        )

    def result(self) -> DataFrame:
        return self.samples.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return valid_rows(stream).writeStream.foreachBatch(self.samples.upsert)


class SampleFrequencies(StreamJob):
    """Emit a sample's frequencies once, as soon as every declared population has a count."""

    def __init__(self, spark: SparkSession, folder: str, cell_populations: DataFrame):
        super().__init__(spark, folder)
        self.panel = shared_panel(cell_populations)
        self.frequencies = BatchTable(
            spark,
            f"{folder}/frequencies",
            "sample string, total_count bigint, population string, count bigint, percentage double",
        )

    def result(self) -> DataFrame:
        return self.frequencies.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        def build_min_expr(population: str, column: str) -> str:
            return f"min(if(population_id = {literal(self.panel.get(population))}, {column}, NULL))"

        counts = stream.where(is_in("population_id", self.panel.values())).selectExpr(
            "sample_id AS sample", "population_id", "count", f"{ARRIVAL} AS arrival"
        )
        samples = aggregate(
            counts,
            ["sample"],
            **{name: build_min_expr(name, "count") for name in POPULATIONS},
            completed=f"greatest({', '.join(build_min_expr(name, 'arrival') for name in POPULATIONS)})",
            touched="max(arrival)",
        )
        # A redelivered count advances `touched` but not `completed`, so nothing is emitted twice.
        has_all_counts = " AND ".join(f"{name} IS NOT NULL" for name in POPULATIONS)
        frequencies = wide_frequencies(
            samples.where(f"{has_all_counts} AND completed = touched")
        )
        return frequencies.writeStream.outputMode("update").foreachBatch(
            self.frequencies.append
        )
