"""Streaming jobs that alert on outliers and conflicting values as sheet rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cytotally.functions.numbers import ppm_to_percent
from cytotally.functions.sql import aggregate, stack
from cytotally.operators.boxes import beyond_limits, fences
from cytotally.operators.frequencies import wide_frequencies
from cytotally.operators.skew import skew_aware_join
from cytotally.operators.validation import valid_rows
from cytotally.schema import SUBJECT_FIELDS
from cytotally.sources.scratch import checkpoint
from cytotally.streaming.job import StreamJob
from cytotally.streaming.sinks import BatchTable


class OutlierAlerts(StreamJob):
    """Alert on each population frequency outside the box plot fences for its sample type.

    The fences are computed from a study's ``view`` when the job first starts and are never updated.
    """

    _GROUPS = ("sample_type", "population")

    def __init__(self, spark: SparkSession, folder: str, view: DataFrame):
        super().__init__(spark, folder)
        self.view = view
        self.fences = BatchTable(
            spark,
            f"{folder}/fences",
            "sample_type string, population string, low double, high double",
        )
        self.alerts = BatchTable(
            spark,
            f"{folder}/alerts",
            "row_id bigint, sample string, sample_type string, population string, "
            "percentage double, fence_low double, fence_high double",
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        if not self.fences.has_batch(0):
            self.fences.replace(fences(self.view, self._GROUPS), 0)
        return stream.writeStream.foreachBatch(self._take_batch)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        frequencies = wide_frequencies(valid_rows(batch_df))
        with_fences = skew_aware_join(
            frequencies, self.fences.read(), self._GROUPS, spread_by="row_id"
        )
        alerts = beyond_limits(with_fences).selectExpr(
            "*",
            f"{ppm_to_percent('low')} AS fence_low",
            f"{ppm_to_percent('high')} AS fence_high",
        )
        self.alerts.append(alerts, batch_id)


class SubjectConflicts(StreamJob):
    """Alert on each valid row that conflicts with the first known value of a subject attribute.

    Rows must arrive in ``row_id`` order. First values are held in a streaming aggregate that is
    joined to each micro-batch, so a subject's rows never need to be shuffled to a single task.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.alerts = BatchTable(
            spark,
            f"{folder}/alerts",
            "row_id bigint, subject string, field string, known_value string, new_value string, "
            "known_row_id bigint",
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        new_value_exprs = (f"string({name}) AS new_{name}" for name in SUBJECT_FIELDS)
        rows = valid_rows(stream).selectExpr("row_id", "subject", *new_value_exprs)
        first_value_exprs = {
            name: f"min(if(new_{name} IS NULL, NULL, struct(row_id, new_{name} AS value)))"
            for name in SUBJECT_FIELDS
        }
        first_values = aggregate(rows, ["subject"], **first_value_exprs)
        rows_and_first_values = rows.unionByName(first_values, allowMissingColumns=True)
        return rows_and_first_values.writeStream.outputMode("update").foreachBatch(
            self._take_batch
        )

    def _take_batch(self, rows_and_first_values: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(rows_and_first_values)
        rows = batch_df.where("row_id IS NOT NULL").drop(*SUBJECT_FIELDS)
        first_values = batch_df.where("row_id IS NULL").select(
            "subject", *SUBJECT_FIELDS
        )
        comparison_columns = {
            name: (f"{name}.value", f"new_{name}", f"{name}.row_id")
            for name in SUBJECT_FIELDS
        }
        unpivoted = skew_aware_join(
            rows, first_values, ["subject"], spread_by="row_id"
        ).selectExpr(
            "row_id",
            "subject",
            stack(
                comparison_columns, "field", "known_value", "new_value", "known_row_id"
            ),
        )
        self.alerts.append(unpivoted.where("new_value != known_value"), batch_id)
