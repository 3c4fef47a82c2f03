"""Cell counts partitioned by project, so each project can be refreshed independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytotally.functions.sql import aggregate, extend
from cytotally.operators.frequencies import SampleCounts
from cytotally.session import shuffle_partitions
from cytotally.sources import filesystem
from cytotally.sources.tables import small_table

_COLUMNS = ("project", "sample", "population", "count")
_SCHEMA = (
    "project string, sample string, population string, count bigint, folder string"
)

# Project names may be too long for a path or differ only in case, so partition directories use a
# readable prefix plus a hash. The exact name is stored in the data files.
_FOLDER_NAME_EXPR = """left(lower(regexp_replace(project, '[^A-Za-z0-9]+', '_')), 40)
    || '-' || left(sha2(project, 256), 32)"""


class ProjectCounts:
    """A table of (project, sample, population, count) under ``root``, partitioned by project."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/counts_by_project"

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table has not been written yet."""
        if not filesystem.exists(self.spark, self.path):
            return small_table(self.spark, [], _SCHEMA).select(*_COLUMNS)
        return self.spark.read.schema(_SCHEMA).parquet(self.path).select(*_COLUMNS)

    def replace_projects(self, samples: SampleCounts) -> None:
        """Overwrite the partition of each project in ``samples`` with its new counts.

        Samples are range-partitioned, so a small project produces one file and a large one is
        written by multiple tasks.
        """
        samples_df = samples.only("project").rows
        repartitioned_df = samples_df.repartitionByRange(
            shuffle_partitions(self.spark), "project", "sample"
        )
        with_folder_df = extend(repartitioned_df, folder=_FOLDER_NAME_EXPR)
        counts_df = (
            SampleCounts(with_folder_df, samples.columns)
            .frequencies()
            .select(*_COLUMNS, "folder")
        )
        writer = counts_df.write.option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("folder")
        writer.parquet(self.path, mode="overwrite")

    def refresh(self, samples: SampleCounts) -> DataFrame:
        """Run ``replace_projects`` and return each stored project's counts and the action taken."""
        dir_names = filesystem.list_names(self.spark, self.path)
        existing_df = small_table(
            self.spark,
            [(name.removeprefix("folder="), "replaced") for name in dir_names],
            "folder string, action string",
        )
        self.replace_projects(samples)
        incoming_df = extend(
            samples.rows.select("project").distinct(), folder=_FOLDER_NAME_EXPR
        )
        actions_df = (
            incoming_df.join(existing_df, "folder", "left")
            .fillna({"action": "added"})
            .drop("folder")
        )
        metrics_df = aggregate(
            self.read(),
            ["project"],
            n_samples="count(DISTINCT sample)",
            n_counts="count(*)",
            total_cells="sum(count)",
        )
        return actions_df.join(metrics_df, "project", "right").fillna(
            {"action": "kept"}
        )
