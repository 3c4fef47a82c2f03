"""Persist intermediate results to the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cytotally.session import default_settings, shuffle_partitions
from cytotally.sources.buckets import Buckets

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_COMPACT_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def shared_folder(spark: SparkSession) -> str:
    """This application's own subfolder of ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder instead.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not folder and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="cytotally-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, for results that are read repeatedly."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def as_table(frame: DataFrame, folders_by: Sequence[str] = ()) -> DataFrame:
    """Checkpoint a DataFrame as Parquet, so the planner knows its actual size and can prune columns.

    ``folders_by`` lists partition columns for partition pruning; they should have low cardinality.
    """
    spark = frame.sparkSession
    path = new_folder(spark, "table")
    frame.write.parquet(path, partitionBy=list(folders_by) or None)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_compact(frame: DataFrame, folders_by: Sequence[str] = ()) -> DataFrame:
    """Run ``materialize`` with zstd compression and shuffle file cleanup to reduce disk usage."""
    with default_settings(frame.sparkSession, _COMPACT_SETTINGS):
        return as_table(frame, folders_by)


def materialize_bucketed(frame: DataFrame, key: str) -> DataFrame:
    """Materialize a compressed table bucketed by ``key``, so grouping by that key needs no shuffle.

    Each task must hold few distinct keys, because it may write one file per key.
    """
    spark = frame.sparkSession
    path = new_folder(spark, "table")
    buckets = Buckets(key, shuffle_partitions(spark))
    buckets.save(spark, frame.write.option("compression", "zstd"), path)
    return buckets.read(spark, frame.schema.toNullable().toDDL(), path)
