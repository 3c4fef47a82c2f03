"""Bucketed Parquet tables, which avoid a shuffle when grouping or joining on the bucket key.

Spark reads bucketing metadata only from its catalog, so each table is registered under a unique
name for the duration of the call. The tables are external, so dropping them leaves their files
intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cytotally.functions.sql import literal, quoted
from cytotally.sources import filesystem


@dataclass(frozen=True)
class Buckets:
    """A bucketing spec with ``n`` buckets, hashed and sorted by ``key``.

    A filter on a few key values reads only the matching buckets, and skips row groups and pages
    whose min/max range contains none of those values.
    """

    key: str
    n: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket so that no two tasks write to the same bucket."""
        return df.repartition(self.n, self.key)

    def save(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        """Write a bucketed table to a new directory, given a ``writer`` for the ``deal`` result."""
        bucketed_writer = (
            writer.format("parquet").bucketBy(self.n, self.key).sortBy(self.key)
        )
        with _temporary_table_name(spark) as table_name:
            bucketed_writer.saveAsTable(
                table_name, path=filesystem.qualify_path(spark, path)
            )

    def read(self, spark: SparkSession, schema: str, path: str) -> DataFrame:
        """Read a directory written by ``save`` with the same bucket key and bucket count."""
        key = quoted(self.key)
        location = literal(filesystem.qualify_path(spark, path))
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema}) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.n} BUCKETS LOCATION {location}"""
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.cytotally_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
