"""Read Parquet tables with their declared schemas, and build small DataFrames from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cytotally.schema import INPUT_SCHEMAS, STUDY_SCHEMAS
from cytotally.sources import filesystem

_SCHEMAS = STUDY_SCHEMAS | INPUT_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Return a table's path in a data folder. It may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a known table with its declared schema, which avoids a schema inference job."""
    path = table_path(folder, name)
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"{folder} has no {name} table.")
    return spark.read.schema(_SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, input_folder: str, name: str, **options: str
) -> DataFrame:
    """Stream a known table from the Parquet files that arrive under ``input_folder``."""
    reader = spark.readStream.schema(_SCHEMAS[name])
    return reader.options(recursiveFileLookup="true", **options).parquet(input_folder)


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame that needs no Python worker from a few rows, such as fitted coefficients."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
