"""Write a manifest of table data files, and verify the files against it.

The manifest is a Parquet table with each file's size, checksum and row count. Files are read, hashed
and compared on the executors, so neither their contents nor the file list reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cytotally.functions.sql import (
    aggregate,
    array_literal,
    extend,
    literal,
    position_in,
)
from cytotally.sources import filesystem
from cytotally.sources.listing import list_files
from cytotally.sources.tables import small_table, table_path

# File statuses, ordered from most to least severe.
STATUSES = ("missing_file", "damaged_file", "unlisted_file", "intact")

_MANIFEST = "manifest"
_FILE_KEYS = ["table_name", "file"]
_SCHEMA = (
    "table_name string, file string, n_bytes bigint, checksum bigint, n_rows bigint"
)


def write_manifest(
    spark: SparkSession, folder: str, tables: Sequence[str]
) -> dict[str, int]:
    """Write the manifest next to ``tables`` in ``folder`` and return each table's size in bytes."""
    paths = [table_path(folder, name) for name in tables]
    # With no data column to read, Spark takes the row counts from the Parquet footers.
    rows = spark.read.schema("no_column int").parquet(*paths, recursiveFileLookup=True)
    row_counts = aggregate(
        rows.select("_metadata.file_path"), ["file_path"], n_rows="count(*)"
    )
    file_stats = _checksums(spark, paths).unionByName(
        row_counts.selectExpr(*_file_key_exprs("file_path"), "n_rows"),
        allowMissingColumns=True,
    )
    manifest = aggregate(
        file_stats,
        _FILE_KEYS,
        n_bytes="max(n_bytes)",
        checksum="max(checksum)",
        n_rows="coalesce(max(n_rows), 0)",
    )
    observation = Observation()
    size_template = "coalesce(sum(if(table_name = {}, n_bytes, 0)), 0)"
    size_metrics = (
        F.expr(size_template.format(literal(name))).alias(name) for name in tables
    )
    manifest.observe(observation, *size_metrics).write.parquet(
        table_path(folder, _MANIFEST)
    )
    return observation.get


def has_manifest(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a manifest."""
    return filesystem.exists(spark, table_path(folder, _MANIFEST))


def listed_bytes(df: DataFrame) -> int:
    """Return the total size of the files in a table's file index, without running a Spark job."""
    scan = df._jdf.queryExecution().analyzed().collectLeaves().head()
    return scan.relation().location().sizeInBytes()


def check_files(
    spark: SparkSession, folder: str, tables: Sequence[str], read_bytes: bool = True
) -> DataFrame:
    """Return the ``status`` and ``n_rows`` of every expected or existing ``file`` of ``tables``.

    A file is damaged if its size or checksum has changed, or if it is unreadable. If ``read_bytes``
    is false, only names and sizes are compared. If the manifest itself is missing or corrupt, the
    files it covered are reported as unlisted. Nothing in ``folder`` is modified.
    """
    existing_paths = {
        f"{folder}/{name}" for name in filesystem.list_names(spark, folder)
    }
    paths = [
        path for name in tables if (path := table_path(folder, name)) in existing_paths
    ]
    expected = listing = checksums = small_table(spark, [], _SCHEMA)
    if (manifest_path := table_path(folder, _MANIFEST)) in existing_paths:
        expected = (
            spark.read.schema(_SCHEMA)
            .option("ignoreCorruptFiles", True)
            .parquet(manifest_path)
        )
    if paths:
        listing = list_files(spark, *paths).selectExpr(
            *_file_key_exprs("file_name"), "n_bytes"
        )
    if paths and read_bytes:
        checksums = _checksums(
            spark, paths, ignoreCorruptFiles=True, ignoreMissingFiles=True
        )

    joined = expected.join(
        listing.selectExpr(*_FILE_KEYS, "n_bytes AS found_bytes"), _FILE_KEYS, "full"
    )
    joined = joined.join(
        checksums.selectExpr(*_FILE_KEYS, "checksum AS found_checksum"),
        _FILE_KEYS,
        "left",
    )
    status_expr = f"""CASE WHEN found_bytes IS NULL THEN 'missing_file'
        WHEN n_bytes IS NULL THEN 'unlisted_file'
        WHEN found_bytes != n_bytes OR {read_bytes} AND NOT found_checksum <=> checksum
            THEN 'damaged_file'
        ELSE 'intact' END"""
    return extend(joined, status=status_expr).select(*_FILE_KEYS, "status", "n_rows")


def table_statuses(file_statuses: DataFrame) -> dict[str, str]:
    """Return the most severe file status of each table that appears in ``file_statuses``."""
    worst_status_expr = f"element_at({array_literal(STATUSES)}, int(min({position_in('status', STATUSES)})))"
    return dict(
        aggregate(file_statuses, ["table_name"], status=worst_status_expr).collect()
    )


def _file_key_exprs(path_col: str) -> list[str]:
    pattern = "'.*/([^/]+)[.]parquet/(.+)'"
    return [
        f"regexp_extract({path_col}, {pattern}, {n}) AS {name}"
        for n, name in enumerate(_FILE_KEYS, 1)
    ]


def _checksums(spark: SparkSession, paths: Sequence[str], **options: bool) -> DataFrame:
    files = spark.read.load(
        list(paths), "binaryFile", recursiveFileLookup=True, **options
    )
    return files.selectExpr(
        *_file_key_exprs("path"), "length AS n_bytes", "xxhash64(content) AS checksum"
    )
