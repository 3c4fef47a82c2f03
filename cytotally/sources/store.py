"""Versioned study storage with atomic publishing.

Each load writes a new version, whose folder contains:

- the five tables, with ``samples`` and ``cell_counts`` co-bucketed by ``sample_id``;
- an optional ``quarantine`` table of rejected rows;
- the ``manifest``, with the size, checksum and row count of each file of the five tables;
- ``summary.json``, with the bucket count, table sizes and metrics observed during the write.

Earlier versions remain available to active readers until they are expired.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cytotally.errors import StoreDamaged, StoreNotLoaded
from cytotally.functions.sql import quoted
from cytotally.schema import STUDY_SCHEMAS, Study
from cytotally.session import run_concurrently, shuffle_partitions
from cytotally.sources import filesystem, manifest
from cytotally.sources.buckets import Buckets
from cytotally.sources.tables import small_table, table_path
from cytotally.sources.versions import CleanupResult, Versions

QUARANTINE = "quarantine"

_SUMMARY_FILE = "summary.json"
_SAMPLE_KEYED_TABLES = ("samples", "cell_counts")

# A single task sorts and writes each bucket, so cap its size even if the session has few partitions.
_LEAST_SAMPLES_PER_BUCKET = 25_000
_MOST_SAMPLES_PER_BUCKET = 250_000

# Cap file size because files are hashed whole. Small row groups let selective filters skip data.
_FILE_SIZE_OPTIONS = {"maxRecordsPerFile": 4_000_000, "parquet.block.size": 8 << 20}

TableMetrics = dict[str, dict[str, int]]


class StudyStore:
    """A versioned study stored under ``root``.

    ``scope`` declares leading key columns, such as ``"file_id bigint"``, for a store that holds
    many independent datasets. ``buckets`` sets the bucket count of new versions (0 disables
    bucketing); by default it scales with the data, with at most about 250,000 samples per bucket.
    If ``keep`` is set, each publish retains that many versions and expires the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        scope: str | None = None,
        buckets: int | None = None,
        keep: int | None = None,
    ):
        if keep is not None and keep < 1:
            raise ValueError("The current version must be kept.")
        self.spark = spark
        self.root = root
        self.scope = scope
        self.buckets = buckets
        self.keep = keep
        self._versions = Versions(spark, root)

    def versions(self) -> list[str]:
        """Return the published versions that have not expired, oldest first."""
        return self._versions.kept()

    def current(self) -> str:
        """Return the current version, or raise ``StoreNotLoaded`` if there is none."""
        return self._versions.find()

    def history(self) -> DataFrame:
        """Return each published ``version_no`` and ``version``, with its sample count if ``kept``."""
        sample_counts = {
            version: self.n_samples(version) for version in self.versions()
        }
        rows = [
            (version_no, version, version in sample_counts, sample_counts.get(version))
            for version_no, version in self._versions.history().items()
        ]
        schema = "version_no bigint, version string, kept boolean, n_samples bigint"
        return small_table(self.spark, rows, schema)

    def read(self, version: int | str | None = None) -> Study:
        """Read a version by number or name (default: current). Later loads do not affect the result.

        Raises ``VersionExpired`` if the version is no longer retained, and ``StoreDamaged`` if a
        table's total file size differs from the published size.
        """
        return _read_folder(self.spark, self._published_folder(version), self.scope)

    def n_samples(self, version: int | str | None = None) -> int:
        """Return the sample count from the summary, or else the table; 0 if neither is readable."""
        try:
            folder = self._published_folder(version)
        except StoreNotLoaded:
            return 0
        if summary := _read_summary(self.spark, folder):
            return summary["tables"]["samples"]["n_rows"]
        samples_path = table_path(folder, "samples")
        reader = self.spark.read.schema(STUDY_SCHEMAS["samples"]).option(
            "ignoreCorruptFiles", True
        )
        return (
            reader.parquet(samples_path).count()
            if filesystem.exists(self.spark, samples_path)
            else 0
        )

    def check_files(
        self, version: int | str | None = None, read_bytes: bool = True
    ) -> DataFrame:
        """Check a version's data files against its manifest and return each file's ``status``."""
        folder = self._published_folder(version)
        return manifest.check_files(self.spark, folder, list(STUDY_SCHEMAS), read_bytes)

    def verify(
        self, version: int | str | None = None, read_bytes: bool = True
    ) -> DataFrame:
        """Return each table's current ``status`` and, if it is intact, the ``n_rows`` read from it.

        Checks all files instead of stopping at the first failure, and never writes to the store.
        """
        version = self._versions.find(version)
        statuses = manifest.table_statuses(self.check_files(version, read_bytes))

        def verify_table(name: str) -> tuple[str, str, int | None]:
            path = table_path(self.folder_of(version), name)
            if not filesystem.exists(self.spark, path):
                return name, "missing_file", None
            if (status := statuses.get(name, "intact")) != "intact":
                return name, status, None
            return (
                name,
                status,
                self.spark.read.schema(STUDY_SCHEMAS[name]).parquet(path).count(),
            )

        rows = run_concurrently(
            self.spark, [partial(verify_table, name) for name in STUDY_SCHEMAS]
        )
        return small_table(
            self.spark, rows, "table_name string, status string, n_rows bigint"
        )

    def require_intact(self, version: int | str | None = None) -> None:
        """Raise ``StoreDamaged`` if the version has a manifest and its files do not match it."""
        folder = self._published_folder(version)
        if not manifest.has_manifest(self.spark, folder):
            return
        statuses = sorted(manifest.table_statuses(self.check_files(version)).items())
        if failures := [
            f"{name}: {status}" for name, status in statuses if status != "intact"
        ]:
            raise _store_damaged_error(folder, ", ".join(failures))

    def is_usable(
        self, read_bytes: bool = True, version: int | str | None = None
    ) -> bool:
        """Return whether a study is published, all its files are intact, and it has cell counts."""
        if not self.versions():
            return False
        row_counts = {
            row.table_name: row.n_rows
            for row in self.verify(version, read_bytes).collect()
        }
        return None not in row_counts.values() and row_counts["cell_counts"] > 0

    def buckets_for(self, n_samples: int) -> int:
        """Return the bucket count for a new version with roughly ``n_samples`` samples."""
        if self.buckets is not None:
            return self.buckets
        max_buckets = math.ceil(n_samples / _LEAST_SAMPLES_PER_BUCKET) or 1
        min_buckets = math.ceil(n_samples / _MOST_SAMPLES_PER_BUCKET)
        return max(min(max_buckets, shuffle_partitions(self.spark)), min_buckets)

    def draft(self, n_samples: int | None = None) -> StagedVersion:
        """Stage a new version sized for ``n_samples`` (default: enough to fill all partitions)."""
        if n_samples is None:
            n_samples = _LEAST_SAMPLES_PER_BUCKET * shuffle_partitions(self.spark)
        return StagedVersion(self, self._versions.begin(), self.buckets_for(n_samples))

    def replace(
        self,
        study: Study,
        quarantine: DataFrame | None = None,
        based_on: str | None = None,
        dealt_to: int = 0,
    ) -> Study:
        """Publish ``study`` with any quarantined rows, and return the stored study.

        Samples and counts already partitioned into ``dealt_to`` buckets are not shuffled again.
        Raises ``PublicationConflict`` if the ``based_on`` version is no longer current.
        """
        if dealt_to:
            staged = StagedVersion(self, self._versions.begin(), dealt_to)
        else:
            staged = self.draft(study.samples.count() if self.buckets is None else 0)
        tables = study.tables() | (
            {} if quarantine is None else {QUARANTINE: quarantine}
        )
        staged.write(tables, dealt=dealt_to > 0)
        return staged.publish(based_on)

    def quarantine(self) -> DataFrame | None:
        """Return the latest version's quarantined rows, or None if it has no quarantine table."""
        path = table_path(study_folder(self.spark, self.root), QUARANTINE)
        return (
            self.spark.read.parquet(path)
            if filesystem.exists(self.spark, path)
            else None
        )

    def folder_of(self, version: str) -> str:
        """Return the folder that contains a version's tables."""
        return self._versions.folder_of(version)

    def switch_to(self, version: int | str) -> Study:
        """Roll back by republishing an earlier version under a new number, if it is intact."""
        self.require_intact(version)
        return self._publish(self._versions.find(version))

    def recover(self) -> str:
        """Return the latest intact version that has cell counts, rolling back to it if necessary.

        Raises ``StoreDamaged`` if no retained version is usable; the study must then be reloaded.
        """
        current = self.current()
        for version in reversed(self.versions()):
            if self.is_usable(version=version):
                if version != current:
                    self._publish(version, based_on=current)
                return version
        raise StoreDamaged(f"No version of {self.root} is whole; load the study again.")

    def expire(self, keep: int) -> CleanupResult:
        """Expire all but the latest ``keep`` versions, including any left by incomplete loads."""
        return self._versions.expire(keep)

    def _publish(self, version: str, based_on: str | None = None) -> Study:
        study = _read_folder(self.spark, self.folder_of(version), self.scope)
        self._versions.publish(version, based_on)
        if self.keep:
            self.expire(self.keep)
        return study

    def _published_folder(self, version: int | str | None) -> str:
        return self.folder_of(self._versions.find(version))


class StagedVersion:
    """A version that is being written and is not yet visible to readers.

    ``figures`` holds per-table metrics observed during the write, without an extra pass:
    ``n_rows``, the ``n_incomplete`` row count, and an order-independent ``sample_digest``.
    """

    def __init__(self, store: StudyStore, version: str, n_buckets: int):
        self.store = store
        self.version = version
        self.n_buckets = n_buckets
        self.folder = store.folder_of(version)
        self.figures: TableMetrics = {}

    def deal(self, df: DataFrame, sample_col: str) -> DataFrame:
        """Repartition ``df`` by ``sample_col`` to match this version's buckets, if it has any."""
        return Buckets(sample_col, self.n_buckets).deal(df) if self.n_buckets else df

    def write(self, tables: Mapping[str, DataFrame], dealt: bool = False) -> None:
        """Write study tables, or auxiliary tables such as the quarantine.

        Samples and counts are shuffled into buckets, unless ``dealt`` marks them as pre-partitioned.
        """
        writes = [
            partial(self._write_table, name, df, dealt) for name, df in tables.items()
        ]
        run_concurrently(self.store.spark, writes)

    def set_aside(self, rejected_rows: DataFrame) -> None:
        """Write the version's quarantine table."""
        self.write({QUARANTINE: rejected_rows})

    def publish(self, based_on: str | None = None) -> Study:
        """Write the manifest and summary, then publish all five tables atomically."""
        missing_tables = [name for name in STUDY_SCHEMAS if name not in self.figures]
        if missing_tables:
            raise ValueError(
                f"Cannot publish before these tables are written: {missing_tables}"
            )
        spark = self.store.spark
        table_sizes = manifest.write_manifest(spark, self.folder, list(STUDY_SCHEMAS))
        summary = {
            "buckets": self.n_buckets,
            "bytes": table_sizes,
            "tables": self.figures,
        }
        filesystem.write_text(
            spark, f"{self.folder}/{_SUMMARY_FILE}", json.dumps(summary, indent=2)
        )
        return self.store._publish(self.version, based_on)

    def _write_table(self, name: str, df: DataFrame, dealt: bool) -> None:
        is_bucketed = self.n_buckets and name in _SAMPLE_KEYED_TABLES
        observation = Observation()
        path = table_path(self.folder, name)
        metrics = (
            F.expr(expr).alias(metric)
            for metric, expr in _metric_exprs(name, df).items()
        )
        partitioned = self.deal(df, "sample_id") if is_bucketed and not dealt else df
        writer = partitioned.observe(observation, *metrics).write.options(
            **_FILE_SIZE_OPTIONS
        )
        if is_bucketed:
            Buckets("sample_id", self.n_buckets).save(self.store.spark, writer, path)
        else:
            writer.parquet(path)
        self.figures[name] = observation.get


def study_folder(spark: SparkSession, location: str) -> str:
    """Return the current version's folder, or ``location`` itself if nothing is published there."""
    versions = Versions(spark, location)
    try:
        return versions.folder_of(versions.find())
    except StoreNotLoaded:
        return location


def open_study(spark: SparkSession, location: str) -> Study:
    """Open a study read-only, from a store or from a plain folder containing the five tables."""
    return _read_folder(spark, study_folder(spark, location))


def _metric_exprs(table_name: str, df: DataFrame) -> dict[str, str]:
    metrics = {"n_rows": "count(*)"}
    if table_name in STUDY_SCHEMAS:
        null_checks = (
            f"{quoted(column)} IS NULL" for column in df.columns if column != "response"
        )
        metrics["n_incomplete"] = f"count_if({' OR '.join(null_checks)})"
    if table_name in _SAMPLE_KEYED_TABLES:
        metrics["sample_digest"] = "coalesce(sum(hash(sample_id) & 65535), 0)"
    return metrics


def _read_summary(spark: SparkSession, folder: str) -> dict | None:
    """Return the summary, or None if it is missing or corrupt; the tables are readable without it."""
    try:
        return json.loads(filesystem.read_text(spark, f"{folder}/{_SUMMARY_FILE}"))
    except (FileNotFoundError, ValueError):
        return None


def _read_folder(spark: SparkSession, folder: str, scope: str | None = None) -> Study:
    existing_paths = {
        f"{folder}/{name}" for name in filesystem.list_names(spark, folder)
    }
    summary = (
        _read_summary(spark, folder)
        if f"{folder}/{_SUMMARY_FILE}" in existing_paths
        else None
    )
    tables = {}
    for name, columns in STUDY_SCHEMAS.items():
        path = table_path(folder, name)
        schema = f"{scope}, {columns}" if scope else columns
        if path not in existing_paths:
            raise StoreNotLoaded(f"{folder} has no {name} table; load a study first.")
        if summary and summary["buckets"] and name in _SAMPLE_KEYED_TABLES:
            tables[name] = Buckets("sample_id", summary["buckets"]).read(
                spark, schema, path
            )
        else:
            tables[name] = spark.read.schema(schema).parquet(path)
    for name, expected_bytes in (summary or {}).get("bytes", {}).items():
        if (actual_bytes := manifest.listed_bytes(tables[name])) != expected_bytes:
            raise _store_damaged_error(
                folder,
                f"{name} has {actual_bytes:,} bytes in place of {expected_bytes:,}",
            )
    return Study(**tables)


def _store_damaged_error(folder: str, reason: str) -> StoreDamaged:
    return StoreDamaged(
        f"{folder} is not whole ({reason}). Recover, or load the study again."
    )
