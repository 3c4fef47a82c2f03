"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme and without URI escaping."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths of the files and directories matching a path or glob."""
    fs, hadoop_path = _resolve(spark, pattern)
    matches = fs.globStatus(fs.makeQualified(hadoop_path)) or []
    return [status.getPath().toString() for status in matches]


def walk(
    spark: SparkSession, path: str, is_wanted: Callable[[str], bool]
) -> Iterator[tuple[str, int]]:
    """Recursively yield each file's full path and size, skipping paths that fail ``is_wanted``."""
    fs, hadoop_path = _resolve(spark, path)
    for status in fs.listStatus(hadoop_path):
        if not is_wanted(entry_path := status.getPath().toString()):
            continue
        if status.isDirectory():
            yield from walk(spark, entry_path, is_wanted)
        else:
            yield entry_path, status.getLen()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return a fully qualified URI that any process can resolve."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, which appears atomically even on an object store. Never overwrites."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Never overwrites."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, raising ``ValueError`` if it is corrupt."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no file {path}.")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            raise ValueError(f"{path} is damaged.") from error
        raise
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a marker file or directory created by the caller."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
        raise OSError(f"{path} could not be removed.")
