"""Read every line of every file under a path, and verify that no file was skipped.

Spark's text reader handles the files it can. Its output is reconciled against a separate file
listing, and the remaining files are read in byte blocks: files Spark treats as hidden, large files
with bare CR line endings (which Spark would read as a single line), and compressed files.

A folder with very many files is read entirely in blocks, because Spark's reader would list them all
on the driver and launch a task for every few files.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cytotally.functions.sql import aggregate, extend, literal, is_in
from cytotally.operators.skew import skew_aware_join
from cytotally.sources import compressed
from cytotally.sources.listing import list_files, locate, tasks_reach
from cytotally.sources.scratch import materialize_compact, as_table

# Converts the ``uri`` that Spark reports to the full file name used in file listings.
FILE_NAME = "url_decode(replace(replace(uri, '+', '%2B'), ':///', ':/'))"

# Maximum chunk size in bytes, exceeded only when a single line is longer.
BLOCK_SETTING = "spark.cytotally.lineBlockBytes"
_DEFAULT_BLOCK_BYTES = 4 << 20

_MAX_SCANNED_FILES = 1_000
_LOOK_AHEAD_BYTES = 64 << 10
_LINE_PATTERN = r"(?!\z)[^\r\n]*+\r?\n?"
_CHUNK_SCHEMA = "uri string, file_size bigint, file_block bigint, piece binary"
_UNKNOWN_SIZE = -1

_SUFFIX = "lower(substring_index({}, '.', -1))"
_IS_COMPRESSED = is_in(_SUFFIX.format("file_name"), compressed.SUFFIXES)
_IS_UNSPLITTABLE = is_in(_SUFFIX.format("uri"), compressed.UNSPLITTABLE)


@dataclass(frozen=True)
class Lines:
    """The lines (``rows``) read from a set of ``files``.

    Each row holds the ``text`` of one line, including its LF, CRLF or CR terminator. ``uri``,
    ``file_block`` and ``line_no`` give its position. ``garbled`` flags invalid UTF-8 bytes, which
    are replaced with U+FFFD. Each file has a ``file_name``, the ``uri`` of its rows (if any), and an
    ``incomplete`` flag that is set if it was unreadable or changed size after it was listed.
    """

    rows: DataFrame
    files: DataFrame


def read_lines(
    spark: SparkSession, path: str, fallback_encoding: str | None = None
) -> Lines:
    """Materialize the lines of a file, folder or glob; raise ``FileNotFoundError`` if no file matches.

    Non-UTF-8 files are re-read with ``fallback_encoding``, if given, which must be an ASCII superset.
    A file that also has valid non-ASCII UTF-8 lines is corrupt or mixes encodings, so it stays garbled.
    """
    if fallback_encoding:
        require_ascii_superset(fallback_encoding)
    listing = list_files(spark, path)
    if (first_file := listing.first()) is None:
        raise FileNotFoundError(f"No sheet was found at {path}.")
    task_accessible = tasks_reach(first_file.file_name)
    block_bytes = int(spark.conf.get(BLOCK_SETTING, str(_DEFAULT_BLOCK_BYTES)))

    if task_accessible and listing.count() > _MAX_SCANNED_FILES:
        rows = _split_into_lines(
            _read_in_blocks(listing.where("n_bytes > 0"), block_bytes)
        )
    else:
        rows = _split_into_lines(
            _scan(spark, path, listing, task_accessible, block_bytes)
        )
    files = _flag_incomplete_files(listing, rows)

    skipped_files = files.where("uri IS NULL AND n_bytes > 0")
    if task_accessible and not skipped_files.isEmpty():
        rows = rows.union(
            _split_into_lines(_read_in_blocks(skipped_files, block_bytes))
        )
        files = _flag_incomplete_files(listing, rows)
    if (
        task_accessible
        and fallback_encoding
        and not (non_utf8_files := _find_non_utf8_files(files, rows)).isEmpty()
    ):
        unchanged_rows = skew_aware_join(
            rows, non_utf8_files.select("uri"), ["uri"], "line_no", "left_anti"
        )
        transcoded_rows = _split_into_lines(
            _read_in_blocks(non_utf8_files, block_bytes, fallback_encoding)
        )
        rows = as_table(unchanged_rows).unionByName(transcoded_rows)
        files = _flag_incomplete_files(listing, rows)
    return Lines(rows, files.drop("n_bytes"))


def require_ascii_superset(encoding: str) -> str:
    """Return ``encoding`` if it is a known ASCII superset; otherwise raise ``ValueError``."""
    ascii_bytes = bytes(range(128))
    try:
        if ascii_bytes.decode(encoding) == ascii_bytes.decode("ascii"):
            return encoding
    except (LookupError, UnicodeError):
        pass
    raise ValueError(f"{encoding} is no known encoding that extends ASCII.")


def _scan(
    spark: SparkSession,
    path: str,
    listing: DataFrame,
    task_accessible: bool,
    block_bytes: int,
) -> DataFrame:
    """Read one ``piece`` per LF-delimited line from the files Spark's text reader can handle."""
    large_files = listing.where(
        f"{task_accessible} AND n_bytes > {block_bytes} AND NOT {_IS_COMPRESSED}"
    )
    excluded = [
        row.file_name
        for row in large_files.mapInArrow(
            _find_cr_delimited_files, large_files.schema
        ).collect()
    ]
    scanned = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_size",
        "_metadata.file_block_start AS file_block",
        r"value || '\n' AS piece",
        r"contains(value, '\r') AND value RLIKE '(?s)\r.' AS has_several",
    )
    if task_accessible:
        scanned = scanned.where(f"NOT {_IS_UNSPLITTABLE}")
    if excluded:
        scanned = scanned.where(f"NOT {is_in(FILE_NAME, excluded)}")
    return scanned


def _find_non_utf8_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the completely read files that have non-ASCII lines, all of them invalid UTF-8."""
    non_ascii_rows = rows.where("octet_length(text) > length(text)")
    non_utf8_uris = aggregate(
        non_ascii_rows, ["uri"], is_foreign="every(garbled)"
    ).where("is_foreign")
    return as_table(
        files.where("NOT incomplete").join(non_utf8_uris, "uri", "left_semi")
    )


def _split_into_lines(chunks: DataFrame) -> DataFrame:
    flagged = extend(chunks, is_utf8="is_valid_utf8(piece)")
    sanitized = extend(flagged, piece="if(is_utf8, piece, make_valid_utf8(piece))")
    lines_expr = f"if(has_several, regexp_extract_all(piece, {literal(_LINE_PATTERN)}, 0), array(piece))"
    return materialize_compact(
        extend(sanitized, text=f"explode({lines_expr})").selectExpr(
            "uri",
            "file_size",
            "file_block",
            "monotonically_increasing_id() AS line_no",
            "text",
            r"NOT is_utf8 AND contains(text, '�') AS garbled",
        )
    )


def _flag_incomplete_files(listing: DataFrame, rows: DataFrame) -> DataFrame:
    size_expr = f"if(min(file_size) = max(file_size), max(file_size), {_UNKNOWN_SIZE})"
    read_sizes = extend(aggregate(rows, ["uri"], n_read=size_expr), file_name=FILE_NAME)
    files = listing.join(read_sizes, "file_name", "full")
    return as_table(
        extend(files, incomplete="NOT n_bytes <=> coalesce(n_read, 0)").drop("n_read")
    )


def _find_cr_delimited_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the files with bare CR line endings, detected by sampling the middle of each file."""
    for batch in batches:
        for index, (file_name, n_bytes) in enumerate(
            zip(*batch.to_pydict().values(), strict=True)
        ):
            fs, path = locate(file_name)
            with fs.open_input_file(path) as file:
                middle_bytes = file.read_at(_LOOK_AHEAD_BYTES, n_bytes // 2)
            if b"\r" in middle_bytes and b"\n" not in middle_bytes:
                yield batch.slice(index, 1)


def _read_in_blocks(
    files: DataFrame, block_bytes: int, encoding: str | None = None
) -> DataFrame:
    """Read one ``piece`` per block of each file, containing the lines that start in that block.

    If ``encoding`` is given, the text is transcoded to UTF-8; undecodable bytes remain invalid.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for block in (block for batch in batches for block in batch.to_pylist()):
            file_name, offset = block.values()
            for file_size, position, chunk in _read_chunks(
                file_name, offset, block_bytes
            ):
                chunk = chunk if position else chunk.removeprefix(codecs.BOM_UTF8)
                if encoding:
                    chunk = chunk.decode(encoding, "surrogateescape").encode(
                        errors="surrogatepass"
                    )
                metadata = {
                    "uri": quote(file_name),
                    "file_size": file_size,
                    "file_block": position,
                }
                rows += (
                    metadata | {"piece": part} for part in _split_if_invalid_utf8(chunk)
                )
                buffered_bytes += len(chunk)
                if buffered_bytes >= block_bytes:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    offsets_expr = (
        f"if({_IS_COMPRESSED}, NULL, sequence(0, n_bytes - 1, {block_bytes}))"
    )
    blocks = files.selectExpr("file_name", f"explode_outer({offsets_expr})")
    repartitioned = blocks.repartition(
        files.sparkSession.sparkContext.defaultParallelism
    )
    chunks = repartitioned.mapInArrow(read_partition, _CHUNK_SCHEMA)
    return extend(chunks, has_several="length(piece) > 0", piece="string(piece)")


def _split_if_invalid_utf8(chunk: bytes) -> list[bytes]:
    """Split a chunk with invalid UTF-8 into lines, so its valid lines are not flagged as garbled."""
    try:
        chunk.decode()
    except UnicodeDecodeError:
        return chunk.splitlines(keepends=True)
    return [chunk]


def _read_chunks(
    file_name: str, offset: int | None, block_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield ``(file_size, position, chunk)`` for one block, or for each chunk of a compressed file."""
    fs, path = locate(file_name)
    position = offset or 0
    read_errors = compressed.BROKEN if offset is None else FileNotFoundError
    try:
        with fs.open_input_file(path) as file:
            file_size = file.size()
            if offset is None:
                for chunk in compressed.unpacked_pieces(file, file_name, block_bytes):
                    yield file_size, position, chunk
                    position += len(chunk)
            else:
                start, stop = (
                    _next_line_offset(file, boundary)
                    for boundary in (offset, offset + block_bytes)
                )
                yield file_size, position, file.read_at(stop - start, start)
    except read_errors:
        yield _UNKNOWN_SIZE, position, b""


def _next_line_offset(file: pa.NativeFile, offset: int) -> int:
    """Return the first position from ``offset`` that is the file's start or end, or follows CR or LF."""
    while 0 < offset < file.size():
        if line_break := re.search(
            rb"[\r\n]", file.read_at(_LOOK_AHEAD_BYTES, offset - 1)
        ):
            return offset + line_break.start()
        offset += _LOOK_AHEAD_BYTES
    return min(offset, file.size())
