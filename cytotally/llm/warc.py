"""Write, normalise and read WARC archives.

An archive stored as a single gzip stream is not splittable. Normalisation decompresses each such
file once, writes every record as a separate gzip member and lists the members in a sidecar index.
This allows random access to records and lets any number of tasks read a file in parallel.

Tasks open archives through PyArrow, so folders must be on a file system that it also supports: a
shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import gzip
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from cytotally.functions.sql import (
    aggregate,
    extend,
    extend_with_barrier,
    column_list,
    literal,
)
from cytotally.operators.skew import join_aggregate, skew_aware_join
from cytotally.sources import filesystem
from cytotally.sources.scratch import as_table

_CRLF = "\r\n"
_RECORD_END = b"\r\n\r\n"
_HTTP_HEADER = _CRLF.join(
    [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: %d",
        "",
        "",
    ]
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SUFFIX = ".idx"
_INDEX_SCHEMA = (
    "offset long, length long, record_id string, record_type string, url string"
)

_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20

_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "n_records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when a stream is not a sequence of complete WARC records."""


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new folder of gzip files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    id becomes a response, and the others become revisits with no payload. Rows tied for that id
    are all responses. Null ids sort first. Null ids and URLs are omitted from the record, and null
    HTML is written as an empty string. Line breaks in a URL are percent-encoded.
    """
    hashed_pages = extend_with_barrier(
        pages.selectExpr(
            "bigint(page_id) AS page_id", "url", "coalesce(html, '') AS html"
        ),
        digest="sha1(html)",
    )
    row_hash = "md5(to_json(struct(page_id, url, digest)))"
    urn = f"regexp_replace({row_hash}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.+)', '$1-$2-3$3-8$4-$5')"
    records = extend(hashed_pages, record_id=f"concat('<urn:uuid:', {urn}, '>')")
    originals = aggregate(
        records.where(f"octet_length(html) >= {min_revisit_bytes}"),
        ["digest"],
        original="max(struct(page_id, record_id))",
        n="count(*)",
    ).where("n > 1")
    records = join_aggregate(
        records, originals.drop("n"), ["digest"], "page_id", how="left"
    )
    records = extend(
        records, revisit="original IS NOT NULL AND NOT original.page_id <=> page_id"
    )
    http_header = f"format_string({literal(_HTTP_HEADER)}, octet_length(html))"
    records = extend_with_barrier(
        records, block=f"concat({http_header}, if(revisit, '', html))"
    )
    headers = {
        "WARC-Type": "if(revisit, 'revisit', 'response')",
        "WARC-Record-ID": "record_id",
        "WARC-Date": literal(date),
        "WARC-Target-URI": r"replace(replace(url, '\r', '%0D'), '\n', '%0A')",
        "WARC-Page-ID": "page_id",
        "WARC-Payload-Digest": "concat('sha1:', digest)",
        "WARC-Profile": f"if(revisit, '{_REVISIT_PROFILE}', NULL)",
        "WARC-Refers-To": "if(revisit, original.record_id, NULL)",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "octet_length(block)",
    }
    lines = ", ".join(f"concat('{name}: ', {value})" for name, value in headers.items())
    serialised = records.selectExpr(
        f"concat_ws({literal(_CRLF)}, 'WARC/1.1', {lines}, '', block)"
    )
    writer = serialised.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(folder, compression="gzip", lineSep=_RECORD_END.decode())


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite and index each ``*.gz`` file in ``source`` into the new folder ``target``.

    Records are copied byte for byte and streamed in chunks regardless of size. Multi-member gzip
    files are accepted. Each archive is moved to its final path only when complete, followed by its
    index, so tasks are safe to retry. Output file names never collide.

    Returns one row per file. A corrupt file has ``error`` set and produces no output.
    """
    if filesystem.exists(spark, target):
        raise FileExistsError(f"{target} exists already.")
    folder = filesystem.make_folder(spark, target)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_file(uri, folder) for uri in batch["file_path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    files = spark.read.load(source, "binaryFile", pathGlobFilter="*.gz")
    paths = files.select("_metadata.file_path")
    return as_table(
        paths.mapInArrow(normalise_partition, from_arrow_schema(_REPORT_SCHEMA))
    )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI, escaping the non-ASCII characters that Spark leaves but PyArrow rejects."""
    return FileSystem.from_uri(quote(uri, safe=punctuation))


def _normalise_file(source: str, folder: str) -> dict:
    # Give Spark's .txt.gz files the standard .warc.gz extension. Names that could collide with the
    # result get an extra .warc too.
    name = re.sub(r"(\.txt(?:\.warc)*)\.gz$", r"\1.warc.gz", posixpath.basename(source))
    archive = f"{folder}/{name}"
    (source_fs, source_path), (target_fs, target_path) = _resolve_uri(
        source
    ), _resolve_uri(archive)
    temp_path = f"{posixpath.dirname(target_path)}/_draft-{uuid.uuid4().hex}"
    try:
        with (
            source_fs.open_input_stream(source_path, compression=None) as compressed,
            target_fs.open_output_stream(temp_path, None, _CHUNK_BYTES) as output,
            target_fs.open_output_stream(
                temp_path + _INDEX_SUFFIX, None, _CHUNK_BYTES
            ) as index,
        ):
            n_records = rewrite_members(
                gzip.GzipFile(fileobj=compressed), output, index
            )
    except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        for suffix in ("", _INDEX_SUFFIX):
            target_fs.delete_file(temp_path + suffix)
        return {"source": source, "n_records": 0, "error": str(error)}
    for suffix in ("", _INDEX_SUFFIX):
        target_fs.move(temp_path + suffix, target_path + suffix)
    return {"source": source, "archive": archive, "n_records": n_records}


def rewrite_members(stream: BinaryIO, output: BinaryIO, index: BinaryIO) -> int:
    """Write a gzip member and a JSON index line per decompressed record, and return the count."""
    n_records = offset = 0
    while raw_header := _read_header(stream):
        headers = _parse_header_fields(raw_header)
        compressor = zlib.compressobj(wbits=31)
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError(
                f"Record {n_records} has no valid Content-Length."
            )
        length = output.write(compressor.compress(raw_header))
        remaining = int(headers["content-length"])
        while chunk := stream.read(min(remaining, _CHUNK_BYTES)):
            length = length + output.write(compressor.compress(chunk))
            remaining = remaining - len(chunk)
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise CorruptArchiveError(
                f"Record {n_records} does not end where its header says."
            )
        length += output.write(compressor.compress(_RECORD_END) + compressor.flush())
        entry = {
            "offset": offset,
            "length": length,
            "record_id": headers.get("warc-record-id"),
            "record_type": headers.get("warc-type"),
            "url": headers.get("warc-target-uri"),
        }
        index.write(json.dumps(entry).encode() + b"\n")
        n_records, offset = n_records + 1, offset + length
    return n_records


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its closing blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)).isspace():
        continue
    if line and not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"Expected a WARC record but found {line[:20]!r}.")
    lines = [line]
    while lines[-1] and not (
        lines[-1] in (b"\r\n", b"\n") and lines[-2].endswith(b"\n")
    ):
        lines.append(stream.readline(_CHUNK_BYTES))
    return b"".join(lines)


def _parse_header_fields(raw_header: bytes) -> dict[str, str]:
    """Parse header fields, keyed by lower-case name. Duplicate fields keep the last value."""
    lines = (
        line.partition(":")
        for line in raw_header.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip(" \t\r") for name, colon, value in lines if colon}


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``archive``, byte range, id, type and URL of each record in a normalised folder."""
    entries = spark.read.json(
        folder, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{_INDEX_SUFFIX}"
    )
    archive = (
        f"left(_metadata.file_path, length(_metadata.file_path) - {len(_INDEX_SUFFIX)})"
    )
    return entries.selectExpr(f"{archive} AS archive", "*")


def read_records(index: DataFrame) -> DataFrame:
    """Fetch only the records listed in ``index``.

    ``headers`` has lower-case keys. ``payload`` is the content block without any HTTP header.
    """

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        records, n_bytes = [], 0
        for archive, members in groupby(entries, lambda entry: entry["archive"]):
            fs, path = _resolve_uri(archive)
            with fs.open_input_file(path) as file:
                for member in members:
                    record = zlib.decompress(
                        file.read_at(member["length"], member["offset"]), 31
                    )
                    records.append(_parse_record(record))
                    if (n_bytes := n_bytes + len(record)) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                        records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    byte_ranges = index.select("archive", "offset", "length")
    return byte_ranges.mapInArrow(fetch_records, from_arrow_schema(_RECORDS_SCHEMA))


def _parse_record(record: bytes) -> dict:
    raw_header = _read_header(io.BytesIO(record))
    headers = _parse_header_fields(raw_header)
    block = record[len(raw_header) : -len(_RECORD_END)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "headers": list(headers.items()),
        "payload": block.partition(_RECORD_END)[2] if is_http else block,
    }


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response each revisit ``refers_to``.

    Responses use their own values. The struct is null for a revisit whose response is missing.
    """
    original_struct = f"struct({column_list(columns)})"
    responses = extend(
        records.where("record_type = 'response'"), original=original_struct
    )
    unique_responses = responses.dropDuplicates(["record_id"])
    originals = unique_responses.selectExpr("record_id AS refers_to", "original")
    revisits = records.where("record_type = 'revisit'")
    resolved = skew_aware_join(
        revisits, originals, ["refers_to"], spread_by="record_id", how="left"
    )
    return responses.unionByName(resolved)


def read_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records in a normalised folder, extracting page metadata from their headers."""
    return read_records(read_index(spark, folder)).selectExpr(
        "try_cast(headers['warc-page-id'] AS bigint) AS page_id",
        "headers['warc-target-uri'] AS url",
        "record_id",
        "record_type",
        "headers['warc-refers-to'] AS refers_to",
        "payload",
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages (page_id, url, html) from a normalised folder, resolving the HTML of revisits."""
    pages = resolve_revisits(as_table(read_page_records(spark, folder)), ["payload"])
    return pages.selectExpr("page_id", "url", "string(original.payload) AS html")
