"""Byte-level WARC archive tests. All records are synthetic, and some are deliberately corrupted."""

import gzip
import io
import json
import random

import pytest

from cytotally.llm import warc
from tests.llm.corpora import sort_rows, make_pages_df
from tests.support import collect_sorted_rows


def make_warc_record(record_id, block):
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:test:{record_id}>\r\n"
    )
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


BLOCKS = [
    b"",
    make_warc_record(9, b"nested"),
    b"\r\n\r\n\xff\x00",
    random.Random(0).randbytes(3_000_000),
]
RECORDS = [make_warc_record(record_id, block) for record_id, block in enumerate(BLOCKS)]


def test_each_record_is_written_as_independent_gzip_member():
    members, index = io.BytesIO(), io.BytesIO()
    assert warc.rewrite_members(io.BytesIO(b"".join(RECORDS)), members, index) == len(
        RECORDS
    )
    compressed = members.getvalue()
    entries = map(json.loads, index.getvalue().splitlines())
    assert gzip.decompress(compressed) == b"".join(RECORDS)
    assert [
        gzip.decompress(compressed[e["offset"] :][: e["length"]]) for e in entries
    ] == RECORDS


def test_normalises_valid_archives_and_reports_corrupt_ones(spark, tmp_path):
    source = tmp_path / "in é"
    target = tmp_path / "out 100%"
    source.mkdir()
    full_archive = gzip.compress(b"".join(RECORDS))
    first_member = gzip.compress(RECORDS[0])
    valid = {
        "a b.warc.gz": full_archive,
        "b.gz": first_member * 2,
        "c.gz": gzip.compress(b""),
    }
    corrupt = {
        "cut.gz": full_archive[:-100],
        "length.gz": gzip.compress(RECORDS[1].replace(b"Length: ", b"Length: -", 1)),
        "plain.gz": RECORDS[0],
        "short.gz": gzip.compress(RECORDS[1][:-9]),
        "text.gz": gzip.compress(b"hello"),
    }
    for name, content in (valid | corrupt).items():
        (source / name).write_bytes(content)
    report = sorted(warc.normalise_archives(spark, str(source), str(target)).collect())
    assert [(row.n_records, row.error) for row in report[:3]] == [
        (4, None),
        (2, None),
        (0, None),
    ]
    assert len(report) == 8 and all(row.error and not row.archive for row in report[3:])
    assert {file.name for file in target.iterdir()} == {
        *valid,
        *(f"{name}.idx" for name in valid),
    }

    index_df = warc.read_index(spark, str(target)).where("record_id != '<urn:test:0>'")
    actual = collect_sorted_rows(
        warc.read_records(index_df.repartition(3)), "record_id", "payload"
    )
    assert [payload for _, payload in actual] == BLOCKS[1:]
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(source), str(target))


def test_archive_names_differing_only_by_extension_do_not_collide(spark, tmp_path):
    for name, record in zip(
        ["a.txt.gz", "a.warc.gz", "a.txt.warc.gz"], RECORDS, strict=False
    ):
        (tmp_path / name).write_bytes(gzip.compress(record))
    warc.normalise_archives(spark, str(tmp_path / "*.gz"), str(tmp_path / "out"))
    records_df = warc.read_records(warc.read_index(spark, str(tmp_path / "out")))
    assert [
        payload
        for _, payload in collect_sorted_rows(records_df, "record_id", "payload")
    ] == BLOCKS[:3]


def test_large_pages_round_trip_through_reference_parser(spark, tmp_path):
    long_text = random.Random(1).randbytes(3_000_000).hex()
    rows = [(1, "a", long_text), (2, "b", "é"), (3, "c", long_text)]
    warc.write_archives(make_pages_df(spark, rows), str(tmp_path / "out"))
    stream = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.gz")
    )
    actual = []
    while stream:
        header, stream = stream.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        length = int(fields["Content-Length"])
        payload = stream[:length].partition(b"\r\n\r\n")[2]
        stream = stream[length + 4 :]
        actual.append(
            (fields["WARC-Target-URI"], fields["WARC-Type"], payload.decode())
        )
    assert sorted(actual) == [
        ("a", "revisit", ""),
        ("b", "response", "é"),
        ("c", "response", long_text),
    ]


def test_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, as_if_large, tmp_path
):
    large, small = "é" * 500, "x" * 999
    rows = [(n, f"http://a.example/{n}", large) for n in (None, *range(40), 39)]
    rows += [(50, None, small), (51, "é", small), (52, "", "\r\n\r\nWARC/1.1\r\n\r\n")]
    raw_dir = str(tmp_path / "streams")
    normalised_dir = str(tmp_path / "archives")
    warc.write_archives(make_pages_df(spark, [*rows, (53, "a\r\nb: c", None)]), raw_dir)
    warc.normalise_archives(spark, raw_dir, normalised_dir)
    assert collect_sorted_rows(warc.read_pages(spark, normalised_dir)) == sort_rows(
        [*rows, (53, "a%0D%0Ab: c", "")]
    )
    responses_df = warc.read_page_records(spark, normalised_dir).where(
        "record_type = 'response'"
    )
    assert collect_sorted_rows(responses_df, "page_id") == list(
        zip([39, 39, 50, 51, 52, 53])
    )
