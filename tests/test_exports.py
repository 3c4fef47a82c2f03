"""Test that compressed and legacy-encoded exports are fully read or reported as rejected.

Many of the synthetic files here are deliberately corrupted.
"""

import bz2
import gzip
import io
import lzma
import zipfile

import pyarrow as pa
import pytest
from cytotally.sources import lines
from tests.builders import to_csv_text, sheet_row


def zipped(*contents):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("__MACOSX/._0.csv", b"\0")
        for index, content in enumerate(contents):
            archive.writestr(f"export/{index}.csv", content)
    return buffer.getvalue()


COMPRESSORS = {
    "gz": gzip.compress,
    "bz2": bz2.compress,
    "xz": lambda content: lzma.compress(content, preset=0),
    "zst": lambda content: pa.compress(content, "zstd", asbytes=True),
    "zip": zipped,
}


def make_sheet_bytes(start, n_rows=1, encoding="utf-8", line_ending="\n", **overrides):
    rows = [sheet_row(index, **overrides) for index in range(start, start + n_rows)]
    return to_csv_text(rows, lineterminator=line_ending).encode(encoding)


@pytest.mark.parametrize("encoding", ["utf-16", "cp500", "no such thing"])
def test_rejects_unknown_or_ascii_incompatible_encoding(encoding):
    with pytest.raises(ValueError, match="extends ASCII"):
        lines.require_ascii_superset(encoding)
