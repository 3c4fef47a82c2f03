"""Test site folder loads: each file is fully read or reported as rejected, with no silent data loss.

Many of the synthetic files here are deliberately corrupted.
"""

import gzip
import random

import pytest

from cytotally import LoadRefused
from cytotally.jobs.load_files import load_folder
from cytotally.schema import sheet_fields
from cytotally.sources import lines
from cytotally.sources.store import StudyStore
from tests.builders import to_csv_text, sheet_row
from tests.support import collect_sorted_rows, settings

FIELDS_WITH_NOTES = [*sheet_fields(), "notes"]


def write_files(directory, files):
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(directory)


def collect_by_file_name(files_df, directory, *columns):
    rows = collect_sorted_rows(files_df, "file_name", *columns)
    return {
        name.removeprefix(f"file:{directory}/"): tuple(values) for name, *values in rows
    }


def test_read_lines_preserves_text_and_line_endings_across_small_blocks(
    spark, tmp_path
):
    rng = random.Random(0)
    tokens = {
        "mixed": ["\r", "\n", "\r\n", "é試", "a longer text"],
        "cr": ["\r", "é試", "text"],
    }
    texts = {
        f"{prefix}{kind}-{size}": "".join(rng.choices(tokens[kind], k=size)) + "end"
        for prefix in ("", "_")
        for kind in tokens
        for size in (5, 300)
    }
    small_block_conf = {
        lines.BLOCK_SETTING: "101",
        "spark.sql.files.maxPartitionBytes": "500",
    }
    with settings(spark, small_block_conf):
        result = lines.read_lines(spark, write_files(tmp_path, texts))
    rows = collect_sorted_rows(
        result.rows.selectExpr(lines.FILE_NAME, "file_block", "line_no", "text")
    )
    for name, text in texts.items():
        file_rows = [row for row in rows if row[0] == f"file:{tmp_path}/{name}"]
        assert "".join(line for *_, line in file_rows).removesuffix("\n") == text
        assert all(len(line.splitlines()) <= 1 for *_, line in file_rows)
        assert name.endswith("-5") or len({block for _, block, *_ in file_rows}) > 2
    assert (
        result.rows.where("garbled").isEmpty()
        and result.files.where("incomplete").isEmpty()
    )


def test_existing_store_is_preserved_when_all_files_are_rejected(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    load_folder(
        spark,
        write_files(tmp_path / "sound", {"a.csv": to_csv_text([sheet_row(1)])}),
        store_dir,
    )
    with pytest.raises(LoadRefused, match="would empty a study of 1 samples"):
        load_folder(
            spark, write_files(tmp_path / "broken", {"b.csv": "a;b"}), store_dir
        )
    assert StudyStore(spark, store_dir).n_samples() == 1
    rejected_df = spark.read.csv(f"{store_dir}/refused_files", header=True)
    assert collect_sorted_rows(rejected_df, "failed_rule") == [("missing_columns",)]
