"""End-to-end CLI tests, from CSV input to report output."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from cytotally.cli import main
from tests.builders import make_arrow_table, make_count_fields, to_csv_text, sheet_row

pytestmark = pytest.mark.usefixtures("spark")

ROWS = [
    sheet_row(1, **make_count_fields(25, 25, 25, 25, 0)),
    sheet_row(
        2, age="60", sex="F", response="no", **make_count_fields(10, 30, 30, 15, 15)
    ),
]


def run_cli(*args):
    return main([str(arg) for arg in args])


def records(directory):
    parts = sorted(directory.glob("part-*.csv"))
    return [
        record
        for part in parts
        for record in csv.DictReader(part.read_text().splitlines())
    ]


def read_stdout(capsys):
    return capsys.readouterr().out.replace(" ", "")


def test_rejected_sheet_creates_no_store_or_report(tmp_path, capsys):
    sheet = tmp_path / "counts.csv"
    store = tmp_path / "store"
    report = tmp_path / "report"
    assert run_cli("run", sheet, store, report) == 1
    assert "No sheet was found" in capsys.readouterr().err
    sheet.write_text(to_csv_text([*ROWS, sheet_row(3, b_cell="-5")]))
    assert run_cli("run", sheet, store, report) == 1
    assert "negative count" in capsys.readouterr().err
    assert run_cli("report", store, report) == 1
    assert "load a study first" in capsys.readouterr().err
    assert not store.exists() and not report.exists()

    assert run_cli("load", sheet, store, "--quarantine") == 0
    assert "|samples|2|" in read_stdout(capsys)


def test_load_files_validates_each_file_independently(tmp_path, capsys):
    (tmp_path / "good.csv").write_text(to_csv_text(ROWS))
    (tmp_path / "other.csv").write_text("a;b\n")
    (tmp_path / "empty.csv").write_text("")
    assert run_cli("load-files", tmp_path / "*.csv", tmp_path / "store") == 0
    output = read_stdout(capsys)
    assert "good.csv|loaded|" in output
    assert (
        "other.csv|missing_columns|" in output
        and "empty.csv|missing_columns|" in output
    )


def test_load_report_includes_all_300_files(tmp_path):
    for index in range(300):
        text = to_csv_text(
            [sheet_row(index, sex="M" if index % 30 == 0 else f"x{index}")]
        )
        (tmp_path / f"{index:03}.csv").write_text(
            text + '"' * (index == 30), newline=""
        )
    assert run_cli("load-files", tmp_path / "*.csv", tmp_path / "store") == 0
    assert len(records(tmp_path / "store" / "load_report")) == 300
    rejected_files = records(tmp_path / "store" / "refused_files")
    assert len(rejected_files) == 291 and rejected_files[-1]["bad_codes"] == "x299"
    assert rejected_files[29]["failed_rule"] == "unclosed_quote"


def test_stream_processes_available_data_and_prints_result(tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("sheet_rows", ROWS), tmp_path / "inbox" / "upload.parquet"
    )
    assert run_cli("stream", "ingest", tmp_path / "inbox", tmp_path / "job") == 0
    assert "|s2|accepted|100|" in read_stdout(capsys)
