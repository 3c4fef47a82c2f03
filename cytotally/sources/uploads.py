"""Load sheets for per-file validation, from CSV text in a DataFrame or from files in a folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cytotally.functions.fields import null_if_missing
from cytotally.functions.sql import aggregate, array_literal, extend, quoted
from cytotally.sources.csv_records import CsvFiles
from cytotally.sources.csv_text import header_names, parse_with_faults
from cytotally.sources.scratch import checkpoint


@dataclass(frozen=True)
class Uploads:
    """Uploaded files and their parsed records.

    ``files`` has each ``file_id`` and ``file_name``, the sorted missing required columns in
    ``absent``, and any ``problem`` that prevents reading the file. ``records`` holds the sheet rows
    with their ``file_id``; missing values are null.
    """

    files: DataFrame
    records: DataFrame

    @classmethod
    def from_texts(cls, texts: DataFrame, fields: Sequence[str]) -> Uploads:
        """Parse rows with a ``file_id``, ``content`` (null if not found) and optional ``file_name``."""
        parsed = parse_with_faults(texts, fields)
        records = checkpoint(parsed.withColumnRenamed("record_no", "row_id"))
        malformed_records = records.where("fault IS NOT NULL")
        first_errors = aggregate(
            malformed_records, ["file_id"], fault="min_by(fault, row_id)"
        )
        headers = texts.selectExpr(
            "file_id",
            (
                "file_name"
                if "file_name" in texts.columns
                else "string(file_id) AS file_name"
            ),
            f"if(content IS NULL, NULL, {header_names('content')}) AS names",
        )
        files = _validate_headers(headers.join(first_errors, "file_id", "left"), fields)
        return cls(files, records.drop("fault"))

    @classmethod
    def from_files(cls, csv_files: CsvFiles, fields: Sequence[str]) -> Uploads:
        """Load CSV files of any size. Each ``file_id`` is derived only from the file name."""
        file_id_expr = "xxhash64(file_name) AS file_id"
        value_exprs = (
            f"{null_if_missing(f'fields.{name}')} AS {name}"
            for name in map(quoted, fields)
        )
        records = csv_files.columns(fields).selectExpr(
            file_id_expr, "row_id", *value_exprs
        )
        return cls(
            _validate_headers(csv_files.files().selectExpr(file_id_expr, "*"), fields),
            records,
        )


def _validate_headers(headers: DataFrame, fields: Sequence[str]) -> DataFrame:
    missing_columns_expr = f"array_except({array_literal(sorted(fields))}, names)"
    problem_expr = f"""CASE WHEN names IS NULL THEN 'not_found'
        WHEN size({missing_columns_expr}) > 0 THEN 'missing_columns' ELSE fault END"""
    validated = extend(headers, absent=missing_columns_expr, problem=problem_expr)
    return validated.select("file_id", "file_name", "absent", "problem")
