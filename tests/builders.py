"""Test data builders. All subjects, samples and counts are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cytotally.schema import (
    INPUT_SCHEMAS,
    POPULATIONS,
    STUDY_SCHEMAS,
    TIME,
    sheet_fields,
)

Tables = dict[str, list]

_SCHEMAS = STUDY_SCHEMAS | INPUT_SCHEMAS
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
}
START = datetime(2025, 1, 30, 23, tzinfo=UTC)

PROJECTS = ("p1", "p10", "p2", "P2", "007", 'a/b=c, "d" ', "étude", "\U0001f9ea", "～")


def make_arrow_table(name: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or mappings, using the named table's schema."""
    fields = (field.split() for field in _SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, tables: Tables) -> str:
    """Write all tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in _SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def sheet_row(row_id: int, **changes: object) -> dict:
    """Build a valid baseline row with a unique subject and sample, then apply ``changes``."""
    return {
        "row_id": row_id,
        "upload_id": 1,
        "exported_at": START,
        "received_at": START + timedelta(hours=row_id),
        "project": "p1",
        "subject": f"subject{row_id}",
        "condition": "melanoma",
        "age": "50",
        "sex": "M",
        "treatment": "miraclib",
        "response": "yes",
        "sample": f"s{row_id}",
        "sample_type": "PBMC",
        TIME: "0",
        **dict.fromkeys(POPULATIONS, "10"),
    } | changes


def make_count_fields(*counts: object) -> dict[str, str]:
    """Build the five count fields of a sheet row."""
    return dict(zip(POPULATIONS, map(str, counts), strict=True))


def make_sheet_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from sheet rows."""
    return spark.createDataFrame(make_arrow_table("sheet_rows", rows))


def to_csv_text(
    rows: Iterable[Mapping], columns: Sequence[str] = sheet_fields(), **dialect
) -> str:
    """Serialize sheet rows to CSV text with a header."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_trial_tables(n_subjects: int = 400, seed: int = 1) -> Tables:
    """Generate study tables with a known effect: responders have 25% more CD4 cells.

    Projects and subjects add random effects. The data also includes a heavily sampled subject,
    identical count profiles, and a few samples with all-zero counts, a missing population or an
    unlisted population.
    """
    rng = np.random.default_rng(seed)
    project_effects = rng.normal(0, 0.08, (len(PROJECTS), 5))
    subjects, samples, counts = [], [], []
    for index in range(n_subjects):
        is_responder = rng.random() < 0.45
        project = int(rng.integers(len(PROJECTS)))
        response = None if index % 9 == 8 else "yes" if is_responder else "no"
        condition = "healthy" if index % 13 == 12 else "melanoma"
        age = int(rng.integers(20, 90))
        sex = "MF"[rng.integers(2)]
        subjects.append((f"u{index}", project + 1, condition, age, sex, response))
        log_means = (
            np.log([10, 25, 30, 15, 20])
            + project_effects[project]
            + rng.normal(0, 0.2, 5)
        )
        log_means[2] += np.log(1.25) * is_responder
        extra_times = (
            [0] * 149
            if index == 0
            else [t for t in (0, 7, 14, 28) if rng.random() < 0.6]
        )
        for time in [0, *extra_times]:
            sample = f"s{len(samples)}"
            sample_type = (
                "tumor"
                if len(samples) % 97 == 96
                else "WB" if rng.random() < 0.1 else "PBMC"
            )
            samples.append((sample, f"u{index}", "miraclib", sample_type, time))
            cells = rng.poisson(
                100 * np.exp(log_means + rng.normal(0, 0.1, 5))
            ).tolist()
            edge_case = {3: [0] * 5, 4: cells[:4], 5: [*cells, 9]}.get(
                len(samples) % 500
            )
            cells = edge_case or (
                [200, 500, 600, 300, 400] if len(samples) % 12 == 0 else cells
            )
            counts += [(sample, i + 1, count) for i, count in enumerate(cells)]
    return {
        "projects": list(enumerate(PROJECTS, start=1)),
        "subjects": subjects,
        "samples": samples,
        "cell_populations": list(enumerate(POPULATIONS, start=1)),
        "cell_counts": counts,
        "visit_schedules": [
            (p, t, t - 3, t + 3) for p in range(1, 9) for t in (0, 7, 14, 28)
        ],
    }


def make_edge_case_tables(seed: int = 5) -> Tables:
    """Generate all tables with ties, bad values, orphans, hot keys and a sixth listed population."""
    rng = random.Random(seed)
    tables = _make_edge_case_study(rng)
    sample_ids = [sample[0] for sample in tables["samples"]]
    rows = [_make_edge_case_row(rng, row_id) for row_id in range(1, 1500, 3)]
    picks = [None, [], [None], ["nobody"], ["s1", "s1", None, "s2"], sample_ids]
    picks += [["s1", *rng.sample(sample_ids, 3)] for _ in range(30)]
    files = [None, "", "\ufeff", "a;b\n1;2\n", to_csv_text([]), to_csv_text(rows)]
    for start in range(0, 120, 2):
        columns = rng.sample([*sheet_fields(), "notes"], rng.choice([15, 16, 16, 16]))
        line_ending = rng.choice(["\n", "\r\n"])
        text = to_csv_text(rows[start : start + 2], columns, lineterminator=line_ending)
        files.append(
            rng.choice(["", "\ufeff", " \n"]) + text + rng.choice(["", "  \r\n\n"])
        )
    return tables | {
        "sheet_rows": rng.sample(rows, len(rows)),
        "sheet_files": [
            (index, "sheet.csv", START, text) for index, text in enumerate(files)
        ],
        "sample_picks": list(enumerate(picks)),
        "visit_schedules": [
            *(
                (project, t, t - 1, t + 1)
                for project in (1, 2, 77)
                for t in (0, 14, 56)
            ),
            *[
                (3, 0, None, 7),
                (3, 14, 7, None),
                (4, 3, None, None),
                (4, 7, 7, 7),
                (99, 0, 0, 0),
            ],
        ],
        "cohort_specs": [
            {"cohort_name": "everyone", "conditions": []},
            {"cohort_name": "nobody", "conditions": [None]},
            {"cohort_name": "star", "conditions": ["*"]},
            {
                "cohort_name": "twice",
                "conditions": ["melanoma"] * 2,
                "sample_types": ["PBMC"],
            },
            {
                "cohort_name": "assessed",
                "responses": ["yes", "no", None],
                "times": [0, 7, None],
            },
            {
                "cohort_name": "few",
                "project_names": ["p2"],
                "sexes": ["F"],
                "times": [14],
            },
        ],
    }


def _make_edge_case_study(rng: random.Random) -> Tables:
    subjects, samples, counts = [], [], []
    for index in range(70):
        condition = rng.choice(
            ["melanoma"] * 6 + ["healthy"] * 2 + ["Melanoma", "melanoma "]
        )
        response = rng.choice(["yes", "yes", "no", "no", None])
        project = rng.choice([*range(1, len(PROJECTS) + 1), 77])
        age = rng.randrange(90)
        subjects.append(
            (f"u{index}", project, condition, age, rng.choice("MF"), response)
        )
    subjects[0] = ("u0", 1, "melanoma", 40, "M", "yes")
    for index in range(420):
        subject = "u0" if index % 3 == 0 else f"u{rng.randrange(73)}"
        treatment = rng.choice(
            ["miraclib"] * 8 + ["none", "", ' two, "mixed"\r\nlines']
        )
        sample_type = rng.choice(["PBMC"] * 4 + ["WB"])
        time = rng.choice([0, 0, 0, 7, 7, 14, 15, -7])
        if index % 50:
            samples.append((f"s{index}", subject, treatment, sample_type, time))
        max_count = rng.choice([3, 3, 900, 900, 900, 10**14])
        is_empty = sample_type == "WB" and rng.random() < 0.15
        for population in [11, 12, 13, 14, 15, 16, 99]:
            if rng.random() < (0.97 if population <= 15 else 0.1):
                counts.append(
                    (
                        f"s{index}",
                        population,
                        0 if is_empty else rng.randint(1, max_count),
                    )
                )
    return {
        "projects": list(enumerate(PROJECTS, start=1)),
        "subjects": subjects,
        "samples": samples,
        "cell_populations": list(
            enumerate([*reversed(POPULATIONS), "it's \\ `γδ`"], start=11)
        ),
        "cell_counts": [*counts, ("only_unlisted", 99, 5)],
    }


def _make_edge_case_row(rng: random.Random, row_id: int) -> dict:
    subject_index = 0 if rng.random() < 0.35 else rng.randrange(40, 130)
    row = sheet_row(
        row_id,
        upload_id=0 if row_id < 400 else row_id // 7,
        exported_at=rng.choice(
            [None, START + timedelta(hours=row_id - rng.choice([-2, 24, 25]))]
        ),
        project=(*PROJECTS[1:], "new", "New")[subject_index % 10],
        subject=f"u{subject_index}",
        condition="melanoma" if subject_index else "healthy",
        age=rng.choice(["{}", "{}.0", " +{}", "{}e0"]).format(subject_index),
        response=rng.choice([["yes", "no"][subject_index % 2]] * 4 + [None, "NA"]),
        sample=f"s{rng.choice([7, *(rng.randrange(300, 1200) for _ in range(5))])}",
        time_from_treatment_start=rng.choice(["0", "7", "-7.9"]),
        **make_count_fields(
            *(
                rng.choice([rng.randrange(500), "1.2e+02", "12.7", "-0"])
                for _ in range(5)
            )
        ),
    )
    # Deliberately corrupted values.
    bad_values = [
        "N/A",
        None,
        "",
        " ",
        "-0.5",
        "-3",
        "1e18",
        "１２",
        "12\n",
        "0x1F",
        "1d",
        "F",
        "61.5",
    ]
    if subject_index and rng.random() < 0.35:
        row[rng.choice(sheet_fields())] = rng.choice(bad_values)
    return row
