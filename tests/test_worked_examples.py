"""Tests comparing query results with hand-computed values on a synthetic study of 17 samples.

Most samples have 100 cells: n B cells, 70 - n CD8 cells, and ten of each
other population. The responders' B-cell percentages are 10, 20, 20, 22, 24, 24, 30 and 31, and the
non-responders' are 5, 10 and 20.
"""

from datetime import timedelta
from math import erfc, sqrt

import pytest

from cytotally import POPULATIONS
from cytotally.plans.catalog import all_queries
from tests.builders import START, make_count_fields, sheet_row, write_tables
from tests.support import collect_sorted_rows

B_CELL_FILTER = "population = 'b_cell'"
AT_BASELINE = ("miraclib", "PBMC", 0)

# The trial's blood samples as (sample, subject, time, B-cell count).
TRIAL_SAMPLES = [
    ("a0", "a", 0, 20),
    ("a0b", "a", 0, 24),
    ("a7", "a", 7, 30),
    ("a14", "a", 14, 22),
    ("b0", "b", 0, 20),
    ("b7", "b", 7, 10),
    ("c0", "c", 0, 24),
    ("c14", "c", 14, 31),
    ("d0", "d", 0, 20),
    ("d7", "d", 7, 5),
    ("e0", "e", 0, 10),
    ("f0", "f", 0, 40),
]


def tables():
    b_cells = [(sample_id, count) for sample_id, *_, count in TRIAL_SAMPLES] + [
        ("b28", 50)
    ]
    counts_by_sample = {
        sample_id: [n, 70 - n, 10, 10, 10]
        for sample_id, n in [*b_cells, ("H10", 10), ("H2", 50)]
    }
    counts_by_sample |= {"empty": [0] * 5, "orphan": [1, None, 1, 1, None, 1]}
    control_rows = [
        sheet_row(
            100 + n,
            subject="donor",
            condition="healthy",
            **make_count_fields(b, 70 - b, 10, 10, 10),
        )
        for n, b in enumerate([9, 11] * 10 + [14])
    ]
    return {
        "projects": [(1, "p2"), (2, "p10")],
        "subjects": [
            ("a", 1, "melanoma", 40, "M", "yes"),
            ("b", 1, "melanoma", 50, "F", "yes"),
            ("c", 2, "melanoma", 90, "M", "yes"),
            ("d", 1, "melanoma", 60, "F", "no"),
            ("e", 1, "melanoma", 61, "M", "no"),
            ("f", 2, "melanoma", 70, "F", None),
            ("g", 1, "healthy", 30, "F", None),
            ("h", 1, "healthy", 30, "M", None),
        ],
        "samples": [
            *(
                (sample_id, subject, "miraclib", "PBMC", t)
                for sample_id, subject, t, _ in TRIAL_SAMPLES
            ),
            ("b28", "b", "none", "PBMC", 28),
            ("H10", "g", "none", "PBMC", 0),
            ("H2", "h", "none", "PBMC", 0),
            ("empty", "a", "miraclib", "WB", 0),
            ("orphan", "nobody", "miraclib", "PBMC", 0),
        ],
        "cell_populations": list(enumerate(POPULATIONS)),
        "cell_counts": [
            (sample_id, population_id, count)
            for sample_id, counts in counts_by_sample.items()
            for population_id, count in enumerate(counts)
            if count is not None
        ],
        "sample_picks": [(1, None), (2, ["orphan", "orphan", None, "A0"]), (3, [None])],
        "cohort_specs": [
            {
                "cohort_name": "listed",
                "project_names": ["p10"],
                "responses": [None, "yes", "yes"],
            },
            {
                "cohort_name": "open",
                "project_names": ["p10"],
                "responses": [],
                "times": [0],
            },
        ],
        "visit_schedules": [(1, 0, None, 7), (1, 14, 7, 20), (1, 56, 50, None)],
        "sheet_rows": [
            sheet_row(1, sample="x", subject="u", age="61", response="NA"),
            sheet_row(2, sample="x", subject="u", age="61", response=None, upload_id=2),
            sheet_row(3, sample="x", subject="u", age="61.0"),
            sheet_row(4, sample="NA", subject="u", age="61.5"),
            sheet_row(5, sample="NA", sex="m"),
            sheet_row(
                6,
                sample="b0",
                subject="b",
                project="p2",
                **make_count_fields(21, 50, 10, 10, 10),
            ),
            *control_rows,
        ],
    }


def compute_normal_p_value(z):
    return round(erfc(z / sqrt(2)), 4)


def get_arrival_time(row_id):
    """Return a sheet row's arrival time as a naive local datetime, matching what Spark returns."""
    return (START + timedelta(hours=row_id)).astimezone().replace(tzinfo=None)


# In project p2, U is 15.5 out of 18 pairs, over nine values with tie groups of size two and three.
STRATIFIED_Z = (15.5 - 9) / sqrt(18 / 12 * (10 - (6 + 24) / 72))

# At time 0, U is 7 out of 8 pairs, over six values with tie groups of size two and three.
BASELINE_Z = (7 - 4 - 0.5) / sqrt(8 / 12 * (7 - (6 + 24) / 30))


def test_value_on_tukey_fence_is_not_outlier_and_ties_keep_declared_order(
    spark, tmp_path
):
    # The upper fence is 4 + 1.5 * 2 for non-responders and 54 + 1.5 * 2 for responders.
    b_cells = {"no": [1, 2, 3, 4, 7], "yes": [51, 52, 53, 54, 58]}
    study_tables = tables() | {
        "subjects": [(arm, 1, "melanoma", 50, "M", arm) for arm in b_cells],
        "samples": [
            (f"s{n}", arm, "miraclib", "PBMC", 0)
            for arm in b_cells
            for n in b_cells[arm]
        ],
        "cell_counts": [
            (f"s{n}", population_id, count)
            for n in b_cells["no"] + b_cells["yes"]
            for population_id, count in ((1, n), (2, 100 - n))
        ],
    }
    data_dir = write_tables(tmp_path, study_tables)
    queries = all_queries()
    assert collect_sorted_rows(queries["box_outliers"](spark, data_dir), "sample") == [
        ("s58",),
        ("s58",),
    ]
    # Only 2 of the 252 ways to choose five of ten values fully separate the arms.
    significant_df = queries["significant_populations"](spark, data_dir).orderBy(
        "sort_position"
    )
    assert [(row.population, row.p_value) for row in significant_df.collect()] == [
        ("cd8_t_cell", 0.0079),
        ("cd4_t_cell", 0.0079),
    ]


def test_median_is_rounded_from_double_precision_value(spark, tmp_path):
    # In double precision, the midpoint of 10.0631 and 10.0669 is slightly above 10.065.
    b_cells = {"c0": 100_631, "c14": 100_669}
    counts = [
        (sample_id, *pair)
        for sample_id, n in b_cells.items()
        for pair in ((0, n), (1, 10**6 - n))
    ]
    data_dir = write_tables(tmp_path, tables() | {"cell_counts": counts})
    comparison_df = all_queries()["compare_responders_by_cohort"](
        spark, data_dir
    ).where(B_CELL_FILTER)
    assert collect_sorted_rows(comparison_df, "cohort_name", "median_responder")[0] == (
        "listed",
        10.07,
    )


def test_approx_distinct_subjects_returns_grand_total_when_no_rows_qualify(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, {"sheet_rows": [sheet_row(1, project="NA")]})
    estimates_df = all_queries()["approx_distinct_subjects"](spark, data_dir)
    assert collect_sorted_rows(estimates_df) == [(None, None, 0, 0, 0)]
