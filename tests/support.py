"""Shared test helpers for running reference SQL queries and comparing tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cytotally.plans.definitions import definition
from cytotally.schema import INPUT_SCHEMAS, POPULATIONS, STUDY_SCHEMAS


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def iter_plan_nodes(plan) -> Iterator:
    """Yield every node of a Spark query plan, including those inside executed query stages."""
    yield plan
    if plan.nodeName().endswith("QueryStage"):
        yield from iter_plan_nodes(plan.plan())
    for index in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(index))


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    """Run a named SQL definition and return a pandas DataFrame for brute-force checks."""
    return run_duckdb_sql(definition(name), data_dir).to_pandas()


def pivot_complete_samples(
    view: pd.DataFrame, values: str = "percentage"
) -> pd.DataFrame:
    """Pivot the complete samples of an analysis view to one ``values`` column per population."""
    view = view[(view["n_counts"] == len(POPULATIONS)) & (view["total_count"] > 0)]
    wide = view.pivot(index="sample", columns="population", values=values)[
        list(POPULATIONS)
    ]
    return wide.dropna().join(view.drop_duplicates("sample").set_index("sample"))


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for name in STUDY_SCHEMAS | INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_timestamp(field.type):
            expected_col = expected_col.cast(field.type)
        assert (
            actual_col.type == expected_col.type
        ), f"{field.name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(field.type):
            is_equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-10, atol=1e-10
            )
        else:
            is_equal = pc.fill_null(
                pc.equal(actual_col, expected_col), False
            ).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                is_equal
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows, such as "
            f"{actual.take(mismatches[:1]).to_pylist()} against {expected.take(mismatches[:1]).to_pylist()}"
        )
