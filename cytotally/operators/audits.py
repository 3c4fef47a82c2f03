"""Cross-row data quality checks: duplicates and conflicts in sheets, key violations in tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from cytotally.functions.fields import comparison_key, is_missing, null_if_missing
from cytotally.functions.sql import (
    aggregate,
    extend,
    column_list,
    literal,
    is_in,
    over,
    quoted,
    stack,
    varies,
)
from cytotally.operators.narrowing import prefilter_by_keys
from cytotally.operators.skew import join_aggregate
from cytotally.operators.validation import CODES
from cytotally.schema import RESPONSES, SEXES, SUBJECT_FIELDS, Study, sheet_fields
from cytotally.sources.scratch import as_table, checkpoint

UNIQUE_KEYS = (
    ("projects", ("project_id",)),
    ("projects", ("project_name",)),
    ("subjects", ("subject_id",)),
    ("samples", ("sample_id",)),
    ("cell_populations", ("population_id",)),
    ("cell_populations", ("population_name",)),
    ("cell_counts", ("sample_id", "population_id")),
)

# Each entry is (child table, join key, parent table).
FOREIGN_KEYS = (
    ("subjects", "project_id", "projects"),
    ("samples", "subject_id", "subjects"),
    ("cell_counts", "sample_id", "samples"),
    ("cell_counts", "population_id", "cell_populations"),
)

# Check constraints on stored values, applied in addition to the null checks.
_VALUE_RULES = {
    "age": "age >= 0",
    "sex": is_in("sex", SEXES),
    "response": is_in("response", RESPONSES),
    "count": "count >= 0",
}


def value_domains(
    sheet: DataFrame,
    fields: Sequence[str] = (*CODES, "condition", "treatment", "sample_type"),
) -> DataFrame:
    """Count rows and uploads per distinct value of ``fields``, and flag whether it is allowed."""
    unpivoted = sheet.selectExpr(
        "row_id",
        "upload_id",
        stack({name: quoted(name) for name in fields}, "field", "value"),
    )
    value_counts = aggregate(
        unpivoted,
        ["field", "value"],
        n_rows="count(*)",
        n_uploads="count(DISTINCT upload_id)",
        first_row_id="min(row_id)",
    ).where(f"NOT {is_missing('value')}")
    cases = " ".join(
        f"WHEN '{name}' THEN {is_in('value', CODES[name])}" for name in CODES
    )
    allowed_expr = f"CASE field {cases} ELSE true END AS allowed"
    return value_counts.selectExpr(
        "field", "value", allowed_expr, "n_rows", "n_uploads", "first_row_id"
    )


def duplicate_samples(
    sheet: DataFrame, fields: Sequence[str] = sheet_fields()
) -> DataFrame:
    """Find duplicate sample ids. ``n_versions`` is 1 if the rows are exact duplicates.

    Duplicates are detected from the id column alone, so only their rows are compared in full. Other
    rows are filtered out at scan time, and the final count removes the few false positives.
    """
    rows_with_id = sheet.where(f"NOT {is_missing('sample')}")
    duplicate_ids = (
        aggregate(rows_with_id, ["sample"], n="count(*)")
        .where("n > 1")
        .select("sample")
    )
    candidates = extend(
        prefilter_by_keys(rows_with_id, as_table(duplicate_ids), "sample"),
        **{field: null_if_missing(quoted(field)) for field in fields},
    )
    return aggregate(
        candidates,
        ["sample"],
        n_rows="count(*)",
        n_uploads="count(DISTINCT upload_id)",
        n_subjects="count(DISTINCT subject)",
        n_versions=f"count(DISTINCT struct({column_list(fields)}))",
        first_row_id="min(row_id)",
        last_row_id="max(row_id)",
    ).where("n_rows > 1")


def subject_conflicts(sheet: DataFrame) -> DataFrame:
    """Return each subject and field with conflicting values, and the first conflicting row."""
    rows_with_id = sheet.where(f"NOT {is_missing('subject')}")
    varies_exprs = {
        f"{name}_varies": varies(null_if_missing(name)) for name in SUBJECT_FIELDS
    }
    candidates = aggregate(rows_with_id, ["subject"], **varies_exprs).where(
        " OR ".join(varies_exprs)
    )
    # Compare normalized values only for fields whose raw text varies.
    text_exprs = {name: f"if({name}_varies, {name}, NULL)" for name in SUBJECT_FIELDS}
    unpivoted = (
        join_aggregate(rows_with_id, candidates, ["subject"], spread_by="row_id")
        .selectExpr("subject", "row_id", stack(text_exprs, "field", "text"))
        .where(f"NOT {is_missing('text')}")
    )
    keys = ["subject", "field"]
    value_counts = checkpoint(
        aggregate(
            extend(
                unpivoted, value=f"if(field = 'age', {comparison_key('text')}, text)"
            ),
            [*keys, "value"],
            n_rows="count(*)",
            text="min_by(text, row_id)",
            row_id="min(row_id)",
        )
    )
    conflicts = aggregate(
        value_counts,
        keys,
        n_values="count(*)",
        n_rows="sum(n_rows)",
        first_value="min_by(text, row_id)",
    ).where("n_values > 1")
    # Spark keeps only the two earliest values of each key before this window's shuffle.
    first_conflicts = extend(
        value_counts, turn=f"row_number() {over(keys, 'row_id')}"
    ).where("turn = 2")
    return conflicts.join(
        first_conflicts.selectExpr(*keys, "row_id AS first_conflict_row_id"), keys
    )


def key_violations(study: Study) -> DataFrame:
    """Count duplicate keys and surplus rows for each of the study's unique constraints."""

    def check_unique_key(table_name: str, columns: Sequence[str]) -> DataFrame:
        return aggregate(
            aggregate(study.tables()[table_name], columns, n="count(*)"),
            [],
            key_name=literal(f"{table_name}.{'+'.join(columns)}"),
            n_rows="coalesce(sum(n), 0)",
            n_repeated_keys="count_if(n > 1)",
            n_surplus_rows="coalesce(sum(n - 1), 0)",
            passed="count_if(n > 1) = 0",
        )

    return reduce(
        DataFrame.unionByName, (check_unique_key(*key) for key in UNIQUE_KEYS)
    )


def orphans(study: Study) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its child row count."""
    tables = study.tables()

    def check_foreign_key(child: str, column: str, parent: str) -> DataFrame:
        key_counts = aggregate(tables[child], [column], n_rows="count(*)")
        return key_counts.join(tables[parent], column, "left_anti").selectExpr(
            f"'{child}.{column}' AS relationship",
            f"string({column}) AS missing_key",
            "n_rows",
        )

    return reduce(
        DataFrame.unionByName, (check_foreign_key(*key) for key in FOREIGN_KEYS)
    )


def column_violations(study: Study) -> DataFrame:
    """Count the missing and invalid values in each stored column."""

    def check_columns(table_name: str, table: DataFrame) -> DataFrame:
        agg_exprs = {"n_rows": "count(*)"}
        metrics_by_column = {}
        for column in table.columns:
            is_null = "false" if column == "response" else f"{column} IS NULL"
            agg_exprs[f"null_{column}"] = f"count_if({is_null})"
            agg_exprs[f"bad_{column}"] = (
                f"count_if(NOT {_VALUE_RULES.get(column, 'true')})"
            )
            metrics_by_column[f"{table_name}.{column}"] = (
                "n_rows",
                f"null_{column}",
                f"bad_{column}",
            )
        unpivot_expr = stack(
            metrics_by_column, "column_name", "n_rows", "n_missing", "n_not_allowed"
        )
        return aggregate(table, [], **agg_exprs).selectExpr(unpivot_expr)

    results = reduce(
        DataFrame.unionByName, (check_columns(*item) for item in study.tables().items())
    )
    return extend(results, passed="n_missing + n_not_allowed = 0")
