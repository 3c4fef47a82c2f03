"""The loader's validation rules, applied per row or per upload.

A sheet is any DataFrame with the sheet columns, as strings or already typed, and a ``row_id`` that
gives the arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cytotally.errors import SheetError
from cytotally.functions.fields import (
    all_plain_decimals,
    comparison_key,
    is_negative,
    is_missing,
    null_if_missing,
    parse_integer,
)
from cytotally.functions.sql import (
    aggregate,
    array_literal,
    extend,
    extend_with_barrier,
    is_in,
    quoted,
    stack,
    varies,
)
from cytotally.schema import (
    LABEL_FIELDS,
    POPULATIONS,
    RESPONSES,
    SEXES,
    SUBJECT_FIELDS,
    TIME,
    numeric_fields,
    sheet_fields,
)
from cytotally.sources.scratch import checkpoint

CODES = {"sex": SEXES, "response": RESPONSES}

MESSAGES = {
    "missing_key": "Some rows have no {field} id.",
    "duplicate_sample": "A sample id occurs in more than one row.",
    "bad_code": "Column {field} holds a code other than {codes}.",
    "not_number": "Column {field} holds text that is not a number.",
    "missing_count": "Column {field} has rows without a count.",
    "negative_count": "Column {field} holds a negative count.",
    "subject_conflict": "The rows of a subject disagree on {field}.",
    "constraint": "A required value is missing, or an age or time is not usable.",
}
_MAX_CODES_PER_MESSAGE = 50


def require_columns(sheet: DataFrame, populations: Sequence[str] = POPULATIONS) -> None:
    """Raise ``SheetError`` listing any required columns missing from ``sheet``."""
    missing_cols = sorted(set(sheet_fields(populations)) - set(sheet.columns))
    if missing_cols:
        raise SheetError(
            f"The sheet lacks required columns: {missing_cols}", "missing_columns"
        )


def as_sheet(df: DataFrame, populations: Sequence[str] = POPULATIONS) -> DataFrame:
    """Convert a wide DataFrame to a sheet: cast fields to string and add ``row_id`` if missing."""
    require_columns(df, populations)
    dtypes = dict(df.dtypes)
    non_string_fields = [
        field for field in sheet_fields(populations) if dtypes[field] != "string"
    ]
    sheet = extend(
        df, **{field: f"string({quoted(field)})" for field in non_string_fields}
    )
    if "row_id" in dtypes:
        return sheet
    # Generated ids depend on partitioning, so checkpoint to keep them stable downstream.
    return checkpoint(extend(sheet, row_id="monotonically_increasing_id()"))


def _parsed_column(field: str) -> str:
    return quoted(f"{field}_parsed")


def _parse_numbers(
    sheet: DataFrame, populations: Sequence[str], signed_counts: bool
) -> DataFrame:
    """Add a parsed integer column for each numeric field, null where the value is invalid."""
    fields = numeric_fields(populations)
    signed = {
        quoted(field): signed_counts or field not in populations for field in fields
    }
    parse_exprs = {
        f"{field}_parsed": parse_integer(raw_col, signed[raw_col], "is_plain")
        for field, raw_col in zip(fields, signed, strict=True)
    }
    return extend_with_barrier(
        extend(sheet, is_plain=all_plain_decimals(signed)), **parse_exprs
    )


def _has_invalid_code(field: str) -> str:
    return f"(NOT {is_in(field, CODES[field])} AND NOT {is_missing(field)})"


def _is_valid(populations: Sequence[str]) -> str:
    numeric = numeric_fields(populations)
    required = [
        name for name in sheet_fields(populations) if name not in (*numeric, "response")
    ]
    return " AND ".join(
        [
            *(f"{_parsed_column(field)} IS NOT NULL" for field in numeric),
            f"{_parsed_column('age')} >= 0",
            *(f"NOT {is_missing(field)}" for field in required),
            *(f"NOT {_has_invalid_code(field)}" for field in CODES),
        ]
    )


def with_validity(
    sheet: DataFrame, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Add a ``valid`` flag to each row, leaving the other columns unchanged.

    A row is valid if no field other than response is missing, its codes are allowed, age, time and
    counts are numeric, and neither its truncated age nor any count is negative.
    """
    parsed = _parse_numbers(sheet, populations, signed_counts=False)
    return parsed.selectExpr(
        *map(quoted, sheet.columns), f"{_is_valid(populations)} AS valid"
    )


def _typed_columns(
    sheet: DataFrame, populations: Sequence[str], optional: Sequence[str]
) -> list[str]:
    exprs = {field: null_if_missing(field) for field in optional}
    exprs |= {field: _parsed_column(field) for field in numeric_fields(populations)}
    return [
        f"{exprs.get(name, quoted(name))} AS {quoted(name)}" for name in sheet.columns
    ]


def typed_rows(sheet: DataFrame, populations: Sequence[str] = POPULATIONS) -> DataFrame:
    """Return typed rows with ``valid``: missing values are null, numbers truncated toward zero."""
    return _parse_numbers(sheet, populations, signed_counts=False).selectExpr(
        *_typed_columns(sheet, populations, optional=LABEL_FIELDS),
        f"{_is_valid(populations)} AS valid",
    )


def valid_rows(sheet: DataFrame, populations: Sequence[str] = POPULATIONS) -> DataFrame:
    """Return the valid rows with typed columns."""
    parsed = _parse_numbers(sheet, populations, signed_counts=False).where(
        _is_valid(populations)
    )
    return parsed.selectExpr(*_typed_columns(sheet, populations, optional=["response"]))


def typed_rows_with_raw_text(
    sheet: DataFrame, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Return all rows with typed columns and an ``is_valid_row`` flag.

    The ``spelling`` struct preserves any raw text that parsing would lose.
    """
    raw_exprs = {
        field: f"nullif({quoted(field)}, string({_parsed_column(field)}))"
        for field in numeric_fields(populations)
    }
    raw_exprs["response"] = f"if({is_missing('response')}, response, NULL)"
    struct_fields = ", ".join(
        f"{expr} AS {quoted(field)}" for field, expr in raw_exprs.items()
    )
    parsed = _parse_numbers(sheet, populations, signed_counts=False)
    typed_cols = _typed_columns(sheet, populations, optional=["response"])
    valid_expr = f"{_is_valid(populations)} AS is_valid_row"
    return parsed.selectExpr(
        *typed_cols, f"struct({struct_fields}) AS spelling", valid_expr
    )


def restore_raw_text(df: DataFrame) -> DataFrame:
    """Restore the original string values from the output of ``typed_rows_with_raw_text``."""
    fields = df.schema["spelling"].dataType.names
    raw_exprs = {
        name: f"coalesce(spelling.{quoted(name)}, string({quoted(name)}))"
        for name in fields
    }
    return extend(df, **raw_exprs).drop("spelling")


def invalid_rows(
    sheet: DataFrame, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Return the invalid rows unchanged."""
    return with_validity(sheet, populations).where("NOT valid").drop("valid")


def row_violations(
    sheet: DataFrame,
    keys: Sequence[str] = ("row_id",),
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Return one row per invalid value, with its ``field``, violated ``rule`` and ``raw_value``."""
    stack_expr = stack(
        {name: quoted(name) for name in sheet_fields(populations)}, "field", "raw_value"
    )
    unpivoted = invalid_rows(sheet, populations).selectExpr(*keys, stack_expr)
    is_bad_code = " OR ".join(
        f"field = '{field}' AND NOT {is_in('raw_value', codes)}"
        for field, codes in CODES.items()
    )
    rule_expr = f"""CASE
        WHEN {is_missing("raw_value")} THEN if(field = 'response', NULL, 'missing')
        WHEN {is_bad_code} THEN 'bad_code'
        WHEN {is_in("field", numeric_fields(populations))} AND whole IS NULL THEN 'not_number'
        WHEN field = 'age' AND whole < 0 THEN 'negative'
        WHEN {is_in("field", populations)} AND {is_negative("raw_value")} THEN 'negative' END"""
    return (
        extend_with_barrier(unpivoted, whole=parse_integer("raw_value"))
        .selectExpr(*keys, "field", f"{rule_expr} AS rule", "raw_value")
        .where("rule IS NOT NULL")
    )


def _upload_rules(populations: Sequence[str]) -> list[tuple[str, str | None]]:
    """Return all (rule, field) pairs in the order the loader applies them."""
    count_rules = ("not_number", "missing_count", "negative_count")
    return [
        ("missing_key", "sample"),
        ("missing_key", "subject"),
        ("duplicate_sample", "sample"),
        *(("bad_code", field) for field in CODES),
        *((rule, population) for population in populations for rule in count_rules),
        *(("subject_conflict", field) for field in SUBJECT_FIELDS),
        ("constraint", None),
    ]


def _row_violation_predicates(
    populations: Sequence[str],
) -> dict[tuple[str, str | None], str]:
    """Map each row-level upload rule to a SQL predicate matching the rows that violate it."""
    predicates = {
        ("missing_key", field): is_missing(field) for field in ("sample", "subject")
    }
    predicates |= {("bad_code", field): _has_invalid_code(field) for field in CODES}
    for name in populations:
        raw_col = quoted(name)
        parsed_col = _parsed_column(name)
        predicates["not_number", name] = (
            f"{parsed_col} IS NULL AND NOT {is_missing(raw_col)}"
        )
        predicates["missing_count", name] = f"{parsed_col} IS NULL"
        predicates["negative_count", name] = (
            f"{parsed_col} <= 0 AND {is_negative(raw_col)}"
        )
    missing_label = " OR ".join(
        map(is_missing, ("project", "treatment", "sample_type"))
    )
    return predicates | {
        ("constraint", None): f"{missing_label} OR {_parsed_column(TIME)} IS NULL"
    }


def judge_uploads(
    sheet: DataFrame,
    by: Sequence[str] = ("upload_id",),
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Accept or reject each upload as a whole, reporting the first rule it violates.

    Rules are indexed in the loader's order, and each row, subject and sample reports the lowest
    index it violates. The result is their minimum, so an upload never has to fit in one task.
    Condition, sex and age are required only on a subject's first row, since only those are stored.
    """
    rules = _upload_rules(populations)

    def first_violation(predicates: dict[tuple[str, str | None], str]) -> str:
        cases = (
            f"WHEN {predicates[rule]} THEN {index}"
            for index, rule in enumerate(rules)
            if rule in predicates
        )
        return f"CASE {' '.join(cases)} END"

    has_subject_fields = f"NOT {is_missing('condition')} AND NOT {is_missing('sex')} AND {_parsed_column('age')} >= 0"
    parsed = _parse_numbers(sheet, populations, signed_counts=True)
    row_results = extend_with_barrier(
        parsed, broken=first_violation(_row_violation_predicates(populations))
    ).selectExpr(
        *by,
        "subject",
        "row_id",
        "broken",
        f"coalesce({has_subject_fields}, false) AS describes_subject",
        f"{comparison_key('age')} AS age",
        *(
            f"{null_if_missing(field)} AS {field}"
            for field in SUBJECT_FIELDS
            if field != "age"
        ),
    )
    subject_predicates = {
        ("subject_conflict", name): varies(name) for name in SUBJECT_FIELDS
    }
    subject_predicates["constraint", None] = "NOT min_by(describes_subject, row_id)"
    subject_results = aggregate(
        row_results,
        [*by, "subject"],
        n_rows="count(*)",
        broken=f"least(min(broken), {first_violation(subject_predicates)})",
    )
    duplicates = aggregate(
        sheet,
        [*by, "sample"],
        n_rows="0L",
        broken=first_violation({("duplicate_sample", "sample"): "count(*) > 1"}),
    ).where("broken IS NOT NULL")
    combined = subject_results.drop("subject").unionByName(duplicates.drop("sample"))
    rule_names, rule_fields = zip(*rules, strict=True)
    upload_results = aggregate(
        combined, by, n_rows="coalesce(sum(n_rows), 0)", broken="min(broken)"
    )
    return upload_results.selectExpr(
        *by,
        "n_rows",
        "broken IS NULL AS accepted",
        f"get({array_literal(rule_names)}, broken) AS failed_rule",
        f"get({array_literal(rule_fields)}, broken) AS failed_field",
    )


def require_valid_upload(
    sheet: DataFrame, populations: Sequence[str] = POPULATIONS
) -> None:
    """Validate the sheet as one upload, raising ``SheetError`` for the first rule it violates."""
    sheet = as_sheet(sheet, populations)
    result = judge_uploads(sheet, [], populations).first()
    if result.accepted:
        return
    rule = result.failed_rule
    field = result.failed_field
    message = MESSAGES[rule].format(
        field=field, codes=" or ".join(CODES.get(field, ()))
    )
    if rule == "bad_code":
        bad_codes = sheet.where(_has_invalid_code(field)).select(field).distinct()
        examples = [
            code for (code,) in bad_codes.orderBy(field).take(_MAX_CODES_PER_MESSAGE)
        ]
        n_more = (
            bad_codes.count() - len(examples)
            if len(examples) == _MAX_CODES_PER_MESSAGE
            else 0
        )
        message += f" Found: {examples}" + (f" and {n_more:,} more." if n_more else ".")
    raise SheetError(message, rule, field)
