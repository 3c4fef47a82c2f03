"""Helpers for using Spark SQL expressions with the DataFrame API."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from numbers import Integral

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters to escape in string literals, including the brace in Spark's ${variable} substitution.
_SPECIAL_CHARS = re.compile(r"[\\']|(?<=\$)\{")


def literal(value: str | float | None) -> str:
    """Convert a Python value to a SQL string, bigint, double, boolean or null literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + _SPECIAL_CHARS.sub(r"\\\g<0>", value) + "'"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, Integral):
        return f"{value}L"
    return f"double('{float(value)!r}')"


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def column_list(columns: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, columns))


def array_literal(values: Iterable[str | float]) -> str:
    """Convert Python values to a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, choices: Iterable[str | float | None]) -> str:
    """Build an ``IN`` predicate for ``value``, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def position_in(value: str, ordered_values: Iterable[str]) -> str:
    """Return the 1-based index of ``value`` in ``ordered_values``, for use as a custom sort key."""
    return f"array_position({array_literal(ordered_values)}, {value})"


def varies(*exprs: str) -> str:
    """Build an aggregate that checks whether ``exprs`` differ across rows.

    Rows where the first expression is null are ignored. Compares 64-bit hashes because strings do
    not fit Spark's fixed-width hash aggregation buffers and would force a sort-based aggregation.
    """
    hash_expr = f"if({exprs[0]} IS NULL, NULL, xxhash64({', '.join(exprs)}))"
    return f"(NOT min({hash_expr}) <=> max({hash_expr}))"


def over(
    partition_cols: Sequence[str], order_by: str | None = None, frame: str = ""
) -> str:
    """Build the ``OVER`` clause for a window function."""
    partition_clause = (
        f"PARTITION BY {column_list(partition_cols)}" if partition_cols else ""
    )
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def running_window(partition_cols: Sequence[str], order_by: str) -> str:
    """Build an ``OVER`` clause spanning the start of the partition through the current row."""
    return over(partition_cols, order_by, "ROWS UNBOUNDED PRECEDING")


def stack(exprs_by_label: Mapping[str, str | Sequence[str]], *columns: str) -> str:
    """Build a generator that unpivots each input row into one row per ``exprs_by_label`` entry.

    The first of ``columns`` holds the entry's label and the rest hold its expressions.
    """
    stack_args = []
    for label, exprs in exprs_by_label.items():
        stack_args += [literal(label), *([exprs] if isinstance(exprs, str) else exprs)]
    return f"stack({len(exprs_by_label)}, {', '.join(stack_args)}) AS ({column_list(columns)})"


def extend(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions, like ``withColumns``."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def extend_with_barrier(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns behind an optimization barrier.

    A generator produces the columns, so the optimizer cannot inline them into every filter that
    uses them or fuse them with the next step into a method too large for the JVM to compile.
    """
    fields = ", ".join(f"{expr} AS {quoted(name)}" for name, expr in columns.items())
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def aggregate(
    df: DataFrame, group_cols: Sequence[str], /, **agg_exprs: str
) -> DataFrame:
    """Group and aggregate using SQL expressions, like ``groupBy(...).agg(...)``."""
    return df.groupBy(*map(quoted, group_cols)).agg(
        *(F.expr(f"{expr} AS {quoted(name)}") for name, expr in agg_exprs.items())
    )
