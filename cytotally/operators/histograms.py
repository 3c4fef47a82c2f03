"""Exact order statistics from value counts.

Ranking individual rows would sort each population in a single task. Instead, rows are first
counted by value, mostly map-side. A share has at most 1,000,001 distinct values, which bounds
every window partition here regardless of the number of samples in a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from cytotally.functions.sql import aggregate, extend, over, running_window

MEDIAN = Fraction(1, 2)
QUARTILES = {"q1": Fraction(1, 4), "median": MEDIAN, "q3": Fraction(3, 4)}


def share_histogram(view: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows as ``n`` per group and non-null ``ppm``, and add cumulative counts."""
    counts = aggregate(
        view.where("ppm IS NOT NULL"), [*group_cols, "ppm"], n="count(*)"
    )
    return with_cumulative_counts(counts, group_cols)


def with_cumulative_counts(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "ppm",
    tallies: Sequence[str] = ("n",),
) -> DataFrame:
    """Add ``<col>_through`` (inclusive running sum) and ``<col>_total`` for each of ``tallies``.

    Rows with a null value sort last and are excluded from the total.
    """
    sums = {}
    for column in tallies:
        sums[f"{column}_through"] = (
            f"sum({column}) {running_window(group_cols, f'{value_col} NULLS LAST')}"
        )
        sums[f"{column}_total"] = (
            f"sum(if({value_col} IS NULL, 0, {column})) {over(group_cols)}"
        )
    return extend(histogram, **sums)


def quantile(
    level: Fraction, value_col: str = "ppm", count_col: str = "n", window: str = ""
) -> str:
    """Return a SQL aggregate for the quantile at ``level * (n - 1)`` in a cumulative histogram.

    It interpolates between the two adjacent values with integer weights, so for integer values the
    result is precise enough to compare against them. It is null for a group with no values. Pass
    an ``OVER`` clause as ``window`` to get a window expression instead.
    """
    numerator, denominator = level.as_integer_ratio()
    # Weight each value by its rows' overlap with [position, position + 1), scaled by denominator.
    position = f"({count_col}_total - 1) * {numerator}"
    start = f"greatest(({count_col}_through - {count_col}) * {denominator}, {position})"
    end = f"least({count_col}_through * {denominator}, {position} + {denominator})"
    return f"sum(if({start} < {end}, {value_col} * ({end} - {start}), NULL)) {window} / {denominator}"


def mid_rank(count_col: str = "n") -> str:
    """Return a SQL expression for the average rank of tied rows in a cumulative histogram."""
    return f"({count_col}_through - ({count_col} - 1) / 2)"


def tie_term(count_expr: str = "n") -> str:
    """Return a SQL aggregate summing t^3 - t over ties of size t, in doubles to avoid overflow."""
    return f"sum(({count_expr} - 1D) * ({count_expr}) * ({count_expr} + 1))"
