"""SQL expressions for exact proportions, rounding and number formatting.

Proportions are represented as integer parts per million (``ppm``), equivalent to a percentage with
four decimal places. This keeps ties, sums and comparisons exact, and limits cardinality to
1,000,001 distinct values regardless of the number of samples.
"""

from __future__ import annotations

PPM = 1_000_000
PPM_PER_PERCENT = 10_000

# Up to this total, scaling a count to parts per million cannot overflow a bigint.
_BIGINT_SAFE_TOTAL = 4 * 10**12


def divide_half_up(dividend: str, divisor: str) -> str:
    """Divide non-negative integers with exact half-up rounding; null if the divisor is 0."""
    return f"((2 * {dividend} + {divisor}) div (2 * nullif({divisor}, 0)))"


def share_ppm(count: str, total: str) -> str:
    """Return ``count / total`` in parts per million, rounded half up; null if the total is 0."""
    bigint_expr = divide_half_up(f"{PPM} * {count}", total)
    decimal_expr = divide_half_up(
        f"{PPM} * cast({count} AS decimal(19, 0))", f"cast({total} AS decimal(19, 0))"
    )
    return f"if({total} <= {_BIGINT_SAFE_TOTAL}, {bigint_expr}, {decimal_expr})"


def ppm_to_percent(ppm: str) -> str:
    """Convert parts per million to a percentage."""
    return f"(({ppm}) / {PPM_PER_PERCENT}D)"


def round_half_even(value: str, decimals: int) -> str:
    """Round a double as NumPy does: scale it, round half to even, and scale it back."""
    return f"(rint(({value}) * 1e{decimals}) / 1e{decimals})"


def format_thousands(count: str) -> str:
    """Format an integer with commas as thousands separators, regardless of locale."""
    return f"format_number({count}, 0)"


def format_decimals(value: str, decimals: int) -> str:
    """Format a double with fixed decimal places and no grouping in any locale, preserving nulls."""
    return f"string(cast({value} AS decimal(38, {decimals})))"


def format_without_exponent(value: str) -> str:
    """Format a double as a string that round-trips, using 0.0002 where Java would print 2.0E-4."""
    fixed_point = f"rtrim('0', string(cast({value} AS decimal(38, 30))))"
    return f"if(abs({value}) BETWEEN 1e-6 AND 1e-3, {fixed_point}, string({value}))"
