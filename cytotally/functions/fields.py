"""SQL expressions for parsing raw text fields in the sheets that sites submit."""

from __future__ import annotations

from collections.abc import Mapping

from cytotally.functions.sql import literal, is_in

# Missing-value markers exported by spreadsheets and statistics packages.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_PLAIN_NUMBER = r"[0-9]{1,18}+(?:\.[0-9]*+)?+"
_CANONICAL_INTEGER = r"\A[1-9][0-9]{0,17}+\z"
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_NEGATIVE_NUMBER = r"\A *+-[0.]*+[1-9]"
_NON_NEGATIVE_NUMBER = rf"\A(?!{_NEGATIVE_NUMBER}){_NUMBER}"
_TWENTY_NINES = r"((?:9\.?){19})9"


def is_missing(text: str) -> str:
    """Check whether a field is null or a missing-value marker."""
    return f"coalesce({is_in(text, MISSING_TOKENS)}, true)"


def null_if_missing(text: str) -> str:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return f"if({is_in(text, MISSING_TOKENS)}, NULL, {text})"


def is_negative(text: str) -> str:
    """Check whether a numeric string is negative at any magnitude, excluding negative zero."""
    return f"({text} RLIKE {literal(_NEGATIVE_NUMBER)})"


def number(text: str, signed: bool = True) -> str:
    """Parse a field as ``decimal(38, 20)``; null if non-numeric or at least 10^18 in magnitude.

    If ``signed`` is false, negative numbers are also null. Values below 1e-20 in magnitude become 0
    and skip the decimal cast, which would expand an exponent such as ``e-99999999``. The twentieth
    consecutive nine is always a fractional digit and is replaced with 8, so rounding never carries
    into the integer part.
    """
    pattern = _NUMBER if signed else _NON_NEGATIVE_NUMBER
    capped = f"regexp_replace({text}, {literal(_TWENTY_NINES)}, '$18')"
    return f"""CASE WHEN {text} RLIKE {literal(pattern)} THEN
        if(abs(double({text})) < 1e-20, 0, try_cast({capped} AS decimal(38, 20))) END"""


def parse_integer(text: str, signed: bool = True, is_plain: str = "false") -> str:
    """Parse a field like ``number``, then truncate toward zero to a bigint.

    Rows matching the ``is_plain`` predicate use a fast path that casts the integer part directly.
    """
    integer_part = f"bigint(substring_index({text}, '.', 1))"
    return f"if({is_plain}, {integer_part}, bigint({number(text, signed)}))"


def all_plain_decimals(signed_by_field: Mapping[str, bool]) -> str:
    """Check that all given fields are plain decimals, allowing a minus sign only in signed fields.

    Nearly all rows pass, and one regex match per row is much cheaper than one per field.
    """
    pattern = ",".join(
        "-?+" * signed + _PLAIN_NUMBER for signed in signed_by_field.values()
    )
    anchored_pattern = literal(rf"\A{pattern}\z")
    concat_args = ", ',', ".join(signed_by_field)
    return f"(concat({concat_args}) RLIKE {anchored_pattern})"


def comparison_key(text: str) -> str:
    """Build a key that compares numbers by value ('61' equals '61.0') and other text exactly."""
    normalized_number = f"replace(string({number(text)}), '.{'0' * 20}')"
    return f"""CASE WHEN {text} RLIKE {literal(_CANONICAL_INTEGER)} THEN {text}
        ELSE coalesce({normalized_number}, 'text:' || {null_if_missing(text)}) END"""


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
