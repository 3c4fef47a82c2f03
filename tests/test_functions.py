"""Test scalar expressions against exact arithmetic in Python."""

import math
import re
from datetime import date
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from cytotally.functions import fields, numbers
from cytotally.functions.sql import literal
from cytotally.sources.tables import small_table
from tests.support import settings

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})? *"

few_examples = hypothesis_settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in small_table(spark, rows, schema).selectExpr(expression).collect()
    ]


def parse_whole_numbers(spark, texts, signed=True):
    integer_expr = fields.parse_integer(
        "x", signed, fields.all_plain_decimals({"x": signed})
    )
    return evaluate(spark, integer_expr, "x string", zip(texts))


@few_examples
@given(
    texts=st.lists(
        st.from_regex(NUMBER_PATTERN, fullmatch=True) | st.text("09.-+ x"), min_size=20
    )
)
def test_parse_integer_truncates_toward_zero_exactly(spark, texts):
    def parse_exact(text):
        is_valid = re.fullmatch(NUMBER_PATTERN, text) and abs(Fraction(text)) < 10**18
        return int(Fraction(text)) if is_valid else None

    parsed = parse_whole_numbers(spark, texts)
    assert parsed == [parse_exact(text) for text in texts]


def test_parse_integer_handles_edge_case_formats(spark):
    expected = {
        "0." + "9" * 30: 0,
        "9" * 30 + "e-28": 99,
        "9" * 18 + "." + "9" * 25: 10**18 - 1,
        "0" * 40 + "7": 7,
        "1e-999999999": 0,
        "0e999999999": 0,
        "1e999999999": None,
        "1e99999999999999999999": None,
        "1e18": None,
        "1" + "0" * 18: None,
        "1.2e+04": 12000,
        "5.": 5,
        "12\n": None,
        "\t12": None,
        "１２": None,
        "1d": None,
        "Infinity": None,
        None: None,
    }
    parsed = parse_whole_numbers(spark, expected)
    assert dict(zip(expected, parsed)) == expected


def test_negative_counts_are_rejected_before_truncation(spark):
    texts = ["-0.5", "-1e-400", " -3", "-0", "-0.0e5", "0.5"]
    parsed = parse_whole_numbers(spark, texts, signed=False)
    assert parsed == [None, None, None, 0, 0, 0]


def test_null_if_missing_matches_only_exact_tokens(spark):
    texts = [None, "", "NA", "#N/A N/A", "None", "none", " ", "NA ", "007"]
    cleaned = evaluate(spark, fields.null_if_missing("x"), "x string", zip(texts))
    assert cleaned == [None] * 5 + ["none", " ", "NA ", "007"]


@few_examples
@given(
    parts=st.lists(
        st.tuples(st.integers(0, 10**18), st.integers(1, 4 * 10**18)), min_size=20
    )
)
def test_share_ppm_is_exact_at_any_magnitude(spark, parts):
    rows = [(57, 80_000), (4 * 10**12,) * 2] + [
        (count, count + rest) for count, rest in parts
    ]
    shares = evaluate(spark, numbers.share_ppm("x", "y"), "x bigint, y bigint", rows)
    assert shares == [
        math.floor(Fraction(10**6 * x, y) + Fraction(1, 2)) for x, y in rows
    ]
    assert shares[0] == 713


def test_share_ppm_is_null_for_zero_total(spark):
    assert evaluate(spark, numbers.share_ppm("x", "x"), "x bigint", [(0,)]) == [None]


def test_round_half_even_matches_numpy(spark):
    midpoints = (np.arange(2000) + 0.5) / 100
    rounded = evaluate(
        spark, numbers.round_half_even("x", 2), "x double", zip(midpoints)
    )
    assert rounded == midpoints.round(2).tolist()


def test_display_formats(spark):
    assert evaluate(
        spark, numbers.format_thousands("x"), "x bigint", [(0,), (1234567,)]
    ) == [
        "0",
        "1,234,567",
    ]
    texts = evaluate(
        spark, numbers.format_decimals("x", 2), "x double", zip([0.0, 10206.1, None])
    )
    assert texts == ["0.00", "10206.10", None]


def test_format_without_exponent_round_trips_small_doubles(spark):
    values = [0.0002, 0.001, 0.0, -1 / 30_000, 1e-300, 12.5]
    texts = evaluate(
        spark, numbers.format_without_exponent("x"), "x double", zip(values)
    )
    assert texts[:3] == ["0.0002", "0.001", "0.0"]
    assert list(map(float, texts)) == values


def test_literal_preserves_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\n",
        "${env:HOME}",
        "line\nbreak",
        "100%_",
        "\U0001f9ea",
        "`",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_utc_date_ignores_the_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        dates = evaluate(
            spark, fields.utc_date("timestamp_micros(x)"), "x bigint", [(-1,), (0,)]
        )
    assert dates == [date(1969, 12, 31), date(1970, 1, 1)]
