"""Test column expressions on edge cases and against the standard library. All malformed input is synthetic."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from urllib.parse import parse_qs

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, array_repeat, concat, lit

from tests.builders import make_df, utc
from tests.compare import collect_sorted_rows
from tillbook.days import DayRange
from tillbook.functions import documents, money, text, times, urls


def evaluate(spark, expression, cases: dict) -> dict:
    """Evaluate an expression with each key of ``cases`` as string column ``x``; return the results by input."""
    return dict(
        collect_sorted_rows(
            make_df(spark, "x string", [(case,) for case in cases]).select(
                "x", expression.alias("y")
            )
        )
    )


def test_parses_only_complete_valid_timestamps(spark):
    cases = {
        "2025-08-06T09:00:00+02:00": utc("2025-08-06 07:00"),
        "2025-08-06 09:00:00.5Z": utc("2025-08-06 09:00:00.5"),
        "2024-02-29T23:30:00-05:30": utc("2024-03-01 05:00"),
        "2025-02-29T00:00:00Z": None,
        "2025-08-06T24:00:00Z": None,
        "2025-08-06T09:00:00": None,
        "2025-08-06T09:00:00Z\n": None,
        "0000-01-01T00:00:00Z": None,
        None: None,
    }
    assert evaluate(spark, times.parse_timestamp("x"), cases) == cases


def test_business_date_rolls_over_at_22_utc_all_year(spark):
    cases = {
        "2025-01-05T21:59:59.999999Z": date(2025, 1, 5),
        "2025-01-05T22:00:00Z": date(2025, 1, 6),
        "2025-07-05T22:00:00Z": date(2025, 7, 6),
        "1969-12-30T21:59:59.5Z": date(1969, 12, 30),
    }
    assert (
        evaluate(spark, times.to_local_date(times.parse_timestamp("x")), cases) == cases
    )


def test_amount_validation_is_strict(spark):
    valid = dict.fromkeys(["0", "-1.5", "9999999999.99", None], True)
    invalid = dict.fromkeys(
        ["", "1.", ".5", "+1", "1.234", "12,50", "1;2", "1\n", "12345678901", "1e2"],
        False,
    )
    assert (
        evaluate(spark, money.all_match(money.AMOUNT_PATTERN, "x"), valid | invalid)
        == valid | invalid
    )


def test_amount_validation_checks_last_element_of_large_array(spark):
    amounts = concat(array_repeat(lit("12.50"), 50_000), array("x"))
    cases = {"1": True, "oops": False}
    assert (
        evaluate(spark, money.all_match(money.AMOUNT_PATTERN, amounts), cases) == cases
    )


def test_trims_unicode_whitespace(spark):
    cases = {
        "\t\N{NO-BREAK SPACE}a b\N{IDEOGRAPHIC SPACE}\n": "a b",
        "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
    }
    assert evaluate(spark, text.trimmed("x"), cases) == cases


def test_json_must_be_exactly_one_value(spark):
    cases = {
        ' {"a": 12345678.9} ': "12345678.9",
        '{"a": "1"}': "1",
        '{"A": 1}': None,
        '{"a": 1': None,
        '{"a": 1} junk': None,
        '{"a": 1}, {"a": 2}': None,
        '{"a": 1}]': None,
        "{'a': 1}": None,
    }
    assert (
        evaluate(
            spark,
            documents.extract(documents.parse_document("x"), ".a", "string"),
            cases,
        )
        == cases
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(-5, 10**12)),
        min_size=50,
        max_size=100,
    )
)
def test_ratio_is_exact(spark, samples):
    def expected_ratio(numerator: int, denominator: int) -> Decimal:
        hundredths = (
            math.floor(abs(Fraction(100 * numerator, denominator)) + Fraction(1, 2))
            if denominator > 0
            else 0
        )
        return Decimal(hundredths if numerator > 0 else -hundredths) / 100

    pairs = [
        *samples,
        (201, 200),
        (-201, 200),
        (1, 8),
        (10**17 // 200 - 1, 10**17),
        (1, 0),
    ]
    ratios_df = make_df(spark, "n bigint, d bigint", pairs).withColumn(
        "q", money.ratio("n", "d")
    )
    assert collect_sorted_rows(ratios_df) == sorted(
        (n, d, expected_ratio(n, d)) for n, d in pairs
    )


QUERY_FRAGMENTS = [
    "&",
    "&utm_source=",
    "&%75tm%5fsource=",
    "&UTM_source=",
    "=",
    "+",
    "%",
    "%2",
    "%25",
    "%26",
    "?",
    "|",
    " ",
    "é",
]
ESCAPES = [
    "%41",
    "%C3",
    "%A9",
    "%E2%82",
    "%AC",
    "%ED",
    "%A0",
    "%80",
    "%F0%9F",
    "%F4%90",
    "%C0",
    "%E0",
    "%ff",
]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(QUERY_FRAGMENTS + ESCAPES), max_size=8),
        min_size=50,
        max_size=100,
    )
)
def test_query_params_match_parse_qs(spark, samples):
    queries = [
        prefix + "".join(fragments)
        for fragments in samples
        for prefix in ("", "utm_source=")
    ]
    cases = {
        f"/p?{query}#?utm_source=no": parse_qs(query).get("utm_source", [""])[0]
        for query in queries
    }
    assert (
        evaluate(
            spark,
            urls.extract_query_param(urls.extract_query_string("x"), "utm_source"),
            cases,
        )
        == cases
    )


def test_extracts_query_param_at_end_of_long_url(spark):
    cases = {"/?" + "a=b&" * 50_000 + "utm_source=" + "x%" * 20_000: "x%" * 20_000}
    assert (
        evaluate(
            spark,
            urls.extract_query_param(urls.extract_query_string("x"), "utm_source"),
            cases,
        )
        == cases
    )


@pytest.mark.parametrize(
    "days",
    [["2025-8-6"], ["20250806"], ["2025-02-30"], [""], ["2025-08-06", "2025-08-05"]],
)
def test_rejects_invalid_day_ranges(days):
    with pytest.raises(ValueError):
        DayRange.parse(*days)


def test_day_ranges_default_to_one_day():
    day = date(2025, 8, 6)
    assert (
        DayRange.parse("2025-08-06")
        == DayRange.half_open(day)
        == DayRange.half_open(day, date(2025, 8, 7))
    )
    assert DayRange.yesterday().last == (datetime.now(UTC) - timedelta(hours=22)).date()
