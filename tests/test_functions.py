"""Tests for column expressions, covering worked examples and edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hashmark.functions.arrays import decayed_sum, dot, array_scan
from hashmark.functions.betting import home_cover, home_spread, under_cover
from hashmark.functions.calendar import normalize_week, period_key
from hashmark.functions.csv_text import (
    is_fully_parsed,
    field_text,
    split_fields,
    strict_cast,
)
from hashmark.functions.teams import is_malformed_record, parse_record, team_id_of
from hashmark.functions.values import finite, normalize_negative_zero


@pytest.fixture
def check(spark):
    def assert_cases(schema, column_fn, cases):
        input_df = spark.createDataFrame([case[:-1] for case in cases], schema)
        results = input_df.select(column_fn(*map(F.col, input_df.columns))).collect()
        assert [row[0] for row in results] == [case[-1] for case in cases]

    return assert_cases


def test_normalize_week_parses_labels(check):
    playoff_cases = [
        ("Wildcard", 2020, 18),
        ("WildCard", 2021, 19),
        ("Conference", 2022, 21),
        ("SuperBowl", 2021, 22),
    ]
    numeric_cases = [(label, 2020, 7) for label in ("7", "07", " 7  ")]
    invalid_cases = [
        (label, 2020, None)
        for label in (
            "Final",
            "wildcard",
            "7.0",
            "+7",
            "107",
            "\t7",
            "7\n",
            "٧",
            "",
            None,
        )
    ]
    check(
        "label string, season int",
        normalize_week,
        playoff_cases + numeric_cases + invalid_cases,
    )


def test_period_key_keeps_raw_label(check):
    cases = [
        (2022, "Conference", "2022_Conference"),
        (2022, " 7", "2022_ 7"),
        (2022, None, "2022"),
    ]
    check("season int, label string", period_key, cases)


def test_parses_and_validates_win_loss_records(check):
    malformed = ["", "3-Jan", "3–1", "3-1-", "1000-1", "3-1\n"]
    valid_cases = [("10-5-1", (10, 5, 1)), (" 3-1 ", (3, 1, None))]
    check(
        "text string",
        parse_record,
        valid_cases + [(text, (None, None, None)) for text in [*malformed, None]],
    )
    check(
        "text string",
        is_malformed_record,
        [("3-1", False), (None, False)] + [(text, True) for text in malformed],
    )


def test_team_code_is_remapped_only_on_exact_match(check):
    check(
        "code string",
        team_id_of,
        [("LA", "LAR"), ("LAC", "LAC"), ("la", "la"), (None, None)],
    )


def test_home_spread(check):
    cases = [
        ("H", -3.5, -3.5),
        (" A ", -3.5, 3.5),
        ("PICK", None, 0.0),
        ("h", -3.5, None),
        (None, -3.5, None),
    ]
    check(
        "favorite string, spread double",
        lambda *odds: home_spread(*odds, F.lit("H"), F.lit("A")),
        cases,
    )


def test_push_does_not_count_as_cover(check):
    check(
        "total int, line double",
        under_cover,
        [(40, 41.0, 1), (41, 41.0, 0), (None, 41.0, None)],
    )
    check(
        "home int, away int, spread double",
        home_cover,
        [(24, 17, -6.5, 1), (24, 17, -7.0, 0), (24, 17, None, None)],
    )


def test_non_finite_values_become_null(check):
    check(
        "x double",
        finite,
        [
            (1e308, 1e308),
            (math.nan, None),
            (math.inf, None),
            (-math.inf, None),
            (None, None),
        ],
    )


def test_normalizes_negative_zero(check):
    check(
        "x double",
        lambda x: normalize_negative_zero(x).cast("string"),
        [(-0.0, "0.0"), (-1.5, "-1.5")],
    )


def test_parses_csv_fields(check):
    def parse_fields(line):
        return F.when(
            is_fully_parsed(split_fields(line), line),
            F.transform(split_fields(line), field_text),
        )

    cases = [
        ("a, b ,", ["a", " b ", None]),
        ('"a,""b""",x"y', ['a,"b"', 'x"y']),
        ('NA,"NA","",na', [None, None, None, "na"]),
        ('"' + 'x""' * 50_000 + '"', ['x"' * 50_000]),
        ('a,"open', None),
        ('"closed"early,b', None),
    ]
    check("line string", parse_fields, cases)


def test_strict_cast_accepts_only_valid_numbers(check):
    invalid = ["-1", "+1", " 1", "1.0", "2147483648", ""]
    check(
        "text string",
        lambda text: strict_cast(text, "int"),
        [("007", 7)] + [(text, None) for text in invalid],
    )
    decimal_cases = [("-1.5E+2", -150.0), (".5", 0.5), ("5.", 5.0)]
    invalid = ["1e999", "NaN", "Infinity", "1d", "0x1p3", "0,37", ".", "1 "]
    check(
        "text string",
        lambda text: strict_cast(text, "double"),
        decimal_cases + [(text, None) for text in invalid],
    )


def test_array_arithmetic(check):
    def running_sum(values):
        return array_scan(values, F.lit(0), lambda acc, x: acc + x)

    check("values array<int>", running_sum, [([1, 2, 3], [0, 1, 3, 6]), ([], [0])])
    check(
        "a array<double>, b array<double>",
        dot,
        [([1.0, 2.0], [3.0, 4.0], 11.0), ([1.0, None], [3.0, 0.0], None)],
    )
    cases = [
        ([4.0, None, 2.0, None], [3.0, 1.25]),
        ([None], [0.0, 0.0]),
        ([], [0.0, 0.0]),
    ]
    check(
        "values array<double>", lambda values: F.array(*decayed_sum(values, 0.5)), cases
    )
