"""Test row-level SQL expressions against values computed by hand or with exact fractions."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

from marketloom.functions import arithmetic, codes, delimited, parsing, text
from marketloom.functions.expressions import label_by_threshold, sql_literal
from marketloom.operators.reshaping import create_literal_df


def evaluate(spark, expression: str, values, schema: str = "x string") -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in create_literal_df(spark, rows, schema)
        .selectExpr(expression)
        .collect()
    ]


def assert_maps(spark, expression: str, cases: dict, schema: str = "x string") -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, schema), strict=True))
        == cases
    )


def round_half_up(value: Fraction, places: int) -> float:
    units = int(abs(value) * 10**places + Fraction(1, 2))
    return float(Fraction(units if value >= 0 else -units, 10**places))


@pytest.mark.parametrize("places", [2, 6])
def test_percent_change_rounds_the_exact_value(spark, places):
    rng = random.Random(places)
    bases = [20_000, -20_000, 32, 512, 3, 200_000_000, 99_999_999_977]
    pairs = [
        (base + rng.randint(-999, 999), base) for base in bases for _ in range(100)
    ]
    expected = [
        round_half_up(Fraction(100 * (value - base), base), places)
        for value, base in pairs
    ]
    assert (
        evaluate(
            spark, arithmetic.percent_change("a", "b", places), pairs, "a long, b long"
        )
        == expected
    )


def test_percent_change_handles_zero_null_and_large_values(spark):
    cases = {
        (5, 0): None,
        (None, 4): None,
        (4, None): None,
        (3 * 10**17, 2 * 10**17): 50.0,
        (-(2**63), 2**62): -300,
    }
    assert_maps(spark, arithmetic.percent_change("a", "b", 6), cases, "a long, b long")


@pytest.mark.parametrize(
    "expression",
    [arithmetic.rounded_ratio("a", "3", 2), arithmetic.to_minor_units("double(a)", 2)],
)
def test_overflow_raises_instead_of_returning_null(spark, expression):
    assert evaluate(spark, expression, [(None,)], "a long") == [None]
    with pytest.raises(SparkRuntimeException, match="too large for exact arithmetic"):
        evaluate(spark, expression, [(2**62,)], "a long")


def test_small_negative_change_rounds_to_positive_zero(spark):
    (change,) = evaluate(
        spark,
        arithmetic.percent_change("a", "b", 2),
        [(999_999, 1_000_000)],
        "a long, b long",
    )
    assert str(change) == "0.0"


def test_weighted_score_rounds_half_up(spark):
    pairs = [
        (a / 100, b / 100) for a in range(0, 10_001, 370) for b in range(0, 10_001, 410)
    ]
    expected = [
        round_half_up((35 * Fraction(str(a)) + 65 * Fraction(str(b))) / 100, 2)
        for a, b in pairs
    ]
    assert (
        evaluate(
            spark,
            arithmetic.weighted_score({"a": 0.35, "b": 0.65}),
            pairs,
            "a double, b double",
        )
        == expected
    )


def test_label_by_threshold_includes_lower_bound(spark):
    cases = {80.0: "top", 79.99: "middle", 40.0: "middle", 39.99: "rest", None: "rest"}
    assert_maps(
        spark,
        label_by_threshold("x", {"middle": 40, "top": 80}, "rest"),
        cases,
        "x double",
    )


def test_sql_literal_preserves_quotes_and_backslashes(spark):
    value = "it's \\ \"fine\" -- '); "
    assert evaluate(spark, sql_literal(value), [""]) == [value]


def test_parse_money(spark):
    cases = {
        "$1,234.50": Decimal("1234.50"),
        "($1,234.50)": Decimal("-1234.50"),
        " 100.005\t": Decimal("100.01"),
        "-100.005": Decimal("-100.01"),
        **dict.fromkeys(
            ["TBD", "$", "1.2.3", "12k", "(-5)", "9" * 17, "1e-999999999", None]
        ),
    }
    assert_maps(spark, parsing.parse_money("x"), cases)


def test_date_parsing_allows_missing_leading_zeros(spark):
    cases = {
        "2/3/2024": date(2024, 2, 3),
        "02/3/2024": date(2024, 2, 3),
        "2/30/2024": None,
        "2/3/24": None,
    }
    assert_maps(spark, parsing.date("x"), cases)


def test_parse_count(spark):
    cases = {
        "1,050": 1050,
        "3.0": 3,
        " -7 ": -7,
        **dict.fromkeys(["3.5", "few", "9" * 25, None]),
    }
    assert_maps(spark, parsing.parse_count("x"), cases)


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            LongType(),
            {"12.5": 13, "-12.5": -13, " +7 ": 7, "1e3": 1000, ".5": 1},
            ["1,204", "9" * 19, "-", "0x1"],
        ),
        (IntegerType(), {"2024": 2024, "2024.4": 2024}, ["3000000000", "MMXXIV"]),
        (
            DoubleType(),
            {"-36.4": -36.4, "1E-2": 0.01},
            ["inf", "NAN", "1e999", "1d", "1,204"],
        ),
        (
            DecimalType(18, 2),
            {"2.005": Decimal("2.01")},
            ["$900", "1,500.00", "9" * 19],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29), "02/03/2024 ": date(2024, 2, 3)},
            [
                "2023-02-29",
                "13/01/2024",
                "2/3/2024",
                "2024-2-3",
                "2024",
                "0000-01-01",
                "2024-02-03 10:00",
            ],
        ),
        (
            TimestampNTZType(),
            dict.fromkeys(
                ["2024-03-10T02:30:00+09:00", "2024-03-10 02:30:00"],
                datetime(2024, 3, 10, 2, 30),
            ),
            ["yesterday", "2024-03-10", "2024-03-10T25:00:00"],
        ),
    ],
)
def test_parse_as_type(spark, data_type, readable, unreadable):
    assert_maps(
        spark,
        parsing.parse_as_type("x", data_type),
        {**readable, **dict.fromkeys(unreadable)},
    )


def test_parse_csv_record(spark):
    cases = {
        "a,, b ,surplus": ("a", None, " b "),
        '"a,b","say ""hi""",""': ("a,b", 'say "hi"', None),
        '"""Q"" Co","back\\",x': ('"Q" Co', "back\\", "x"),
        '#6" pipe,8" pipe': ('#6" pipe', '8" pipe', None),
        '"' + 'long "" ' * 5000 + '",end': ('long " ' * 5000, "end", None),
    }
    assert_maps(spark, delimited.parse_csv_record("x", 3), cases)


def test_null_markers_require_exact_match(spark):
    preserved = ["N", "NA,NULL", "NA,", " NA", "na", "NULLS"]
    cases = {
        **dict(zip(preserved, preserved, strict=True)),
        **dict.fromkeys(["NA", "NULL", None]),
    }
    assert_maps(spark, delimited.nullify_missing_values("x", ["NA", "NULL"]), cases)


def test_counts_csv_fields_and_detects_unclosed_quotes(spark):
    cases = {
        "a,b": (2, False),
        '"a,b",c': (2, False),
        'a,"b,c': (2, True),
        '"""",é,': (3, False),
    }
    assert_maps(
        spark,
        f"struct({delimited.count_csv_fields('x')}, {delimited.has_open_quote('x')})",
        cases,
    )


def test_county_keys(spark):
    cases = {
        "St. Elm County": ("STELMCOUNTY", "STELM"),
        "St. Elm city": ("STELMCITY", "STELMCITY"),
        "City of  Oak": ("CITYOFOAK", "OAK"),
        "Añil Municipio": ("AILMUNICIPIO", "AIL"),
        "Marlborough Census Area": ("MARLBOROUGHCENSUSAREA", "MARLBOROUGH"),
    }
    cleaned_name = text.clean_name("x")
    assert_maps(
        spark,
        f"struct({text.county_exact_key(cleaned_name)}, {text.county_base_key(cleaned_name)})",
        cases,
    )


def test_naics_to_sector_merges_only_retail_codes_by_default(spark):
    cases = {
        "452110": "44_45",
        "44": "44_45",
        "311": "31",
        "48": "48",
        "52-1234": "52",
        "7": "7",
        "n/a": None,
    }
    assert_maps(spark, codes.naics_to_sector("x"), cases)


def test_zero_pad_does_not_truncate(spark):
    assert_maps(
        spark, codes.zero_pad("x", 5), {"7001": "07001", "070011": "070011", None: None}
    )


def test_period_ids_are_consecutive_across_years(spark):
    cases = {(2024, 4): 8100, (2025, 1): 8101, (None, 1): None, (2**31 - 1, 1): None}
    assert_maps(spark, codes.period_id("y", "q"), cases, "y int, q int")
