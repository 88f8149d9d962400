"""Edge-case tests for column expressions."""

import random
import sys
from datetime import datetime

import pytest
from numpy import format_float_positional
from pyspark.sql import functions as F

from velocensus.functions import clock, geo, numbers, text

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
ZERO_WIDTH_NO_BREAK_SPACE = "\N{ZERO WIDTH NO-BREAK SPACE}"


@pytest.fixture
def check(spark):
    def check_cases(column_fn, data_type, cases):
        df = spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
        assert dict(df.select("x", column_fn(F.col("x"))).collect()) == cases

    return check_cases


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = set(filter(str.isspace, map(chr, range(sys.maxunicode))))
    assert set(text.WHITE_SPACE) == spaces - separators


def test_strip_whitespace(check):
    cases = {
        f"\nA A{NO_BREAK_SPACE}": "A A",
        f" {ZERO_WIDTH_NO_BREAK_SPACE}A": f"{ZERO_WIDTH_NO_BREAK_SPACE}A",
        " ": "",
        None: None,
    }
    check(text.strip_whitespace, "string", cases)


def test_label_parts(check):
    check(text.bare_name, "string", {" Oak , AA": " Oak ", "Oak": "Oak", ",": ""})
    check(text.city_part, "string", {" Oak , AA": "Oak"})
    check(text.state_part, "string", {"Oak, AA , x": "AA", "Oak": None, "Oak,": ""})


def test_fold_name(check):
    normalized = "ren\N{LATIN SMALL LETTER E WITH ACUTE}"
    check(
        text.fold_name,
        "string",
        {" RENE\N{COMBINING ACUTE ACCENT}": normalized, None: None},
    )


def test_parse_grouped_int(check):
    valid_cases = {"1,234\n": 1234, "+7": 7, "-0,1": -1, str(2**63 - 1): 2**63 - 1}
    invalid_inputs = [
        "12[a]",
        "1.0",
        "1 2",
        "1_0",
        "",
        ",",
        str(2**63),
        "\N{FULLWIDTH DIGIT ONE}",
        None,
    ]
    check(
        numbers.parse_grouped_int, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_decimal(check):
    valid_cases = {"-20.25": -20.25, ".5": 0.5, "+5.": 5.0, "1e2": 100.0}
    invalid_inputs = [
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "1\n",
        ".",
        "",
        "\N{MINUS SIGN}1",
        None,
    ]
    check(numbers.parse_decimal, "string", valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_coordinates(check):
    def parse_point(cell):
        tokens = numbers.coordinate_tokens(cell)
        return F.array(numbers.parse_latitude(tokens), numbers.parse_longitude(tokens))

    cases = {
        f"10°N 20°W / 10.5°N 20.25°W / 10.5; -20.25{ZERO_WIDTH_NO_BREAK_SPACE} (Alder)": [
            10.5,
            -20.25,
        ],
        f"x /  1;{NO_BREAK_SPACE}2\n": [1.0, 2.0],
        "1; 2 / unknown": [None, None],
        "1;": [1.0, None],
    }
    check(parse_point, "string", cases)


def test_format_two_decimals_rounds_exact_binary_value(check):
    values = [0.125, 2.675, 12345.0, 0.005, -0.001, 1e15] + [
        n / 200 for n in range(1, 2000)
    ]
    cases = {value: f"{value:.2f}" for value in values}
    check(numbers.format_two_decimals, "double", cases | {None: "None"})


def test_positional_format_is_shortest_and_has_no_exponent(check):
    rng = random.Random(0)
    values = [0.0, 1.0, 1e-3, 1e-4, -2.5e-9, 1e7, 12345678.9, -1.5e12]
    values += [round(rng.uniform(-180, 180), rng.randrange(13)) for _ in range(2000)]
    values += [
        float(f"{rng.uniform(-1, 1):.5f}e{rng.randrange(-20, 15)}") for _ in range(2000)
    ]
    cases = {value: format_float_positional(value + 0.0, trim="0") for value in values}
    check(numbers.format_positional, "double", cases)


def test_band_lower_bounds(check):
    check(
        numbers.band_start,
        "double",
        {-0.5: -10, -5e-324: -10, 29.999999999999996: 20, 30.0: 30},
    )
    check(numbers.power_of_ten_below, "long", {1: 1, 1000: 1000, 10**18 - 1: 10**17})


def test_hour_start_ignores_session_time_zone(check):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    cases = {ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps}
    check(lambda _: clock.hour_start("x"), "timestamp_ntz", cases)


def test_great_circle_distance(spark):
    point_type = "struct<lat: double, lon: double>"
    pairs = [
        ((0.0, 0.0), (0.0, 180.0)),
        ((0.0, 179.5), (0.0, -179.5)),
        ((0.0, 0.0), None),
    ]
    df = spark.createDataFrame(pairs, f"a {point_type}, b {point_type}")
    distances = [row[0] for row in df.select(geo.great_circle_km("a", "b")).collect()]
    assert distances == [pytest.approx(20015.087), pytest.approx(111.19493), None]
