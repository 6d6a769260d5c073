"""Tests for scalar SQL expressions on edge-case and malformed input."""

from datetime import date, datetime
from math import inf, nan

import pytest

from fieldseries.functions import numbers, times, units
from fieldseries.sources.tables import create_small_dataframe


def evaluate(spark, expression: str, values, data_type: str) -> list:
    df = create_small_dataframe(spark, [(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_coerce_numeric_accepts_only_finite_decimals(spark):
    valid = {"1": 1.0, " -2.5 ": -2.5, "+.5": 0.5, "7.": 7.0, "1E-2": 0.01}
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "12,5",
        "1d",
        "0x1p3",
        "1e999",
        "1\n",
        "\t1",
        "1 2",
        "٣",
    ]
    assert evaluate(
        spark, numbers.coerce_numeric("v"), [*valid, *invalid], "string"
    ) == [*valid.values(), *[None] * len(invalid)]


def test_non_finite_and_sentinel_values_become_null(spark):
    expression = numbers.null_sentinels(numbers.finite_or_null("v"))
    assert evaluate(
        spark, expression, [1.0, nan, inf, -inf, None, -9999.0], "double"
    ) == [1.0, *[None] * 5]


def test_floor_division_rounds_negative_values_down(spark):
    assert evaluate(spark, numbers.floor_div("v", 5), [-6, -5, -1, 0, 4, 5], "int") == [
        -2,
        -1,
        -1,
        0,
        0,
        1,
    ]


def test_parse_compact_time_accepts_only_valid_timestamps(spark):
    # The second timestamp falls in a daylight saving gap in the session time zone.
    valid = {
        "202002292359": datetime(2020, 2, 29, 23, 59),
        "201909290230": datetime(2019, 9, 29, 2, 30),
    }
    invalid = [
        "201902290000",
        "201901012400",
        "201901010060",
        "20190101000",
        "201901010000 ",
        "000001010000",
        "2019",
        None,
    ]
    parsed = evaluate(
        spark, times.parse_compact_time("v"), [*valid, *invalid], "string"
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_dates_are_parsed_day_first(spark):
    date_strings = [
        "3/4/2018",
        "03/04/2018",
        "31/02/2018",
        "2018-04-03",
        "3/4/18",
        "3/4/2018 ",
        "003/4/2018",
        None,
    ]
    assert (
        evaluate(spark, times.parse_day_first_date("v"), date_strings, "string")
        == [date(2018, 4, 3)] * 2 + [None] * 6
    )


def test_epoch_ms_to_date_returns_utc_date(spark):
    dates = evaluate(
        spark, times.epoch_ms_to_date("v"), [-1, 0, 86_399_999, 86_400_000], "bigint"
    )
    assert dates == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
    ]


@pytest.mark.parametrize(
    ("convert", "value", "expected"),
    [
        (units.thermal_counts_to_celsius, 15000.0, 26.85),
        (units.kelvin_to_celsius, 293.15, 20),
        (units.metres_to_mm, 0.004, 4),
        (units.fraction_to_percent, 0.25, 25),
    ],
)
def test_unit_conversions(spark, convert, value, expected):
    assert evaluate(spark, convert("v"), [value], "double") == [pytest.approx(expected)]


def test_ndvi_is_null_for_zero_sum_or_missing_band(spark):
    bands = [[3000.0, 1000.0], [0.0, 0.0], [None, 1.0], [nan, 1.0], [inf, 1.0]]
    assert evaluate(spark, units.ndvi("v[0]", "v[1]"), bands, "array<double>") == [
        0.5,
        None,
        None,
        None,
        None,
    ]
