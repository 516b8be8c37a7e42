"""Tests for column expression helpers."""

import math
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from skyledger.functions.clock import floor_time, timestamp_literal, utc_day
from skyledger.functions.numbers import (
    from_tenths,
    readable_size,
    round_half_even,
    to_tenths,
)
from skyledger.functions.text import strip_white_space
from skyledger.functions.weather import weather_label
from tests.support.compare import settings


def evaluate(spark, column_fn, values):
    df = spark.range(1).select(F.explode(F.lit(list(values))).alias("value"))
    return [row[0] for row in df.select(column_fn("value")).collect()]


@pytest.mark.parametrize("divisor", [7, 40, 1000])
def test_rounding_matches_exact_arithmetic(spark, divisor):
    df = spark.range(-3000, 3000).select(
        "id", round_half_even(F.col("id") / divisor, 2)
    )
    for number, rounded in df.collect():
        assert rounded == float(round(Fraction(number, divisor), 2))


def test_rounding_handles_near_ties_and_avoids_negative_zero(spark):
    values = [0.1250001, 0.1349999, -0.001]
    rounded = evaluate(spark, lambda value: round_half_even(value, 2), values)
    assert rounded == [0.13, 0.13, 0.0]
    assert math.copysign(1, rounded[-1]) == 1


def test_tenths_conversion_round_trips(spark):
    tenths = [-9999, -1, 0, 3, 2**32 - 1, 10**14 + 1]
    assert (
        evaluate(spark, lambda value: to_tenths(from_tenths(value)), tenths) == tenths
    )


def test_readable_size_uses_largest_applicable_unit(spark):
    sizes = {0: "0.00 B", 1023: "1023.00 B", 1536: "1.50 KiB", 2**30: "1.00 GiB"}
    sizes |= {5248: "5.12 KiB", 2**50: "1024.00 TiB"}
    assert evaluate(spark, readable_size, sizes) == list(sizes.values())


def test_strips_only_leading_and_trailing_whitespace(spark):
    padding = "\t \N{NO-BREAK SPACE}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\n"
    texts = [f"{padding}A{padding}B{padding}", padding, "\N{ZERO WIDTH SPACE}A"]
    assert evaluate(spark, strip_white_space, texts) == [f"A{padding}B", "", texts[2]]


def test_unknown_weather_codes_have_no_label(spark):
    labels = evaluate(spark, weather_label, [-1, 0, 10, 20, 21])
    assert labels == [None, "Normal", "Tornado", "Freezing", None]


def test_time_arithmetic_ignores_the_session_time_zone(spark):
    timestamp = datetime(2024, 12, 31, 23, 59, 59, 999_999, UTC)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        df = spark.range(1).select(
            timestamp_literal(timestamp.replace(tzinfo=None)).alias("time")
        )
        day, hour = df.select(
            utc_day("time"), floor_time("time", timedelta(hours=1))
        ).first()
    assert (day, hour) == (date(2024, 12, 31), datetime(2024, 12, 31, 23))
