"""Tests for exact timestamp and price arithmetic."""

from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import frame
from tickloom.functions.clock import (
    EPOCH,
    HALF_HOUR,
    MICROSECOND,
    floor_time,
    micros,
    bucket_minute_of_day,
)
from tickloom.functions.prices import (
    mean_price,
    midpoint,
    price_from_units,
    price_units,
)
from tickloom.functions.regression import fit_linear_regression

MAX_PRICE = Decimal("999999999999.999999")
PRICES = st.decimals(-MAX_PRICE, MAX_PRICE, places=6)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.datetimes(datetime(1700, 1, 1), datetime(2200, 1, 1)), min_size=20))
@example(
    [datetime(2024, 3, 10, 2, 30), datetime(2024, 11, 3, 1, 30), EPOCH - MICROSECOND]
)
def test_timestamp_arithmetic_ignores_session_time_zone(shared_session, timestamps):
    df = frame(
        [{"moment": timestamp} for timestamp in timestamps], "moment timestamp_ntz"
    )
    result_df = df.select(
        "moment",
        micros("moment"),
        floor_time("moment", HALF_HOUR),
        bucket_minute_of_day("moment", HALF_HOUR),
    )
    for timestamp, epoch_micros, bucket_start, minute_of_day in result_df.collect():
        assert timedelta(microseconds=epoch_micros) == timestamp - EPOCH
        assert bucket_start == timestamp - (timestamp - EPOCH) % HALF_HOUR
        assert minute_of_day == bucket_start.hour * 60 + bucket_start.minute


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(PRICES, st.integers(1, 10**11)), min_size=20))
@example(
    [
        (Decimal("0.000001"), 20_000),
        (Decimal("-0.000001"), 20_000),
        (Decimal("1"), 20_000_000_001),
    ]
)
def test_mean_price_rounds_once_and_half_away_from_zero(shared_session, cases):
    df = frame(
        [{"total": total, "n": count} for total, count in cases],
        "total decimal(28,6), n long",
    )
    for total, count, mean in df.select(
        "*", mean_price(col("total"), col("n"))
    ).collect():
        scaled_abs_mean = int(abs(Fraction(total)) / count * 10**10 + Fraction(1, 2))
        assert Fraction(mean) == Fraction(
            scaled_abs_mean if total >= 0 else -scaled_abs_mean, 10**10
        )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(PRICES, PRICES), min_size=20))
@example([(MAX_PRICE, MAX_PRICE), (Decimal("0.000001"), Decimal(0))])
def test_midpoint_and_unit_conversion_preserve_precision(shared_session, pairs):
    df = frame(
        [{"low": low, "high": high} for low, high in pairs],
        "low decimal(18,6), high decimal(18,6)",
    )
    result_df = df.select(
        "*", midpoint(df.low, df.high), price_from_units(price_units(df.low))
    )
    assert all(
        (mid_price * 2, round_tripped) == (low + high, low)
        for low, high, mid_price, round_tripped in result_df.collect()
    )


def test_regression_statistics_are_null_when_undefined_for_constant_input(spark):
    groups = {
        "line": [(1, 3), (2, 5), (4, 9)],
        "flat": [(1, 0.1), (2, 0.1)],
        "upright": [(0.1, 1), (0.1, 2), (0.1, 4)],
    }
    points = [
        {"name": name, "x": x, "y": y}
        for name, pairs in groups.items()
        for x, y in pairs
    ]
    fits_df = (
        frame(points, "name string, x double, y double")
        .groupBy("name")
        .agg(*fit_linear_regression("y", "x"))
    )
    assert {name: fit for name, *fit in fits_df.collect()} == {
        "line": pytest.approx([2.0, 1.0, 1.0]),
        "flat": [0.0, 0.1, None],
        "upright": [None, None, None],
    }
