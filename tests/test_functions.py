"""Test parsing, date and money expressions. All malformed inputs are synthetic."""

import math
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain_python
from tests.support import collect_sorted_rows, tuples_to_df
from tillmark.functions import dates, money, parsing


def apply_to_values(spark, column_fn, values, data_type):
    """Apply `column_fn` to the values and return a dict mapping each input to its result."""
    df = tuples_to_df(spark, [(value,) for value in values], f"x {data_type}")
    return dict(collect_sorted_rows(df.select("x", column_fn("x").alias("y"))))


def test_to_number_parses_only_decimal_strings(spark):
    valid_cases = {
        "2.55": 2.55,
        ".85": 0.85,
        "1e1": 10.0,
        "+3": 3.0,
        " \t7\n": 7.0,
        "-0.5": -0.5,
    }
    invalid_inputs = [
        None,
        "",
        "2,5",
        "5d",
        "5f",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "1_0",
        "٣",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert apply_to_values(spark, parsing.to_number, expected, "STRING") == expected


def test_to_integer_rounds_half_away_from_zero_within_int32_range(spark):
    expected = {
        "007": 7,
        "6.5": 7,
        "-0.5": -1,
        "0.49999999999999994": 0,
        "1e3": 1000,
        "2147483647.4": 2**31 - 1,
        "2147483647.5": None,
        "-2147483648": -(2**31),
        "3000000000": None,
    }
    assert apply_to_values(spark, parsing.to_integer, expected, "STRING") == expected


def test_parser_fast_paths_match_python_reference_on_short_strings(spark):
    inputs = [
        "".join(chars)
        for n in range(1, 6)
        for chars in product("05.-edxp \x01", repeat=n)
    ]
    numbers = apply_to_values(spark, parsing.to_number, inputs, "STRING")
    assert numbers == {text: plain_python.number(text) for text in inputs}
    integers = apply_to_values(spark, parsing.to_integer, inputs, "STRING")
    assert integers == {text: plain_python.parse_integer(text) for text in inputs}


def test_serial_to_timestamp_supports_years_1_to_9999(spark):
    expected = {
        -693593.5: None,
        -693593.0: datetime(1, 1, 1),
        -0.25: datetime(1899, 12, 29, 18),
        # This timestamp falls in a DST gap in the session time zone.
        45361.09375: datetime(2024, 3, 10, 2, 15),
        2958465.5: datetime(9999, 12, 31, 12),
        2958466.0: None,
    }
    assert (
        apply_to_values(spark, parsing.serial_to_timestamp, expected, "DOUBLE")
        == expected
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(serials=st.lists(st.floats(30_000, 60_000), min_size=50, max_size=200))
def test_serial_to_timestamp_rounds_to_nearest_microsecond(spark, serials):
    for serial, timestamp in apply_to_values(
        spark, parsing.serial_to_timestamp, serials, "DOUBLE"
    ).items():
        micros = (timestamp - datetime(1899, 12, 30)) // timedelta(microseconds=1)
        assert abs(micros - Fraction(serial) * 86_400_000_000) <= 0.5001


def test_date_differences_count_calendar_boundaries(spark):
    timestamps = [(datetime(2023, 12, 31, 23, 59), datetime(2024, 1, 1, 0, 1))]
    actual_df = tuples_to_df(
        spark, timestamps, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ"
    ).select(
        dates.days_between("a", "b"),
        dates.calendar_months_between("a", "b"),
        dates.truncate_to_month("a"),
    )
    assert collect_sorted_rows(actual_df) == [(1, 1, date(2023, 12, 1))]


def test_rounding_uses_binary_value_not_decimal_representation(spark):
    expected = {1.005: 1.0, 0.125: 0.13, -0.125: -0.13, 2.0: 2.0}
    assert (
        apply_to_values(spark, money.round_half_away_from_zero, expected, "DOUBLE")
        == expected
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(micros=st.lists(st.integers(-(10**14), 10**14), min_size=1, max_size=100))
def test_direct_sum_and_merged_subtotals_are_exact(spark, micros):
    amounts = [(i % 3, value / 10**6) for i, value in enumerate(micros)]
    df = tuples_to_df(spark, amounts, "part INT, x DOUBLE")
    subtotals_df = df.groupBy("part").agg(money.sum_to_subtotal("x").alias("subtotal"))
    expected = [(sum(micros) / 10**6,)]
    assert collect_sorted_rows(df.select(money.exact_sum("x"))) == expected
    assert (
        collect_sorted_rows(
            subtotals_df.select(money.merge_subtotals_to_double("subtotal"))
        )
        == expected
    )


def test_exact_sum_handles_out_of_range_amounts(spark):
    df = tuples_to_df(
        spark, [(1, 1e40), (1, 0.5), (2, math.inf), (2, 0.5)], "part INT, x DOUBLE"
    )
    assert collect_sorted_rows(df.groupBy("part").agg(money.exact_sum("x"))) == [
        (1, 1e40),
        (2, math.inf),
    ]
