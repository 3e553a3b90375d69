"""Tests for parsing raw strings. The malformed values are synthetic."""

import math
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from slotcast.frames import select
from slotcast.functions import parsing, times
from slotcast.functions.measures import round_half_even, round_to_significant_bits
from slotcast.functions.sql import literal
from tests.support import parse_timestamp, table


def evaluate_expression(spark, expression, values, data_type="string"):
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return dict(select(df, "value", result=expression("value")).collect())


def test_parse_call_time(spark):
    expected = {
        "7/3/23 9:05 AM": parse_timestamp("2023-07-03 09:05"),
        "07/03/23  09:5\tpm": parse_timestamp("2023-07-03 21:05"),
        "1/1/69 12:00 AM": parse_timestamp("1969-01-01 00:00"),
        "12/31/68 12:59 Pm": parse_timestamp("2068-12-31 12:59"),
        "2/29/00 1:00 AM": parse_timestamp("2000-02-29 01:00"),
        "3/12/23 2:30 AM": parse_timestamp("2023-03-12 02:30"),
    }
    rejected = [
        "2/30/23 9:00 AM",
        "13/1/23 9:00 AM",
        "0/1/23 9:00 AM",
        "7/3/23 0:05 AM",
        "",
        None,
    ]
    rejected += [
        "7/3/23 13:05 PM",
        "7/3/23 9:60 AM",
        "7/3/2023 9:05 AM",
        "7/3/23 9:05AM",
    ]
    rejected += [
        " 7/3/23 9:05 AM",
        "7/3/23 9:05 AM\n",
        "７/3/23 9:05 AM",
        "7/3/23\u00a09:05 AM",
    ]
    expected |= dict.fromkeys(rejected)
    assert evaluate_expression(spark, parsing.parse_call_time, expected) == expected


_TIME_FIELD_STRATEGY = st.builds(
    "{1:0{0}}".format, st.integers(1, 2), st.integers(0, 32)
)
_CALL_TIME_STRATEGY = st.builds(
    "{}/{}/{:02} {}:{} {}".format,
    _TIME_FIELD_STRATEGY,
    _TIME_FIELD_STRATEGY,
    st.integers(0, 99),
    _TIME_FIELD_STRATEGY,
    st.integers(0, 61),
    st.sampled_from(["AM", "PM", "am", "pM"]),
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_CALL_TIME_STRATEGY, min_size=200, max_size=200))
def test_parse_call_time_matches_strptime(spark, texts):
    def try_strptime(text):
        try:
            return datetime.strptime(text, "%m/%d/%y %I:%M %p")
        except ValueError:
            return None

    assert evaluate_expression(spark, parsing.parse_call_time, texts) == {
        text: try_strptime(text) for text in texts
    }


def test_parse_decimal(spark):
    expected = {
        "4": 4.0,
        " 3.5\t": 3.5,
        "+2.": 2.0,
        "-.75": -0.75,
        "2.5E-1": 0.25,
        "007": 7.0,
    }
    rejected = [
        "NaN",
        "inf",
        "1e999",
        "1d",
        "2f",
        "0x1A",
        "3,5",
        "1_0",
        "３",
        ".",
        "1e",
        "",
        None,
    ]
    expected |= dict.fromkeys(rejected)
    assert evaluate_expression(spark, parsing.parse_decimal, expected) == expected


def test_parse_stored_time(spark):
    expected = {"2023-03-12 02:30:59": parse_timestamp("2023-03-12 02:30:59")}
    rejected = [
        "2023-06-31 10:00:00",
        "0000-01-01 10:00:00",
        "2023-06-07 24:00:00",
        "2023-06-07",
    ]
    rejected += ["2023-06-07 10:00:60", "2023-6-7 10:00:00", "2023-06-07 10:00:00Z"]
    expected |= dict.fromkeys(rejected)
    assert evaluate_expression(spark, parsing.parse_stored_time, expected) == expected


def test_next_bucket_start_skips_closed_hours(spark):
    expected = {
        parse_timestamp("2023-07-17 03:00"): parse_timestamp("2023-07-17 08:00"),
        parse_timestamp("2023-07-17 08:00"): parse_timestamp("2023-07-17 12:00"),
        parse_timestamp("2023-07-17 15:59"): parse_timestamp("2023-07-17 16:00"),
        parse_timestamp("2023-07-31 16:00"): parse_timestamp("2023-08-01 08:00"),
    }
    actual = evaluate_expression(
        spark, lambda t: times.next_bucket_start(t, 240), expected, "timestamp_ntz"
    )
    assert actual == expected


def test_round_half_even(spark):
    expected = {0.125: 0.12, 0.375: 0.38, 1.004: 1.0, float("inf"): None}
    assert evaluate_expression(spark, round_half_even, expected, "double") == expected


def test_literals_round_trip_through_sql(spark):
    values = [
        "it's a \\ test",
        -0.1,
        1e300,
        7,
        None,
        parse_timestamp("2023-03-12 02:30"),
        datetime.max.date(),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_round_to_significant_bits_returns_nearest_value(spark):
    values = [math.sin(n) * 10.0 ** (n % 41 - 20) for n in range(500)]
    decomposed = zip(values, map(math.frexp, values))
    expected = {
        value: math.ldexp(round(m * 2**12), e - 12) for value, (m, e) in decomposed
    }
    expected |= {4095.0: 4095.0, 8193.0: 8192.0, -1.7e308: -1.7e308, None: None}
    assert (
        evaluate_expression(
            spark, lambda v: round_to_significant_bits(v, 12), expected, "double"
        )
        == expected
    )
