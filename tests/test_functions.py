"""Tests for column expressions, using synthetic values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros

from skylag.functions.delimited import payload_text, tokens
from skylag.functions.parsing import parse_clock, parse_date, parse_delay
from skylag.functions.text import format_departure, mean_text
from skylag.functions.times import (
    to_timestamp_ntz,
    interval_start,
    utc_ntz_to_instant,
    instant_to_utc_ntz,
)
from skylag.session import overridden
from skylag.sinks.stores import ranking_scope
from tests.made_up import create_df

# This local time does not exist in the session time zone because of the DST transition.
DST_GAP_TIME = datetime(2008, 3, 9, 2, 30)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Provide a function that asserts an expression maps each key of `cases` to its value."""

    def assert_expression(expression, cases, data_type="string"):
        input_df = create_df(spark, [(value,) for value in cases], f"value {data_type}")
        with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
            assert (
                dict(input_df.select("value", expression(F.col("value"))).collect())
                == cases
            )

    return assert_expression


def test_parse_delay(check):
    cases = {"7": 7.0, "-3": -3.0, "+4": 4.0, "12.00": 12.0, " 5 ": 5.0, "007.25": 7.25}
    invalid = [
        None,
        "",
        " ",
        "NA",
        "NaN",
        "Infinity",
        "12min",
        "1e3",
        "5d",
        ".5",
        "5.",
        "5\n",
    ]
    cases |= {"0" * 400 + "7": 7.0, "9" * 400: None}
    check(
        parse_delay, cases | dict.fromkeys([*invalid, "\t5", "--5", "1 2", "−3", "٣"])
    )


def test_parse_date(check):
    valid = {"2008-02-29": date(2008, 2, 29), "1582-10-10": date(1582, 10, 10)}
    invalid = [
        None,
        "",
        "2007-02-29",
        "2008-13-01",
        "04/03/2008",
        "20080403",
        "2008-4-3",
    ]
    padded = [" 2008-04-03", "2008-04-03\n", "2008-04-03T00", "0000-01-01"]
    check(parse_date, valid | dict.fromkeys(invalid + padded))


def test_parse_clock_with_and_without_leading_zeros(check):
    cases = {}
    for hhmm in range(10000):
        hour, minute = divmod(hhmm, 100)
        minute_of_day = hour * 60 + minute if hour < 24 and minute < 60 else None
        cases |= {str(hhmm).zfill(width): minute_of_day for width in range(1, 5)}
    check(parse_clock, cases)


def test_parse_clock_edge_cases(check):
    valid = {" 905 ": 545, "123400": 754, "1234pm": 754}
    check(
        parse_clock,
        valid | dict.fromkeys([None, "", " ", "NA", "9:05", "-5", "+5", "905\n"]),
    )


def test_payload_tokenization(check):
    cases = {
        b"a,,b,,": ["a", "", "b"],
        b",a": ["", "a"],
        b"": [""],
        b",,,": [],
        b"a, ": ["a", " "],
        b"a,\n": ["a", "\n"],
        b"\xff,b,": ["\ufffd", "b"],
    }
    check(tokens, cases, "binary")


def test_invalid_utf8_decodes_to_replacement_characters(check):
    payloads = [
        b"caf\xc3",
        b"\xe2\x82,",
        b"\xf0\x9f\x98",
        b"\xc0\xaf",
        b"\x80a",
        b"\xed\xa0\x80",
    ]
    check(
        payload_text, {raw: raw.decode(errors="replace") for raw in payloads}, "binary"
    )


def test_mean_text_preserves_precision_without_scientific_notation(check):
    cases = {
        None: "None",
        -3.0: "-3.0",
        1 / 3: repr(1 / 3),
        1e7: "10000000.0",
        1e-5: "0.00001",
    }
    check(mean_text, cases, "double")


def test_departure_times_ignore_session_time_zone(check):
    day = DST_GAP_TIME.date()
    minute_of_day = lit(150)
    check(
        lambda col: to_timestamp_ntz(col, minute_of_day),
        {day: DST_GAP_TIME, None: None},
        "date",
    )
    check(
        lambda col: format_departure(col, minute_of_day),
        {day: "02:30 09/03/2008"},
        "date",
    )


def test_interval_start_floors_to_interval_boundary(check):
    cases = {
        DST_GAP_TIME.replace(second=1, microsecond=999999): DST_GAP_TIME,
        DST_GAP_TIME.replace(second=2): DST_GAP_TIME.replace(second=2),
        datetime(1969, 12, 31, 23, 59, 59, 5): datetime(1969, 12, 31, 23, 59, 58),
    }
    check(lambda col: interval_start(col, 2), cases, "timestamp_ntz")


def test_instant_conversions_use_utc(check):
    timestamp = datetime(1970, 1, 1, 0, 0, 1, 5)
    check(
        lambda col: unix_micros(utc_ntz_to_instant(col)),
        {timestamp: 1_000_005},
        "timestamp_ntz",
    )
    round_trip_cases = {DST_GAP_TIME: DST_GAP_TIME}
    check(
        lambda col: instant_to_utc_ntz(utc_ntz_to_instant(col)),
        round_trip_cases,
        "timestamp_ntz",
    )


def test_ranking_scope_extracts_key_prefix(check):
    check(
        ranking_scope, {"BOS-ATL-Q0": "BOS-ATL", "BOS-": "BOS", "-Q0": "", "BOS": None}
    )
