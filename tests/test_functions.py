"""Tests for number, date and text parsing. Malformed inputs are synthetic."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapeloom.functions import clock, numbers, text
from tapeloom.functions.checks import first_failed_check
from tests.support.odd_tables import INVALID_NUMBERS
from tests.support.running import changed_settings
from tests.support.tables import IDEOGRAPHIC_SPACE


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Yield a helper that checks a column function against an {input text: expected} mapping."""

    def assert_cases(column_fn, cases):
        df = spark.createDataFrame(pa.table({"text": list(cases)}))
        assert dict(df.select("text", column_fn(F.col("text"))).collect()) == cases

    with changed_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def with_timestamp_casts(column_fn):
    return lambda column: column_fn(column.cast("timestamp_ntz")).cast("string")


def test_trim_removes_only_leading_and_trailing_unicode_whitespace(check):
    zero_width_space = "\N{ZERO WIDTH SPACE}"
    check(
        text.trim,
        {
            f" \t{IDEOGRAPHIC_SPACE}臺 股\xa0\r\n": "臺 股",
            IDEOGRAPHIC_SPACE: "",
            zero_width_space: zero_width_space,
            None: None,
        },
    )


def test_removes_parenthesized_text_and_preceding_whitespace(check):
    check(
        text.without_brackets,
        {
            "7,310 (6,579)": "7,310",
            f"45.1%{IDEOGRAPHIC_SPACE}(1) x (2)": "45.1% x",
            "a (b (c) d)": "a d)",
            "(1)": "",
            "1 (2": "1 (2",
            "1（2）": "1（2）",
            None: None,
        },
    )


def test_parses_numbers(check):
    valid_cases = {
        " +12.50 ": 12.5,
        "-0.5": -0.5,
        "007": 7.0,
        "9" * 15: 1e15 - 1,
        "1\n": 1.0,
    }
    check(
        numbers.to_number,
        valid_cases | dict.fromkeys([*INVALID_NUMBERS, "Infinity", "1d", "1,0", None]),
    )


def test_parses_integers_and_integer_parts(check):
    check(numbers.to_whole_number, {"-12": -12, "12.0": None, "9" * 15: 10**15 - 1})
    check(numbers.to_whole_part, {"-12.9": -12, "0." + "9" * 50: 0, "12.": None})
    check(
        numbers.to_lots,
        {"2 ": 2, "9" * 9: 10**9 - 1, "1" * 10: None, "+2": None, "2.0": None},
    )


def test_rounds_half_up_to_two_decimals_without_scientific_notation(check):
    check(
        lambda column: numbers.parse_rounded_decimal(column).cast("string"),
        {
            "1.005": "1.01",
            "-1.005": "-1.01",
            "23500": "23500.00",
            "12345678.9": "12345678.90",
            "999999999999999.99": "999999999999999.99",
            "999999999999999.995": "1000000000000000.00",
            "1.004" + "9" * 60: "1.00",
        },
    )


def test_nan_and_infinity_are_not_positive(check):
    check(
        lambda column: numbers.is_positive(column.cast("double")),
        {"0.1": True, "0": False, "NaN": False, "Infinity": False, None: None},
    )


def test_parses_roc_calendar_dates(check):
    valid_cases = {" 113/8/30": dt.date(2024, 8, 30), "99/12/31": dt.date(2010, 12, 31)}
    invalid_dates = [
        "113/2/30",
        "113/13/1",
        "113-8-30",
        "113/8",
        "113/8/30/1",
        "9000/1/1",
        "9" * 12,
        None,
    ]
    check(clock.local_era_date, valid_cases | dict.fromkeys(invalid_dates))


def test_parses_compact_dates(check):
    invalid_cases = dict.fromkeys(
        ["20230229", "00000101", "2024229", "2024/02/29", None]
    )
    check(clock.compact_date, {"20240229": dt.date(2024, 2, 29)} | invalid_cases)


def test_tape_times_are_zero_padded_and_range_checked(check):
    valid_cases = {"1": "2024-03-10 00:00:01", " 23000": "2024-03-10 02:30:00"}
    invalid_cases = dict.fromkeys(
        ["240000", "235960", "6000", "0845000", "-1", "", None]
    )
    check(
        lambda column: clock.parse_tape_timestamp(F.lit("20240310"), column).cast(
            "string"
        ),
        valid_cases | invalid_cases,
    )


def test_timestamps_in_session_timezone_dst_gap_are_not_shifted(check):
    dst_gap_time = "2024-03-10 02:30:15"
    check(
        with_timestamp_casts(clock.interval_start),
        {dst_gap_time: "2024-03-10 02:30:00"},
    )
    check(with_timestamp_casts(clock.time_text), {dst_gap_time: "02:30:15"})


def test_interval_includes_start_and_excludes_end(check):
    check(
        with_timestamp_casts(lambda timestamp: clock.interval_end(timestamp, 15)),
        {
            "2024-10-22 15:00:00": "2024-10-22 15:15:00",
            "2024-10-22 23:59:59": "2024-10-23 00:00:00",
            "1969-12-31 23:20:00": "1969-12-31 23:30:00",
        },
    )


def test_time_range_can_cross_midnight(check):
    cases = {
        "15:00:00": "true",
        "05:00:00": "true",
        "05:00:01": "false",
        "14:59:59": "false",
    }
    check(
        with_timestamp_casts(
            lambda timestamp: clock.is_time_between(timestamp, dt.time(15), dt.time(5))
        ),
        {f"2024-10-22 {time}": expected for time, expected in cases.items()},
    )


def test_first_false_or_null_check_is_reported(check):
    check(
        lambda column: first_failed_check(
            blank=column != "", long=F.length(column) < 2
        ),
        {None: "blank", "": "blank", "ab": "long", "a": None},
    )


@pytest.mark.parametrize(
    "day", ["2024/1/02", "2024-01-02", "20240102", dt.date(2024, 1, 2)]
)
def test_parse_day_accepts_supported_formats(day):
    assert clock.parse_day(day) == dt.date(2024, 1, 2)
