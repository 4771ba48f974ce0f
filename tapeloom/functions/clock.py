"""Helpers for dates and exchange wall-clock times.

Times are ``timestamp_ntz``. Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp`` convert
these through the session time zone, which shifts values that fall in a daylight-saving gap, so
these helpers use interval arithmetic instead.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.functions import ColumnOrName, as_column
from tapeloom.functions.text import extract_trimmed

# Year 1 of the Minguo calendar is 1912.
LOCAL_ERA_OFFSET = 1911

# First and last second of the exchange's day session.
DAY_SESSION = (dt.time(8, 45), dt.time(13, 45))

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Reject year 0, which Spark accepts, and second 60, which it rolls over to the next minute.
_DATE_PATTERN = "(?!0000)([0-9]{8})"
_TIME_PATTERN = "([0-9]{1,6})(?<!60)"
_LOCAL_ERA_DATE_PATTERN = "(0*[0-9]{1,4}/0*[0-9]{1,2}/0*[0-9]{1,2})"

Day = dt.date | str


def parse_day(day: Day) -> dt.date:
    """Parse a job argument given as ``yyyy/MM/dd``, ``yyyy-MM-dd``, ``yyyyMMdd`` or a date."""
    if isinstance(day, dt.date):
        return day
    if "/" in day:
        return dt.datetime.strptime(day, "%Y/%m/%d").date()
    return dt.date.fromisoformat(day)


def _extract_datetime_parts(
    text: ColumnOrName, pattern: str
) -> tuple[Column, Column, Column]:
    """Split a ``yyyyMMdd`` or ``HHmmss`` string into its three integer components."""
    number = extract_trimmed(text, pattern).cast("int")
    base = F.lit(100)
    quotient = F.call_function("div", number, base)
    return (
        F.call_function("div", quotient, base),
        F.pmod(quotient, base),
        F.pmod(number, base),
    )


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date like ``make_date``, but return null for an invalid date instead of raising."""
    return F.try_make_timestamp_ntz(year, month, day, *[F.lit(0)] * 3).cast("date")


def compact_date(text: ColumnOrName) -> Column:
    """Parse a date in ``yyyyMMdd`` format."""
    return _try_make_date(*_extract_datetime_parts(text, _DATE_PATTERN))


def local_era_date(text: ColumnOrName) -> Column:
    """Parse a year/month/day date in the Minguo calendar, e.g. ``113/8/30`` as 2024-08-30."""

    def to_gregorian(parts: Column) -> Column:
        year = parts[0] + LOCAL_ERA_OFFSET
        return F.when(year <= dt.MAXYEAR, _try_make_date(year, parts[1], parts[2]))

    date_parts = F.split(extract_trimmed(text, _LOCAL_ERA_DATE_PATTERN), "/").cast(
        "array<int>"
    )
    # Bind the parts to a lambda argument so the text is parsed once rather than on every use.
    return F.transform(F.array(date_parts), to_gregorian)[0]


def parse_tape_timestamp(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Parse a tape line's timestamp from ``yyyyMMdd`` and ``HHmmss`` (leading zeros optional)."""
    return F.try_make_timestamp_ntz(
        *_extract_datetime_parts(date, _DATE_PATTERN),
        *_extract_datetime_parts(time, _TIME_PATTERN)
    )


def add_seconds(time: ColumnOrName, seconds: Column | int) -> Column:
    """Add the given number of seconds to a timestamp."""
    return as_column(time) + F.expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return epoch seconds as a double, with microsecond precision within 272 years of 1970."""
    return (as_column(time) - F.expr(_EPOCH)).cast("decimal(18,6)").cast("double")


def _seconds_into_interval(time: ColumnOrName, minutes: int) -> Column:
    return F.pmod(seconds_between(F.expr(_EPOCH), time), F.lit(60 * minutes))


def interval_start(time: ColumnOrName, minutes: int = 1) -> Column:
    """Floor ``time`` to the start of its ``minutes``-long interval, aligned to midnight."""
    return add_seconds(time, -_seconds_into_interval(time, minutes))


def interval_end(time: ColumnOrName, minutes: int = 1) -> Column:
    """Return the exclusive end of the interval containing ``time``."""
    return add_seconds(time, 60 * minutes - _seconds_into_interval(time, minutes))


def is_time_between(time: ColumnOrName, first: dt.time, last: dt.time) -> Column:
    """Return whether the time of day is in ``[first, last]``; the range may cross midnight."""
    second_of_day = _seconds_into_interval(time, 24 * 60)
    start, end = (
        3600 * bound.hour + 60 * bound.minute + bound.second for bound in (first, last)
    )
    return (
        second_of_day.between(start, end)
        if start <= end
        else (second_of_day >= start) | (second_of_day <= end)
    )


def format_date(time: ColumnOrName, separator: str = "-") -> Column:
    """Format the date as ``yyyy-MM-dd``, optionally with a different separator."""
    return F.replace(
        as_column(time).cast("date").cast("string"), F.lit("-"), F.lit(separator)
    )


def time_text(time: ColumnOrName, separator: str = ":") -> Column:
    """Format the time of day as ``HH:mm:ss``, optionally with a different separator."""
    time_part = F.substring_index(as_column(time).cast("string"), " ", -1)
    return F.replace(F.substring(time_part, 1, 8), F.lit(":"), F.lit(separator))
