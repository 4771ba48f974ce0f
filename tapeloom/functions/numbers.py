"""Helpers for parsing, validating and casting numbers.

A valid number has an optional sign, 1 to 15 ASCII digits and an optional fractional part. A plain
cast would also accept ``NaN``, ``Infinity`` and exponents, which could corrupt max aggregations.
"""

from pyspark.sql import Column

from tapeloom.functions import ColumnOrName, as_column
from tapeloom.functions.text import matches_trimmed, extract_trimmed

_INTEGER_PATTERN = "[+-]?[0-9]{1,15}"
_FRACTION_PATTERN = r"(?:\.[0-9]+)?"


def extract_numeric_string(text: ColumnOrName) -> Column:
    """Return the trimmed text if it is a valid number, otherwise null."""
    return extract_trimmed(text, f"({_INTEGER_PATTERN}{_FRACTION_PATTERN})")


def is_number(text: ColumnOrName) -> Column:
    """Return whether the trimmed text is a valid number, or null for null input."""
    return matches_trimmed(text, _INTEGER_PATTERN + _FRACTION_PATTERN)


def is_integer(text: ColumnOrName) -> Column:
    """Return whether the trimmed text is a valid integer, or null for null input."""
    return matches_trimmed(text, _INTEGER_PATTERN)


def to_number(text: ColumnOrName) -> Column:
    """Parse a numeric string as a double."""
    return extract_numeric_string(text).cast("double")


def to_whole_number(text: ColumnOrName) -> Column:
    """Parse a numeric string as a bigint; return null if it has a fractional part."""
    return extract_trimmed(text, f"({_INTEGER_PATTERN})").cast("bigint")


def to_whole_part(text: ColumnOrName) -> Column:
    """Parse a numeric string as a bigint, truncating toward zero."""
    return extract_trimmed(text, f"({_INTEGER_PATTERN}){_FRACTION_PATTERN}").cast(
        "bigint"
    )


def to_lots(text: ColumnOrName) -> Column:
    """Parse a traded quantity, which must be an unsigned integer of 1 to 9 digits."""
    return extract_trimmed(text, "([0-9]{1,9})").cast("bigint")


def parse_rounded_decimal(number: ColumnOrName) -> Column:
    """Parse a numeric string to two decimal places with a single half-up rounding."""
    return as_column(number).cast("decimal(18,2)")


def is_positive(number: ColumnOrName) -> Column:
    """Return whether a double is finite and positive. NaN fails: Spark orders it above infinity."""
    number = as_column(number)
    return (number > 0) & (number < float("inf"))


def widen_to_decimal(number: ColumnOrName) -> Column:
    """Cast a bigint to decimal so that subtracting stored values cannot overflow."""
    return as_column(number).cast("decimal(20,0)")
