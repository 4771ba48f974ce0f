"""Helpers for trimming whitespace, removing annotations and normalizing spelling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.functions import ColumnOrName, as_column

# Characters with the Unicode White_Space property.
WHITESPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        *(0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` strips only ASCII spaces."""
    return F.btrim(F.trim(text), F.lit(WHITESPACE))


def _full_match_pattern(pattern: str) -> str:
    return rf"^{_WHITESPACE_PATTERN}{pattern}{_WHITESPACE_PATTERN}\z"


def matches_trimmed(text: ColumnOrName, pattern: str) -> Column:
    """Return whether ``pattern`` fully matches the trimmed text."""
    return as_column(text).rlike(_full_match_pattern(pattern))


def extract_trimmed(text: ColumnOrName, pattern: str) -> Column:
    """Return the first capture group if ``pattern`` fully matches the trimmed text, else null."""
    return F.nullif(F.regexp_extract(text, _full_match_pattern(pattern), 1), F.lit(""))


def without_commas(text: ColumnOrName) -> Column:
    """Strip thousands separators by removing all ASCII commas."""
    return F.replace(text, F.lit(","))


def without_brackets(text: ColumnOrName) -> Column:
    """Remove all ASCII parenthesized substrings and the whitespace preceding them."""
    return F.regexp_replace(text, rf"{_WHITESPACE_PATTERN}\([^)]*\)", "")


def normalize_spelling(text: ColumnOrName) -> Column:
    """Replace the common variant 台 with the formal 臺, since product names use both."""
    return F.replace(text, F.lit("台"), F.lit("臺"))
