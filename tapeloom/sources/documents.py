"""Strict parsing of JSON responses, entirely in the JVM.

An **envelope** is the stock exchange's table format: an object whose ``data`` is a non-empty
array of rows, each an array of cells, and whose ``fields`` lists the column names.
"""

from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.sources.tables import is_answered

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ENVELOPE_SCHEMA = "fields array<string>, data array<array<string>>"
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Captures the text from the previous match to the next float outside a string, then the float.
_NEXT_FLOAT_PATTERN = rf'\G((?:[^"0-9-]++|"{_STRING_CONTENT_PATTERN}"|-?[0-9]++(?![.eE]))*+)(-?[0-9]++[.eE][0-9eE+-]++)'
# Arbitrary sentinel that distinguishes a quoted float from a regular string.
_FLOAT_MARKER = "float-5c1e0b7a93d44f26-"

# Prefix that :func:`extract_json_array_elements` adds to every key and string value.
STRING_MARKER = "_"


def single_json_value(text: Column) -> Column:
    """Return the text if it is exactly one JSON value, otherwise null.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped
    in an array: an appended element is counted only if the text does not close that array itself.
    """
    wrapped_length, extended_length = (
        F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))
        for suffix in ("]", ",0]")
    )
    return F.when((wrapped_length == 1) & (extended_length == 2), text)


def extract_json_array_elements(text: Column, *keys: str) -> Column:
    """Return the JSON text of each element of the array at path ``keys`` in a well-formed object.

    Every key and string value is prefixed with :data:`STRING_MARKER`. Spark strips the quotes from
    string elements, so without the prefix a string could be mistaken for a number or an object.
    """
    marked_json = F.regexp_replace(
        single_json_value(text),
        f'"({_STRING_CONTENT_PATTERN})"',
        f'"{STRING_MARKER}$1"',
    )
    names = [STRING_MARKER + key for key in keys]
    schema = (
        "".join(f"struct<{name}: " for name in names)
        + "array<string>"
        + ">" * len(names)
    )
    return reduce(
        getitem, names, F.from_json(marked_json, schema, _STRICT_JSON_OPTIONS)
    )


def with_envelope(payloads_df: DataFrame) -> DataFrame:
    """Add ``fields`` and ``data`` columns; ``data`` is null unless the response is an envelope."""
    body = single_json_value(F.when(is_answered(), F.col("body")))
    # Quote and mark floats to preserve their digits: Spark would reformat them as 1.23456789E7.
    quoted_json = F.regexp_replace(body, _NEXT_FLOAT_PATTERN, f'$1"{_FLOAT_MARKER}$2"')
    rows = F.col("envelope.data")
    is_table = (F.size(rows) > 0) & F.forall(rows, lambda row: row.isNotNull())
    envelope_cols = {
        "fields": _strip_float_markers(F.col("envelope.fields")),
        "data": F.when(is_table, F.transform(rows, _strip_float_markers)),
    }
    parsed_df = payloads_df.withColumn(
        "envelope", F.from_json(quoted_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    return parsed_df.withColumns(envelope_cols).drop("envelope")


def _strip_float_markers(cells: Column) -> Column:
    def strip_marker(cell: Column) -> Column:
        stripped = F.regexp_replace(cell, f'"?{_FLOAT_MARKER}([^"]*)"?', "$1")
        return F.when(cell.contains(_FLOAT_MARKER), stripped).otherwise(cell)

    return F.transform(cells, strip_marker)


def max_row_width() -> Column:
    """Return the number of cells in the envelope's widest row."""
    return F.array_max(F.transform("data", lambda row: F.size(row)))


def is_rectangular() -> Column:
    """Return whether every row of the envelope has exactly one cell per field."""
    return F.forall("data", lambda row: F.size(row) == F.array_size("fields"))
