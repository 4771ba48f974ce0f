"""Option volatility index feed: monthly Big5 text files delimited by one or more tabs.

A header and a separator line precede the data. Any invalid date rejects the file; an invalid value
becomes null.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tapeloom.feeds.feed import Feed
from tapeloom.functions.checks import first_failed_check
from tapeloom.functions.clock import compact_date
from tapeloom.functions.numbers import to_number
from tapeloom.functions.text import trim
from tapeloom.sources.bodies import read_each
from tapeloom.sources.tables import is_answered

# Column headers for the trading date and the index value.
DATE_HEADER = "交易日期"
VALUE_HEADER = "臺指選擇權波動率指數"

_LINES_BEFORE_DATA = 2


def _decode_big5(bodies: pa.Array) -> pa.Array:
    """Decode Big5 in Python to avoid depending on the legacy config Spark requires for it."""
    return read_each(
        lambda body: body and body.decode("big5", "replace"), bodies, pa.string()
    )


def _split_cells(line: Column) -> Column:
    return F.split(line, "\t+")


def _get_cell(cells: Column, name: str) -> Column:
    return F.get(cells, (F.array_position("header", name) - 1).cast("int"))


def _parse_record(cells: Column) -> Column:
    return F.struct(
        compact_date(_get_cell(cells, DATE_HEADER)).alias("trade_day"),
        _get_cell(cells, VALUE_HEADER).alias("value"),
    )


def _validate(files: DataFrame) -> DataFrame:
    data_lines = F.filter(
        "lines", lambda line, index: (index >= _LINES_BEFORE_DATA) & (line != "")
    )
    reason = first_failed_check(
        unanswered=is_answered(),
        bad_header=F.array_contains("header", DATE_HEADER)
        & F.array_contains("header", VALUE_HEADER),
        bad_date=F.forall("records.trade_day", F.isnotnull),
    )
    return (
        files.withColumn("text", F.arrow_udf(_decode_big5, StringType())("body"))
        .withColumn("lines", F.transform(F.split("text", "\n"), trim))
        .withColumn("header", _split_cells(F.get("lines", 0)))
        .withColumn(
            "records", F.transform(F.transform(data_lines, _split_cells), _parse_record)
        )
        .withColumn("reason", reason)
    )


def _convert(records: DataFrame) -> DataFrame:
    return records.select(
        "payload_id",
        "row_no",
        "market_id",
        "record.trade_day",
        to_number("record.value").alias("vix"),
    )


VOLATILITY_INDEX = Feed(
    "vix",
    "vix_payloads",
    _validate,
    _convert,
    source_names={"trade_day": DATE_HEADER, "vix": VALUE_HEADER},
    shares_table=False,
)
