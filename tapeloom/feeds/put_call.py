"""Put/call ratio feed, read from one of several series in a market sentiment document.

Each data point is an object with ``x`` (epoch milliseconds) and ``y``. Points are parsed
independently, so a malformed element is skipped without affecting the others.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.feeds.feed import Feed
from tapeloom.functions.checks import first_failed_check
from tapeloom.sources.documents import STRING_MARKER, extract_json_array_elements
from tapeloom.sources.tables import is_answered

_MILLISECONDS_PER_DAY = 86_400_000
_LAST_EPOCH_DAY = (dt.date.max - dt.date(1970, 1, 1)).days


def _validate(payloads: DataFrame) -> DataFrame:
    points = extract_json_array_elements(F.col("body"), "put_call_options", "data")
    reason = first_failed_check(
        unanswered=is_answered(), no_series=F.isnotnull("records")
    )
    return payloads.withColumn("records", points).withColumn("reason", reason)


def _convert(records: DataFrame) -> DataFrame:
    json_fields = F.json_tuple(
        "record", f"{STRING_MARKER}x", f"{STRING_MARKER}y"
    ).alias("x", "y")
    epoch_day = F.floor(F.col("x").try_cast("double") / _MILLISECONDS_PER_DAY)
    points = records.select("*", json_fields).withColumn("epoch_day", epoch_day)
    return points.filter(F.col("epoch_day").between(0, _LAST_EPOCH_DAY)).select(
        "payload_id",
        "row_no",
        "market_id",
        F.expr("string(date_from_unix_date(int(epoch_day)))").alias("ratio_date"),
        F.col("y").try_cast("double").alias("ratio"),
    )


PUT_CALL = Feed("put_call", "json_payloads", _validate, _convert, {"ratio": "y"})
