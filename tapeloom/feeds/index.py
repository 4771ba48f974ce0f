"""Price index and total-return index feeds.

Each response holds month-to-date data, one row per day, with Minguo calendar dates. Validation is
strict: any invalid date or number rejects the payload, but null or missing numbers are allowed.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.feeds.feed import Feed
from tapeloom.functions.checks import first_failed_check
from tapeloom.functions.clock import local_era_date
from tapeloom.functions.numbers import is_number, to_number
from tapeloom.functions.text import without_commas
from tapeloom.market import PRICES
from tapeloom.sources.documents import max_row_width, with_envelope
from tapeloom.sources.tables import is_answered


def _parse_daily_row(row: Column) -> Column:
    values = F.transform(F.slice(row, 2, F.size(row)), without_commas)
    return F.struct(
        local_era_date(F.get(row, 0)).alias("trade_day"), values.alias("figures")
    )


def _has_valid_values(day: Column) -> Column:
    return F.forall(day["figures"], lambda value: value.isNull() | is_number(value))


def _validate(values: Sequence[str], payloads: DataFrame) -> DataFrame:
    reason = first_failed_check(
        unanswered=is_answered(),
        no_envelope=F.isnotnull("data"),
        bad_width=max_row_width() == 1 + len(values),
        bad_date=F.forall("records.trade_day", F.isnotnull),
        bad_number=F.forall("records", _has_valid_values),
    )
    parsed = with_envelope(payloads).withColumn(
        "records", F.transform("data", _parse_daily_row)
    )
    return parsed.withColumn("reason", reason)


def _convert(values: Sequence[str], records: DataFrame) -> DataFrame:
    columns = (
        to_number(F.get("record.figures", i)).alias(name)
        for i, name in enumerate(values)
    )
    return records.select(
        "payload_id", "row_no", "market_id", "record.trade_day", *columns
    )


def _build_index_feed(name: str, values: Sequence[str], headers: Sequence[str]) -> Feed:
    steps = partial(_validate, values), partial(_convert, values)
    return Feed(
        name, "json_payloads", *steps, dict(zip(["trade_day", *values], headers))
    )


INDEX_PRICE = _build_index_feed(
    "index_price", PRICES, ["日期", "開盤", "最高", "最低", "收盤"]
)
TOTAL_RETURN = _build_index_feed(
    "index_total_return", ["tri_close"], ["日期", "報酬指數"]
)
