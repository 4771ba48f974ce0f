"""Futures trading and open interest by investor type: the daily and the night-session page.

Both have a serial number, the product and the investor, and then the measures. Only the three
index futures are kept. Measures are read leniently: a bad cell becomes null and spoils no other.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.feeds.feed import Feed, requested_day_columns
from tapeloom.feeds.pages import (
    get_body_rows,
    precheck_reject_reason,
    validate_first_table,
)
from tapeloom.functions.checks import first_failed_check
from tapeloom.functions.numbers import to_whole_part
from tapeloom.functions.text import normalize_spelling, without_commas
from tapeloom.market import INDEX_FUTURES, MEASURES, TRADE_MEASURES
from tapeloom.sources.tables import is_answered

ENTRY_FIELDS = ("product", "investor", *MEASURES)

# Chinese source names, in the same order as ENTRY_FIELDS.
LOCAL_FIELD_NAMES = (
    "商品名稱",
    "身份別",
    "多方交易口數",
    "多方交易金額",
    "空方交易口數",
    "空方交易金額",
    "交易淨口數",
    "交易淨金額",
    "多方未平倉口數",
    "多方未平倉金額",
    "空方未平倉口數",
    "空方未平倉金額",
    "未平倉淨口數",
    "未平倉淨金額",
)

_LABEL_CELLS = 3


def _validate_day_session(pages: DataFrame) -> DataFrame:
    return validate_first_table(
        pages, precheck_reject_reason(), _LABEL_CELLS + len(MEASURES)
    )


def _validate_night_session(pages: DataFrame) -> DataFrame:
    precheck = first_failed_check(unanswered=is_answered())
    return validate_first_table(pages, precheck, _LABEL_CELLS + len(TRADE_MEASURES))


def _convert(measures: Sequence[str], records: DataFrame) -> DataFrame:
    cells = F.col("cells")
    rows = get_body_rows(records).select(
        *requested_day_columns(),
        normalize_spelling(cells[1]).alias("product"),
        cells[2].alias("investor"),
        *(
            to_whole_part(without_commas(cells[i])).alias(name)
            for i, name in enumerate(measures, _LABEL_CELLS)
        ),
    )
    return rows.filter(F.col("product").isin(*INDEX_FUTURES))


def _build_html_feed(name: str, validate: Callable, measures: Sequence[str]) -> Feed:
    source_names = dict(zip(("product", "investor", *measures), LOCAL_FIELD_NAMES))
    return Feed(
        name, "html_payloads", validate, partial(_convert, measures), source_names
    )


OPEN_INTEREST = _build_html_feed("fut_oi", _validate_day_session, MEASURES)
NIGHT_TRADES = _build_html_feed("fut_oi_night", _validate_night_session, TRADE_MEASURES)
