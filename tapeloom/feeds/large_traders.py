"""Large trader feed: open positions of the top five and top ten buyers and sellers.

In a cell such as ``7,310 (6,579)``, the value in parentheses is the institutional portion and is
dropped. Values remain strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.feeds.feed import Feed, requested_day_columns
from tapeloom.feeds.pages import (
    get_body_rows,
    precheck_reject_reason,
    validate_first_table,
)
from tapeloom.functions.text import without_brackets

LARGE_TRADER_FIELDS = (
    "contract",
    "expiry",
    *(
        f"{side}{top_n}_{metric}"
        for side in ("buy", "sell")
        for top_n in (5, 10)
        for metric in ("pos", "pct")
    ),
    "market_oi",
)

# Chinese source names, in the same order as LARGE_TRADER_FIELDS.
_SOURCE_NAMES = (
    "契約名稱",
    "到期月份（週別)",
    "五大買方部位",
    "五大買方百分比",
    "十大買方部位",
    "十大部位百分比",
    "五大賣方部位",
    "五大賣方百分比",
    "十大賣方部位",
    "十大賣方部位百分比",
    "全市場未沖銷部位",
)


def _validate(pages: DataFrame) -> DataFrame:
    return validate_first_table(
        pages, precheck_reject_reason(), len(LARGE_TRADER_FIELDS)
    )


def _convert(records: DataFrame) -> DataFrame:
    return get_body_rows(records).select(
        *requested_day_columns(),
        *(
            without_brackets(F.col("cells")[i]).alias(name)
            for i, name in enumerate(LARGE_TRADER_FIELDS)
        ),
    )


LARGE_TRADERS = Feed(
    "large_trader",
    "html_payloads",
    _validate,
    _convert,
    source_names=dict(zip(LARGE_TRADER_FIELDS, _SOURCE_NAMES)),
)
