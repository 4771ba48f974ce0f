"""Positions overview feed: long and short lots in the main index future by investor type.

The page has several tables, so the positions table is identified by keyword. Validation is strict:
any invalid number in a row for the main index future rejects the page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.feeds.feed import Feed, requested_day_columns
from tapeloom.functions.checks import first_failed_check
from tapeloom.functions.numbers import to_whole_number
from tapeloom.functions.text import without_commas
from tapeloom.market import INVESTORS, MAIN_FUTURE_NAME
from tapeloom.sources.html import extract_raw_tables
from tapeloom.sources.tables import is_answered

# "Net long/short". Together with the foreign investor label, it identifies the positions table.
NET_KEYWORD = "多空淨額"

POSITION_FIELDS = tuple(
    f"{investor}_{side}" for investor in INVESTORS for side in ("long", "short")
)

# Chinese source names for the contract and each investor type's long and short open interest.
_SOURCE_NAMES = {
    "contract": "契約",
    **{
        f"{investor}_{side}": f"{investor_name}{side_name}未平倉"
        for investor, investor_name in INVESTORS.items()
        for side, side_name in (("long", "多方"), ("short", "空方"))
    },
}

_HEADER_ROWS = 2
_LABEL_CELLS = 3


def _is_positions_table(table: Column) -> Column:
    text = F.array_join(F.flatten(table)["text"], "\n")
    return text.contains(NET_KEYWORD) & text.contains(INVESTORS["foreign"])


def _extract_data_cells(row: Column) -> Column:
    return F.filter(row, lambda cell: ~cell["is_header"])["text"]


def _parse_position(cells: Column, index: Column) -> Column:
    """Parse the contract and lots from a main index future row; return null for other rows."""
    is_target_row = (
        (index >= _HEADER_ROWS)
        & (F.size(cells) >= _LABEL_CELLS + len(POSITION_FIELDS))
        & F.get(cells, 0).contains(MAIN_FUTURE_NAME)
    )
    lots = F.transform(
        F.slice(cells, _LABEL_CELLS + 1, len(POSITION_FIELDS)),
        lambda cell: to_whole_number(without_commas(cell)),
    )
    return F.when(
        is_target_row, F.struct(F.get(cells, 0).alias("contract"), lots.alias("lots"))
    )


def _is_valid_position(position: Column) -> Column:
    return position.isNull() | F.forall(position["lots"], lambda lots: lots.isNotNull())


def _validate(pages: DataFrame) -> DataFrame:
    reason = first_failed_check(
        unanswered=is_answered(),
        no_table=F.isnotnull("records"),
        bad_number=F.forall("records", _is_valid_position),
    )
    table = F.get(F.filter("tables", _is_positions_table), 0)
    return (
        pages.withColumn(
            "tables", extract_raw_tables(F.when(is_answered(), F.col("body")))
        )
        .withColumn(
            "records",
            F.transform(F.transform(table, _extract_data_cells), _parse_position),
        )
        .withColumn("reason", reason)
    )


def _convert(records: DataFrame) -> DataFrame:
    return records.filter(F.isnotnull("record")).select(
        *requested_day_columns(),
        "record.contract",
        *(
            F.col("record.lots")[i].alias(name)
            for i, name in enumerate(POSITION_FIELDS)
        ),
    )


POSITIONS = Feed("positions", "html_payloads", _validate, _convert, _SOURCE_NAMES)
