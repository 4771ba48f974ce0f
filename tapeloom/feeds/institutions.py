"""Institutional stock trading feeds: amounts by institution type and foreign trading by stock."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.feeds.feed import Feed, requested_day_columns
from tapeloom.functions.checks import first_failed_check
from tapeloom.functions.numbers import is_integer, to_whole_number
from tapeloom.functions.text import without_commas
from tapeloom.sources.documents import is_rectangular, max_row_width, with_envelope
from tapeloom.sources.tables import is_answered

# Amounts table labels: the first column ("unit"), the usual amount columns, the last row ("total").
UNIT_FIELD = "單位名稱"
AMOUNT_FIELDS = {
    "bought_amount": "買進金額",
    "sold_amount": "賣出金額",
    "net_amount": "買賣差額",
}
TOTAL_UNIT = "合計"

STOCK_FIELDS = (
    "block_mark",
    "stock_code",
    "stock_name",
    "buy_shares",
    "sell_shares",
    "net_shares",
)

# Chinese source names of the per-stock columns; the block trade marker has an empty header.
_STOCK_SOURCE_NAMES = {
    "stock_code": "證券代號",
    "stock_name": "證券名稱",
    "buy_shares": "買進股數",
    "sell_shares": "賣出股數",
    "net_shares": "買賣超股數",
    "block_trade": "鉅額成交",
}


def block_trade(marker: Column) -> Column:
    """Return 1 if the marker is exactly ``*``, which flags a block trade, otherwise 0."""
    return marker.eqNullSafe("*").cast("int")


def _drop_first(cells: Column) -> Column:
    return F.slice(cells, 2, F.array_size(cells))


def _has_integer_amounts(row: Column) -> Column:
    return F.forall(_drop_first(row), lambda cell: is_integer(without_commas(cell)))


def _parse_amounts_row(row: Column) -> Column:
    amounts = F.zip_with(
        "fields",
        row,
        lambda name, cell: F.struct(name.alias("field_name"), cell.alias("cell")),
    )
    return F.struct(
        F.get(row, 0).alias("unit_name"), _drop_first(amounts).alias("amounts")
    )


def _validate_amounts(payloads: DataFrame) -> DataFrame:
    reason = first_failed_check(
        unanswered=is_answered(),
        no_envelope=F.isnotnull("data"),
        bad_fields=F.get("fields", 0) == UNIT_FIELD,
        bad_width=is_rectangular(),
        bad_number=F.forall("data", _has_integer_amounts),
    )
    records = F.transform("data", _parse_amounts_row)
    return with_envelope(payloads).withColumns({"reason": reason, "records": records})


def _convert_amounts(records: DataFrame) -> DataFrame:
    """Unpivot to one row per unit and amount field, since each response defines its own columns."""
    units = records.filter(~F.col("record.unit_name").eqNullSafe(TOTAL_UNIT))
    return units.select(
        "*", F.posexplode("record.amounts").alias("place", "named")
    ).select(
        "payload_id",
        "row_no",
        (F.col("place") + 2).alias("field_no"),
        "market_id",
        F.col("request_day").alias("trade_day"),
        "record.unit_name",
        "named.field_name",
        to_whole_number(without_commas("named.cell")).alias("amount"),
    )


def _validate_stocks(payloads: DataFrame) -> DataFrame:
    reason = first_failed_check(
        unanswered=is_answered(),
        no_envelope=F.isnotnull("data"),
        bad_fields=F.array_size("fields") >= len(STOCK_FIELDS),
        bad_width=max_row_width() == F.array_size("fields"),
    )
    return with_envelope(payloads).withColumns(
        {"reason": reason, "records": F.col("data")}
    )


def _convert_stocks(records: DataFrame) -> DataFrame:
    """Select the first six cells as strings, by position since later columns reuse their names."""
    return records.select(
        *requested_day_columns(),
        *(
            without_commas(F.get("record", i)).alias(name)
            for i, name in enumerate(STOCK_FIELDS)
        ),
        block_trade(F.get("record", 0)).alias("block_trade"),
    )


INSTITUTION_AMOUNTS = Feed(
    "inst_amount",
    "json_payloads",
    _validate_amounts,
    _convert_amounts,
    {"unit_name": UNIT_FIELD},
)
FOREIGN_STOCKS = Feed(
    "foreign_stock",
    "json_payloads",
    _validate_stocks,
    _convert_stocks,
    _STOCK_SOURCE_NAMES,
)
