"""Exchange reference data: products, investor types and reported measures."""

from decimal import Decimal

# The main index future: its product code on the trade tape and its name in reports.
MAIN_FUTURE_CODE = "TX"
MAIN_FUTURE_NAME = "臺股期貨"

# The full-size, mini and micro index futures, mapped to their contract size in full-size lots.
INDEX_FUTURES = {
    "臺股期貨": Decimal("1"),
    "小型臺指期貨": Decimal("0.25"),
    "微型臺指期貨": Decimal("0.05"),
}

# The institutional investor types, mapped to their labels in reports.
INVESTORS = {"foreign": "外資", "trust": "投信", "dealer": "自營商"}

# The measures reported per product and investor type, in report order. "oi" is open interest;
# amounts are in thousands.
MEASURES = tuple(
    f"{side}_{kind}_{unit}"
    for kind in ("trade", "oi")
    for side in ("long", "short", "net")
    for unit in ("lots", "amt")
)
TRADE_MEASURES = MEASURES[:6]

PRICES = ("open_price", "high_price", "low_price", "close_price")

# Daily index columns: OHLC prices and the close of the total-return index.
INDEX_VALUES = (*PRICES, "tri_close")

INSTRUMENT_KEY = ("product", "expiry")
INSTRUMENT_DAY_KEY = ("product", "expiry", "file_day")
PRODUCT_DAY_KEY = ("product", "file_day")
MARKET_DAY_KEY = ("market_id", "trade_day")
