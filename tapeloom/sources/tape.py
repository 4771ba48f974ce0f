"""Parse raw tape lines into typed ticks and trades.

* A **valid tick** has a product, an expiry, a valid timestamp and a numeric price.
* A **spread** is a tick between two expiries, written ``near/far``; its price can be negative.
* A **trade** is a valid tick that is not a spread and has a price above 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.checks import first_failed_check
from tapeloom.functions.clock import add_seconds, parse_tape_timestamp
from tapeloom.functions.numbers import extract_numeric_string, to_lots
from tapeloom.functions.text import trim
from tapeloom.market import INSTRUMENT_DAY_KEY
from tapeloom.sources.tables import read_table

# The text fields of a tape line, in the order they appear in the exchange's files.
LINE_FIELDS = ("trade_date", "product", "expiry", "trade_time", "price", "quantity")

# Timestamps have one-second precision, so the line number breaks ties within a second.
TRADE_ORDER = ("tick_time", "tick_id")

LATE_AFTER_SECONDS = 60


def parse_tick_lines(lines: DataFrame) -> DataFrame:
    """Parse tape or archive lines, trimming codes and setting invalid values to null.

    ``exact_price`` keeps the price as a string for rules that need full precision. ``volume`` is
    the quantity, or 0 if the quantity is invalid.
    """
    price = extract_numeric_string("price")
    quantity = to_lots("quantity")
    filter_fields = F.struct(
        trim("product").alias("product"),
        trim("expiry").alias("expiry"),
        parse_tape_timestamp("trade_date", "trade_time").alias("tick_time"),
        price.cast("double").alias("price"),
    )
    return lines.select(
        *(name for name in lines.columns if name not in LINE_FIELDS),
        # Predicate pushdown would re-parse the raw text for every filter on these fields.
        # A generator blocks the pushdown, even one that yields a single row.
        F.inline(F.array(filter_fields)),
        price.alias("exact_price"),
        quantity.alias("quantity"),
        F.coalesce(quantity, F.lit(0)).alias("volume"),
    )


def filter_lines_by_product(lines: DataFrame, product: str) -> DataFrame:
    """Filter raw lines to one product. The substring check enables Parquet predicate pushdown."""
    return lines.filter(
        F.col("product").contains(product) & (trim("product") == product)
    )


def tick_reject_reason() -> Column:
    """Return the reject reason for a parsed line, or null if it is a valid tick."""
    return first_failed_check(
        blank_product=F.expr("product != ''"),
        blank_expiry=F.expr("expiry != ''"),
        bad_time=F.isnotnull("tick_time"),
        bad_price=F.isnotnull("price"),
    )


def is_spread() -> Column:
    """Return whether the expiry is a ``near/far`` pair of months."""
    return F.col("expiry").contains("/")


def is_trade() -> Column:
    """Return whether a parsed line is a trade; never null."""
    return F.isnull(tick_reject_reason()) & ~is_spread() & F.expr("price > 0")


def is_late() -> Column:
    """Return whether a tick was received more than a minute after its event time."""
    return F.col("received_at") > add_seconds("tick_time", LATE_AFTER_SECONDS)


def stored_tick_columns() -> list[Column | str]:
    """Return the columns of a parsed line that a tick table stores, excluding its identifiers."""
    return [
        "file_day",
        "product",
        "expiry",
        "tick_time",
        "price",
        "volume",
        is_spread().alias("is_spread"),
    ]


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Drop redelivered duplicates from parsed ticks.

    Duplicates are identical in every column. Including the string columns in the key keeps this a
    hash aggregation, which also deduplicates a heavily repeated tick before the shuffle.
    """
    return ticks.dropDuplicates(["tick_id", *INSTRUMENT_DAY_KEY])


def parse_trades_with_duplicates(ticks: DataFrame) -> DataFrame:
    """Parse trades from the raw tape, keeping redelivered duplicates."""
    trades = parse_tick_lines(ticks).filter(is_trade())
    return trades.select(
        "tick_id", *INSTRUMENT_DAY_KEY, "tick_time", "price", "exact_price", "volume"
    )


def parse_unique_trades(ticks: DataFrame) -> DataFrame:
    """Parse and deduplicate trades from the raw tape."""
    return deduplicate_ticks(parse_trades_with_duplicates(ticks))


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated trades from the ``ticks`` table."""
    return parse_unique_trades(read_table(spark, data_dir, "ticks"))


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trades from the ``ticks`` table, keeping duplicates and therefore dropping ``volume``.

    Duplicates do not affect open, high, low or close. Jobs that need only those prices can skip
    deduplication and avoid shuffling the whole tape.
    """
    return parse_trades_with_duplicates(read_table(spark, data_dir, "ticks")).drop(
        "volume"
    )
