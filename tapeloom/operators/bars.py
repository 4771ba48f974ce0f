"""OHLC (open, high, low, close) bar aggregation.

A bar is first built as a **summary**: a partial aggregate that stores its open and close prices
together with their sort keys. Summaries merge into the same bar however the trades are
partitioned. This lets Spark aggregate a heavily traded instrument on all executors in parallel,
roll shorter bars up into longer ones, and update a streaming bar when a late trade arrives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.functions import ColumnOrName
from tapeloom.functions.clock import interval_end, add_seconds, seconds_between
from tapeloom.market import INSTRUMENT_DAY_KEY, PRICES, PRODUCT_DAY_KEY
from tapeloom.sources.tape import TRADE_ORDER

BAR_VALUES = (*PRICES, "volume", "trades")
BAR_TIMES = ("first_time", "last_time")

# The timestamp goes first because Spark compares the first sort key cheaply and it rarely ties.
MINUTE_KEYS = ("bar_end", *INSTRUMENT_DAY_KEY)

_MINUTES_PER_DAY = 24 * 60


def summarise(
    trades: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[str] = TRADE_ORDER,
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate trades into one summary per key, adding ``extra_aggs`` aliased by keyword.

    Null prices are ignored. If the input has no ``volume`` column, the output omits both
    ``volume`` and ``trades``.
    """
    ordered_price = F.when(F.isnotnull("price"), F.struct(*order_by, "price"))
    aggs = {
        "opening": F.min(ordered_price),
        "high_price": F.max("price"),
        "low_price": F.min("price"),
        "closing": F.max(ordered_price),
    }
    if "volume" in trades.columns:
        aggs |= {"volume": F.sum("volume"), "trades": F.count("*")}
    aliased_aggs = (column.alias(name) for name, column in (aggs | extra_aggs).items())
    return trades.groupBy(*keys).agg(*aliased_aggs)


def merge_summaries(summaries: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Merge summaries into one per key. The inputs must cover disjoint sets of trades."""
    return summaries.groupBy(*keys).agg(
        F.min("opening").alias("opening"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max("closing").alias("closing"),
        F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"),
    )


def with_prices(summaries: DataFrame) -> DataFrame:
    """Add ``open_price`` and ``close_price``."""
    return summaries.withColumns(
        {"open_price": F.col("opening.price"), "close_price": F.col("closing.price")}
    )


def with_prices_and_times(summaries: DataFrame) -> DataFrame:
    """Add ``open_price``, ``close_price``, ``first_time`` and ``last_time``."""
    return with_prices(summaries).withColumns(
        {
            "first_time": F.col("opening.tick_time"),
            "last_time": F.col("closing.tick_time"),
        }
    )


def summarise_by_minute(trades: DataFrame, minutes: int = 1) -> DataFrame:
    """Summarise trades by instrument, ``file_day`` and non-empty interval (``bar_end``)."""
    return summarise(
        trades.withColumn("bar_end", interval_end("tick_time", minutes)), MINUTE_KEYS
    )


def finalise_minute_bars(summaries: DataFrame) -> DataFrame:
    """Convert the output of :func:`summarise_by_minute` to bars."""
    bars = with_prices(summaries)
    return bars.select(
        *INSTRUMENT_DAY_KEY, "bar_end", *(c for c in BAR_VALUES if c in bars.columns)
    )


def minute_bars(trades: DataFrame) -> DataFrame:
    """Build one bar per instrument, ``file_day`` and traded minute, labelled by its end time."""
    return finalise_minute_bars(summarise_by_minute(trades))


def with_minute_returns(bars: DataFrame) -> DataFrame:
    """Add ``minute_return``: the log return from the bar exactly one minute earlier, if any.

    ``bars`` must have one bar per product, day and minute, which limits each window partition to
    one day of minutes.
    """
    window = Window.partitionBy(*PRODUCT_DAY_KEY).orderBy("bar_end")
    is_consecutive = F.lag("bar_end").over(window) == add_seconds("bar_end", -60)
    log_return = F.log(F.col("close_price") / F.lag("close_price").over(window))
    return bars.withColumn("minute_return", F.when(is_consecutive, log_return))


def fill_minute_gaps(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill missing minutes between each key's bars with empty bars, labelling all by ``bar_start``.

    Gaps are exploded into days and then into minutes, with a shuffle in between: one mistyped
    date can create a gap of years, which is too large for a single array or task.
    """
    next_end = F.lead("bar_end").over(Window.partitionBy(*keys).orderBy("bar_end"))
    empty_minutes = F.coalesce(seconds_between("bar_end", next_end) / 60 - 1, F.lit(0))
    day_steps = F.sequence(F.lit(0), "empty_minutes", F.lit(_MINUTES_PER_DAY))
    last_step = F.least("empty_minutes", F.col("day_step") + (_MINUTES_PER_DAY - 1))
    has_trades = F.col("step") == 0
    return (
        bars.withColumn("empty_minutes", empty_minutes.cast("bigint"))
        .withColumn("day_step", F.explode(day_steps))
        .hint("rebalance")
        .withColumn("step", F.explode(F.sequence("day_step", last_step)))
        .select(
            *keys,
            add_seconds("bar_end", (F.col("step") - 1) * 60).alias("bar_start"),
            *(F.when(has_trades, F.col(name)).alias(name) for name in PRICES),
            F.when(has_trades, F.col("trades")).otherwise(0).alias("trades"),
        )
    )
