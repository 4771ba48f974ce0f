"""Jobs that aggregate ticks into time, session, volume and range bars."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.clock import (
    DAY_SESSION,
    format_date,
    interval_end,
    is_time_between,
)
from tapeloom.functions.numbers import parse_rounded_decimal
from tapeloom.market import INSTRUMENT_DAY_KEY, MAIN_FUTURE_CODE, PRODUCT_DAY_KEY
from tapeloom.operators.activity_bars import build_range_bars, build_volume_bars
from tapeloom.operators.bars import (
    BAR_TIMES,
    BAR_VALUES,
    MINUTE_KEYS,
    merge_summaries,
    summarise_by_minute,
    fill_minute_gaps,
    summarise,
    with_prices,
    with_prices_and_times,
)
from tapeloom.operators.front_month import build_front_month_minute_bars
from tapeloom.sinks.bar_files import bar_line
from tapeloom.sinks.tables import write_table
from tapeloom.sources.tables import read_table
from tapeloom.sources.tape import (
    filter_lines_by_product,
    read_prices,
    read_trades,
    parse_unique_trades,
)
from tapeloom.workspace import new_run_folder

INTERVAL_MINUTES = (5, 15, 60)


def front_month_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each product's front-month OHLCV minute bars and write ``bars``, partitioned by day."""
    bars = build_front_month_minute_bars(read_trades(spark, data_dir))
    return write_table(
        bars, new_run_folder(spark, out_dir), "bars", partition_by="file_day"
    )


def gap_preserving_bars(
    spark: SparkSession, data_dir: str, product: str = MAIN_FUTURE_CODE
) -> DataFrame:
    """Build a product's front-month bars for every minute from each day's first to last trade.

    Minutes without trades have null prices and are not forward-filled.
    """
    trades = parse_unique_trades(
        filter_lines_by_product(read_table(spark, data_dir, "ticks"), product)
    )
    return fill_minute_gaps(
        build_front_month_minute_bars(trades), PRODUCT_DAY_KEY
    ).drop("product")


def bar_text_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render front-month bars as one string per product and day, for charting software.

    Each string has one line per minute, so its size is bounded regardless of trading volume.
    """
    # Rounding preserves price order, so it can be applied before computing highs and lows.
    rounded = read_prices(spark, data_dir).withColumn(
        "price", parse_rounded_decimal("exact_price")
    )
    bars = build_front_month_minute_bars(rounded)
    lines = F.sort_array(F.collect_list(F.struct("bar_end", bar_line().alias("line"))))[
        "line"
    ]
    return bars.groupBy(*PRODUCT_DAY_KEY).agg(
        F.concat(format_date("file_day", ""), F.lit(".txt")).alias("file_name"),
        F.count("*").alias("bars"),
        F.array_join(lines, "\n").alias("bar_text"),
    )


def multi_interval_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 5, 15 and 60 minute bars for every instrument by rolling up the shortest interval."""
    base_summaries = summarise_by_minute(
        read_trades(spark, data_dir), math.gcd(*INTERVAL_MINUTES)
    )
    intervals = (
        F.struct(
            F.lit(minutes).alias("interval_minutes"),
            interval_end("opening.tick_time", minutes).alias("bar_end"),
        )
        for minutes in INTERVAL_MINUTES
    )
    partial_summaries = base_summaries.drop("bar_end").select(
        "*", F.inline(F.array(*intervals))
    )
    bars = with_prices(
        merge_summaries(partial_summaries, [*MINUTE_KEYS, "interval_minutes"])
    )
    return bars.select(*INSTRUMENT_DAY_KEY, "interval_minutes", "bar_end", *BAR_VALUES)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each instrument's day and night session, with the volume-weighted average price."""
    session = F.when(is_time_between("tick_time", *DAY_SESSION), "day").otherwise(
        "night"
    )
    vwap = F.try_divide(F.sum(F.col("price") * F.col("volume")), F.sum("volume"))
    keys = [*INSTRUMENT_DAY_KEY, session.alias("session_name")]
    summaries = summarise(read_trades(spark, data_dir), keys, vwap=vwap)
    return with_prices_and_times(summaries).select(
        *INSTRUMENT_DAY_KEY, "session_name", *BAR_TIMES, *BAR_VALUES, "vwap"
    )


def volume_bars(spark: SparkSession, data_dir: str, lots: int = 500) -> DataFrame:
    """Build volume bars of about ``lots`` lots over each instrument's full history."""
    return build_volume_bars(read_trades(spark, data_dir), lots)


def range_bars(spark: SparkSession, data_dir: str, basis_points: int = 10) -> DataFrame:
    """Build range bars per instrument and day, with a range threshold relative to the bar's open."""
    return build_range_bars(
        read_trades(spark, data_dir), Fraction(basis_points, 10_000)
    )
