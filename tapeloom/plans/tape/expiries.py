"""Prices across expiries: rolls, the continuous series, calendar spreads and the basis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeloom.market import INSTRUMENT_DAY_KEY, PRICES, PRODUCT_DAY_KEY
from tapeloom.operators.bars import minute_bars, summarise, with_prices
from tapeloom.operators.daily_series import with_basis
from tapeloom.operators.front_month import (
    get_front_month_closes,
    is_monthly_expiry,
    detect_rolls,
)
from tapeloom.operators.microstructure import join_spreads_to_legs
from tapeloom.sources.tables import read_table
from tapeloom.sources.tape import read_prices
from tapeloom.workspace import checkpoint


def front_month_rolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's front-month roll dates, with the price gap between the two contracts.

    An illiquid product's front month can revert to an earlier expiry, which also counts as a roll.
    """
    return detect_rolls(checkpoint(_read_monthly_expiry_closes(spark, data_dir)))


def continuous_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a back-adjusted continuous series per product from front-month minute bars.

    Each bar is adjusted by the sum of all later roll gaps, so the latest prices are unchanged.
    """
    bars = checkpoint(
        minute_bars(read_prices(spark, data_dir).filter(is_monthly_expiry()))
    )
    day_close = F.max_by("close_price", "bar_end").alias("close_price")
    closes = checkpoint(bars.groupBy(*INSTRUMENT_DAY_KEY).agg(day_close))
    later_days_window = (
        Window.partitionBy("product")
        .orderBy(F.desc("file_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustments = (
        get_front_month_closes(closes)
        .join(detect_rolls(closes), list(PRODUCT_DAY_KEY), "left")
        .select(
            *INSTRUMENT_DAY_KEY,
            F.zeroifnull(F.sum("gap").over(later_days_window)).alias("shift"),
        )
    )
    return bars.join(adjustments, list(INSTRUMENT_DAY_KEY)).select(
        *PRODUCT_DAY_KEY,
        "bar_end",
        "expiry",
        *((F.col(name) + F.col("shift")).alias(name) for name in PRICES),
        F.col("close_price").alias("raw_close"),
    )


def spread_leg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every calendar spread against the latest same-day outright trades of its two legs."""
    return join_spreads_to_legs(read_table(spark, data_dir, "ticks"))


def futures_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily basis between each product's front-month close and its index close."""
    closes = get_front_month_closes(_read_monthly_expiry_closes(spark, data_dir))
    closes_with_basis = with_basis(
        closes.withColumnRenamed("close_price", "futures_close"),
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "index_store"),
    )
    return closes_with_basis.select(
        *PRODUCT_DAY_KEY,
        "expiry",
        "market_id",
        "futures_close",
        "index_close",
        "basis",
        "basis_rate",
    )


def _read_monthly_expiry_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_summaries = summarise(
        read_prices(spark, data_dir).filter(is_monthly_expiry()), INSTRUMENT_DAY_KEY
    )
    return with_prices(daily_summaries).select(*INSTRUMENT_DAY_KEY, "close_price")
