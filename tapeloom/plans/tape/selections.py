"""Filters on a product's front-month trades. The front month is determined over the whole day."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.clock import DAY_SESSION, is_time_between
from tapeloom.market import MAIN_FUTURE_CODE
from tapeloom.operators.front_month import get_front_month_trades
from tapeloom.operators.latest import get_top_n_per_key
from tapeloom.sources.tables import read_table


def day_session_ticks(
    spark: SparkSession,
    data_dir: str,
    product: str = MAIN_FUTURE_CODE,
    first: dt.time = DAY_SESSION[0],
    last: dt.time = DAY_SESSION[1],
) -> DataFrame:
    """Return the front-month trades within a time-of-day range, by default the day session."""
    return _read_front_month_trades(spark, data_dir, product).filter(
        is_time_between("tick_time", first, last)
    )


def ticks_at_price(
    spark: SparkSession,
    data_dir: str,
    product: str = MAIN_FUTURE_CODE,
    price: float = 23538.0,
) -> DataFrame:
    """Return the front-month trades executed at the given price."""
    return _read_front_month_trades(spark, data_dir, product).filter(
        F.col("price") == price
    )


def first_ticks_per_day(
    spark: SparkSession,
    data_dir: str,
    product: str = MAIN_FUTURE_CODE,
    limit: int = 653,
) -> DataFrame:
    """Return each day's first ``limit`` front-month trades by ``tick_id``, to inspect the open."""
    return get_top_n_per_key(
        _read_front_month_trades(spark, data_dir, product),
        ["file_day"],
        ["tick_id"],
        limit,
        "row_no",
    )


def _read_front_month_trades(
    spark: SparkSession, data_dir: str, product: str
) -> DataFrame:
    trades = get_front_month_trades(read_table(spark, data_dir, "ticks"), product)
    return trades.select(
        "tick_id", "file_day", "expiry", "tick_time", "price", "volume"
    )
