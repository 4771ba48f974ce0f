"""Comparisons of futures exchange reports, using each day's latest non-empty page."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeloom.feeds.large_traders import LARGE_TRADERS
from tapeloom.feeds.open_interest import NIGHT_TRADES, OPEN_INTEREST
from tapeloom.functions.numbers import to_whole_number
from tapeloom.functions.text import without_commas
from tapeloom.market import MARKET_DAY_KEY
from tapeloom.operators.latest import get_latest_records, get_top_ranked_records


def day_night_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each investor type's night-session lots with those in the daily report.

    Lots are long plus short. A session's columns are null if it has no row for the product and
    investor.
    """
    key_cols = ["product", "investor"]
    day_df, night_df = (
        _get_latest_page_rows(feed.read(spark, data_dir).rows(), key_cols).select(
            *MARKET_DAY_KEY,
            *key_cols,
            (F.col("long_trade_lots") + F.col("short_trade_lots")).alias(
                f"{session}_lots"
            ),
            F.col("net_trade_lots").alias(f"{session}_net_lots"),
        )
        for session, feed in (("day", OPEN_INTEREST), ("night", NIGHT_TRADES))
    )
    return day_df.join(night_df, [*MARKET_DAY_KEY, *key_cols], "full").select(
        *MARKET_DAY_KEY,
        *key_cols,
        "day_lots",
        "night_lots",
        "day_net_lots",
        "night_net_lots",
        F.try_divide("night_lots", "day_lots").alias("night_ratio"),
    )


def large_trader_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net long positions of the five and ten largest traders over time.

    ``net10_share`` is the share of the market's open interest. ``net10_change`` is the change since
    the previous report for the same contract and expiry.
    """
    key_cols = ["contract", "expiry"]
    net10 = _lots("buy10_pos") - _lots("sell10_pos")
    reports = _get_latest_page_rows(
        LARGE_TRADERS.read(spark, data_dir).rows(), key_cols
    ).select(
        *MARKET_DAY_KEY,
        *key_cols,
        (_lots("buy5_pos") - _lots("sell5_pos")).alias("net5_lots"),
        net10.alias("net10_lots"),
        F.try_divide(net10, _lots("market_oi")).alias("net10_share"),
    )
    window = Window.partitionBy("market_id", *key_cols).orderBy("trade_day")
    change = F.col("net10_lots") - F.lag("net10_lots").over(window)
    return reports.withColumn("net10_change", change)


def _lots(col_name: str) -> Column:
    return to_whole_number(without_commas(col_name))


def _get_latest_page_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the last row per key from each market day's latest page, dropping null keys."""
    page = get_top_ranked_records(df, MARKET_DAY_KEY, F.desc("payload_id"))
    return get_latest_records(
        page.dropna(subset=list(key_cols)), [*MARKET_DAY_KEY, *key_cols], "row_no"
    )
