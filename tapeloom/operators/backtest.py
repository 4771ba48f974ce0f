"""Backtest channel breakouts on minute bars. Each product day is independent and starts flat."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeloom.market import PRODUCT_DAY_KEY

_STRATEGY_DAY_KEYS = ["product", "lookback", "file_day"]


def compute_breakout_positions(bars: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Return each one-lot position with its ``side``, entry, exit and profit in points.

    A close above the highest high or below the lowest low of the previous ``lookback`` bars goes
    long (1) or short (-1) at the next bar's open. A day's last position exits at its final close.
    """
    if not lookbacks or min(lookbacks) < 1:
        raise ValueError("lookbacks must be positive numbers of bars")
    day_window = Window.partitionBy(*PRODUCT_DAY_KEY).orderBy("bar_end")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    strategy_window = Window.partitionBy(_STRATEGY_DAY_KEYS).orderBy("entry_bar")
    bars_with_signals = bars.select(
        *PRODUCT_DAY_KEY,
        F.array(
            *(_breakout_signal(day_window, lookback) for lookback in lookbacks)
        ).alias("signals"),
        F.lead("bar_end").over(day_window).alias("entry_bar"),
        F.lead("open_price").over(day_window).alias("entry_price"),
        F.last("bar_end").over(full_day_window).alias("last_bar"),
        F.last("close_price").over(full_day_window).alias("last_price"),
    )
    exit_columns = (
        F.coalesce(
            F.lead(f"entry_{suffix}").over(strategy_window), f"last_{suffix}"
        ).alias(f"exit_{suffix}")
        for suffix in ("bar", "price")
    )
    return (
        bars_with_signals.select("*", F.inline("signals"))
        .dropna(subset=["side", "entry_bar"])
        .withColumn("held", F.lag("side", default=0).over(strategy_window))
        .filter(F.col("side") != F.col("held"))
        .select(*_STRATEGY_DAY_KEYS, "side", "entry_bar", "entry_price", *exit_columns)
        .withColumn("profit_points", F.expr("side * (exit_price - entry_price)"))
    )


def compute_daily_pnl(
    bars: DataFrame, positions: DataFrame, lookbacks: Sequence[int]
) -> DataFrame:
    """Compute PnL, cumulative PnL and drawdown per product, lookback and day that has bars."""
    days = bars.select(*PRODUCT_DAY_KEY).distinct()
    running_window = Window.partitionBy("product", "lookback").orderBy("file_day")
    peak = F.greatest(F.max("total_points").over(running_window), F.lit(0.0))
    return (
        days.withColumn("lookback", F.explode(F.lit(list(lookbacks))))
        .unionByName(positions, allowMissingColumns=True)
        .groupBy(_STRATEGY_DAY_KEYS)
        .agg(
            F.count("side").alias("positions"),
            F.zeroifnull(F.sum("profit_points")).alias("profit_points"),
        )
        .withColumn("total_points", F.sum("profit_points").over(running_window))
        .withColumn("drawdown_points", peak - F.col("total_points"))
    )


def _breakout_signal(day_window: WindowSpec, lookback: int) -> Column:
    channel_window = day_window.rowsBetween(-lookback, -1)
    close = F.col("close_price")
    side = (
        F.when(F.row_number().over(day_window) <= lookback, None)
        .when(close > F.max("high_price").over(channel_window), 1)
        .when(close < F.min("low_price").over(channel_window), -1)
    )
    return F.struct(F.lit(lookback).alias("lookback"), side.alias("side"))
