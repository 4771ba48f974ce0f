"""Front-month selection: a product's nearest monthly expiry traded on a given ``file_day``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.market import PRODUCT_DAY_KEY
from tapeloom.operators.bars import minute_bars
from tapeloom.sources.tape import parse_trades_with_duplicates, filter_lines_by_product


def is_monthly_expiry() -> Column:
    """Return whether the expiry is a plain ``yyyyMM``, not a weekly expiry or a spread."""
    return F.col("expiry").rlike(r"^[0-9]{6}\z")


def filter_nearest_expiry(
    df: DataFrame, candidates: DataFrame, condition: Column
) -> DataFrame:
    """Filter one product's rows to the nearest eligible expiry of each day.

    Eligible expiries come from the rows of ``candidates`` that satisfy ``condition``. The lookup
    has one row per calendar day, so it is broadcast to avoid shuffling ``df``.
    """
    min_expiry = F.min(F.when(condition, F.col("expiry"))).alias("expiry")
    nearest_expiries = candidates.groupBy("file_day").agg(min_expiry)
    return df.join(
        F.broadcast(nearest_expiries), ["file_day", "expiry"], "semi"
    ).select(df.columns)


def filter_front_month_bars(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the bars of the nearest monthly expiry for each key.

    Each window partition holds one day of minute bars rather than individual trades.
    """
    nearest = F.min(F.when(is_monthly_expiry(), F.col("expiry"))).over(
        Window.partitionBy(*keys)
    )
    return (
        bars.withColumn("least", nearest)
        .filter(F.col("expiry") == F.col("least"))
        .drop("least")
    )


def get_front_month_trades(ticks: DataFrame, product: str) -> DataFrame:
    """Return one product's front-month trades from the raw tape."""
    trades = parse_trades_with_duplicates(filter_lines_by_product(ticks, product)).drop(
        "exact_price"
    )
    # Deduplicate last, on all columns, so a caller's filters are also pushed below the distinct.
    return filter_nearest_expiry(trades, trades, is_monthly_expiry()).distinct()


def build_front_month_minute_bars(trades: DataFrame) -> DataFrame:
    """Build front-month minute bars for every product in a single pass over the trades."""
    bars = filter_front_month_bars(
        minute_bars(trades.filter(is_monthly_expiry())), PRODUCT_DAY_KEY
    )
    keys = [*PRODUCT_DAY_KEY, "bar_end"]
    return bars.select(*keys, *bars.drop(*keys).columns)


def get_front_month_closes(closes: DataFrame) -> DataFrame:
    """Select the front-month close per product and day from daily closes of monthly expiries."""
    return closes.groupBy(*PRODUCT_DAY_KEY).agg(
        F.min("expiry").alias("expiry"),
        F.min_by("close_price", "expiry").alias("close_price"),
    )


def detect_rolls(closes: DataFrame) -> DataFrame:
    """Detect front-month roll dates from daily closes of monthly expiries.

    ``gap`` is the new expiry's close minus the old expiry's close on the trading day before the
    roll, or null if the new expiry did not trade that day.
    """
    window = Window.partitionBy("product").orderBy("file_day")
    roll_candidates = get_front_month_closes(closes).select(
        *PRODUCT_DAY_KEY,
        F.lag("file_day").over(window).alias("previous_day"),
        F.lag("expiry").over(window).alias("old_expiry"),
        F.col("expiry").alias("new_expiry"),
        F.lag("close_price").over(window).alias("old_close"),
    )
    new_closes = closes.withColumnsRenamed(
        {"file_day": "previous_day", "expiry": "new_expiry", "close_price": "new_close"}
    )
    gap = F.col("new_close") - F.col("old_close")
    return (
        roll_candidates.filter(F.col("new_expiry") != F.col("old_expiry"))
        .join(new_closes, ["product", "previous_day", "new_expiry"], "left")
        .select(*roll_candidates.columns, "new_close", gap.alias("gap"))
    )
