"""Returns, monthly bars and volatility of the stored indices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeloom.feeds.feed import PUBLICATION_ORDER
from tapeloom.feeds.volatility_index import VOLATILITY_INDEX
from tapeloom.functions.numbers import is_positive
from tapeloom.market import MARKET_DAY_KEY
from tapeloom.operators.as_of import as_of_join
from tapeloom.operators.daily_series import (
    index_closes,
    compute_index_log_returns,
    market_history_window,
)
from tapeloom.operators.documents import get_latest_documents
from tapeloom.operators.latest import get_latest_records
from tapeloom.sources.tables import read_table

TRADING_DAYS_PER_YEAR = 252


def index_returns_drawdown(
    spark: SparkSession, data_dir: str, days: int = 20
) -> DataFrame:
    """Compute each index's daily return, moving average, running peak and drawdown.

    Days without a positive close are excluded. ``peak_day`` is the day the peak was first reached.
    """
    history_window = market_history_window()
    close = F.col("close_price")
    running_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    peak = F.max(close).over(running_window)
    return index_closes(read_table(spark, data_dir, "index_store")).select(
        "*",
        (close / F.lag(close).over(history_window) - 1).alias("daily_return"),
        _moving_average(close, days).alias(f"average_{days}"),
        peak.alias("peak_close"),
        F.min_by("trade_day", F.struct(-close, "trade_day"))
        .over(running_window)
        .alias("peak_day"),
        (1 - close / peak).alias("drawdown"),
    )


def index_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily index into monthly OHLC bars with price return and total return.

    Non-positive values are ignored per column. Returns are null if the previous month is missing.
    """
    day = F.col("trade_day")
    monthly_bars = (
        get_latest_documents(read_table(spark, data_dir, "index_store"))
        .groupBy("market_id", F.trunc(day, "month").alias("month_start"))
        .agg(
            F.count("*").cast("int").alias("stored_days"),
            F.min_by("open_price", F.when(is_positive("open_price"), day)).alias(
                "open_price"
            ),
            F.max(F.when(is_positive("high_price"), F.col("high_price"))).alias(
                "high_price"
            ),
            F.min(F.when(is_positive("low_price"), F.col("low_price"))).alias(
                "low_price"
            ),
            F.max_by("close_price", F.when(is_positive("close_price"), day)).alias(
                "close_price"
            ),
            F.max_by("tri_close", F.when(is_positive("tri_close"), day)).alias(
                "tri_close"
            ),
        )
    )
    window = Window.partitionBy("market_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return monthly_bars.withColumns(
        {
            name: F.when(
                is_consecutive, F.col(close_col) / F.lag(close_col).over(window) - 1
            )
            for name, close_col in (
                ("price_return", "close_price"),
                ("total_return", "tri_close"),
            )
        }
    )


def implied_vs_realized_volatility(
    spark: SparkSession, data_dir: str, days: int = 20
) -> DataFrame:
    """Compare the option volatility index with the price index's trailing realized volatility.

    ``realized_vol`` is an annualised percentage over the last ``days`` returns up to ``index_day``,
    the date of the market's latest close on or before ``trade_day``.
    """
    quotes = get_latest_records(
        VOLATILITY_INDEX.read(spark, data_dir).rows(),
        MARKET_DAY_KEY,
        *PUBLICATION_ORDER,
    )
    implied = quotes.dropna(subset="vix").select(*MARKET_DAY_KEY, "vix")
    variance = _moving_average(F.pow("log_return", 2), days)
    realized = compute_index_log_returns(
        read_table(spark, data_dir, "index_store")
    ).select(
        *MARKET_DAY_KEY,
        F.col("trade_day").alias("index_day"),
        (100 * F.sqrt(TRADING_DAYS_PER_YEAR * variance)).alias("realized_vol"),
    )
    joined = as_of_join(implied, realized, ["market_id"], "trade_day")
    return joined.withColumn("vol_ratio", F.try_divide("vix", "realized_vol"))


def _moving_average(value: Column, days: int) -> Column:
    """Return the mean of each market's last ``days`` rows; null with fewer than ``days`` values."""
    window = market_history_window().rowsBetween(1 - days, Window.currentRow)
    return F.when(F.count(value).over(window) == days, F.avg(value).over(window))
