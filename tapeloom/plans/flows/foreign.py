"""Foreign investor flow analytics: top stocks, buy and sell streaks, and market breadth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.feeds.institutions import block_trade
from tapeloom.functions.numbers import to_whole_number
from tapeloom.functions.text import trim, without_commas
from tapeloom.market import MARKET_DAY_KEY
from tapeloom.operators.latest import get_top_n_per_key, get_latest_records
from tapeloom.operators.runs import group_consecutive_trading_days
from tapeloom.sources.tables import read_table

# A HyperLogLog sketch with 2^15 buckets has a standard error of 0.6 percent.
SKETCH_BITS = 15


def compute_net_flows(foreign_flows: DataFrame) -> DataFrame:
    """Return the latest loaded net flow per stock and day, with its ``side`` (``buy`` or ``sell``).

    If the latest net flow is zero or unparseable, it is dropped with no fallback to an older load.
    """
    flows = foreign_flows.select(
        "flow_id",
        *MARKET_DAY_KEY,
        trim("stock_code").alias("stock_code"),
        to_whole_number(without_commas("net_shares")).alias("net_shares"),
        block_trade(F.col("block_mark")).alias("block_trade"),
    )
    latest_df = get_latest_records(
        flows.filter(F.col("stock_code") != ""),
        [*MARKET_DAY_KEY, "stock_code"],
        "flow_id",
    )
    net = F.col("net_shares")
    return latest_df.filter(net != 0).withColumn(
        "side", F.when(net > 0, "buy").otherwise("sell")
    )


def foreign_top_stocks(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank the top stocks by foreign net buying and net selling, per market and day."""
    flows = compute_net_flows(read_table(spark, data_dir, "foreign_flows"))
    order_by = [F.abs("net_shares").desc(), "stock_code"]
    return get_top_n_per_key(
        flows, [*MARKET_DAY_KEY, "side"], order_by, top, "rank_no"
    ).select(
        *MARKET_DAY_KEY, "side", "rank_no", "stock_code", "net_shares", "block_trade"
    )


def foreign_flow_streaks(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """Find each stock's streaks of consecutive trading days with foreign net buying or selling."""
    flows = compute_net_flows(read_table(spark, data_dir, "foreign_flows"))
    calendar = read_table(spark, data_dir, "trading_calendar")
    streaks = group_consecutive_trading_days(
        flows, calendar, ["market_id", "stock_code", "side"]
    ).agg(
        F.min("trade_day").alias("first_day"),
        F.max("trade_day").alias("last_day"),
        F.count("*").cast("int").alias("streak_days"),
        F.sum("net_shares").alias("net_shares"),
    )
    return streaks.filter(F.col("streak_days") >= min_days).select(
        "market_id",
        "stock_code",
        "first_day",
        "last_day",
        "side",
        "streak_days",
        "net_shares",
    )


def approx_distinct_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stocks with net buying per day, per week and overall.

    Builds one HyperLogLog sketch per day and merges the daily sketches for the longer periods.
    """
    net_buys = compute_net_flows(read_table(spark, data_dir, "foreign_flows")).filter(
        F.col("side") == "buy"
    )
    daily_sketches = net_buys.groupBy("trade_day").agg(
        F.count("*").alias("buy_rows"),
        F.hll_sketch_agg(F.xxhash64("market_id", "stock_code"), SKETCH_BITS).alias(
            "stocks"
        ),
    )
    period_starts = {
        "day": F.col("trade_day"),
        "week": F.trunc("trade_day", "week"),
        "all": F.lit(None),
    }
    periods = F.create_map(
        *(col for kind, day in period_starts.items() for col in (F.lit(kind), day))
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("period_kind", "start"))
        .groupBy("period_kind", "start")
        .agg(
            F.coalesce("start", F.min("trade_day")).alias("period_start"),
            F.sum("buy_rows").alias("buy_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("stocks")).alias("stocks"),
        )
        .drop("start")
    )
