"""Trend indicators, volatility and cross-product correlations computed from minute bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.market import PRODUCT_DAY_KEY
from tapeloom.operators.bars import minute_bars, with_minute_returns
from tapeloom.operators.components import find_connected_components
from tapeloom.operators.correlation import compute_return_correlations
from tapeloom.operators.front_month import build_front_month_minute_bars
from tapeloom.operators.indicators import macd, compute_moving_bands
from tapeloom.sources.tape import read_prices
from tapeloom.workspace import checkpoint


def bar_moving_bands(
    spark: SparkSession, data_dir: str, length: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Add a moving average, deviation bands and channel breakouts to every instrument's bars."""
    return compute_moving_bands(
        minute_bars(read_prices(spark, data_dir)), length, deviations
    )


def bar_macd(
    spark: SparkSession, data_dir: str, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute exponential moving averages and the MACD over each instrument's full bar history."""
    return macd(minute_bars(read_prices(spark, data_dir)), fast, slow, signal)


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily realized volatility from its front-month minute returns.

    The result is not annualised. Returns do not span trading gaps, so session breaks are excluded.
    """
    return (
        _read_front_month_returns(spark, data_dir)
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(
            F.count("*").alias("bars"),
            F.count("minute_return").alias("return_count"),
            F.sqrt(F.sum(F.pow("minute_return", 2))).alias("realized_vol"),
            F.max(F.abs("minute_return")).alias("largest_move"),
        )
    )


def product_return_correlation(
    spark: SparkSession, data_dir: str, min_minutes: int = 10
) -> DataFrame:
    """Correlate the minute returns of each product pair, using only overlapping minutes."""
    pairs = compute_return_correlations(
        checkpoint(_read_front_month_returns(spark, data_dir))
    )
    return pairs.filter(F.col("shared_minutes") >= min_minutes)


def comovement_groups(
    spark: SparkSession,
    data_dir: str,
    min_minutes: int = 50,
    min_correlation: float = 0.6,
) -> DataFrame:
    """Group products into the connected components of their return correlation graph.

    Each group is labelled with its lowest product code. A product with no edges (``links`` is 0)
    forms its own group.
    """
    returns = checkpoint(_read_front_month_returns(spark, data_dir))
    is_edge = (F.col("shared_minutes") >= min_minutes) & (
        F.col("correlation") >= min_correlation
    )
    edges = checkpoint(
        compute_return_correlations(returns)
        .filter(is_edge)
        .select("product_a", "product_b")
    )
    components = find_connected_components(edges).withColumnRenamed("node", "product")
    endpoints = edges.select(
        F.explode(F.array(edges.columns)).alias("product"), F.lit(1).alias("link")
    )
    members = (
        returns.select("product")
        .unionByName(components, allowMissingColumns=True)
        .unionByName(endpoints, allowMissingColumns=True)
        .groupBy("product")
        .agg(
            F.coalesce(F.min("root"), "product").alias("group_product"),
            F.count("link").alias("links"),
        )
    )
    non_root_counts = components.groupBy(F.col("root").alias("group_product")).count()
    return members.join(non_root_counts, "group_product", "left").select(
        "product",
        "group_product",
        (1 + F.zeroifnull("count")).alias("group_size"),
        "links",
    )


def _read_front_month_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = with_minute_returns(
        build_front_month_minute_bars(read_prices(spark, data_dir))
    )
    return bars.select(*PRODUCT_DAY_KEY, "bar_end", "minute_return")
