"""Data quality checks for tick data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.market import INSTRUMENT_KEY
from tapeloom.operators.microstructure import detect_price_spikes
from tapeloom.sources.tables import read_table
from tapeloom.sources.tape import (
    is_late,
    is_spread,
    is_trade,
    read_trades,
    parse_tick_lines,
)

PRICE_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's duplicate, malformed, late and valid tick lines.

    Only ``delivered_rows`` includes duplicates. The other counts are not mutually exclusive.
    """
    quality_flags = {
        "blank_keys": F.expr("(product != '' AND expiry != '') IS NOT TRUE"),
        "bad_times": F.isnull("tick_time"),
        "bad_prices": F.isnull("price"),
        "bad_quantities": F.isnull("quantity"),
        "spreads": is_spread(),
        "late_ticks": is_late(),
        "trades": is_trade(),
    }
    lines = parse_tick_lines(read_table(spark, data_dir, "ticks")).withColumns(
        quality_flags
    )
    ticks = lines.groupBy("tick_id", "file_day", *quality_flags).agg(
        F.count("*").alias("deliveries")
    )
    return ticks.groupBy("file_day").agg(
        F.sum("deliveries").alias("delivered_rows"),
        F.count("*").alias("distinct_ticks"),
        *(F.count_if(name).alias(name) for name in quality_flags),
    )


def price_spikes(
    spark: SparkSession,
    data_dir: str,
    reach: int = 5,
    seconds: int = 300,
    percent: int = 1,
) -> DataFrame:
    """Flag price outliers relative to neighbouring trades, as they would distort highs and lows."""
    return detect_price_spikes(
        read_trades(spark, data_dir).drop("volume"), reach, seconds, percent
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each instrument's price percentiles, for use as bounds in range checks."""
    quantiles = F.percentile_approx(
        "price", list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        read_trades(spark, data_dir)
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            F.count("*").alias("trades"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ),
        )
    )
