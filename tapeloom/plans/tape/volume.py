"""Trading volume jobs: volume profile, order flow and turnover."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeloom.operators.microstructure import compute_order_flow, compute_volume_profile
from tapeloom.sources.tables import read_table
from tapeloom.sources.tape import read_trades

# Aggregation levels of the turnover report, indexed by Spark's grouping id.
ROLLUP_LEVELS = ("product_month", "product", "month", "total")


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's daily highest-volume price and value area (middle 70% of volume)."""
    return compute_volume_profile(read_trades(spark, data_dir))


def signed_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each instrument's daily volume into buyer-initiated and seller-initiated trades."""
    return compute_order_flow(read_trades(spark, data_dir))


def approx_busy_price_levels(
    spark: SparkSession, data_dir: str, width: int = 10, percent: int = 1
) -> DataFrame:
    """Find the price levels that account for at least ``percent`` percent of a product's trades.

    A level is the price rounded down to a multiple of ``width``. Cardinality is low enough that
    counting is as cheap as a sketch, so ``estimated_trades`` is exact.
    """
    level = F.expr(f"floor(price) div {width:d} * {width:d}").alias("price_level")
    level_counts = (
        read_trades(spark, data_dir)
        .groupBy("product", level)
        .agg(F.count("*").alias("estimated_trades"))
        .withColumn(
            "product_trades",
            F.sum("estimated_trades").over(Window.partitionBy("product")),
        )
    )
    return level_counts.filter(
        F.col("estimated_trades") * 100 >= F.col("product_trades") * percent
    )


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades, volume and turnover by product and month, with subtotals and a grand total.

    Trades of products with no point value are excluded from turnover and counted in
    ``unvalued_trades``. The ``products`` table is joined after the monthly aggregation.
    """
    monthly_totals = (
        read_trades(spark, data_dir)
        .groupBy("product", F.trunc("file_day", "month").alias("month_start"))
        .agg(
            F.count("*").alias("trades"),
            F.sum("volume").alias("volume"),
            F.sum(F.col("price") * F.col("volume")).alias("points"),
        )
    )
    unvalued_trades = F.when(F.isnull("point_value"), F.col("trades")).otherwise(0)
    totals = {
        "trades": F.sum("trades"),
        "volume": F.sum("volume"),
        "turnover": F.sum(F.col("points") * F.col("point_value")),
        "unvalued_trades": F.sum(unvalued_trades),
    }
    level_name = F.lit(list(ROLLUP_LEVELS))[F.grouping_id().cast("int")]
    return (
        monthly_totals.join(read_table(spark, data_dir, "products"), "product", "left")
        .cube("product", "month_start")
        .agg(
            level_name.alias("level_name"),
            *(total.alias(name) for name, total in totals.items()),
        )
        .select("level_name", "product", "month_start", *totals)
    )
