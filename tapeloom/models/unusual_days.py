"""Detect anomalous trading days for each product using robust z-scores.

Each signal is centred on the product's median and scaled by a robust standard deviation, estimated
from the median absolute deviation (MAD). This keeps outliers from inflating the scale used to
score them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeloom.market import INVESTORS, MARKET_DAY_KEY, PRODUCT_DAY_KEY
from tapeloom.operators.bars import with_minute_returns
from tapeloom.operators.daily_series import compute_net_positions, with_basis
from tapeloom.operators.front_month import build_front_month_minute_bars
from tapeloom.sources.tables import read_table
from tapeloom.sources.tape import read_trades

# Factors converting median and mean absolute deviation to standard deviation, assuming normality.
MAD_SCALE_FACTOR = 1.4826
MEAN_ABS_DEVIATION_SCALE = 1.2533

# The standard outlier threshold for a robust z-score, from Iglewicz and Hoaglin (1993).
ANOMALY_THRESHOLD = 3.5

# Minimum number of minute returns needed to compute a day's volatility.
MIN_RETURNS = 5

BASIS_POINT = 0.0001


def unusual_trading_days(
    spark: SparkSession, data_dir: str, min_days: int = 10
) -> DataFrame:
    """Rank each product's days by anomaly score, for review.

    The signals are the front month's ``volume``, its ``volatility`` per minute, its ``basis_rate``
    over the index, and the ``position_change`` of foreign investors in that market. A signal is
    scored only if the product has it on at least ``min_days`` days. Every product day is returned.
    """
    # Use a geometric mean of absolute returns: one erroneous price would dominate a mean square.
    volatility = (
        F.expm1(F.avg(F.log1p(F.abs("minute_return") / BASIS_POINT))) * BASIS_POINT
    )
    days = (
        with_minute_returns(build_front_month_minute_bars(read_trades(spark, data_dir)))
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(
            F.sum("volume").alias("volume"),
            F.when(F.count("minute_return") >= MIN_RETURNS, volatility).alias(
                "volatility"
            ),
            F.max_by("close_price", "bar_end").alias("futures_close"),
        )
    )
    products, index_store, oi_store = (
        read_table(spark, data_dir, name)
        for name in ("products", "index_store", "oi_store")
    )
    positions = (
        compute_net_positions(oi_store)
        .filter(F.col("investor") == INVESTORS["foreign"])
        .select(
            *MARKET_DAY_KEY, F.col("net_change").cast("double").alias("position_change")
        )
    )
    signals = ["volume", "volatility", "basis_rate", "position_change"]
    days = with_basis(days, products, index_store).join(
        positions, list(MARKET_DAY_KEY), "left"
    )
    # Volume and volatility vary multiplicatively, so compare them on a log scale.
    days = days.select(*PRODUCT_DAY_KEY, *signals).withColumns(
        {
            "volume_z": F.log1p("volume"),
            "volatility_z": F.log1p(F.col("volatility") / BASIS_POINT),
            "basis_rate_z": F.col("basis_rate"),
            "position_change_z": F.col("position_change"),
        }
    )
    return _rank_by_anomaly_score(
        compute_robust_z_scores(days, [f"{name}_z" for name in signals], min_days),
        signals,
    )


def compute_robust_z_scores(
    days: DataFrame, columns: Sequence[str], min_days: int
) -> DataFrame:
    """Replace each column with its per-product robust z-score. Expects one row per product day.

    Falls back to the mean absolute deviation when most values are equal and the MAD is 0.
    """
    product_window = Window.partitionBy("product")
    centred = days.withColumns(
        {name: F.col(name) - F.median(name).over(product_window) for name in columns}
    )
    z_scores = {}
    for name in columns:
        scale = F.coalesce(
            F.nullifzero(MAD_SCALE_FACTOR * F.median(F.abs(name)).over(product_window)),
            F.nullifzero(
                MEAN_ABS_DEVIATION_SCALE * F.avg(F.abs(name)).over(product_window)
            ),
            F.lit(1.0),
        )
        z_scores[name] = F.when(
            F.count(name).over(product_window) >= min_days, F.col(name) / scale
        )
    return centred.withColumns(z_scores)


def _rank_by_anomaly_score(days: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Add ``score`` (the z-scores' L2 norm), the dominant signal, an anomaly flag and the rank."""
    abs_z_scores = {name: F.abs(f"{name}_z") for name in signals}
    max_abs_z = F.greatest(*abs_z_scores.values())
    l2_norm = F.sqrt(sum(F.zeroifnull(z) ** 2 for z in abs_z_scores.values()))
    main_signal = F.coalesce(
        *(F.when(z == max_abs_z, name) for name, z in abs_z_scores.items())
    )
    scored = days.withColumns(
        {
            "score": F.when(max_abs_z.isNotNull(), l2_norm),
            "main_signal": main_signal,
            "is_unusual": F.zeroifnull(max_abs_z) >= ANOMALY_THRESHOLD,
        }
    )
    rank_window = Window.partitionBy("product").orderBy(F.desc("score"), "file_day")
    return scored.withColumn("rank_no", F.row_number().over(rank_window))
