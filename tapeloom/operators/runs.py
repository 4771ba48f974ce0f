"""Gaps-and-islands operators for consecutive trading days and intraday trading bursts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tapeloom.functions.clock import interval_start, add_seconds, seconds_between


def group_consecutive_trading_days(
    df: DataFrame, calendar: DataFrame, keys: Sequence[str]
) -> GroupedData:
    """Group each key's rows into maximal runs of consecutive trading days.

    ``df`` must have at most one row per key and ``trade_day``. Non-trading days are dropped and do
    not break a run. The calendar has one row per day, so it is small enough to index and broadcast.
    """
    sorted_days = F.sort_array(F.collect_list("calendar_day"))
    trading_days = calendar.filter("is_trading").select(
        F.posexplode(sorted_days).alias("day_no", "trade_day")
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("day_no"))
    return (
        df.join(F.broadcast(trading_days), "trade_day")
        .withColumn("run", F.col("day_no") - row_number)
        .groupBy(*keys, "run")
    )


def aggregate_partial_bursts(trades: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate each product's trades into intervals too short to contain an inactivity gap.

    This mitigates skew by distributing a busy product across the cluster: :func:`merge_bursts`
    then receives at most one row per product and interval.
    """
    interval = interval_start("tick_time", gap_minutes).alias("interval")
    partial_bursts = trades.groupBy("product", interval).agg(
        F.min("tick_time").alias("first_time"),
        F.max("tick_time").alias("last_time"),
        F.count("*").alias("trades"),
        F.sum("volume").alias("volume"),
    )
    return partial_bursts.drop("interval")


def merge_bursts(bursts: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each product's partial or full bursts that overlap or are at most ``gap_minutes`` apart.

    The first pass merges within each date. A burst is replicated to every date it spans but counted
    only in the first. The second pass merges across dates, combining only the bursts around
    midnight (at most two per date).
    """
    is_first_date = (F.col("part") == F.col("first_time").cast("date")).cast("int")
    exploded_df = bursts.withColumn(
        "part", F.explode(_spanned_dates(gap_minutes))
    ).withColumns({name: F.col(name) * is_first_date for name in ("trades", "volume")})
    partition_date = F.when(F.size(_spanned_dates(gap_minutes)) == 1, F.col("part"))
    daily_bursts = _merge_within_partitions(exploded_df, gap_minutes).withColumn(
        "part", partition_date
    )
    return _merge_within_partitions(daily_bursts, gap_minutes).drop("part")


def find_adjacent_bursts(
    bursts: DataFrame, partial_bursts: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return the distinct bursts within ``gap_minutes`` of a partial burst of the same product."""
    date = F.explode(_spanned_dates(gap_minutes)).alias("date")
    spans = partial_bursts.select("product", "first_time", "last_time", date).toDF(
        "of", "from", "to", "on"
    )
    gap = F.greatest(
        seconds_between("last_time", "from"), seconds_between("to", "first_time")
    )
    keys_match = (F.col("product") == F.col("of")) & (F.col("date") == F.col("on"))
    adjacent_df = bursts.select("*", date).join(
        spans, keys_match & (gap <= 60 * gap_minutes), "semi"
    )
    return adjacent_df.drop("date").distinct()


def _spanned_dates(gap_minutes: int) -> Column:
    gap_end = add_seconds("last_time", 60 * gap_minutes)
    first_day, last_day = (
        F.unix_date(time.cast("date")) for time in (F.col("first_time"), gap_end)
    )
    return F.transform(
        F.sequence(first_day, last_day), lambda day: F.date_from_unix_date(day)
    )


def _merge_within_partitions(bursts: DataFrame, gap_minutes: int) -> DataFrame:
    window = Window.partitionBy("product", "part").orderBy("first_time", "last_time")
    max_prior_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_burst = seconds_between(max_prior_end, "first_time") > 60 * gap_minutes
    return (
        bursts.withColumn("after_silence", starts_new_burst)
        .withColumn("burst", F.count_if("after_silence").over(window))
        .groupBy("product", "part", "burst")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("trades").alias("trades"),
            F.sum("volume").alias("volume"),
        )
        .drop("burst")
    )
