"""Market microstructure: price spikes, order flow, volume profiles and spread leg prices."""

from dataclasses import replace
from decimal import Decimal
from fractions import Fraction
from statistics import median

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.functions.clock import epoch_seconds, interval_start, seconds_between
from tapeloom.functions.text import trim
from tapeloom.market import INSTRUMENT_DAY_KEY, PRODUCT_DAY_KEY
from tapeloom.operators.as_of import as_of_join_by_period
from tapeloom.operators.recurrence import with_recurrence
from tapeloom.operators.series import IS_OWN, POSITION, Series, map_segments
from tapeloom.operators.sorted_rows import find_group_slices
from tapeloom.sources.tape import (
    TRADE_ORDER,
    parse_trades_with_duplicates,
    is_spread,
    deduplicate_ticks,
    tick_reject_reason,
    parse_tick_lines,
)
from tapeloom.workspace import checkpoint

MIN_NEIGHBOURS = 3

# Volume profile columns, mapped to the percentage of volume traded at or below that price.
VOLUME_BANDS = {"band_low": 15, "median_price": 50, "band_high": 85}

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)

_SIDES = {"bought": 1, "sold": -1, "leading": 0}


def detect_price_spikes(
    trades: DataFrame, radius: int, max_seconds: int, max_pct: int
) -> DataFrame:
    """Return trades priced more than ``max_pct`` percent from the median of their neighbours.

    Neighbours are up to ``radius`` trades on each side, for the same instrument and day, within
    ``max_seconds`` of the trade. A trade with fewer than three neighbours is never flagged.
    """
    # Floating-point comparisons are only prefilters, so leave a margin for rounding error.
    prefilter_threshold = 0.99 * max_pct / 100

    def prefilter_trades(segment: pa.RecordBatch) -> pa.RecordBatch:
        """Drop trades where prices are stable for ``2 * radius`` trades on each side.

        These trades can be neither spikes nor neighbours of a spike.
        """
        prices = np.pad(segment["price"].to_numpy(), 2 * radius)
        windows = sliding_window_view(prices, len(segment))
        return segment.filter(
            windows.max(axis=0) > windows.min(axis=0) * (1 + prefilter_threshold)
        )

    @F.arrow_udf("double")
    def median_if_spike(prices: pa.Array, neighbours: pa.Array) -> pa.Array:
        medians = []
        for row in zip(prices.to_pylist(), neighbours.to_pylist()):
            price, *neighbour_prices = (
                Fraction(Decimal(text)) for text in (row[0], *row[1])
            )
            ref_price = median(neighbour_prices or [price])
            medians.append(
                float(ref_price)
                if abs(price - ref_price) * 100 > ref_price * max_pct
                else None
            )
        return pa.array(medians, pa.float64())

    series = Series.cut(trades, INSTRUMENT_DAY_KEY, TRADE_ORDER)
    filtered = replace(
        series, rows=map_segments(series.rows, prefilter_trades, series.rows.schema)
    )
    trade = F.struct("price", "exact_price", POSITION, "tick_time")
    neighbour_trades = F.filter(
        F.collect_list(trade).over(
            filtered.within_segment().rangeBetween(-radius, radius)
        ),
        lambda other: (other[POSITION] != F.col(POSITION))
        & (F.abs(seconds_between("tick_time", other["tick_time"])) <= max_seconds),
    )
    median_price = (
        sum(F.expr(f"get(near.price, (size(near) - {i}) div 2)") for i in (0, 1)) / 2
    )
    is_candidate = (
        F.abs(F.col("price") - median_price) > median_price * prefilter_threshold
    )
    return (
        filtered.with_overlap(radius, radius)
        .withColumn("near", F.sort_array(neighbour_trades))
        .filter(F.col(IS_OWN) & (F.size("near") >= MIN_NEIGHBOURS) & is_candidate)
        .select(
            "tick_id",
            *INSTRUMENT_DAY_KEY,
            "tick_time",
            "price",
            median_if_spike("exact_price", "near.exact_price").alias("median_price"),
            F.size("near").alias("neighbours"),
        )
        .dropna(subset="median_price")
    )


class TickRule:
    """Classify trades: ``side`` is 1 on an uptick, -1 on a downtick, otherwise the previous side.

    ``side`` is 0 until the first price change. The state is the last price and side.
    """

    output = pa.schema({"side": pa.int8()})

    def read(self, column: pa.Array) -> np.ndarray:
        return column.to_numpy()

    def run(
        self, state: list | None, values: np.ndarray
    ) -> tuple[list[np.ndarray], list]:
        last_price, last_side = state or (values[0], 0)
        signs = np.append(
            last_side, np.sign(np.diff(values, prepend=last_price))
        ).astype(np.int8)
        sides = signs[np.maximum.accumulate(np.arange(len(signs)) * (signs != 0))][1:]
        return [sides], [values.item(-1), sides.item(-1)]

    def summarise(self, values: np.ndarray) -> list:
        return [values.item(0), *self.run(None, values)[1]]

    def skip(self, state: list | None, summary: list) -> list:
        first_price, last_price, local_side = summary
        return [
            last_price,
            local_side or self.run(state, np.array([first_price]))[1][1],
        ]


def compute_order_flow(trades: DataFrame) -> DataFrame:
    """Split each instrument's daily volume by side using :class:`TickRule`, reset each day."""
    # Epoch seconds sort in the same order as timestamps and compress better in the shuffle.
    second = epoch_seconds("tick_time").alias("second")
    df = trades.select(*INSTRUMENT_DAY_KEY, second, "tick_id", "price", "volume")
    # Persist because the sort samples its input first, which would repeat the shuffle read.
    df.persist(StorageLevel.DISK_ONLY)
    try:
        partial_flows = Series.cut(
            df,
            INSTRUMENT_DAY_KEY,
            ["second", "tick_id"],
            condense=_compute_partial_flows,
        )
    finally:
        df.unpersist()

    def sum_leading_volume(side: int) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col("leading")).otherwise(0))

    classified = with_recurrence(partial_flows, "price", TickRule())
    daily_flows = classified.groupBy(*INSTRUMENT_DAY_KEY).agg(
        (F.sum("bought") + sum_leading_volume(1)).alias("buy_volume"),
        (F.sum("sold") + sum_leading_volume(-1)).alias("sell_volume"),
        sum_leading_volume(0).alias("unsigned_volume"),
    )
    buys = F.col("buy_volume")
    sells = F.col("sell_volume")
    return daily_flows.withColumn("imbalance", F.try_divide(buys - sells, buys + sells))


def _compute_partial_flows(sorted_trades: DataFrame) -> DataFrame:
    """Pre-aggregate chunks of consecutive trades into their first price and buy and sell volume.

    Volume before the first price change goes in ``leading``: its side depends on earlier chunks.
    """
    trades = sorted_trades.select(*INSTRUMENT_DAY_KEY, "price", "volume")
    schema = (
        trades.withColumns(dict.fromkeys(_SIDES, F.col("volume"))).drop("volume").schema
    )
    return trades.mapInArrow(
        lambda batches: map(_aggregate_flow_batch, batches), schema.toNullable()
    )


def _aggregate_flow_batch(trades: pa.RecordBatch) -> pa.RecordBatch:
    # Group on dictionary codes because, unlike the raw keys, they are never null.
    codes = {
        name: trades[name].dictionary_encode("encode").indices
        for name in INSTRUMENT_DAY_KEY
    }
    groups = find_group_slices(pa.record_batch(codes), INSTRUMENT_DAY_KEY)
    prices = trades["price"].to_numpy()
    sides = np.concatenate(
        [TickRule().run(None, prices[group])[0][0] for group in groups]
    )

    is_start = np.zeros(len(trades), bool)
    is_start[[group.start for group in groups]] = True
    # Start chunks at both trades of the last price change to carry the price and side forward to
    # the next batch.
    last_change = np.flatnonzero(np.diff(prices))[-1:]
    is_start[last_change] = is_start[last_change + 1] = True

    chunks = trades.drop_columns("volume").filter(is_start)
    chunk_ids = is_start.cumsum()
    for name, side in _SIDES.items():
        lots = pa.table(
            {"piece": chunk_ids, "lots": pc.if_else(sides == side, trades["volume"], 0)}
        )
        sums = lots.group_by("piece", use_threads=False).aggregate([("lots", "sum")])
        chunks = chunks.append_column(
            name, sums.sort_by("piece")["lots_sum"].combine_chunks()
        )
    return chunks


def compute_volume_profile(trades: DataFrame) -> DataFrame:
    """Compute the highest-volume price and volume band prices per instrument and day with volume.

    Volume is aggregated by price first, so each window partition holds a day's price levels
    rather than individual trades.
    """
    price_window = Window.partitionBy(*INSTRUMENT_DAY_KEY).orderBy("price")
    day_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price_levels = trades.groupBy(*INSTRUMENT_DAY_KEY, "price").agg(
        F.sum("volume").alias("lots")
    )
    band_filters = {
        name: F.col("lots_so_far") * 100 >= F.col("day_lots") * percent
        for name, percent in VOLUME_BANDS.items()
    }
    return (
        price_levels.withColumns(
            {
                "lots_so_far": F.sum("lots").over(
                    price_window.rowsBetween(*_CUMULATIVE_FRAME)
                ),
                "day_lots": F.sum("lots").over(day_window),
                "peak_lots": F.max("lots").over(day_window),
            }
        )
        .filter(F.col("day_lots") > 0)
        .groupBy(*INSTRUMENT_DAY_KEY)
        .agg(
            F.sum("lots").alias("volume"),
            F.count("*").alias("price_levels"),
            _min_price_where(F.col("lots") == F.col("peak_lots")).alias("peak_price"),
            F.max("lots").alias("peak_volume"),
            *(
                _min_price_where(condition).alias(name)
                for name, condition in band_filters.items()
            ),
        )
    )


def _min_price_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("price")))


def join_spreads_to_legs(ticks: DataFrame) -> DataFrame:
    """Join each calendar spread on the raw tape to the latest outright prices of its two legs.

    Trades and spreads are both reduced to one row per instrument and second, and the as-of join
    is partitioned by hour, so window partitions do not grow with trading activity.
    """
    join_keys = [*INSTRUMENT_DAY_KEY, "tick_time"]
    has_two_legs = F.size(F.split("expiry", "/")) == 2
    valid = parse_tick_lines(ticks.filter(is_spread())).filter(
        F.isnull(tick_reject_reason()) & has_two_legs
    )
    spreads = checkpoint(
        deduplicate_ticks(valid.select("tick_id", *join_keys, "price"))
    )
    # Duplicates cannot change which trade is last, so deduplication is unnecessary.
    last_price = F.max_by("price", "tick_id").alias("leg_price")
    last_prices = parse_trades_with_duplicates(ticks).groupBy(join_keys).agg(last_price)
    spread_legs = (
        spreads.select(join_keys)
        .distinct()
        .withColumnRenamed("expiry", "spread")
        .select("*", F.posexplode(F.split("spread", "/")).alias("leg", "leg_expiry"))
        .withColumn("expiry", trim("leg_expiry"))
    )
    hour = interval_start("tick_time", minutes=60)
    leg_prices = (
        as_of_join_by_period(
            spread_legs, last_prices, INSTRUMENT_DAY_KEY, "tick_time", hour
        )
        .groupBy(*PRODUCT_DAY_KEY, F.col("spread").alias("expiry"), "tick_time")
        .agg(
            F.max(F.when(F.col("leg") == 0, F.col("leg_price"))).alias("near_price"),
            F.max(F.when(F.col("leg") == 1, F.col("leg_price"))).alias("far_price"),
        )
        # Spark's skew join handling only splits a hot key if this side has its own shuffle.
        .hint("rebalance")
    )
    return spreads.join(leg_prices, join_keys, "left").select(
        "tick_id",
        *join_keys,
        F.col("price").alias("spread_price"),
        "near_price",
        "far_price",
        (F.col("far_price") - F.col("near_price")).alias("implied_price"),
    )
