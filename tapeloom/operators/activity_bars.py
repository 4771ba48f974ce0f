"""Volume and range bars, which close on traded volume or price movement rather than on time."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.market import INSTRUMENT_KEY, INSTRUMENT_DAY_KEY
from tapeloom.operators.bars import (
    BAR_TIMES,
    BAR_VALUES,
    summarise,
    with_prices_and_times,
)
from tapeloom.operators.range_rule import RangeRule
from tapeloom.operators.recurrence import with_recurrence
from tapeloom.operators.series import Series
from tapeloom.sources.tape import TRADE_ORDER


class _PriorVolumeRule:
    """Recurrence rule that computes the cumulative volume, in lots, before each trade."""

    output = pa.schema({"lots_before": pa.int64()})

    def read(self, column: pa.Array) -> np.ndarray:
        return column.to_numpy()

    def run(
        self, state: int | None, values: np.ndarray
    ) -> tuple[list[np.ndarray], int]:
        running_totals = (state or 0) + values.cumsum()
        return [running_totals - values], running_totals.item(-1)

    def summarise(self, values: np.ndarray) -> int:
        return int(values.sum())

    def skip(self, state: int | None, summary: int) -> int:
        return (state or 0) + summary


def build_volume_bars(trades: DataFrame, lots: int) -> DataFrame:
    """Build volume bars over each instrument's full history, starting one every ``lots`` lots.

    A trade is never split across bars, so a large one can leave gaps in ``bar_no``.
    """
    ticks = trades.select(*INSTRUMENT_KEY, *TRADE_ORDER, "price", "volume")
    cumulative = with_recurrence(
        Series.cut(ticks, INSTRUMENT_KEY, TRADE_ORDER), "volume", _PriorVolumeRule()
    )
    bar_no = F.expr(f"lots_before div {lots:d} + 1").alias("bar_no")
    bars = with_prices_and_times(summarise(cumulative, [bar_no, *INSTRUMENT_KEY]))
    return bars.select(*INSTRUMENT_KEY, "bar_no", *BAR_TIMES, *BAR_VALUES)


def build_range_bars(trades: DataFrame, range_fraction: Fraction) -> DataFrame:
    """Build range bars per instrument and day.

    A bar closes once high minus low reaches ``range_fraction`` of its open, and includes the trade
    that closes it. ``is_closed`` is false for a day's incomplete last bar.
    """
    series = Series.cut(trades, INSTRUMENT_DAY_KEY, TRADE_ORDER)
    numbered = with_recurrence(series, "exact_price", RangeRule(range_fraction))
    summaries = summarise(
        numbered, ["bar_no", *INSTRUMENT_DAY_KEY], is_closed=F.bool_or("closes_bar")
    )
    return with_prices_and_times(summaries).select(
        *INSTRUMENT_DAY_KEY, "bar_no", *BAR_TIMES, *BAR_VALUES, "is_closed"
    )
