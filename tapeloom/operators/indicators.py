"""Technical indicators over each instrument's minute bars, continuous across sessions and days."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.market import INSTRUMENT_KEY
from tapeloom.operators.recurrence import with_recurrence
from tapeloom.operators.series import IS_OWN, Series

BAR_ORDER = ("file_day", "bar_end")
_CLOSE_COLUMNS = (*INSTRUMENT_KEY, *BAR_ORDER, "close_price")

# The latest values of the fast, slow and signal EMAs.
_State = list[float]


def compute_moving_bands(bars: DataFrame, period: int, num_stddevs: float) -> DataFrame:
    """Compute the moving average of the close, Bollinger Bands and price channel breakouts.

    ``breakout`` is 1 if the close is above the highest high of the previous ``period`` bars, -1
    if below the lowest low, and 0 otherwise. Each value is null until its lookback window is full.
    """
    prices = bars.select(*_CLOSE_COLUMNS, "high_price", "low_price")
    series = Series.cut(prices, INSTRUMENT_KEY, BAR_ORDER)
    window = series.within_segment()
    band_frame = window.rowsBetween(1 - period, 0)
    channel_frame = window.rowsBetween(-period, -1)
    bar_number = F.row_number().over(window)
    close = F.col("close_price")
    breakout = (
        F.when(close > F.max("high_price").over(channel_frame), 1)
        .when(close < F.min("low_price").over(channel_frame), -1)
        .otherwise(0)
    )
    indicators = series.with_overlap(before=period).withColumns(
        {
            "average": F.when(bar_number >= period, F.avg(close).over(band_frame)),
            "width": num_stddevs * F.stddev_pop(close).over(band_frame),
            "breakout": F.when(bar_number > period, breakout),
        }
    )
    return indicators.where(IS_OWN).select(
        *_CLOSE_COLUMNS,
        F.col("average").alias(f"average_{period}"),
        (F.col("average") + F.col("width")).alias("upper_band"),
        (F.col("average") - F.col("width")).alias("lower_band"),
        "breakout",
    )


def macd(bars: DataFrame, fast: int, slow: int, signal: int) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and the signal line."""
    series = Series.cut(bars.select(*_CLOSE_COLUMNS), INSTRUMENT_KEY, BAR_ORDER)
    return with_recurrence(series, "close_price", MacdRule(fast, slow, signal)).select(
        *_CLOSE_COLUMNS,
        F.col("fast").alias(f"ema_{fast}"),
        F.col("slow").alias(f"ema_{slow}"),
        (F.col("fast") - F.col("slow")).alias("macd"),
        F.col("signal").alias("macd_signal"),
    )


@dataclass(frozen=True)
class MacdRule:
    """Recurrence rule for the three MACD EMAs, parameterised by their periods.

    The recurrence is linear, so the difference between a segment's actual starting state and its
    default initial state decays by a power of a fixed transition matrix. A segment is therefore
    summarised by its length and by its start and end states when computed in isolation.
    """

    fast: int
    slow: int
    signal: int
    output = pa.schema(
        {"fast": pa.float64(), "slow": pa.float64(), "signal": pa.float64()}
    )

    def read(self, column: pa.Array) -> np.ndarray:
        return column.to_numpy()

    def run(
        self, state: _State | None, values: np.ndarray
    ) -> tuple[list[np.ndarray], _State]:
        start_state = state or _initial_state(values)
        fast = _compute_ema(values, self.fast, start_state[0])
        slow = _compute_ema(values, self.slow, start_state[1])
        signal = _compute_ema(fast - slow, self.signal, start_state[2])
        return [fast, slow, signal], [fast[-1], slow[-1], signal[-1]]

    def summarise(self, values: np.ndarray) -> tuple[int, _State, _State]:
        return len(values), _initial_state(values), self.run(None, values)[1]

    def skip(self, state: _State | None, summary: tuple[int, _State, _State]) -> _State:
        num_steps, local_start, local_end = summary
        if state is None:
            return local_end
        fast, slow, signal = (
            1 - 2 / (n + 1) for n in (self.fast, self.slow, self.signal)
        )
        transition = np.array(
            [
                [fast, 0, 0],
                [0, slow, 0],
                [(1 - signal) * fast, -(1 - signal) * slow, signal],
            ]
        )
        correction = np.linalg.matrix_power(transition, num_steps) @ np.subtract(
            state, local_start
        )
        return list(local_end + correction)


def _initial_state(closes: np.ndarray) -> _State:
    """Return the state that makes each EMA equal its input on the first bar."""
    return [closes[0], closes[0], 0.0]


def _compute_ema(values: np.ndarray, period: int, previous_ema: float) -> np.ndarray:
    seeded = pd.Series(np.concatenate([[previous_ema], values]))
    return seeded.ewm(span=period, adjust=False).mean().to_numpy()[1:]
