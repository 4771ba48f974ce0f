"""Range bar boundary detection, implemented as a rule for :mod:`tapeloom.operators.recurrence`.

A bar carried into a segment can close only on a new running high or low of that segment. After
that, the segment is independent of its incoming state. A segment summary therefore stores only
those running extrema, up to the range that would close any incoming bar.
"""

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Fixed-point units per price point. Prices with more precision are stored as fractions.
_PRICE_SCALE = 10_000

_ExactNumber = int | Fraction

# Level k holds the highs and lows of aligned blocks of 2**k prices.
_Extremes = list[tuple[np.ndarray, np.ndarray]]


class _OpenBar(NamedTuple):
    """A bar that has not closed yet."""

    open: _ExactNumber
    high: _ExactNumber
    low: _ExactNumber


class _BarState(NamedTuple):
    """The number of closed bars and the currently open bar, if any."""

    closed: int = 0
    bar: _OpenBar | None = None


class _SegmentSummary(NamedTuple):
    """The possible end states of a segment.

    ``afresh`` is the end state if the segment starts with no open bar. Each entry in ``records``
    holds a running high, a running low and the end state if the incoming bar closes at that row.
    """

    afresh: _BarState
    records: list[tuple[_ExactNumber, _ExactNumber, _BarState]]


@dataclass(frozen=True)
class RangeRule:
    """Closes a bar once its range reaches ``share`` of its open price, using exact arithmetic."""

    share: Fraction
    output = pa.schema({"bar_no": pa.int64(), "closes_bar": pa.bool_()})

    def __post_init__(self) -> None:
        if not 0 < self.share < 1:
            raise ValueError(
                f"the range of a bar must be a share of its open, not {self.share}"
            )

    def read(self, column: pa.Array) -> np.ndarray:
        encoded = column.dictionary_encode()
        scaled = [
            Fraction(Decimal(text)) * _PRICE_SCALE
            for text in encoded.dictionary.to_pylist()
        ]
        prices = [int(price) if price.is_integer() else price for price in scaled]
        fits_int64 = all(price.is_integer() and price < 2**63 for price in prices)
        return np.array(prices, np.int64 if fits_int64 else object)[
            encoded.indices.to_numpy()
        ]

    def run(
        self, state: _BarState | None, values: np.ndarray
    ) -> tuple[list[np.ndarray], _BarState]:
        closed_count, bar = state or _BarState()
        extrema = _build_extrema_levels(values)
        pos = 0
        closes_bar = np.zeros(len(values), bool)
        while pos < len(values):
            pos, bar = self._follow(bar, extrema, pos)
            closes_bar[pos - 1] = bar is None
        running_count = closed_count + closes_bar.cumsum()
        return [running_count + ~closes_bar, closes_bar], _BarState(
            int(running_count[-1]), bar
        )

    def summarise(self, values: np.ndarray) -> _SegmentSummary:
        extrema = _build_extrema_levels(values)
        state_cache = {len(values): _BarState()}

        def compute_end_state(start: int) -> _BarState:
            """Return the end state for a new bar at ``start``, memoising every bar start visited."""
            closed_bar_starts = []
            while start not in state_cache:
                end, bar = self._follow(None, extrema, start)
                if bar is None:
                    closed_bar_starts.append(start)
                    start = end
                else:
                    state_cache[start] = _BarState(0, bar)
            end_state = state_cache[start]
            for bar_start in reversed(closed_bar_starts):
                end_state = state_cache[bar_start] = _BarState(
                    end_state.closed + 1, end_state.bar
                )
            return end_state

        # A bar still open after the first price must have opened below that price / (1 - share).
        max_range = values.item(0) * self.share / (1 - self.share)
        highs = np.maximum.accumulate(values)
        lows = np.minimum.accumulate(values)
        records = []
        for pos in np.flatnonzero(np.diff(highs - lows, prepend=-1)).tolist():
            high, low = highs.item(pos), lows.item(pos)
            records.append((high, low, compute_end_state(pos + 1)))
            if high - low >= max_range:
                break
        return _SegmentSummary(compute_end_state(0), records)

    def skip(self, state: _BarState | None, summary: _SegmentSummary) -> _BarState:
        closed_count, bar = state or _BarState()
        (segment_closed_count, last_bar), records = summary
        if bar is None:
            return _BarState(closed_count + segment_closed_count, last_bar)
        open_price, high, low = bar
        for running_high, running_low, (later_closed_count, last_bar) in records:
            high = max(high, running_high)
            low = min(low, running_low)
            if high - low >= open_price * self.share:
                return _BarState(closed_count + 1 + later_closed_count, last_bar)
        return _BarState(closed_count, _OpenBar(open_price, high, low))

    def _follow(
        self, bar: _OpenBar | None, extrema: _Extremes, pos: int
    ) -> tuple[int, _OpenBar | None]:
        """Extend ``bar``, or a new bar, from ``pos`` until it closes or the prices run out.

        Returns the next position and the bar, or None in place of the bar if it closed. Consuming
        whole blocks that cannot close the bar makes the cost logarithmic in the bar's length.
        """
        prices, level = extrema[0][0], 0
        open_price, high, low = bar or [prices.item(pos)] * 3
        threshold = open_price * self.share.numerator
        scale = self.share.denominator
        while pos < len(prices):
            while pos + 2**level > len(prices):
                level -= 1
            (highs, lows), block = extrema[level], pos >> level
            new_high = max(high, highs.item(block))
            new_low = min(low, lows.item(block))
            if (new_high - new_low) * scale < threshold:
                high, low, pos = new_high, new_low, pos + 2**level
                level += block % 2
            elif level:
                level -= 1
            else:
                return pos + 1, None
        return len(prices), _OpenBar(open_price, high, low)


def _build_extrema_levels(prices: np.ndarray) -> _Extremes:
    levels = [(prices, prices)]
    while len(levels[-1][0]) > 1:
        highs, lows = levels[-1]
        levels.append(
            (np.maximum(highs[:-1:2], highs[1::2]), np.minimum(lows[:-1:2], lows[1::2]))
        )
    return levels
