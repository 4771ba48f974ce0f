"""Pure-Python, row-by-row reference implementations of the sequential jobs on tick data."""

from fractions import Fraction

from tests.support.compare import run_sql_definition
from tests.support.plain_archives import group_by


def assign_range_bars(prices, share):
    """Yield each price's range bar number and whether the price closes that bar."""
    bar_no, bar_prices = 1, []
    for price in map(Fraction, prices):
        bar_prices.append(price)
        closes_bar = max(bar_prices) - min(bar_prices) >= bar_prices[0] * share
        yield bar_no, closes_bar
        if closes_bar:
            bar_no, bar_prices = bar_no + 1, []


def range_bars(data_dir):
    trades = (
        run_sql_definition("trades", data_dir).order("tick_time, tick_id").fetchall()
    )
    for key, day_trades in group_by(trades, lambda trade: trade[1:4]).items():
        assignments = assign_range_bars(
            [trade[6] for trade in day_trades], Fraction(1, 1000)
        )
        assigned_trades = [
            (*assignment, *trade[4:])
            for assignment, trade in zip(assignments, day_trades)
        ]
        for bar_no, bar_trades in group_by(
            assigned_trades, lambda trade: trade[0]
        ).items():
            _, close_flags, times, prices, _, volumes = zip(*bar_trades)
            ohlc = prices[0], max(prices), min(prices), prices[-1]
            yield *key, bar_no, times[0], times[-1], *ohlc, sum(volumes), len(
                bar_trades
            ), close_flags[-1]


def exponential_moving_average(values, span):
    ema = values[0]
    for value in values:
        ema += 2 / (span + 1) * (value - ema)
        yield ema


def bar_macd(data_dir):
    bars = sorted(run_sql_definition("minute_bars", data_dir).fetchall())
    for history in group_by(bars, lambda bar: bar[:2]).values():
        closes = [bar[7] for bar in history]
        fast_ema, slow_ema = (
            list(exponential_moving_average(closes, span)) for span in (12, 26)
        )
        macd = [fast - slow for fast, slow in zip(fast_ema, slow_ema)]
        for bar, *values in zip(
            history,
            closes,
            fast_ema,
            slow_ema,
            macd,
            exponential_moving_average(macd, 9),
        ):
            yield *bar[:4], *values


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def comovement_groups(data_dir):
    pairs = run_sql_definition("product_return_correlation", data_dir)
    correlated_pairs = pairs.filter("shared_minutes >= 50 AND correlation >= 0.6")
    edges = correlated_pairs.select("product_a, product_b").fetchall()
    products = {
        bar[0] for bar in run_sql_definition("front_month_bars", data_dir).fetchall()
    }
    for product, component in components(products, edges).items():
        yield product, min(component), len(component), sum(
            product in edge for edge in edges
        )


def backtest_breakout_day(bars, lookback):
    """Backtest one day of OHLC bars and return the number of positions opened and the profit."""
    position = num_positions = cash = 0
    for i in range(lookback, len(bars) - 1):
        _, highs, lows, _ = zip(*bars[i - lookback : i])
        signal = (bars[i][3] > max(highs)) - (bars[i][3] < min(lows))
        if signal and signal != position:
            cash -= (signal - position) * bars[i + 1][0]
            position = signal
            num_positions = num_positions + 1
    return num_positions, cash + position * bars[-1][3]


def breakout_backtest(data_dir):
    bars = sorted(run_sql_definition("front_month_bars", data_dir).fetchall())
    for product, history in group_by(bars, lambda bar: bar[0]).items():
        bars_by_day = group_by(history, lambda bar: bar[1])
        ohlc_by_day = {
            day: [list(map(Fraction, bar[4:8])) for bar in day_bars]
            for day, day_bars in bars_by_day.items()
        }
        for lookback in (2, 5, 20, 60):
            equity = peak = 0
            for day in bars_by_day:
                num_positions, profit = backtest_breakout_day(
                    ohlc_by_day[day], lookback
                )
                equity += profit
                peak = max(peak, equity)
                yield product, lookback, day, num_positions, *map(
                    float, (profit, equity, peak - equity)
                )
