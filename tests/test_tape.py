"""Edge case and error bound tests for the tape jobs, using synthetic tick data."""

import datetime as dt
import itertools
import random
from bisect import bisect_left, bisect_right
from pathlib import Path

import numpy as np
import pytest

from tapeloom.operators.components import find_connected_components
from tapeloom.operators.correlation import compute_return_correlations
from tapeloom.plans.flows.foreign import approx_distinct_stocks
from tapeloom.plans.tape.bars import (
    bar_text_per_day,
    front_month_bars,
    gap_preserving_bars,
    range_bars,
)
from tapeloom.plans.tape.quality import approx_price_quantiles, price_spikes
from tests.support.compare import (
    assert_rows_equal,
    run_sql_definition,
    create_dataframe,
    collect_sorted_rows,
)
from tests.support.plain_series import components
from tests.support.tables import DAY, make_timestamp, day, make_tick


def test_front_month_bars_are_partitioned_by_day(spark, tables, out_dir):
    front_month_bars(
        spark, tables(ticks=[make_tick(), make_tick(file_day=day(1))]), out_dir
    )
    partitions = sorted(
        path.name for path in Path(out_dir).glob("runs/*/bars/file_day=*")
    )
    assert partitions == ["file_day=2024-10-22", "file_day=2024-10-23"]


def test_year_long_gap_is_filled_with_minute_bars(spark, tables):
    bars = gap_preserving_bars(
        spark, tables(ticks=[make_tick(), make_tick(trade_date="20251022")])
    )
    counts = bars.selectExpr(
        "count(*)", "count(DISTINCT bar_start)", "count(open_price)"
    ).first()
    assert counts == (365 * 1440 + 1, 365 * 1440 + 1, 2)


def test_deviation_of_exactly_one_percent_is_not_a_spike(spark, tables):
    last_trades = {
        "A": ("90000", "101.101"),
        "B": ("90000", "101.101" + "0" * 40 + "1"),
        "C": ("90500", "99"),
        "D": ("90501", "99"),
    }
    ticks = [
        make_tick(price="100.1", product=product) for product in [*last_trades] * 3
    ]
    ticks += [
        make_tick(*trade, product=product) for product, trade in last_trades.items()
    ]
    spikes = price_spikes(spark, tables(ticks=ticks))
    assert collect_sorted_rows(spikes, "product", "median_price") == [
        ("B", 100.1),
        ("C", 100.1),
    ]


def test_range_bar_just_below_threshold_stays_open_across_segments(spark, tables):
    prices = ["1000", *["1000." + "9" * 17] * 40, "1001", "5"]
    bars = range_bars(spark, tables(ticks=[make_tick(price=price) for price in prices]))
    assert collect_sorted_rows(bars, "bar_no", "trades", "is_closed") == [
        (1, 42, True),
        (2, 1, False),
    ]


def test_bar_text_is_rounded_once_from_raw_price_string(spark, tables):
    ticks = [
        make_tick(price=price) for price in ("999999999999999.99", "1.004" + "9" * 17)
    ]
    assert collect_sorted_rows(
        bar_text_per_day(spark, tables(ticks=ticks)), "bar_text"
    ) == [("2024-10-22,09:01:00,999999999999999.99,999999999999999.99,1.00,1.00",)]


def test_approx_price_quantiles_are_within_rank_error_bound(spark, sample_dir):
    prices = run_sql_definition("trades", sample_dir).aggregate(
        "(product, expiry), list_sort(list(price))"
    )
    prices_by_contract = dict(prices.fetchall())
    estimates = approx_price_quantiles(spark, sample_dir).collect()
    assert len(estimates) == len(prices_by_contract)
    for product, expiry, count, *quantiles in estimates:
        sorted_prices = prices_by_contract[product, expiry]
        assert count == len(sorted_prices)
        for probability, price in zip((0.01, 0.5, 0.99), quantiles):
            ranks = range(
                bisect_left(sorted_prices, price) + 1,
                bisect_right(sorted_prices, price) + 1,
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )


def test_approx_distinct_stock_counts_are_within_error_bound(spark, tables):
    rng = random.Random(1)
    flows = [
        {
            "market_id": rng.randrange(3),
            "trade_day": day(-int(rng.expovariate(0.7))),
            "stock_code": f"{rng.randrange(20_000):05}",
            "net_shares": rng.choice(["1,000", "1", "1", "-1", "--"]),
        }
        for _ in range(80_000)
    ]
    data_dir = tables(foreign_flows=flows)
    exact_counts = {
        row[:3]: row[3]
        for row in run_sql_definition("exact_distinct_stocks", data_dir).fetchall()
    }
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(approx_distinct_stocks(spark, data_dir))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


@pytest.mark.parametrize(("block_products", "tile_minutes"), [(100, 100), (3, 7)])
def test_correlations_are_independent_of_tile_size(spark, block_products, tile_minutes):
    rng = random.Random(1)
    series = {
        f"P{i}": {minute: rng.gauss(0, 1e-4) for minute in rng.sample(range(40), 25)}
        for i in range(6)
    }
    series["steady"] = dict.fromkeys(range(40), 0.1)
    series["steady at first"] = {
        minute: 0.3 if minute < 20 else minute / 7 for minute in range(40)
    }
    series["early"] = {minute: rng.random() for minute in range(20)}
    series["臺 alone"] = {50: 0.1}
    rows = [
        (product, DAY, make_timestamp("09:00") + dt.timedelta(minutes=minute), value)
        for product, values in series.items()
        for minute, value in values.items()
    ]
    columns = ["product", "file_day", "bar_end", "minute_return"]
    returns = create_dataframe(spark, **dict(zip(columns, zip(*rows))))
    expected = []
    for a, b in itertools.combinations(sorted(series), 2):
        if common_minutes := series[a].keys() & series[b].keys():
            aligned_returns = [
                [series[product][minute] for minute in common_minutes]
                for product in (a, b)
            ]
            both_vary = all(len(set(values)) > 1 for values in aligned_returns)
            expected.append(
                (
                    a,
                    b,
                    len(common_minutes),
                    np.corrcoef(aligned_returns)[0, 1] if both_vary else None,
                )
            )
    assert_rows_equal(
        compute_return_correlations(returns, block_products, tile_minutes), expected
    )


def test_connected_components_converge_on_long_chains(spark):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(100, 160), 60)
    edges = [
        *itertools.pairwise(range(60)),
        *itertools.pairwise(shuffled_nodes),
        (500, 500),
    ]
    edges += [tuple(rng.sample(range(200, 260), 2)) for _ in range(40)]
    component_by_node = components(set(itertools.chain(*edges)), edges)
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_rows_equal(
        find_connected_components(
            create_dataframe(spark, **dict(zip("ab", zip(*edges))))
        ),
        expected,
    )
