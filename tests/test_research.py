"""Tests for look-ahead bias and backtest positions, using synthetic ticks and payloads."""

import json

from tapeloom.plans.tape.research import bars_with_known_reports, breakout_backtest
from tests.support.compare import read_latest_output, collect_sorted_rows
from tests.support.tables import DAY, make_timestamp, make_payload, make_tick


def ratio(epoch_day, value, fetch_time):
    points = [{"x": epoch_day * 86_400_000, "y": value}]
    body = json.dumps({"put_call_options": {"data": points}})
    return make_payload("put_call", body, fetched_at=make_timestamp(fetch_time))


def test_bars_join_only_reports_fetched_before_bar_end(spark, tables):
    data_dir = tables(
        ticks=[
            *(make_tick(f"90{minute}00") for minute in range(5)),
            make_tick(product="NEW"),
        ],
        products=[{"product": "TX", "market_id": 1}],
        json_payloads=[
            ratio(5, 1.0, "09:01:00"),
            ratio(5, 2.0, "09:02:59.999999"),
            ratio(4, 3.0, "09:03:30"),
            ratio(6, None, "09:04:30"),
        ],
    )
    bars = (
        bars_with_known_reports(spark, data_dir).orderBy("product", "bar_end").collect()
    )
    assert [bar.market_id for bar in bars] == [None, 1, 1, 1, 1, 1]
    assert [bar.put_call_ratio for bar in bars] == [None, None, 1.0, 2.0, 2.0, None]
    assert bars[-1].put_call_day.isoformat() == "1970-01-07"


def test_position_opens_on_next_bar_and_reverses_on_opposite_signal(
    spark, tables, out_dir
):
    prices = [10, 11, 12, 13, 9, 8, 20]
    data_dir = tables(
        ticks=[make_tick(f"90{n}00", str(price)) for n, price in enumerate(prices)]
    )
    daily_df = breakout_backtest(spark, data_dir, out_dir, lookbacks=[2, 9])
    assert collect_sorted_rows(daily_df) == [
        ("TX", 2, DAY, 2, -17, -17, 17),
        ("TX", 9, DAY, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(read_latest_output(spark, out_dir, "positions")) == [
        (
            "TX",
            2,
            DAY,
            -1,
            make_timestamp("09:06"),
            8,
            make_timestamp("09:07"),
            20,
            -12,
        ),
        ("TX", 2, DAY, 1, make_timestamp("09:04"), 13, make_timestamp("09:06"), 8, -5),
    ]
